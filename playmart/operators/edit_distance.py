"""Exact edit-distance join that avoids comparing all pairs of strings.

If a string is split into ``max_edits + 1`` segments, any string within ``max_edits`` contains one of them unchanged at
nearly the same position (Li et al., "Pass-Join", 2011). Segments can therefore serve as blocking keys. When many
strings share a segment, as numbered episodes do, the segment is removed and the remainder is blocked the same way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein, xxhash64

from playmart.operators.joins import lookup, union_all
from playmart.workspace import materialize


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    max_block_size: int = 200,
) -> DataFrame:
    """Return (keys, probe, target, edits) for pairs with equal ``keys`` and an edit distance of at most ``max_edits``.

    ``probes`` holds distinct (keys, probe) rows and ``targets`` distinct (keys, target) rows. An edit inserts, deletes
    or replaces one code point. A block is subdivided when it exceeds ``max_block_size`` rows on both sides.
    """
    probes = probes.select(
        *keys, "probe", xxhash64(*keys).alias("block"), col("probe").alias("rest")
    )
    targets = targets.select(
        *keys, "target", xxhash64(*keys).alias("block"), col("target").alias("rest")
    )
    candidates = []
    while True:
        probes = _build_blocking_keys(
            probes, _probe_segment_offsets(max_edits), max_edits + 1
        )
        targets = _build_blocking_keys(
            targets,
            [(segment, 0, 0) for segment in range(max_edits + 1)],
            max_edits + 1,
        )
        oversized_in_targets = _find_oversized_blocks(
            targets.filter(length("rest") > max_edits), max_block_size
        )
        oversized = _find_oversized_blocks(
            lookup(probes, oversized_in_targets, ["block"], "left_semi"), max_block_size
        )
        if oversized_in_targets.isEmpty() or oversized.isEmpty():
            candidates.append(_join_candidates(probes, targets, keys))
            break
        oversized = materialize(oversized, "crowded")
        candidates.append(
            _join_candidates(
                probes, lookup(targets, oversized, ["block"], "left_anti"), keys
            )
        )
        probes = materialize(
            lookup(probes, oversized, ["block"], "left_semi").distinct(), "probes"
        )
        targets = materialize(
            lookup(targets, oversized, ["block"], "left_semi"), "targets"
        )
        # Each subdivision multiplies the row count, so the next one only pays off for larger blocks.
        max_block_size *= max_edits + 1

    scored = union_all(candidates).withColumn(
        "edits", levenshtein("probe", "target", max_edits)
    )
    return scored.filter("edits >= 0").distinct()


def _probe_segment_offsets(max_edits: int) -> list[tuple[int, int, int]]:
    """List where a target's segment can occur in a probe, as (segment, probe length minus target length, shift)."""
    return [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _build_blocking_keys(
    df: DataFrame, offsets: Sequence[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Emit one row per valid offset, removing its segment from ``rest`` and hashing it into ``block``."""
    offsets_sql = ", ".join(f"struct{offset}" for offset in offsets)
    return (
        df.selectExpr("*", f"inline(array({offsets_sql})) AS (segment, longer, shift)")
        .withColumn("size", expr("length(rest) - longer"))
        .withColumn("head", expr(f"int(segment * size div {num_segments}) + shift"))
        .withColumn(
            "tail", expr(f"int((segment + 1) * size div {num_segments}) + shift")
        )
        .filter("size >= 0 AND head >= 0 AND tail <= length(rest)")
        .withColumns(
            {
                "block": expr(
                    "xxhash64(block, size, segment, substr(rest, head + 1, tail - head))"
                ),
                "rest": expr("concat(left(rest, head), substr(rest, tail + 1))"),
            }
        )
        .select(*df.columns)
    )


def _find_oversized_blocks(df: DataFrame, max_block_size: int) -> DataFrame:
    return (
        df.groupBy("block")
        .count()
        .filter(col("count") > max_block_size)
        .select("block")
    )


def _join_candidates(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup(probes.drop("rest"), targets.drop("rest"), ["block", *keys]).select(
        *keys, "probe", "target"
    )
