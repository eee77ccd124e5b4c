"""Exact top-k similar items by Jaccard similarity of their group memberships.

Counting co-occurrences is quadratic in group size, which is prohibitive for huge groups, so no pairs are generated for
them. Membership in those groups is encoded as an arbitrary-length bitmask per item, and two items' overlap is the bit
count of their ANDed masks. For pairs that share only huge groups, items with the same mask differ only in their total
group count, so just the top few per mask are candidates. Masks are compared in tiles, each of which emits only its
top k; the remaining groups are counted in tiles too. The size threshold for bitmasks minimizes the estimated cost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from playmart.concurrency import get_target_parallelism
from playmart.operators.joins import lookup
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_rows
from playmart.shipping import ship_package
from playmart.workspace import materialize

_PAIR_COLUMNS = ("id", "total", "mask", "other_id", "other_total", "other_mask")
# Counting a pair costs about as much as comparing this many mask words. Each mask pair adds ten words of overhead.
_WORDS_PER_COUNT = 40
_PLACES = 2**30


def top_k_by_overlap(
    memberships: DataFrame, k: int, min_shared: int = 1, tile: int = 500
) -> DataFrame:
    """Return (item, rank, other, shared, similarity) from (group, item) rows, which may have duplicates but no nulls.

    Each item gets up to ``k`` matches that share at least ``min_shared`` groups with it, ranked by descending
    similarity and then by value. A task compares about ``tile`` by ``tile`` items at a time.
    """
    members = materialize(memberships.toDF("group", "item").distinct(), "members")
    large_groups = (
        members.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile)
    )
    size_threshold, num_bitmask_groups = _choose_bitmask_threshold(
        large_groups, members
    )
    num_words = -(-num_bitmask_groups // 64)

    totals = (
        members.groupBy("item")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_shared)
    )
    with_masks = totals.withColumn("mask", lit(0))
    if num_words:
        with_masks = totals.join(
            _build_bitmasks(
                members, large_groups.filter(col("size") >= size_threshold), num_words
            ),
            "item",
            "left",
        )
    # Assign ids in sort order so that items can be paired and ranked as integers.
    items = number_rows(with_masks.orderBy("item"), "id")

    regular_members = lookup(members, large_groups, ["group"], "left").filter(
        zeroifnull("size") < size_threshold
    )
    pairs = _count_cooccurrences(lookup(regular_members, items, ["item"]), tile)
    pairs = pairs.withColumn(
        "shared", col("shared") + _count_shared_bits(num_words)
    ).drop("mask", "other_mask")
    if num_bitmask_groups >= min_shared:
        combined = pairs.unionByName(_top_pairs_by_bitmask(items, k, min_shared, tile))
        pairs = combined.groupBy("id", "total", "other_id", "other_total").agg(
            F.max("shared").alias("shared")
        )

    scored = pairs.filter(col("shared") >= min_shared).selectExpr(
        "id",
        "other_id",
        "shared",
        "shared / (total + other_total - shared) AS similarity",
    )
    return (
        top_rows(scored, ["id"], [desc("similarity"), "other_id"], k)
        .join(items.select("id", "item"), "id")
        .transform(
            lookup, items.selectExpr("id AS other_id", "item AS other"), ["other_id"]
        )
        .select("item", "rank", "other", "shared", "similarity")
    )


def _choose_bitmask_threshold(
    large_groups: DataFrame, members: DataFrame
) -> tuple[float, int]:
    """Return the lowest-cost size threshold for bitmasks and how many groups reach it. Collects one row per size."""
    histogram = sorted(large_groups.groupBy("size").count().collect(), reverse=True)
    num_items = members.select("item").distinct().count() if histogram else 0
    choices = [(0, float("inf"), 0)]
    num_groups = 0
    num_rows = 0
    pairs_saved = 0
    for size, freq in histogram:
        num_groups = num_groups + freq
        num_rows = num_rows + freq * size
        pairs_saved = pairs_saved + freq * size**2
        num_masks = min(num_items, num_rows, 2 ** min(num_groups + 4, 64))
        choices.append(
            (
                num_masks**2 * (10 + num_groups / 64) / _WORDS_PER_COUNT - pairs_saved,
                size,
                num_groups,
            )
        )
    return min(choices)[1:]


def _build_bitmasks(
    members: DataFrame, bitmask_groups: DataFrame, num_words: int
) -> DataFrame:
    """Return (item, mask) for the members of ``bitmask_groups``, where the mask is an array of 64-bit words."""
    bits = lookup(
        members, number_rows(bitmask_groups.select("group"), "bit"), ["group"]
    )
    word_index = expr("bit div 64 AS word")
    word_bits = expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    by_word = bits.groupBy("item", word_index).agg(word_bits)
    sparse = by_word.groupBy("item").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS words")
    )
    return sparse.selectExpr(
        "item",
        f"transform(sequence(0L, {num_words - 1}L), word -> nvl(words[word], 0L)) AS mask",
    )


def _count_shared_bits(num_words: int) -> Column:
    """Count the bitmask groups that a pair shares. Short masks are unrolled to keep the plan in whole-stage codegen."""
    unrolled_sql = " + ".join(
        [
            "0",
            *(
                f"bit_count(mask[{i}] & other_mask[{i}])"
                for i in range(min(num_words, 16))
            ),
        ]
    )
    loop_sql = "aggregate(zip_with(mask, other_mask, (a, b) -> bit_count(a & b)), 0, (sum, bits) -> sum + bits)"
    return zeroifnull(expr(unrolled_sql if num_words <= 16 else loop_sql))


def _count_cooccurrences(members: DataFrame, tile: int) -> DataFrame:
    """Count the groups shared by each item pair, in both directions. ``size`` is null for groups that fit in one tile.

    All groups are split into blocks using the same hash order of items. As a result, only tiles on and above the
    diagonal are needed, and a pair has the same orientation in every group.
    """
    position_sql = f"pmod(xxhash64(id), {_PLACES}) AS place"
    blocks_sql = f"nvl(ceil(size / {tile}), 1) AS blocks"
    blocked = members.selectExpr(
        "group",
        "id",
        "total",
        "mask",
        position_sql,
        blocks_sql,
        f"place * blocks div {_PLACES} AS block",
    )
    tile_keys = ["group", "tile_row", "tile_column"]
    num_partitions = get_target_parallelism(members.sparkSession)
    left = blocked.selectExpr(
        "*", "block AS tile_row", "explode(sequence(block, blocks - 1)) AS tile_column"
    )
    right = blocked.selectExpr(
        "group",
        *(f"{name} AS other_{name}" for name in ("id", "total", "mask", "place")),
        "explode(sequence(0, block)) AS tile_row",
        "block AS tile_column",
    )
    is_ordered = "place < other_place OR place = other_place AND id < other_id"
    pairs = (
        left.repartition(num_partitions, *tile_keys)
        .join(right, tile_keys)
        .filter(is_ordered)
    )
    pair_counts = pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared"))
    forward = ", ".join(_PAIR_COLUMNS)
    backward = ", ".join(_PAIR_COLUMNS[3:] + _PAIR_COLUMNS[:3])
    return pair_counts.selectExpr(
        f"stack(2, {forward}, {backward}) AS ({forward})", "shared"
    )


def _top_pairs_by_bitmask(
    items: DataFrame, k: int, min_shared: int, tile: int
) -> DataFrame:
    """Return each item's top ``k`` matches and their overlap, counting only shared bitmask groups.

    Among candidates with the same mask, those with the fewest total groups are the most similar. Every step keeps
    ``k + 1`` candidates, since the item itself may be among them.
    """
    ship_package(items.sparkSession)
    eligible = items.filter(
        f"aggregate(mask, 0, (sum, word) -> sum + bit_count(word)) >= {min_shared}"
    ).drop("item")
    profiles = materialize(
        eligible.groupBy("mask", "total").agg(F.min("id").alias("id")), "profiles"
    )
    candidates = materialize(
        top_rows(eligible, ["mask"], ["total", "id"], k + 1), "candidates"
    )
    num_rows, num_cols = (df.count() // tile + 1 for df in (profiles, candidates))

    def build_blocks(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
        sorted_items = sort_array(collect_list(struct("id", "total", "mask"))).alias(
            f"{block_col}_items"
        )
        return df.groupBy(pmod(xxhash64("id"), lit(num_blocks)).alias(block_col)).agg(
            sorted_items
        )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_items, column_items in zip(
                batch["row_items"], batch["column_items"]
            ):
                yield _top_k_in_tile(
                    row_items.values, column_items.values, k + 1, min_shared
                )

    tiles = items.sparkSession.range(num_rows * num_cols).selectExpr(
        f"id div {num_cols} AS row", f"id % {num_cols} AS column"
    )
    tiles = tiles.join(build_blocks(profiles, "row", num_rows), "row").join(
        build_blocks(candidates, "column", num_cols), "column"
    )
    # Tiles are compute-heavy, so repartition them across all tasks regardless of their size in bytes.
    repartitioned = tiles.repartitionById(
        get_target_parallelism(items.sparkSession),
        expr(f"int((row * {num_cols} + column) % {2**31})"),
    )
    match_schema = "profile bigint, other_id bigint, other_total bigint, shared bigint, similarity double"
    tile_matches = repartitioned.mapInArrow(score_tiles, match_schema)
    top_matches = top_rows(
        tile_matches, ["profile"], [desc("similarity"), "other_id"], k + 1
    )
    with_profile = lookup(
        eligible, profiles.withColumnRenamed("id", "profile"), ["mask", "total"]
    )
    pairs = lookup(with_profile, top_matches, ["profile"]).filter("id != other_id")
    return pairs.select("id", "total", "other_id", "other_total", "shared")


def _top_k_in_tile(
    profiles: pa.StructArray, candidates: pa.StructArray, k: int, min_shared: int
) -> pa.RecordBatch:
    """Return the ``k`` most similar candidates for each profile. Candidates arrive sorted by id, which breaks ties."""
    masks = [
        side.field("mask").flatten().to_numpy().view(np.uint64).reshape(len(side), -1)
        for side in (profiles, candidates)
    ]
    shared = np.zeros((len(profiles), len(candidates)), np.int64)
    for profile_word, candidate_word in zip(masks[0].T, masks[1].T):
        shared += np.bitwise_count(profile_word[:, None] & candidate_word)
    union_size = (
        profiles.field("total").to_numpy()[:, None]
        + candidates.field("total").to_numpy()
        - shared
    )
    similarity = np.where(shared >= min_shared, shared / union_size, 0)
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    row, rank = np.nonzero(
        np.take_along_axis(shared, top_indices, axis=1) >= min_shared
    )
    column = top_indices[row, rank]
    return pa.record_batch(
        {
            "profile": profiles.field("id").take(row),
            "other_id": candidates.field("id").take(column),
            "other_total": candidates.field("total").take(column),
            "shared": shared[row, column],
            "similarity": similarity[row, column],
        }
    )
