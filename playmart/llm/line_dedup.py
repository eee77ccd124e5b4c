"""Line-level deduplication to remove boilerplate: a line shared by multiple documents is kept only in the first.

Spark aggregates 128-bit line hashes rather than the lines themselves. The distinct hashes are partitioned into shards,
each stored as a minimal perfect hash function over three flat arrays: fingerprint, document count and first document.
Documents then probe these arrays, which avoids joining on line text or reassembling documents from shuffled lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count_if, lit, pmod
from xxhash import xxh3_128_digest

from playmart.llm.arrays import sizes_to_bounds, nested, parent_indices, segment_sums
from playmart.llm.corpus import (
    Corpus,
    join_by_doc_id,
    fits_broadcast,
    assign_blocks,
    stored,
)
from playmart.llm.perfect_hash import PerfectHash
from playmart.llm.text import slice_bounds, slice_batches

SHARDS_SCHEMA = "shard bigint, levels array<bigint>, bits binary, fingerprints binary, counts binary, first_docs binary"
_CLEANED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
_PROBE_BYTES = 2**22
# Each index entry takes a fingerprint, a count, a document id and a few bits of the perfect hash function.
_BYTES_PER_LINE = 21


class _Lines(NamedTuple):
    """Lines in a batch of texts that meet the minimum length: key hashes, line numbers and per-text counts."""

    keys: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> "_Lines":
        digests, line_numbers, counts = [], [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            # On bytes, lower() and strip() affect only A-Z and ASCII whitespace. A UTF-8 character is at most 4 bytes.
            keys = [line.strip() for line in text.lower().split(b"\n")]
            eligible = [
                line_number
                for line_number, key in enumerate(keys)
                if len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ]
            digests += [xxh3_128_digest(keys[line_number]) for line_number in eligible]
            line_numbers += eligible
            counts.append(len(eligible))
        keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        return cls(keys, np.array(line_numbers, np.int64), np.array(counts, np.int64))


class _Shard:
    """One shard of the index, deserialized from its row for probing."""

    def __init__(self, row: dict):
        self.function = PerfectHash(np.frombuffer(row["bits"], "<u8"), row["levels"])
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4")
        self.first_docs = np.frombuffer(row["first_docs"], "<i8")

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        keys = _extract_line_keys(lines)
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        row = {
            "shard": lines["shard"][0].as_py(),
            "levels": perfect_hash.levels,
            "bits": perfect_hash.bits.tobytes(),
            "fingerprints": keys[slot_order, 1].tobytes(),
            "counts": np.minimum(lines["n_docs"].to_numpy()[slot_order], 2**32 - 1)
            .astype("<u4")
            .tobytes(),
            "first_docs": lines["first_doc"].to_numpy()[slot_order].tobytes(),
        }
        return pa.Table.from_pylist([row])

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines that occur in at least ``min_documents`` documents and first occur in another one."""
        slots = self.function.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.first_docs[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """An index of repeated lines: its materialized ``shards``, their count and their total size."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    min_chars: int

    @classmethod
    def build(
        cls,
        corpus: Corpus,
        min_chars: int = 10,
        min_documents: int = 2,
        shard_lines: int = 2**18,
    ) -> "LineIndex":
        """Index the distinct lines found in at least ``min_documents`` documents. Fingerprints rule out other lines."""
        line_stats = _explode_lines(corpus.texts, min_chars).groupBy(
            "hash", "fingerprint"
        )
        line_stats = line_stats.agg(
            count_if("is_first").alias("n_docs"), F.min("doc_id").alias("first_doc")
        )
        lines = stored(line_stats.filter(col("n_docs") >= min_documents), "lines")
        line_count = lines.count()
        shard_count = line_count // shard_lines + 1
        by_shard = lines.withColumn("shard", pmod("hash", lit(shard_count))).groupBy(
            "shard"
        )
        shards = stored(
            by_shard.applyInArrow(_Shard.build, SHARDS_SCHEMA), "line_index"
        )
        return cls(shards, shard_count, _BYTES_PER_LINE * line_count, min_chars)


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    index: LineIndex | None = None,
) -> DataFrame:
    """Return (doc_id, text, n_lines, n_dropped, row) per document, with repeated lines removed from ``text``.

    Texts are split on line feeds. A line's deduplication key is the line stripped of ASCII whitespace and
    ASCII-lowercased. If a key has at least ``min_chars`` characters and occurs in at least ``min_documents`` documents,
    its lines are dropped everywhere except in the document with the smallest doc_id. Pass an ``index`` built from an
    earlier corpus to drop that corpus's lines instead.

    A null or empty text counts as one empty line, and empty input returns no rows. Null and duplicate doc_ids are
    handled as described in ``Corpus``, so a row that is delivered twice is not deduplicated against itself.
    """
    corpus = Corpus(docs)
    index = index or LineIndex.build(corpus, min_chars, min_documents)
    probe = (
        _probe_with_broadcast
        if fits_broadcast(corpus.spark, index.size_bytes)
        else _probe_with_shuffle
    )
    return probe(corpus, index, min_documents).select("doc_id", "cleaned.*", "row")


def _probe_with_broadcast(
    corpus: Corpus, index: LineIndex, min_documents: int
) -> DataFrame:
    """Broadcast the whole index and probe it in each task, which avoids shuffling the documents."""
    broadcast_shards = corpus.spark.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    shard_count = index.shard_count
    min_chars = index.min_chars

    @arrow_udf(_CLEANED_SCHEMA)
    def clean(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        shards = {row["shard"]: _Shard(row) for row in broadcast_shards.value}
        chunks = []
        for offset, length in slice_bounds(texts, _PROBE_BYTES):
            lines = _Lines.of(texts.slice(offset, length), min_chars)
            line_doc_ids = np.repeat(
                doc_ids.slice(offset, length).to_numpy(), lines.counts
            )
            shard_ids = lines.keys[:, 0].view(np.int64) % shard_count
            drop_mask = np.zeros(len(line_doc_ids), bool)
            for shard_id, shard in shards.items():
                in_shard = shard_ids == shard_id
                drop_mask[in_shard] = shard.drops(
                    lines.keys[in_shard], line_doc_ids[in_shard], min_documents
                )
            dropped = nested(
                lines.numbers[drop_mask],
                sizes_to_bounds(segment_sums(drop_mask, sizes_to_bounds(lines.counts))),
            )
            chunks.append(_remove_lines(texts.slice(offset, length), dropped))
        return pa.concat_arrays(chunks)

    return corpus.rows.withColumn("cleaned", clean("doc_id", "text"))


def _probe_with_shuffle(
    corpus: Corpus, index: LineIndex, min_documents: int, block_lines: int = 2**21
) -> DataFrame:
    """Shuffle line hashes to their shards and join back the line numbers to drop. Hot shards are replicated."""

    def probe(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        if len(shard) and len(lines):
            drop_mask = _Shard(shard.to_pylist()[0]).drops(
                _extract_line_keys(lines), lines["doc_id"].to_numpy(), min_documents
            )
        return lines.select(["doc_id", "number"]).filter(drop_mask)

    @arrow_udf(_CLEANED_SCHEMA)
    def clean(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        spans = slice_bounds(texts, _PROBE_BYTES)
        return pa.concat_arrays(
            [_remove_lines(texts.slice(*span), dropped.slice(*span)) for span in spans]
        )

    lines = _explode_lines(corpus.texts, index.min_chars).withColumn(
        "shard", pmod("hash", lit(index.shard_count))
    )
    lines = assign_blocks(
        stored(lines, "probes"), "shard", "doc_id", lit(1), block_lines
    )
    replicas = index.shards.join(
        stored(lines.select("shard", "block").distinct(), "blocks"), "shard"
    )
    cogrouped = lines.groupBy("shard", "block").cogroup(
        replicas.groupBy("shard", "block")
    )
    dropped = cogrouped.applyInArrow(probe, "doc_id bigint, number bigint")
    dropped_by_doc = dropped.groupBy("doc_id").agg(
        collect_list("number").alias("dropped")
    )
    return join_by_doc_id(corpus.rows, dropped_by_doc).withColumn(
        "cleaned", clean("text", "dropped")
    )


def _explode_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line that meets ``min_chars``. ``is_first`` marks one occurrence of each key per document."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _PROBE_BYTES):
            lines = _Lines.of(batch["text"], min_chars)
            row_indices, (hashes, fingerprints) = (
                parent_indices(lines.counts),
                lines.keys.view(np.int64).T,
            )
            is_first = np.zeros(len(row_indices), bool)
            is_first[np.unique(hashes + row_indices, return_index=True)[1]] = True
            columns = [
                batch["doc_id"].take(row_indices),
                lines.numbers,
                hashes,
                fingerprints,
                is_first,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "number", "hash", "fingerprint", "is_first"]
            )

    schema = "doc_id bigint, number bigint, hash bigint, fingerprint bigint, is_first boolean"
    return texts.mapInArrow(hash_lines, schema)


def _extract_line_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack(
        [lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.StructArray:
    cleaned, n_lines, n_dropped = [], [], []
    for text, line_numbers in zip(
        texts.cast(pa.large_binary()).to_pylist(), dropped.to_pylist()
    ):
        to_drop = set(line_numbers or ())
        n_lines.append(text.count(b"\n") + 1)
        n_dropped.append(len(to_drop))
        cleaned.append(
            b"\n".join(
                line for i, line in enumerate(text.split(b"\n")) if i not in to_drop
            )
            if to_drop
            else text
        )
    columns = [
        pa.array(cleaned, pa.binary()).view(pa.string()),
        pa.array(n_lines),
        pa.array(n_dropped),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
