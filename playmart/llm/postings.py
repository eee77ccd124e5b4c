"""Find hashes shared between documents, at a scale of about one hash per word of the corpus.

A posting records that a key occurs at a position in a document. One Spark row per posting would take several times the
size of the corpus, so each task packs a chunk of documents into one row per key shard, under ten bytes per posting, and
Spark shuffles the packed rows. A key shared by several documents in a chunk is resolved map-side and forwarded for only
one of them. Even for a hot key, the shard therefore receives it once per chunk rather than once per document.

With millions of shards, a chunk would have only one or two postings per shard, and packing would save nothing. In that
case the shuffle runs in several stages, each of which determines one digit of the shard ID and repacks the postings.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, collect_list, sort_array

from playmart.llm.arrays import (
    find_consecutive_spans,
    reduce_per_run,
    concat_ranges,
    run_bounds,
    run_start_mask,
)
from playmart.llm.corpus import group_round_robin, sort_for_determinism
from playmart.llm.hashing import mix64
from playmart.llm.text import SLICE_BYTES, slice_batches

# Target number of postings in a task's memory, before and after the shuffle.
CHUNK_POSTINGS = 2**19
SHARD_POSTINGS = 2**19
# Maximum number of packed rows per chunk.
MAX_FAN_OUT = 4096

# Sentinel position for a posting already resolved in its chunk. It only tells the shard that the key exists.
RESOLVED = -1

_PACKED_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "keys": pa.binary(),
        "places": pa.binary(),
        "answers": pa.binary(),
    }
)


class Postings(NamedTuple):
    key: np.ndarray
    doc: np.ndarray
    at: np.ndarray

    @classmethod
    def numbered(
        cls, batch: pa.RecordBatch, keys: np.ndarray, counts: np.ndarray
    ) -> "Postings":
        """Build postings for documents with ``counts`` keys each, at positions 0, 1, 2, ..."""
        return cls(
            keys,
            np.repeat(batch["doc_id"].to_numpy(), counts),
            concat_ranges(0, counts),
        )

    @classmethod
    def concatenate(cls, parts: Iterable["Postings"]) -> "Postings":
        empty = cls(
            np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        )
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, selector: np.ndarray | slice) -> "Postings":
        return Postings(*(column[selector] for column in self))

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the unresolved postings at ``indices`` as spans (doc, start, end)."""
        indices = np.sort(indices[self.at[indices] >= 0])
        return find_consecutive_spans(self.doc[indices], self.at[indices])


class SharedKeys:
    """Postings whose key occurs in multiple documents. ``members`` holds their indices, split by key at ``bounds``."""

    def __init__(self, postings: Postings):
        order = np.argsort(postings.key)
        is_run_start = run_start_mask(postings.key[order])
        is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
        order = order[is_repeated]
        is_run_start = is_run_start[is_repeated]
        docs = postings.doc[order]
        bounds = run_bounds(is_run_start)
        first_docs = reduce_per_run(np.minimum, docs, bounds)
        shared = first_docs < reduce_per_run(np.maximum, docs, bounds)
        self.members = order[shared]
        self.bounds = run_bounds(is_run_start[shared])
        self.first_doc = first_docs[shared]
        self.postings = postings.take(self.members)
        self._all = postings

    def per_key(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` by key and broadcast each result back to that key's postings."""
        return reduce_per_run(reduction, values, self.bounds)

    def replaced_by(self, representatives: Postings) -> Postings:
        """Return all postings, replacing those of shared keys with ``representatives``."""
        is_unshared = np.ones(len(self._all.key), bool)
        is_unshared[self.members] = False
        return Postings.concatenate([self._all.take(is_unshared), representatives])


ResultColumns = Sequence[np.ndarray]


def shuffle_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    resolve_chunk: Callable[[Postings], tuple[ResultColumns, Postings]],
    resolve_shard: Callable[[Postings], ResultColumns],
    columns: Sequence[str],
    expected: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Shuffle postings by key and return the chunk and shard results as integer ``columns``.

    ``resolve_chunk`` returns the results computable within one chunk, plus the postings to forward. ``resolve_shard``
    then receives all forwarded postings for its keys. ``expected`` is the estimated total number of postings.
    """
    min_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        expected // SHARD_POSTINGS,
        2,
    )
    num_stages = math.ceil(math.log(min_shards, MAX_FAN_OUT))
    fan_out = math.ceil(min_shards ** (1 / num_stages))
    num_shards = fan_out**num_stages

    def resolve_and_pack(postings: Postings, shard: int, stage: int) -> pa.RecordBatch:
        """Resolve postings locally and pack the rest for shards that differ from this one only in the stage's digit."""
        results, unresolved = resolve_chunk(postings)
        place_value = fan_out**stage
        digits = unresolved.key // np.uint64(place_value) % np.uint64(fan_out)
        base_shard = shard - shard // place_value % fan_out * place_value
        rows = [
            {"shard": base_shard + digit * place_value, **row}
            for digit, row in _pack(unresolved, digits)
        ]
        result_row = {"shard": shard, "answers": np.array(results, np.int64).tobytes()}
        return pa.RecordBatch.from_pylist([*rows, result_row], _PACKED_ARROW_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            map(build_postings, slice_batches(batches, slice_bytes))
        ):
            yield resolve_and_pack(
                chunk, int(mix64(chunk.doc[:1].view(np.uint64))[0]) % num_shards, 0
            )

    def make_repacker(stage: int) -> Callable[[pa.Table], pa.Table]:
        def repack_shard(rows: pa.Table) -> pa.Table:
            result_rows = rows.filter(rows["answers"].is_valid()).cast(
                _PACKED_ARROW_SCHEMA
            )
            return pa.Table.from_batches(
                [
                    resolve_and_pack(_unpack(rows), rows["shard"][0].as_py(), stage),
                    *result_rows.to_batches(),
                ]
            )

        return repack_shard

    def reduce_shard(rows: pa.Table) -> pa.Table:
        chunk_results = [
            np.frombuffer(part, np.int64)
            for part in rows["answers"].drop_null().to_pylist()
        ]
        results = [
            np.array(resolve_shard(_unpack(rows)), np.int64),
            *(r.reshape(len(columns), -1) for r in chunk_results),
        ]
        return pa.table(list(np.concatenate(results, axis=1)), list(columns))

    packed = sort_for_determinism(texts).mapInArrow(
        pack_partition, "shard int, keys binary, places binary, answers binary"
    )
    for stage in range(1, num_stages):
        packed = group_round_robin(packed, "shard", num_shards).applyInArrow(
            make_repacker(stage), packed.schema
        )
    return group_round_robin(packed, "shard", num_shards).applyInArrow(
        reduce_shard, ", ".join(f"{name} bigint" for name in columns)
    )


def _iter_chunks(parts: Iterable[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part.key)
        if count >= CHUNK_POSTINGS:
            chunk = Postings.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield Postings.concatenate(buffer)


def _pack(postings: Postings, digits: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Pack postings into one row per digit, preserving text order so the delta-encoded positions compress well."""
    digits = digits.astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    postings = postings.take(order)
    digits = digits[order]
    bounds = run_bounds(run_start_mask(digits))
    positions = np.stack([postings.doc, postings.at])
    deltas = np.diff(positions, prepend=0)
    deltas[:, bounds[:-1]] = positions[:, bounds[:-1]]
    # Split the deltas into byte planes for compression: every plane but the first is nearly constant.
    planes = deltas.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    for start, end in zip(bounds[:-1], bounds[1:]):
        keys = postings.key[start:end].tobytes()
        packed = compress(planes[..., start:end].tobytes())
        yield int(digits[start]), {"keys": keys, "places": packed}


def _unpack(rows: pa.Table) -> Postings:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = []
    for keys, positions in zip(
        rows["keys"].drop_null().to_pylist(), rows["places"].drop_null().to_pylist()
    ):
        planes = np.frombuffer(decompress(positions), np.uint8).reshape(2, 8, -1)
        deltas = np.frombuffer(planes.transpose(0, 2, 1).tobytes(), np.int64).reshape(
            2, -1
        )
        parts.append(
            Postings(np.frombuffer(keys, np.uint64), *np.cumsum(deltas, axis=1))
        )
    return Postings.concatenate(parts)


def find_shared_spans(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    expected: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return disjoint spans (doc_id, start, end) of the positions whose key also occurs in another document."""

    def resolve_chunk(postings: Postings) -> tuple[ResultColumns, Postings]:
        shared = SharedKeys(postings)
        representatives = shared.postings.take(shared.bounds[:-1])
        representatives.at[:] = RESOLVED
        return postings.spans(shared.members), shared.replaced_by(representatives)

    def resolve_shard(postings: Postings) -> ResultColumns:
        return postings.spans(SharedKeys(postings).members)

    return shuffle_postings(
        texts,
        build_postings,
        resolve_chunk,
        resolve_shard,
        ["doc_id", "start", "end"],
        expected,
        slice_bytes,
    )


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate disjoint spans (doc_id, start, end) into sorted (doc_id, starts, ends), merging adjacent spans."""
    grouped = spans.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return grouped.select(
        "doc_id",
        sort_array(array_except("starts", "ends")).alias("starts"),
        sort_array(array_except("ends", "starts")).alias("ends"),
    )
