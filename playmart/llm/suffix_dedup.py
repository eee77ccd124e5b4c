"""Exact substring deduplication with suffix arrays: remove byte sequences that occur in an earlier document.

In a suffix array, all occurrences of a string are adjacent. A single array over the corpus would run in one task, so
the corpus is first partitioned in a way that colocates equal strings:

1. Each window has an anchor (a minimizer: its substring with the smallest hash), so equal windows have equal anchors.
   Adjacent windows with the same anchor form a piece. Only pieces whose anchor occurs in another document can match.
2. Identical pieces would be adjacent in any suffix array. They are deduplicated before sorting, so a passage costs the
   same however many documents contain it. Because pieces overlap, whole runs of pieces are deduplicated first.
3. The distinct pieces are sharded by anchor. Each task sorts its shard's suffixes in external memory
   (``induced_sort``) and finds matches in a streaming pass over the longest common prefix (LCP) lengths.

Hashes are used only to route pieces. Every removed byte has been verified by exact comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    substring,
    when,
    xxhash64,
)

from playmart.concurrency import get_target_parallelism
from playmart.llm.arrays import (
    sizes_to_bounds,
    bytes_to_arrow,
    find_consecutive_spans,
    flatten_lists,
    nested,
    parent_indices,
    reduce_per_run,
    concat_ranges,
    run_bounds,
    run_start_mask,
    sliding_minima,
    segment_sums,
)
from playmart.llm.corpus import (
    Corpus,
    join_spans,
    group_round_robin,
    sort_for_determinism,
    stored,
)
from playmart.llm.files import SharedFolder
from playmart.llm.hashing import hash_byte_windows, mix64
from playmart.llm.induced_sort import iter_suffixes_descending
from playmart.llm.postings import Postings, find_shared_spans, collect_spans_by_document
from playmart.llm.scratch import ScratchSpace, Spool
from playmart.llm.text import TextBuffer, slice_bounds, slice_batches
from playmart.operators.joins import lookup
from playmart.workspace import new_folder_path

# A document's windows in [start, end). The bytes column is null if the piece is a known duplicate of an earlier one.
_PIECES_SCHEMA = "doc_id bigint, start bigint, end bigint, anchor bigint, bytes binary"
_SPAN_COLUMNS = ["doc_id", "start", "end"]

# This module computes a hash per byte rather than per word, so it uses smaller slices than the others.
_SLICE_BYTES = 2**16
_CHUNK_BYTES = 2**23
_PIECE_WINDOWS = 64
# Average and maximum number of pieces per run.
_RUN_PIECES, _LONGEST_RUN = 16, 1024


def remove_repeated_bytes(
    docs: DataFrame,
    window_bytes: int = 50,
    *,
    shard_bytes: int = 2**23,
    memory_bytes: int = 2**23,
    spill_folder: str | None = None,
) -> DataFrame:
    """Return (doc_id, kept, n_bytes, spans, row) per document, with the retained bytes and removed (start, end) spans.

    A byte of the UTF-8 text is removed if it lies in a window of ``window_bytes`` that also occurs in an input document
    with a smaller doc_id. Repeats within a document are retained. ``kept`` is binary, as a span may end mid-character.

    Each task sorts shards of about ``shard_bytes`` sequentially and holds at most ``memory_bytes`` of any array or
    queue in memory. The rest spills to ``spill_folder``, a path mounted on the executors. It defaults to the shared
    folder; if that is not mounted, nothing spills and a task needs 30 times ``shard_bytes``, regardless of corpus size.

    Null text is treated as empty, and empty input returns no rows. Null and duplicate doc_ids are handled as described
    in ``Corpus``, so a row that is delivered twice is not deduplicated against itself.
    """

    @arrow_udf(
        "kept binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"
    )
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        slices = (
            [column.slice(*row_range) for column in (texts, starts, ends)]
            for row_range in slice_bounds(texts)
        )
        return pa.concat_arrays(
            [_remove_byte_spans(*columns, window_bytes) for columns in slices]
        )

    corpus = Corpus(docs)
    spill_folder = (
        spill_folder
        or SharedFolder.create(
            corpus.spark, new_folder_path(corpus.spark, "spill")
        ).mounted_path
    )
    full_texts = corpus.texts.selectExpr(
        "doc_id AS id", "doc_id", "0L AS start", "text AS bytes"
    )
    runs = _deduplicate_runs(full_texts, corpus.text_bytes, _RUN_PIECES, window_bytes)
    distinct_runs = runs.filter("bytes IS NOT NULL")
    pieces = _deduplicate_runs(
        distinct_runs,
        distinct_runs.agg(F.sum(length("bytes"))).first()[0] or 0,
        1,
        window_bytes,
    )
    duplicate_spans = runs.union(pieces).filter("bytes IS NULL").select(_SPAN_COLUMNS)
    matches = _match_pieces(
        pieces.filter("bytes IS NOT NULL"),
        window_bytes,
        shard_bytes,
        spill_folder,
        memory_bytes,
    )
    docs_with_spans = join_spans(
        corpus.rows, collect_spans_by_document(duplicate_spans.union(matches))
    )
    return docs_with_spans.withColumn(
        "result", remove_spans("text", "starts", "ends")
    ).select("doc_id", "result.*", "row")


class _Pieces(NamedTuple):
    """The pieces of a batch: their anchors, their window ranges as offsets into the batch, and the count per text."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, window: int) -> "_Pieces":
        anchor_bytes = _choose_anchor_bytes(window)
        min_hashes = sliding_minima(
            hash_byte_windows(texts.data, anchor_bytes), window - anchor_bytes + 1
        )
        # Runs of the same anchor are also split at the start of each text and just after the start of its last window.
        start_limits = np.maximum(texts.bounds[1:] - window + 1, texts.bounds[:-1])
        is_boundary = np.append(run_start_mask(min_hashes), np.zeros(window, bool))
        is_boundary[texts.bounds] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        within_text = bounds[:-1] < np.repeat(
            start_limits, np.diff(np.searchsorted(bounds, texts.bounds))
        )
        piece_counts = (
            (np.diff(bounds) + _PIECE_WINDOWS - 1) // _PIECE_WINDOWS * within_text
        )
        starts = np.repeat(bounds[:-1], piece_counts) + _PIECE_WINDOWS * concat_ranges(
            0, piece_counts
        )
        ends = np.minimum(starts + _PIECE_WINDOWS, np.repeat(bounds[1:], piece_counts))
        return cls(
            mix64(min_hashes[starts]),
            starts,
            ends,
            np.diff(np.searchsorted(starts, texts.bounds)),
        )


def _choose_anchor_bytes(window: int) -> int:
    """Return the anchor length. Shorter anchors produce fewer pieces, but more documents share them by chance."""
    return window - 3 * window // 8


def _deduplicate_runs(
    segments: DataFrame, total_bytes: int, pieces_per_run: int, window: int
) -> DataFrame:
    """Split the content shared by document ``segments`` into runs of about ``pieces_per_run`` pieces, and store them.

    Input and output rows have (id, doc_id, start, bytes). Among identical runs, only the earliest document keeps bytes.
    """

    def build_postings(batch: pa.RecordBatch) -> Postings:
        pieces = _Pieces.of(TextBuffer(batch["text"]), window)
        return Postings.numbered(batch, pieces.anchors, pieces.counts)

    def split_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, chunk_bytes = [], 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            chunk.append(_split_into_runs(batch, pieces_per_run, window))
            chunk_bytes += chunk[-1].nbytes
            if chunk_bytes >= _CHUNK_BYTES:
                yield from _deduplicate_pieces(pa.concat_batches(chunk))
                chunk, chunk_bytes = [], 0
        if chunk:
            yield from _deduplicate_pieces(pa.concat_batches(chunk))

    texts = segments.selectExpr(
        "id AS doc_id", "bytes AS text", "doc_id AS owner", "start"
    )
    expected_postings = 2 * total_bytes // (window - _choose_anchor_bytes(window) + 2)
    shared_spans = find_shared_spans(
        texts.select("doc_id", "text"), build_postings, expected_postings, _SLICE_BYTES
    )
    runs = sort_for_determinism(
        join_spans(texts, collect_spans_by_document(shared_spans), "inner")
    ).mapInArrow(split_and_deduplicate, _PIECES_SCHEMA)
    # Each chunk already keeps only one document per distinct byte string, so the window partitions are not skewed.
    is_first = col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("anchor", "bytes")
    )
    masked_columns = [
        when(col("is_first"), col(name)).alias(name) for name in ("anchor", "bytes")
    ]
    deduplicated = runs.withColumn("is_first", is_first).select(
        *_SPAN_COLUMNS, *masked_columns
    )
    return stored(deduplicated.withColumn("id", monotonically_increasing_id()), "runs")


def _split_into_runs(
    batch: pa.RecordBatch, pieces_per_run: int, window: int
) -> pa.RecordBatch:
    """Group the pieces indexed by a batch's (starts, ends) into runs, splitting every document at the same anchors."""
    texts = TextBuffer(batch["text"])
    pieces, (span_starts, span_counts), (span_ends, _) = (
        _Pieces.of(texts, window),
        flatten_lists(batch["starts"]),
        flatten_lists(batch["ends"]),
    )
    rows = np.repeat(parent_indices(span_counts), span_ends - span_starts)
    piece_indices = sizes_to_bounds(pieces.counts)[rows] + concat_ranges(
        span_starts, span_ends - span_starts
    )
    bounds = run_bounds(
        (concat_ranges(0, span_ends - span_starts) % _LONGEST_RUN == 0)
        | (pieces.anchors[piece_indices] % pieces_per_run == 0)
    )
    rows = rows[bounds[:-1]]
    first_piece = piece_indices[bounds[:-1]]
    last_piece = piece_indices[bounds[1:] - 1]
    offsets = batch["start"].to_numpy()[rows] - texts.bounds[rows]
    return pa.record_batch(
        {
            "doc_id": batch["owner"].take(rows),
            "start": pieces.starts[first_piece] + offsets,
            "end": pieces.ends[last_piece] + offsets,
            "anchor": pieces.anchors[first_piece].view(np.int64),
            "bytes": texts.cut(
                pieces.starts[first_piece], pieces.ends[last_piece] + window - 1
            ),
        }
    )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Keep each piece's occurrences in the earliest document, and collapse the others into spans with null bytes."""
    codes = pieces["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids, starts, ends = (pieces[name].to_numpy() for name in _SPAN_COLUMNS)
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    yield pieces.filter(~is_duplicate)
    doc_ids = doc_ids[is_duplicate]
    starts = starts[is_duplicate]
    ends = ends[is_duplicate]
    bounds = run_bounds(run_start_mask(doc_ids) | (starts != np.roll(ends, 1)))
    doc_ids = doc_ids[bounds[:-1]]
    starts = starts[bounds[:-1]]
    ends = ends[bounds[1:] - 1]
    yield pa.record_batch(
        [doc_ids, starts, ends, doc_ids, pa.nulls(len(doc_ids), pa.binary())],
        pieces.schema.names,
    )


def _match_pieces(
    pieces: DataFrame,
    window: int,
    shard_bytes: int,
    folder: str | None,
    memory_bytes: int,
) -> DataFrame:
    """Return disjoint spans (doc_id, start, end) of the windows found in a different piece of an earlier document."""
    anchors = pieces.groupBy("anchor").agg(
        F.sum(col("end") - col("start") + window - 1).alias("size"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    anchors = stored(anchors.filter("shared").drop("shared"), "anchors")
    regular_anchors = anchors.filter(col("size") <= shard_bytes)
    skewed_anchors = anchors.filter(col("size") > shard_bytes)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ScratchSpace(folder, memory_bytes) as scratch:
            yield from _search_shard(batches, window, scratch)

    spark = pieces.sparkSession
    total_bytes = regular_anchors.agg(F.sum("size")).first()[0] or 0
    num_shards = max(get_target_parallelism(spark), total_bytes // shard_bytes + 1)
    shard = pmod(xxhash64("anchor"), lit(num_shards)).cast("int").alias("shard")
    sharded_pieces = lookup(pieces, regular_anchors, ["anchor"], "left_semi").select(
        shard, "doc_id", "start", "bytes"
    )
    matches = group_round_robin(sharded_pieces, "shard", num_shards).applyInArrow(
        find_matches, "doc_id bigint, start bigint, end bigint"
    )
    if skewed_anchors.isEmpty():
        return matches
    return matches.union(
        _match_windows(lookup(pieces, skewed_anchors, ["anchor"], "left_semi"), window)
    )


def _match_windows(pieces: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans for skewed anchors that exceed the shard size, such as boilerplate in varying contexts.

    Their pieces are exploded into individual windows, which are distributed across all tasks and matched by equality.
    """
    windows = pieces.select(
        "doc_id",
        "bytes",
        posexplode(sequence("start", col("end") - 1)).alias("at", "start"),
    )
    windows = windows.select(
        "doc_id", "start", substring("bytes", col("at") + 1, window).alias("bytes")
    )
    first_docs = windows.groupBy("bytes").agg(F.min("doc_id").alias("first_doc"))
    return (
        lookup(windows, first_docs, ["bytes"])
        .filter("doc_id > first_doc")
        .selectExpr("doc_id", "start", "start + 1")
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of the concatenated pieces and find the windows that occur in an earlier document.

    A random separator byte follows each piece. Otherwise the identical pieces of a periodic text would form one long
    run, which induced sorting can process only one suffix at a time.
    """
    spools = [
        Spool(scratch, dtype) for dtype in (np.uint8, np.int32, np.int64, np.int64)
    ]
    separator_rng = np.random.default_rng(0)
    for batch in batches:
        pieces = TextBuffer(batch["bytes"])
        data = np.insert(
            pieces.data,
            pieces.bounds[1:],
            separator_rng.integers(256, size=len(pieces), dtype=np.uint8),
        )
        sizes = np.diff(pieces.bounds) + 1
        # The piece index at each position where a window starts, and -1 elsewhere.
        piece_indices = np.where(
            concat_ranges(window - sizes, sizes) < 0,
            spools[2].size + parent_indices(sizes),
            -1,
        )
        offsets = (
            batch["start"].to_numpy() - spools[0].size - sizes_to_bounds(sizes)[:-1]
        )
        for spool, values in zip(
            spools, (data, piece_indices, batch["doc_id"].to_numpy(), offsets)
        ):
            spool.append(values)
    text, piece_at, doc_ids, offsets = (spool.array() for spool in spools)
    duplicate_mask = scratch.zeros(len(text), bool)
    # Carried over between blocks: the earliest document's occurrences of the last string in the previous block.
    pending = np.empty(0, np.int64)
    for starts, lcp in iter_suffixes_descending(text, window, scratch):
        group_ids = np.append(np.zeros_like(pending), np.cumsum(lcp < window))
        starts = np.append(pending, starts)
        last_group_id = group_ids[-1]
        is_full_window = piece_at[starts] >= 0
        starts = starts[is_full_window]
        group_ids = group_ids[is_full_window]
        window_doc_ids = doc_ids[piece_at[starts]]
        is_duplicate = window_doc_ids > reduce_per_run(
            np.minimum, window_doc_ids, run_bounds(run_start_mask(group_ids))
        )
        duplicate_mask[starts[is_duplicate]] = True
        pending = starts[~is_duplicate & (group_ids == last_group_id)]
    for block in scratch.blocks(len(text)):
        starts = block.start + np.flatnonzero(duplicate_mask[block])
        yield pa.record_batch(
            list(
                find_consecutive_spans(
                    doc_ids[piece_at[starts]], starts + offsets[piece_at[starts]]
                )
            ),
            _SPAN_COLUMNS,
        )


def _remove_byte_spans(
    column: pa.Array, window_starts: pa.Array, window_ends: pa.Array, window: int
) -> pa.StructArray:
    """Remove the bytes covered by the given window spans, which must be sorted."""
    texts, (starts, span_counts), (ends, _) = (
        TextBuffer(column),
        flatten_lists(window_starts),
        flatten_lists(window_ends),
    )
    rows = parent_indices(span_counts)
    ends = ends + window - 1
    runs = run_bounds(run_start_mask(rows) | (starts > np.roll(ends, 1)))
    rows = rows[runs[:-1]]
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    endpoints = np.column_stack([starts, ends]) + texts.bounds[rows, None]
    keep_mask = np.repeat(
        np.arange(endpoints.size + 1) % 2 == 0,
        np.diff(endpoints.ravel(), prepend=0, append=len(texts.data)),
    )
    n_bytes = np.diff(texts.bounds)
    kept_bytes = bytes_to_arrow(
        texts.data[keep_mask],
        sizes_to_bounds(n_bytes - segment_sums(ends - starts, span_bounds)),
    )
    spans = nested(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_bounds
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, n_bytes, spans], ["kept", "n_bytes", "spans"]
    )
