"""Remove long passages that occur in an earlier document, using seed-and-extend matching on fixed-block anchors.

Each document is split into blocks of half a window, so any repeated window contains a full block of its earlier copy.
Only these blocks are indexed; they are probed with the rolling hash at every word. Each hit is then extended in both
directions to a maximal repeat by comparing it word by word with an excerpt of its source. Hashes only generate
candidates: every removed word is verified by exact comparison.

A block shared by many documents would produce a quadratic number of pairs. Instead, each full window around such a
frequent anchor is paired only with the earliest document that contains it, which is linear and misses no repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    struct,
)

from playmart.llm.arrays import (
    sizes_to_bounds,
    find_consecutive_spans,
    span_coverage_mask,
    flatten_lists,
    list_sizes,
    nested,
    parent_indices,
    concat_ranges,
    run_bounds,
    run_start_mask,
    segment_sums,
)
from playmart.llm.corpus import (
    Corpus,
    join_by_doc_id,
    join_spans,
    assign_blocks,
    stored,
)
from playmart.llm.postings import (
    RESOLVED,
    ResultColumns,
    Postings,
    SharedKeys,
    shuffle_postings,
    collect_spans_by_document,
)
from playmart.llm.text import TextBuffer, slice_bounds, slice_batches
from playmart.operators.joins import lookup

# A document's repeats, and the merged word spans they cover.
_REPEATS_SCHEMA = (
    "doc_id bigint, repeats array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>, "
    "starts array<bigint>, ends array<bigint>"
)

# A hit is a candidate match between words [start, end) and the source's words from start + shift. If "crowded" is set,
# it only means that frequent anchors begin at positions [start, end).
_HIT_COLUMNS = ["doc_id", "start", "end", "source_id", "shift", "crowded"]

_BYTES_PER_WORD = 6
# Target number of excerpt words extracted from one copy of a source's text.
_EXCERPT_WORDS = 2**17
# An anchor is frequent if it is an aligned block at multiple positions, or has more than this many occurrences.
_FEW = 8


def find_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Find passages (doc_id, start, length, source_id, source_start) that also occur under a smaller doc_id.

    Offsets and lengths are in words. Together the passages cover exactly the words that ``remove_repeats`` removes.
    If several earlier documents contain a passage, the reported source may differ between runs.
    """
    return _find_repeats(Corpus(docs), window_words).select("doc_id", inline("repeats"))


def remove_repeats(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove repeated passages and return (doc_id, text, n_words, n_removed, row) for each document.

    Words are split on ASCII whitespace. A word is removed if it lies in a run of ``window_words`` words that also
    occurs in the original text of a document with a smaller doc_id. Repeats within a single document are kept. The
    output ``text`` is the remaining words joined by single spaces.

    A null text has no words, and empty input gives empty output. Null and duplicate doc_ids are handled as described
    in ``Corpus``, so a row that is delivered twice is not deduplicated against itself.
    """

    @arrow_udf("text string, n_words bigint, n_removed bigint")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        parts = (
            [column.slice(*bounds) for column in (texts, starts, ends)]
            for bounds in slice_bounds(texts)
        )
        return pa.concat_arrays([_remove_word_spans(*part) for part in parts])

    corpus = Corpus(docs)
    docs_with_spans = join_spans(
        corpus.rows, _find_repeats(corpus, window_words).drop("repeats")
    )
    return docs_with_spans.withColumn(
        "kept", remove_spans("text", "starts", "ends")
    ).select("doc_id", "kept.*", "row")


def _find_repeats(corpus: Corpus, window_words: int) -> DataFrame:
    if window_words < 3:
        raise ValueError("A window needs at least three words.")
    block_words = (window_words + 1) // 2
    hits = stored(
        _probe_aligned_blocks(
            corpus.texts, block_words, corpus.text_bytes // _BYTES_PER_WORD
        ),
        "hits",
    )
    direct_hits = hits.filter("crowded = 0")
    frequent_hits = hits.filter("crowded = 1")
    candidate_ids = (
        direct_hits.selectExpr("source_id AS doc_id")
        .union(hits.select("doc_id"))
        .distinct()
    )
    texts = stored(join_by_doc_id(corpus.texts, candidate_ids, "left_semi"), "texts")
    seeds = direct_hits.union(
        _resolve_frequent_anchors(texts, frequent_hits, block_words, window_words)
    )
    excerpts = _extract_excerpts(
        texts, stored(_chain_hits(seeds), "chains"), window_words - block_words
    )
    excerpts_by_doc = excerpts.groupBy("doc_id").agg(
        collect_list(struct(*excerpts.columns[1:])).alias("excerpts")
    )

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(
                batch["excerpts"].flatten().field("words")
            ).to_numpy()
            excerpt_bytes = segment_sums(
                sizes, sizes_to_bounds(list_sizes(batch["excerpts"]))
            )
            yield from (
                _extend_matches(batch.slice(*bounds), window_words)
                for bounds in slice_bounds(batch["text"], more=excerpt_bytes)
            )

    return texts.join(excerpts_by_doc, "doc_id").mapInArrow(
        extend_batches, _REPEATS_SCHEMA
    )


def _probe_aligned_blocks(
    texts: DataFrame, block_words: int, estimated_words: int
) -> DataFrame:
    """Match every n-gram of ``block_words`` words against the blocks that start at multiples of ``block_words``."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        return Postings.numbered(
            batch, *TextBuffer(batch["text"]).words().windows(block_words)
        )

    def build_frequent_hits(postings: Postings, indices: np.ndarray) -> ResultColumns:
        return np.broadcast_arrays(*postings.spans(indices), 0, 0, 1)

    def resolve_chunk(postings: Postings) -> tuple[ResultColumns, Postings]:
        shared = SharedKeys(postings)
        run_starts = shared.bounds[:-1]
        representatives = shared.postings.take(run_starts)
        # An indexed block's representative must still count as aligned, so its sentinel is a multiple of block_words.
        representatives.at[:] = np.where(
            np.logical_or.reduceat(shared.postings.at % block_words == 0, run_starts),
            -block_words,
            RESOLVED,
        )
        return build_frequent_hits(postings, shared.members), shared.replaced_by(
            representatives
        )

    def resolve_shard(postings: Postings) -> ResultColumns:
        shared = SharedKeys(postings)
        is_aligned = shared.postings.at % block_words == 0
        block_counts = shared.per_key(np.add, is_aligned.astype(np.int64))
        is_rare = shared.per_key(np.add, np.ones_like(block_counts)) <= _FEW
        is_direct = (
            (block_counts == 1)
            & is_rare
            & (shared.per_key(np.minimum, shared.postings.at) >= 0)
        )
        direct_hits = _pair_with_sources(shared, is_aligned & is_direct, block_words)
        return np.concatenate(
            [
                direct_hits,
                build_frequent_hits(
                    postings, shared.members[(block_counts > 0) & ~is_direct]
                ),
            ],
            axis=1,
        )

    return shuffle_postings(
        texts,
        build_postings,
        resolve_chunk,
        resolve_shard,
        _HIT_COLUMNS,
        estimated_words,
    )


def _resolve_frequent_anchors(
    texts: DataFrame, frequent_hits: DataFrame, block_words: int, window_words: int
) -> DataFrame:
    """Return hits that pair each full window around a frequent anchor with one earlier document containing it.

    Hits are bucketed by start position in steps of one window. Only the first and last in each bucket are returned,
    since they cover the rest.
    """

    def build_postings(batch: pa.RecordBatch) -> Postings:
        keys, counts = TextBuffer(batch["text"]).words().windows(window_words)
        (starts, sizes), (ends, _) = flatten_lists(batch["starts"]), flatten_lists(
            batch["ends"]
        )
        doc_offsets = np.repeat(np.cumsum(counts) - counts, sizes)
        limits = np.repeat(counts, sizes)
        starts = doc_offsets + np.maximum(starts - (window_words - block_words), 0)
        ends = doc_offsets + np.minimum(ends, limits)
        return Postings.numbered(batch, keys, counts).take(
            span_coverage_mask(len(keys), starts[limits > 0], ends[limits > 0])
        )

    def resolve_chunk(postings: Postings) -> tuple[ResultColumns, Postings]:
        shared = SharedKeys(postings)
        is_earliest = shared.postings.doc == shared.first_doc
        return _pair_with_sources(
            shared, is_earliest, window_words
        ), shared.replaced_by(shared.postings.take(is_earliest))

    estimated_windows = (
        frequent_hits.agg(
            F.sum(col("end") - col("start") + window_words - block_words)
        ).first()[0]
        or 0
    )
    anchored_texts = join_spans(
        texts, collect_spans_by_document(frequent_hits), "inner"
    )
    hits = shuffle_postings(
        anchored_texts,
        build_postings,
        resolve_chunk,
        lambda postings: resolve_chunk(postings)[0],
        _HIT_COLUMNS,
        estimated_windows,
    )
    bucket_window = Window.partitionBy("doc_id", expr(f"start div {window_words}"))
    is_outer = col("start").isin(
        F.min("start").over(bucket_window), F.max("start").over(bucket_window)
    )
    return hits.withColumn("is_outer", is_outer).filter("is_outer").drop("is_outer")


def _chain_hits(hits: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping hits that have the same source and shift."""
    diagonal_keys = ["doc_id", "source_id", "shift"]
    window_spec = Window.partitionBy(*diagonal_keys).orderBy("start", "end")
    after_gap = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    chained = hits.withColumn("after_gap", after_gap).withColumn(
        "chain", count_if("after_gap").over(window_spec)
    )
    return chained.groupBy(*diagonal_keys, "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _pair_with_sources(
    shared: SharedKeys, is_source: np.ndarray, match_words: int
) -> ResultColumns:
    """Pair each posting with the first source posting for its key, if that source is in an earlier document."""
    no_source = np.iinfo(np.int64).max
    source_ids = shared.per_key(
        np.minimum, np.where(is_source, shared.postings.doc, no_source)
    )
    source_starts = shared.per_key(
        np.minimum, np.where(is_source, shared.postings.at, no_source)
    )
    is_later = shared.postings.doc > source_ids
    _, doc_ids, starts = shared.postings.take(is_later)
    return np.broadcast_arrays(
        doc_ids,
        starts,
        starts + match_words,
        source_ids[is_later],
        source_starts[is_later] - starts,
        0,
    )


def _extract_excerpts(texts: DataFrame, chains: DataFrame, margin: int) -> DataFrame:
    """Extract the source text of each chain of hits, with ``margin`` words of context on either side.

    No repeated window extends further from its anchor, so long sources need not be copied in full to every match.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TextBuffer(batch["text"]).words()
            requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            row_idx = parent_indices(list_sizes(batch["wanted"]))
            shift = requested["shift"].to_numpy()
            start_word = np.maximum(
                requested["start"].to_numpy() + shift - margin, np.maximum(shift, 0)
            )
            end_word = np.minimum(
                requested["end"].to_numpy() + shift + margin, words.counts[row_idx]
            )
            starts = words.starts[words.bounds[row_idx] + start_word]
            ends = words.ends[words.bounds[row_idx] + end_word - 1]
            columns = [
                requested["doc_id"],
                start_word - shift,
                batch["source_id"].take(row_idx),
                start_word,
            ]
            excerpts = pa.record_batch(
                columns, ["doc_id", "start", "source_id", "source_start"]
            )
            chunk_bounds = run_bounds(
                run_start_mask(np.cumsum(end_word - start_word) // _EXCERPT_WORDS)
            )
            for chunk in map(slice, chunk_bounds[:-1], chunk_bounds[1:]):
                yield excerpts[chunk].append_column(
                    "words", words.texts.cut(starts[chunk], ends[chunk])
                )

    length = col("end") - col("start") + 2 * margin
    blocks = assign_blocks(
        chains, "source_id", "doc_id", length, _EXCERPT_WORDS
    ).groupBy("source_id", "block")
    requests = blocks.agg(
        collect_list(struct("doc_id", "start", "end", "shift")).alias("wanted")
    )
    sources = lookup(
        requests, texts.withColumnRenamed("doc_id", "source_id"), ["source_id"]
    )
    return sources.mapInArrow(
        extract_batches,
        "doc_id bigint, start bigint, source_id bigint, source_start bigint, words binary",
    )


def _extend_matches(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Align each excerpt with its document and return the maximal matching runs of at least ``window_words`` words."""
    excerpts = batch["excerpts"].flatten()
    row_idx = parent_indices(list_sizes(batch["excerpts"]))
    text_arrays = [
        batch["text"].cast(pa.large_binary()),
        excerpts.field("words").cast(pa.large_binary()),
    ]
    words = TextBuffer(pa.concat_arrays(text_arrays)).words()
    codes = words.codes()
    start = excerpts.field("start").to_numpy()
    sizes = np.minimum(words.counts[len(batch) :], words.counts[row_idx] - start)
    is_match = (
        codes[concat_ranges(words.bounds[row_idx] + start, sizes)]
        == codes[concat_ranges(words.bounds[len(batch) : -1], sizes)]
    )
    excerpt_idx = parent_indices(sizes)
    offsets = concat_ranges(0, sizes)
    bounds = run_bounds(run_start_mask(excerpt_idx, is_match))
    lengths = np.diff(bounds)
    is_repeat = is_match[bounds[:-1]] & (lengths >= window_words)
    excerpt_idx = excerpt_idx[bounds[:-1][is_repeat]]
    offsets = offsets[bounds[:-1][is_repeat]]
    lengths = lengths[is_repeat]
    row_idx = row_idx[excerpt_idx]
    start = start[excerpt_idx] + offsets
    source_cols = [
        excerpts.field("source_id").take(excerpt_idx),
        excerpts.field("source_start").to_numpy()[excerpt_idx] + offsets,
    ]
    repeats = pa.StructArray.from_arrays(
        [start, lengths, *source_cols], ["start", "length", "source_id", "source_start"]
    )
    counts = words.counts[: len(batch)]
    flat_starts = words.bounds[row_idx] + start
    is_removed = span_coverage_mask(counts.sum(), flat_starts, flat_starts + lengths)
    span_row_idx, *span_bounds = find_consecutive_spans(
        parent_indices(counts)[is_removed], concat_ranges(0, counts)[is_removed]
    )
    flat_columns = [
        (repeats, row_idx),
        *((bound, span_row_idx) for bound in span_bounds),
    ]
    columns = [
        nested(values, np.searchsorted(parent_idx, np.arange(len(batch) + 1)))
        for values, parent_idx in flat_columns
    ]
    return pa.record_batch(
        [batch["doc_id"], *columns], ["doc_id", "repeats", "starts", "ends"]
    )


def _remove_word_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.StructArray:
    words = TextBuffer(texts).words()
    doc_offsets = np.repeat(words.bounds[:-1], list_sizes(starts))
    is_removed = span_coverage_mask(
        len(words),
        doc_offsets + flatten_lists(starts)[0],
        doc_offsets + flatten_lists(ends)[0],
    )
    columns = [
        words.joined(~is_removed),
        words.counts,
        segment_sums(is_removed, words.bounds),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
