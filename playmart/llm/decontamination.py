"""Detection of benchmark items in training documents, including reformatted or lightly edited copies.

Every document window with the same length as an item is a candidate. Its SimHash is looked up in an index of the items
of that length, and each hit within the Hamming radius is verified using the exact weighted Jaccard similarity of the
shingles. A prefix sum over the weights of benchmark shingles prunes windows that cannot reach the threshold before
they are fingerprinted, without affecting the results. Documents are not shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    split,
    struct,
    xxhash64,
)

from playmart.llm.arrays import (
    sizes_to_bounds,
    flatten_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
    run_start_mask,
)
from playmart.llm.corpus import stored, prepare_text_rows
from playmart.llm.hashing import hash_windows
from playmart.llm.simhash import HammingIndex, fingerprints
from playmart.llm.text import TextBuffer, Words, slice_bounds, slice_batches
from playmart.operators.joins import lookup

MATCHES_SCHEMA = (
    "array<struct<similarity: double, item_id: bigint, start: bigint, length: bigint>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "similarity": pa.float64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)

# Weight of a shingle found in at most one item. A shingle found in n items gets this divided by n, but at least 1.
_FULL_WEIGHT = 64
_WINDOW_BATCH_SIZE = 1024
# Minimum words in a line per item containing it. Keeps passages shared by a few questions but drops instructions.
_WORDS_PER_HOLDER = 4


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for treating a window as a copy of a benchmark item.

    The 64-bit fingerprints must be within Hamming distance ``radius``, and the shingle similarity must be at least
    ``similarity``. Exact copies always match. At the default similarity, under 0.1% of windows fall outside the radius.
    """

    shingle_words: int = 2
    similarity: float = 0.7
    radius: int = 23
    blocks: int = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    shingles_per_shard: int = 2**20,
    line_words: int | None = None,
) -> DataFrame:
    """Search ``docs`` for benchmark items (item_id, text), returning (doc_id, contaminated, matches, row) per row.

    ``matches`` holds the best window for each matched item, by descending similarity; ``start`` and ``length`` are in
    words. Words are lowercased alphanumeric runs. Shingles shared by many items, such as those in instructions, are
    down-weighted. Items are broadcast in shards of about ``shingles_per_shard`` shingles, with one pass per shard.

    Rows are searched independently, even if doc_id is null or duplicated. A text shorter than an item is compared in
    full. Null texts and items with no words never match, duplicate items count once, and item_id may be null.

    Set ``line_words`` if lines may have been removed from the texts: each item line with at least that many words is
    then also searched for and reported as a separate match under the item's id. Lines shared by many items are skipped.
    """
    df = prepare_text_rows(docs).withColumn("matches", array().cast(MATCHES_SCHEMA))
    items = _build_weighted_shingles(benchmark, criteria.shingle_words, line_words)
    num_shards = -(
        -(items.agg(F.sum(F.size("shingles"))).first()[0] or 0) // shingles_per_shard
    )
    for shard in range(num_shards):
        shard_matches = _build_matches_column(
            items.filter(pmod("item", lit(num_shards)) == shard), criteria
        )
        # Materialize between passes so that each task holds only one shard in memory at a time.
        df = (stored(df, "searched") if shard else df).withColumn(
            "matches", concat("matches", shard_matches)
        )
    matches = sort_array("matches", asc=False).alias("matches")
    return df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), matches, "row"
    )


def _split_normalized_words(column: pa.Array) -> Words:
    """Tokenize into lowercase words, splitting on non-alphanumeric ASCII, U+0080-00BF and U+2000-207F."""
    texts = TextBuffer(pc.utf8_lower(column))
    data = texts.data
    in_word = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_offsets = np.flatnonzero(data == 0xE2)
    in_word[lead_offsets[data[lead_offsets + 1] <= 0x81][:, None] + np.arange(3)] = (
        False
    )
    return texts.words(in_word)


def _extract_distinctive_lines(items: DataFrame, min_words: int) -> DataFrame:
    """Return (item_id, source, text) for lines that identify their item, excluding lines equal to the whole item."""

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        word_batches = (
            _split_normalized_words(texts.slice(*row_range))
            for row_range in slice_bounds(texts)
        )
        return pa.concat_arrays(
            [words.joined(np.ones(len(words), bool)) for words in word_batches]
        )

    # Items with the same normalized text count once, regardless of their ids.
    hashed_items = items.withColumn("holder", xxhash64(normalize("text")))
    lines = hashed_items.withColumn("text", explode(split("text", "\n"))).withColumn(
        "text", normalize("text")
    )
    word_count = F.size(split("text", " "))
    lines = stored(lines, "item_lines").filter(
        (word_count >= min_words) & (xxhash64("text") != col("holder"))
    )
    with_counts = lookup(
        lines,
        lines.groupBy("text").agg(count_distinct("holder").alias("holders")),
        ["text"],
    )
    return (
        with_counts.filter(word_count >= _WORDS_PER_HOLDER * col("holders"))
        .select("item_id", "source", "text")
        .distinct()
    )


def _build_weighted_shingles(
    benchmark: DataFrame, width: int, line_words: int | None = None
) -> DataFrame:
    """Return (item, item_id, length, shingles, weights) for each distinct item.

    An item with fewer than ``width`` words becomes a single shingle.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _split_normalized_words(batch["text"])
            for size in range(1, width + 1):
                hashes, counts = words.windows(size)
                row_indices = parent_indices(counts)
                size_mask = np.minimum(words.counts, width)[row_indices] == size
                items = batch.select(["item", "item_id", "source"]).append_column(
                    "length", pa.array(words.counts)
                )
                yield items.take(row_indices[size_mask]).append_column(
                    "shingle", pa.array(hashes[size_mask].view(np.int64))
                )

    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    ).distinct()
    items = items.withColumn("source", xxhash64("item_id", "text"))
    if line_words is not None:
        items = items.unionByName(_extract_distinctive_lines(items, line_words))
    items = items.withColumn("item", xxhash64("source", "text"))
    schema = "item bigint, item_id bigint, source bigint, length bigint, shingle bigint"
    shingles = stored(items.mapInArrow(extract_shingles, schema), "shingles")
    # An item and its lines share a source, so line matching does not affect the weights.
    weight = greatest(floor(_FULL_WEIGHT / count_distinct("source")), lit(1)).alias(
        "weight"
    )
    weighted = lookup(shingles, shingles.groupBy("shingle").agg(weight), ["shingle"])
    keys = ["item", "item_id", "length"]
    item_shingles = weighted.groupBy(*keys).agg(
        collect_list(struct("shingle", "weight")).alias("pairs")
    )
    return stored(
        item_shingles.selectExpr(
            *keys, "pairs.shingle AS shingles", "pairs.weight AS weights"
        ),
        "items",
    )


def _build_matches_column(items: DataFrame, criteria: MatchCriteria) -> Column:
    """Broadcast ``items`` and return a column of their matches in the ``text`` column."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @arrow_udf(MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _BenchmarkSearcher(broadcast_items.value, criteria)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    searcher.matches(texts.slice(*row_range))
                    for row_range in slice_bounds(texts)
                ]
            )

    return search(make_valid_utf8("text"))


class _ShingledTexts(NamedTuple):
    """The shingle starting at each word in a batch of texts, with the texts' word offsets in ``bounds``.

    The prefix sums give the total weight of any window and an order-independent hash of its shingles.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    weights_before: np.ndarray
    hashes_before: np.ndarray


class _LengthBucket:
    """Benchmark items of the same length, with an index of their fingerprints."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        self.ids = items["item_id"].to_pylist()
        self.length = items["length"][0].as_py()
        self.shingle_words = min(criteria.shingle_words, self.length)
        self.size = self.length - self.shingle_words + 1
        self.shingles = flatten_lists(items["shingles"].combine_chunks())[0].view(
            np.uint64
        )
        self.weights = flatten_lists(items["weights"].combine_chunks())[0]
        self.likeness = criteria
        self.least_common = int(
            criteria.similarity * self.weights.reshape(-1, self.size).sum(axis=1).min()
        )

    @cached_property
    def index(self) -> HammingIndex:
        starts = np.arange(len(self.ids)) * self.size
        simhashes = fingerprints(
            self.shingles, self.weights, starts, starts + self.size
        )
        return HammingIndex(simhashes, self.likeness.radius, self.likeness.blocks)

    def possible_windows(
        self, texts: _ShingledTexts, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (starts, ends) of windows where this bucket's shingles, at ``positions``, have enough weight to match.

        A text shorter than the window is treated as one window. Windows in a text that have the same shingles are
        deduplicated, keeping the first, so many repeats of an item need no more verification than two.
        """
        weight_sums = sizes_to_bounds(texts.weights[positions])
        # Starting a window before its first matching shingle cannot increase the overlap.
        anchors = positions[
            weight_sums[np.searchsorted(positions, positions + self.size)]
            - weight_sums[:-1]
            >= self.least_common
        ]
        if not len(anchors):
            return anchors, anchors
        lookback = np.minimum(np.diff(anchors, prepend=-1), self.size)
        starts = concat_ranges(anchors - lookback + 1, lookback)
        row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        ends = np.clip(
            texts.bounds[row_indices + 1] - self.shingle_words + 1,
            starts,
            starts + self.size,
        )
        overlap = (
            weight_sums[np.searchsorted(positions, ends)]
            - weight_sums[np.searchsorted(positions, starts)]
        )
        total_weight = texts.weights_before[ends] - texts.weights_before[starts]
        is_window = (ends - starts == self.size) | (
            starts == texts.bounds[row_indices]
        ) & (ends > starts)
        is_candidate = is_window & (
            overlap
            >= np.maximum(
                self.least_common, np.floor(self.likeness.similarity * total_weight)
            )
        )
        row_indices = row_indices[is_candidate]
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        content_hashes = texts.hashes_before[ends] - texts.hashes_before[starts]
        unique_indices = np.sort(
            np.unique(content_hashes + row_indices, return_index=True)[1]
        )
        return starts[unique_indices], ends[unique_indices]

    def verified(
        self, texts: _ShingledTexts, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Verify sorted candidate windows, yielding (start, word count, item index, similarity) for each match."""
        # Windows overlap, so each contributes only the shingles up to the start of the next.
        segment_sizes = np.minimum(np.diff(starts, append=ends[-1]), ends - starts)
        positions = concat_ranges(starts, segment_sizes)
        offsets = sizes_to_bounds(segment_sizes)[:-1]
        simhashes = fingerprints(
            texts.hashes[positions],
            texts.weights[positions],
            offsets,
            offsets + ends - starts,
        )
        for window, item in zip(*self.index.near(simhashes)):
            window_slice = slice(starts[window], ends[window])
            item_slice = slice(item * self.size, (item + 1) * self.size)
            window_shingles = list(
                zip(
                    texts.hashes[window_slice].tolist(),
                    texts.weights[window_slice].tolist(),
                )
            )
            intersection = Counter(window_shingles) & Counter(
                zip(
                    self.shingles[item_slice].tolist(),
                    self.weights[item_slice].tolist(),
                )
            )
            overlap = sum(weight * count for (_, weight), count in intersection.items())
            similarity = overlap / (
                texts.weights[window_slice].sum()
                + self.weights[item_slice].sum()
                - overlap
            )
            if similarity >= self.likeness.similarity:
                yield starts[window], len(
                    window_shingles
                ) + self.shingle_words - 1, item, float(similarity)


class _BenchmarkSearcher:
    """Searches texts for the items in one benchmark shard."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        items = items.sort_by("length")
        bounds = run_bounds(run_start_mask(items["length"].to_numpy()))
        self.lengths = [
            _LengthBucket(items[start:end], criteria)
            for start, end in zip(bounds, bounds[1:])
        ]
        shingles = flatten_lists(items["shingles"].combine_chunks())[0].view(np.uint64)
        self.vocabulary, first_indices = np.unique(shingles, return_index=True)
        self.weights = flatten_lists(items["weights"].combine_chunks())[0][
            first_indices
        ]
        # Bitmask of the length buckets containing each shingle. Bits are reused past 64, which only weakens pruning.
        self.users = np.zeros(len(self.vocabulary), np.uint64)
        for bucket_index, bucket in enumerate(self.lengths):
            self.users[np.searchsorted(self.vocabulary, bucket.shingles)] |= np.uint64(
                1 << bucket_index % 64
            )
        # Prefilter on the leading hash bits so that nearly all non-benchmark shingles skip the binary search.
        self.shift = np.uint64(59 - len(self.vocabulary).bit_length())
        self.maybe = np.zeros(2 ** (64 - int(self.shift)), bool)
        self.maybe[self.vocabulary >> self.shift] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        for width in {bucket.shingle_words for bucket in self.lengths}:
            for bucket, start, length, item, similarity in self._search(
                hash_windows(hashes, width), width, words.bounds
            ):
                row = np.searchsorted(words.bounds, start, "right") - 1
                if similarity > best_matches[row].get((bucket, item), (0,))[0]:
                    best_matches[row][bucket, item] = (
                        similarity,
                        bucket.ids[item],
                        start - words.bounds[row],
                        length,
                    )
        return pa.array(
            [list(row_matches.values()) for row_matches in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _search(
        self, shingles: np.ndarray, width: int, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (bucket, start, word count, item index, similarity) for matching items with this shingle width."""
        positions = np.flatnonzero(self.maybe[(shingles >> self.shift).view(np.int64)])
        vocab_indices = np.searchsorted(self.vocabulary, shingles[positions]).clip(
            max=len(self.vocabulary) - 1
        )
        in_vocab = self.vocabulary[vocab_indices] == shingles[positions]
        positions = positions[in_vocab]
        vocab_indices = vocab_indices[in_vocab]
        weights = np.full(len(shingles), _FULL_WEIGHT)
        weights[positions] = self.weights[vocab_indices]
        texts = _ShingledTexts(
            shingles,
            weights,
            bounds,
            sizes_to_bounds(weights),
            sizes_to_bounds(shingles.view(np.int64)),
        )
        bucket_masks = self.users[vocab_indices]
        for bucket_index, bucket in enumerate(self.lengths):
            if bucket.shingle_words == width:
                starts, ends = bucket.possible_windows(
                    texts,
                    positions[bucket_masks & np.uint64(1 << bucket_index % 64) > 0],
                )
                for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                    batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
                    yield from (
                        (bucket, *match)
                        for match in bucket.verified(texts, starts[batch], ends[batch])
                    )
