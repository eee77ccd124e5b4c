"""Near-duplicate detection: exact connected components of a Jaccard similarity join over word shingles.

The join uses a token-group matrix (Li et al., "LES3: Learning-based Exact Set Similarity Search", 2021). Similar
documents are grouped, and each group stores the union of its members' tokens. A query's overlap with that union is an
upper bound on its overlap with any member, so only groups whose bound reaches the threshold need to be verified.

1. Deduplicate identical texts and prune documents with too many unique shingles to have a match.
2. Compare documents that share a MinHash value with the most central of them. Matches form a group, whose members are
   already connected and are never compared pairwise, so the cost is linear in the size of a duplicate cluster.
3. Keep only tokens that occur in multiple groups, as no others can connect groups. Bucket together small groups that
   share such tokens, and split large groups into blocks. Prefix filtering on the rarest tokens then yields candidate
   bucket pairs without missing any similar pair.
4. For each candidate pair, use the matrix to bound each query's overlap with each group, and verify those that qualify.

Grouping quality affects only performance, not the result. Tokens are 64-bit hashes of the shingles.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from playmart.concurrency import get_target_parallelism
from playmart.llm.arrays import (
    sizes_to_bounds,
    flatten_lists,
    nested,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from playmart.llm.corpus import Corpus, join_by_doc_id, assign_blocks, stored
from playmart.llm.hashing import hash_windows, mix64
from playmart.llm.postings import Postings, find_shared_spans
from playmart.llm.text import TextBuffer, slice_batches
from playmart.operators.components import component_labels
from playmart.operators.joins import lookup

_NUM_MINHASHES = 4
_BYTES_PER_WORD = 6


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_tokens: int = 2**17,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per document, where component_id is the component's smallest doc_id.

    Each document is represented by its set of ``shingle_words``-word shingles, after ASCII lowercasing; a shorter text
    is a single shingle. Two documents match if their Jaccard similarity is at least ``percent`` percent.
    ``block_tokens`` is the approximate maximum number of tokens on each side of a block comparison.

    A text that is null or has no words has an empty set and matches nothing. Empty input returns no rows. See
    ``Corpus`` for how null and duplicate doc_ids are handled. Other columns are ignored.
    """
    return _compute_components(Corpus(docs), shingle_words, percent, block_tokens)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_tokens: int = 2**17,
) -> DataFrame:
    """Keep the input row with the smallest doc_id in each component; see ``find_near_duplicate_components``."""
    corpus = Corpus(docs)
    duplicates = _compute_components(
        corpus, shingle_words, percent, block_tokens
    ).filter("doc_id != component_id")
    return join_by_doc_id(corpus.rows, duplicates.select("doc_id"), "left_anti").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_tokens: int = 2**17,
) -> DataFrame:
    """Return all matching pairs (doc_id, other_id, similarity) of distinct texts, with doc_id > other_id.

    Each distinct text is represented by its first document, and exact duplicates are paired only with that document.
    The output is quadratic in the size of a near-duplicate cluster. ``find_near_duplicate_components`` avoids that
    cost and documents the edge cases.
    """
    duplicates, all_sets = _deduplicate_and_shingle(
        Corpus(docs), shingle_words, percent
    )
    singletons = all_sets.filter("tokens IS NOT NULL").withColumn(
        "group", col("doc_id")
    )
    edges = _find_cross_group_edges(
        _assign_buckets(_filter_cross_group_tokens(singletons, percent), block_tokens),
        percent,
        every_link=True,
    )
    pairs = edges.selectExpr(
        "greatest(`group`, other) AS doc_id",
        "least(`group`, other) AS other_id",
        "similarity",
    )
    non_empty = all_sets.filter("size > 0").selectExpr("doc_id AS original")
    return pairs.distinct().union(
        lookup(duplicates, non_empty, ["original"]).select(
            "doc_id", "original", lit(1.0)
        )
    )


def _deduplicate_and_shingle(
    corpus: Corpus, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicates and the shingle sets of the remaining documents."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    duplicates = _find_exact_duplicates(corpus.texts)
    unique_texts = join_by_doc_id(
        corpus.texts, duplicates.select("doc_id"), "left_anti"
    )
    return duplicates, _build_shingle_sets(
        unique_texts, shingle_words, percent, corpus.text_bytes // _BYTES_PER_WORD
    )


def _compute_components(
    corpus: Corpus, shingle_words: int, percent: int, block_tokens: int
) -> DataFrame:
    duplicates, all_sets = _deduplicate_and_shingle(corpus, shingle_words, percent)
    candidate_sets = all_sets.filter("tokens IS NOT NULL")
    groups = component_labels(_links_to_leaders(candidate_sets, percent)).toDF(
        "doc_id", "group"
    )

    def with_group(df: DataFrame) -> DataFrame:
        return df.join(groups, "doc_id", "left").withColumn(
            "group", coalesce("group", "doc_id")
        )

    bucketed = _assign_buckets(
        _filter_cross_group_tokens(with_group(candidate_sets), percent), block_tokens
    )
    merged = component_labels(
        _find_cross_group_edges(bucketed, percent).drop("similarity")
    ).toDF("group", "merged")
    labelled = lookup(
        with_group(all_sets.select("doc_id", "size")), merged, ["group"], "left"
    ).selectExpr(
        "doc_id AS original",
        "size AS n_shingles",
        "nvl(merged, `group`) AS component_id",
    )
    labelled_duplicates = lookup(duplicates, labelled, ["original"])
    return labelled.withColumnRenamed("original", "doc_id").union(
        labelled_duplicates.selectExpr(
            "doc_id", "n_shingles", "IF(n_shingles = 0, doc_id, component_id)"
        )
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return (doc_id, original), mapping each exact duplicate to the smallest doc_id with the same text."""
    digests = stored(
        texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")), "digests"
    )
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    duplicates = lookup(digests, originals.filter("copies > 1"), ["digest"]).filter(
        "doc_id != original"
    )
    return stored(duplicates.select("doc_id", "original"), "copies")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with the per-text bounds."""
    words = TextBuffer(pc.ascii_lower(texts)).words()
    # Pad each text so that a short one still fills a window. A padded window never equals a window of real words.
    padded = np.zeros(len(words) + len(texts) * (shingle_words - 1), np.uint64)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    tokens = hash_windows(padded, shingle_words)[concat_ranges(starts, counts)]
    bounds = sizes_to_bounds(counts)
    for doc_tokens in np.split(tokens, bounds[1:-1]):
        doc_tokens.sort()
    is_first = run_start_mask(tokens, parent_indices(counts))
    return tokens[is_first], sizes_to_bounds(segment_sums(is_first, bounds))


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int, estimated_words: int
) -> DataFrame:
    """Return (doc_id, size, centrality, min_hashes, tokens), with null tokens for documents that cannot match.

    If a document has a match, at most 100 - ``percent`` percent of its tokens are unique to it. Sampling a somewhat
    larger fraction of the hash range is enough to prove that it exceeds this limit. ``centrality`` is the fraction of
    its sampled tokens that also occur in other documents.
    """
    sample_fraction = min(1.0, 0.02 + 1.6 * (100 - percent) / 100)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_postings(batch: pa.RecordBatch) -> Postings:
        tokens, bounds = _hash_shingles(batch["text"], shingle_words)
        return Postings.numbered(
            batch, tokens[tokens <= max_hash], segment_sums(tokens <= max_hash, bounds)
        )

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, bounds = _hash_shingles(batch["text"], shingle_words)
            sizes = np.diff(bounds)
            n_sampled = segment_sums(tokens <= max_hash, bounds)
            n_shared = batch["shared"].fill_null(0).to_numpy()
            can_match = (sizes > 0) & (
                100 * (n_sampled - n_shared) <= (100 - percent) * sizes
            )
            tokens, bounds = tokens[np.repeat(can_match, sizes)], sizes_to_bounds(
                sizes[can_match]
            )
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(mix64(tokens, n), bounds[:-1])
                    for n in range(_NUM_MINHASHES)
                ]
            )
            indices = pa.array(np.cumsum(can_match) - 1, mask=~can_match)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "centrality": n_shared / np.maximum(n_sampled, 1),
                    "min_hashes": nested(
                        min_hashes.ravel().view(np.int64),
                        np.arange(len(bounds)) * _NUM_MINHASHES,
                    ).take(indices),
                    "tokens": nested(tokens.view(np.int64), bounds).take(indices),
                }
            )

    shared_spans = find_shared_spans(
        texts, build_postings, int(estimated_words * sample_fraction)
    )
    shared_counts = shared_spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("shared")
    )
    schema = "doc_id bigint, size bigint, centrality double, min_hashes array<bigint>, tokens array<bigint>"
    return stored(
        join_by_doc_id(texts, shared_counts).mapInArrow(build_sets, schema), "sets"
    )


def _links_to_leaders(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return verified edges (doc_id, leader), where the leader is the most central document with a shared MinHash."""
    keys = shingle_sets.select(
        "doc_id", "centrality", explode("min_hashes").alias("key")
    )
    leaders = keys.groupBy("key").agg(
        F.max(struct("centrality", "doc_id")).doc_id.alias("leader")
    )
    pairs = (
        lookup(keys, leaders, ["key"])
        .filter("doc_id != leader")
        .select("doc_id", "leader")
        .distinct()
    )
    members = pairs.join(shingle_sets.select("doc_id", "tokens"), "doc_id")
    candidates = lookup(
        members,
        shingle_sets.selectExpr("doc_id AS leader", "tokens AS others"),
        ["leader"],
    )
    overlap = F.size(array_intersect("tokens", "others"))
    total_size = F.size("tokens") + F.size("others")
    is_match = (100 + percent) * overlap.cast("bigint") >= percent * total_size.cast(
        "bigint"
    )
    return candidates.filter(is_match).select("doc_id", "leader")


def _filter_cross_group_tokens(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return (doc_id, group, size, tokens), keeping only tokens that occur in multiple groups, sorted rarest first.

    Documents with too few such tokens to reach the threshold are dropped.
    """
    grouped = stored(
        shingle_sets.select("doc_id", "group", "size", "tokens"), "grouped"
    )
    postings = grouped.select("doc_id", "group", explode("tokens").alias("token"))
    token_groups = postings.select("token", "group").distinct()
    shared_tokens = (
        token_groups.groupBy("token")
        .agg(count("*").alias("groups"))
        .filter("groups > 1")
    )
    by_frequency = sort_array(collect_list(struct("groups", "token"))).token.alias(
        "tokens"
    )
    doc_tokens = (
        lookup(postings, stored(shared_tokens, "bridges"), ["token"])
        .groupBy("doc_id")
        .agg(by_frequency)
    )
    filtered = grouped.drop("tokens").join(doc_tokens, "doc_id")
    return stored(
        filtered.filter(100 * F.size("tokens").cast("bigint") >= percent * col("size")),
        "bridging",
    )


def _assign_buckets(shingle_sets: DataFrame, block_tokens: int) -> DataFrame:
    """Add the ``shelf`` (bucket id) and ``block`` columns.

    A bucket holds either one large group split into blocks, or a single block of small groups. Small groups share a
    bucket only if they have the same minimum token, which tends to co-locate pages built from the same template.
    """
    groups = shingle_sets.groupBy("group").agg(
        expr("sum(size(tokens)) AS weight"), expr("min(array_min(tokens)) AS kin")
    )
    is_small = col("weight") < block_tokens / 2
    group_blocks = assign_blocks(
        groups, "kin", "group", when(is_small, col("weight")), block_tokens
    )
    bucket_id = when(is_small, xxhash64("kin", "block")).otherwise(col("group"))
    buckets = group_blocks.select("group", bucket_id.alias("shelf"))
    bucketed = assign_blocks(
        lookup(shingle_sets, buckets, ["group"]),
        "shelf",
        "doc_id",
        F.size("tokens"),
        block_tokens,
    )
    return stored(bucketed, "shelved")


def _find_candidate_bucket_pairs(bucketed: DataFrame, percent: int) -> DataFrame:
    """Use prefix filtering to find the bucket pairs (left, right) that may contain a cross-group match.

    At threshold t, the overlap of a similar pair covers at least 2t / (1 + t) of the smaller set and at least t of the
    larger. Their rarest common token therefore falls in a short prefix of one and a longer prefix of the other.
    """

    def index_prefixes(min_overlap: str, side: str) -> DataFrame:
        tokens = bucketed.withColumn(
            "token",
            expr(f"explode(slice(tokens, 1, int(size(tokens) - {min_overlap} + 1)))"),
        )
        group_ranges = tokens.groupBy("token", "shelf").agg(
            F.min("group"), F.max("group")
        )
        return group_ranges.toDF("token", side, f"{side}_low", f"{side}_high")

    strict_overlap = f"least(({2 * percent} * size + {99 + percent}) div {100 + percent}, size(tokens) + 1)"
    pairs = lookup(
        index_prefixes(f"({percent} * size + 99) div 100", "a"),
        index_prefixes(strict_overlap, "b"),
        ["token"],
    )
    cross_group = pairs.filter("least(a_low, b_low) < greatest(a_high, b_high)")
    return cross_group.selectExpr(
        "least(a, b) AS left", "greatest(a, b) AS right"
    ).distinct()


def _find_cross_group_edges(
    bucketed: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    """Return edges (group, other, similarity) between groups with matching members.

    Returns all edges if ``every_link`` is set, and otherwise enough of them to preserve connectivity.
    """
    members = collect_list(struct("size", "tokens")).alias("members")
    groups = bucketed.groupBy("shelf", "block", "group").agg(members)
    group_struct = struct(
        "group",
        "members",
        array_distinct(flatten("members.tokens")).alias("token_union"),
    )
    blocks = groups.groupBy("shelf", "block").agg(
        collect_list(group_struct).alias("groups")
    )
    block_keys = bucketed.select("shelf", "block").distinct()
    pairs = _find_candidate_bucket_pairs(bucketed, percent)
    for side in ("left", "right"):
        pairs = lookup(pairs, block_keys.toDF(side, f"{side}_block"), [side])
    pairs = pairs.filter("left < right OR left_block <= right_block")
    for side in ("left", "right"):
        pairs = lookup(
            pairs,
            blocks.toDF(side, f"{side}_block", f"{side}_groups"),
            [side, f"{side}_block"],
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_groups"], batch["right_groups"]):
                if edges := list(
                    _search(left.values, right.values, percent, every_link)
                ):
                    yield pa.record_batch(
                        list(map(list, zip(*edges))), ["group", "other", "similarity"]
                    )

    repartitioned = pairs.repartition(
        get_target_parallelism(bucketed.sparkSession),
        "left",
        "left_block",
        "right",
        "right_block",
    )
    block_pairs = repartitioned.select("left_groups", "right_groups")
    # A retried task may emit different edges, so materialize them before a shuffle can mix output from two attempts.
    return stored(
        block_pairs.mapInArrow(
            find_edges, "`group` bigint, other bigint, similarity double"
        ),
        "links",
    )


class _Members(NamedTuple):
    """Flattened members of a block's groups. ``of_group`` holds member offsets and ``of_member`` token offsets."""

    groups: list[int]
    of_group: np.ndarray
    sizes: np.ndarray
    of_member: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, block: pa.StructArray) -> "_Members":
        members = block.field("members").flatten()
        tokens, counts = flatten_lists(members.field("tokens"))
        group_bounds = sizes_to_bounds(
            block.field("members").value_lengths().to_numpy()
        )
        sizes = members.field("size").to_numpy()
        return cls(
            block.field("group").to_pylist(),
            group_bounds,
            sizes,
            sizes_to_bounds(counts),
            tokens,
        )


class TokenGroupMatrix:
    """Sparse matrix that maps each token to the groups in a block that contain it."""

    def __init__(self, token_unions: pa.ListArray):
        tokens, sizes = flatten_lists(token_unions)
        order = np.argsort(tokens)
        self.tokens = tokens[order]
        self.groups = parent_indices(sizes)[order]
        self.group_count = len(sizes)

    def overlap_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return, for each group, an upper bound on the query's overlap with any of its members."""
        starts = np.searchsorted(self.tokens, query)
        ends = np.searchsorted(self.tokens, query, "right")
        return np.bincount(
            self.groups[concat_ranges(starts, ends - starts)],
            minlength=self.group_count,
        )


def _search(
    left: pa.StructArray, right: pa.StructArray, percent: int, every_link: bool
) -> Iterator[tuple]:
    """Probe ``right`` with each member of ``left``, skipping already connected groups unless ``every_link`` is set."""
    queries = _Members.of(left)
    targets = _Members.of(right)
    matrix = TokenGroupMatrix(right.field("token_union"))
    min_sizes = np.minimum.reduceat(targets.sizes, targets.of_group[:-1])
    labels = np.array(targets.groups + queries.groups)
    target_labels, query_labels = np.split(labels, [len(targets.groups)])
    for member, query_group in enumerate(parent_indices(np.diff(queries.of_group))):
        query = np.sort(
            queries.tokens[queries.of_member[member] : queries.of_member[member + 1]]
        )
        size = queries.sizes[member]
        max_overlaps = matrix.overlap_bounds(query)
        is_candidate = (100 + percent) * max_overlaps >= percent * (
            size + np.maximum(max_overlaps, min_sizes)
        )
        for target_group in np.flatnonzero(
            is_candidate & (target_labels != query_labels[query_group])
        ):
            if target_labels[target_group] == query_labels[query_group]:
                continue
            if similarity := _best_match_similarity(
                query, size, targets, target_group, percent
            ):
                yield queries.groups[query_group], targets.groups[
                    target_group
                ], similarity
                if not every_link:
                    labels[labels == target_labels[target_group]] = query_labels[
                        query_group
                    ]


def _best_match_similarity(
    query: np.ndarray, size: int, targets: _Members, group: int, percent: int
) -> float:
    """Return the sorted query's highest Jaccard similarity to a group member, or 0 if none reaches the threshold."""
    start, end = targets.of_group[group : group + 2]
    bounds = targets.of_member[start : end + 1]
    tokens = targets.tokens[bounds[0] : bounds[-1]]
    overlaps = segment_sums(
        query.take(np.searchsorted(query, tokens), mode="clip") == tokens,
        bounds - bounds[0],
    )
    union_sizes = size + targets.sizes[start:end] - overlaps
    return float(
        np.max(
            overlaps / union_sizes,
            where=100 * overlaps >= percent * union_sizes,
            initial=0,
        )
    )
