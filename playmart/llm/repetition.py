"""Quality rules that reject short or repetitive documents.

A suffix array over a document's words makes identical passages of any length adjacent. Each interval of suffixes with
a common prefix (an LCP interval) is a repeated passage. The longest one at each word is a maximal repeat if it cannot
be extended to the left. The rules limit the length of the longest repeat and the fraction of the text covered by
repeats. Each document is evaluated within its partition, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from playmart.llm.arrays import (
    span_coverage_mask,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from playmart.llm.corpus import prepare_text_rows
from playmart.llm.text import TextBuffer, Words, slice_bounds

_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_long_repeat_words",
    "longest_repeat",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to be kept. Lengths are in words; percentages are of the total word count.

    ``long_repeat`` exceeds a typical sentence length, so a short text is not rejected for repeating one sentence.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_short_repeat_percent: int = 50
    long_repeat: int = 20
    max_long_repeat_percent: int = 30
    max_repeat_length: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and a ``kept`` flag for every row. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: number of words and of characters in those words;
    - ``n_symbols``: number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, ``n_long_repeat_words``: number of words in any occurrence of a repeat of at least
      ``short_repeat`` and ``long_repeat`` words, respectively. Occurrences may overlap;
    - ``longest_repeat``: length in words of the longest repeated passage;
    - ``base_failed``: the document has too few words, or too many in short repeats;
    - ``kept``: the document passes the base checks and both long-repeat limits;
    - ``row``: the input row.

    Rows are evaluated independently, even with a null or duplicate doc_id. A null text has no words and is not kept.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in _MEASURES))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _measure_repetition(TextBuffer(texts.slice(*bounds)), rules)
                for bounds in slice_bounds(texts)
            ]
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_short_repeat_percent * n_words
    )
    long_repeats_ok = (
        100 * col("n_long_repeat_words") <= rules.max_long_repeat_percent * n_words
    )
    passes_rules = (
        ~base_failed
        & long_repeats_ok
        & (col("longest_repeat") <= rules.max_repeat_length)
    )
    metrics = (
        prepare_text_rows(docs)
        .withColumn("measures", compute_metrics("text"))
        .select("doc_id", "measures.*", "row")
    )
    return metrics.select(
        "doc_id",
        *_MEASURES,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "row",
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(symbols)
    order, tied = np.argsort(symbols), np.arange(size)
    keys = symbols[order]
    rank = np.full(size + 1, -1, np.int32)
    ranks_by_level = []
    while True:
        is_run_start = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(tied):
            break
        starts = order[tied]
        keys = (rank[starts].astype(np.int64) << 32) + rank[
            np.minimum(starts + 2 ** len(ranks_by_level), size)
        ]
        ranks_by_level.append(rank.copy())
        key_order = np.argsort(keys)
        order[tied], keys = starts[key_order], keys[key_order]
    lcp = np.zeros(size, np.int64)
    nonzero_lcp_idx = np.flatnonzero(~run_start_mask(symbols[order]))
    left = order[nonzero_lcp_idx - 1]
    right = order[nonzero_lcp_idx]
    for level in reversed(range(len(ranks_by_level))):
        step = (ranks_by_level[level][left] == ranks_by_level[level][right]) * 2**level
        left, right = left + step, right + step
    lcp[nonzero_lcp_idx] = right - order[nonzero_lcp_idx]
    return order, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (start, length) of the repeats not contained in a longer repeat. Together they cover all repeats."""
    order, lcp = build_suffix_array(symbols)
    max_lengths = np.empty(len(symbols), np.int64)
    # A suffix's deepest LCP interval is always shared with a neighbour in the suffix array.
    max_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((max_lengths > 0) & (np.diff(max_lengths, prepend=0) >= 0))
    return starts, max_lengths[starts]


def _measure_repetition(texts: TextBuffer, rules: RepetitionRules) -> pa.StructArray:
    words = texts.words()
    row_idx = parent_indices(words.counts)
    # Prefix word codes with the row index, so one suffix array serves all texts without cross-document matches.
    starts, lengths = find_maximal_repeats((row_idx << 32) + words.codes())
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_idx[starts], lengths)

    def count_words_in_repeats(min_length: int) -> np.ndarray:
        is_long = lengths >= min_length
        return segment_sums(
            span_coverage_mask(
                len(words), starts[is_long], (starts + lengths)[is_long]
            ),
            words.bounds,
        )

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    metrics = [
        words.counts,
        segment_sums(words.ends - words.starts, words.bounds)
        - count_matching_bytes(texts.data & 0xC0 == 0x80),
        count_matching_bytes(_IS_SYMBOL[texts.data]),
        _count_duplicate_lines(words),
        count_words_in_repeats(rules.short_repeat),
        count_words_in_repeats(rules.long_repeat),
        longest_repeat,
    ]
    return pa.StructArray.from_arrays(metrics, _MEASURES)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    texts = words.texts
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.append(texts.bounds[:-1], newlines + 1))
    ends = np.sort(np.append(texts.bounds[1:], newlines))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    row_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    line_keys = np.sort(
        (row_idx << 32) + texts.cut(starts, ends).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(
        line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )
