"""Tests for repetition metrics against a brute-force reference, and for the filter thresholds."""

import random
import re
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.repetition import evaluate_repetition, build_suffix_array
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    count_words_in_repeated_ngrams,
    split_words,
)

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_long_repeat_words longest_repeat".split()


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    suffixes = sorted(words[start:] for start in range(len(words)))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        count_words_in_repeated_ngrams(words, 3),
        count_words_in_repeated_ngrams(words, 20),
        max(
            (len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])), default=0
        ),
    )


def numbered(prefix: str, count: int) -> str:
    return "".join(f"{prefix}{i} " for i in range(count))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_metrics_match_brute_force(spark, tangled):
    rng = random.Random(8)
    fragments = ["a", "b", "a b c d", "#é*", "\n", "\n", "\n\n", " \n", "\r\n", "<p>"]
    texts = tangled | {
        doc_id: " ".join(rng.choices(fragments, k=doc_id)) for doc_id in range(150)
    }
    expected = {doc_id: measures(text) for doc_id, text in texts.items()}
    assert (
        collect_by_doc_id(
            evaluate_repetition(create_documents_df(spark, texts)), *METRIC_COLUMNS
        )
        == expected
    )


def test_filter_threshold_boundaries(spark):
    def make_repeated_passage(passage_length: int, filler_count: int) -> str:
        return (
            numbered("r", passage_length)
            + numbered("x", filler_count)
            + numbered("r", passage_length)
        )

    def make_repeated_trigrams(filler_count: int) -> str:
        return "".join(f"a b c s{i} " for i in range(20)) + numbered("x", filler_count)

    cases = {
        numbered("x", 50): (False, True),
        numbered("x", 49): (True, False),
        make_repeated_trigrams(40): (False, True),
        make_repeated_trigrams(39): (True, False),
        make_repeated_passage(19, 40): (False, True),
        make_repeated_passage(20, 40): (False, False),
        make_repeated_passage(30, 140): (False, True),
        make_repeated_passage(30, 139): (False, False),
        make_repeated_passage(200, 5000): (False, True),
        make_repeated_passage(201, 5000): (False, False),
    }
    actual = collect_by_doc_id(
        evaluate_repetition(create_documents_df(spark, dict(enumerate(cases)))),
        "base_failed",
        "kept",
    )
    assert actual == dict(enumerate(cases.values()))
