"""Tests for the Hamming index and benchmark contamination detection against brute-force search."""

import random
from collections import Counter

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.decontamination import MatchCriteria, find_contamination
from playmart.llm.simhash import HammingIndex
from playmart.llm.tables import BENCHMARK_SCHEMA, benchmark
from playmart.sources.tables import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    apply_random_edits,
    create_documents_df,
    generate_words,
)


def collect_contamination_matches(spark, texts, items, *args) -> dict:
    matches = collect_by_doc_id(
        find_contamination(
            create_documents_df(spark, texts),
            create_literal_df(spark, items, BENCHMARK_SCHEMA),
            *args,
        ),
        "matches",
    )
    return {
        (doc, match.item_id): match.similarity
        for doc, doc_matches in matches.items()
        for match in doc_matches
    }


def compute_expected_matches(
    texts: dict[int, list[str]], items: dict[int, list[str]]
) -> dict:
    """Return the best sliding-window weighted Jaccard similarity of each (document, item) pair scoring at least 0.7."""
    bags = {item: Counter(zip(words, words[1:])) for item, words in items.items()}
    item_frequency = Counter(shingle for bag in bags.values() for shingle in bag)
    best_scores = {}

    def sum_weights(bag: Counter) -> int:
        return sum(
            count * max(64 // max(item_frequency[shingle], 1), 1)
            for shingle, count in bag.items()
        )

    for doc, words in texts.items():
        shingles = list(zip(words, words[1:]))
        for item, bag in bags.items():
            starts = range(max(len(shingles) - bag.total(), 0) + 1)
            windows = (
                Counter(shingles[start : start + bag.total()]) for start in starts
            )
            if len(bag.keys() & set(shingles)) > 4:
                best_scores[doc, item] = max(
                    (
                        sum_weights(bag & window) / sum_weights(bag | window)
                        for window in windows
                    ),
                    default=0,
                )
    return {
        pair: similarity
        for pair, similarity in best_scores.items()
        if similarity >= 0.7
    }


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(9)
    instruction = "answer the following question with one letter".split()
    items = {
        item: instruction * (item % 2) + generate_words(rng, rng.randint(10, 40))
        for item in range(30)
    }
    texts = {
        doc: generate_words(rng, rng.randint(0, 20))
        + apply_random_edits(rng, items[doc % 30], doc % 7)
        + generate_words(rng, rng.randint(0, 20))
        for doc in range(300)
    }
    texts[300] = instruction * 5
    joined = [
        {key: " ".join(words) for key, words in dataset.items()}
        for dataset in (texts, items)
    ]
    return joined[0], list(joined[1].items()), compute_expected_matches(texts, items)


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (3, 4), (11, 5), (17, 6), (20, 64)]
)
def test_hamming_index_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=400, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + i % 2, replace=False))
        for i in range(400)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius, blocks).near(probes), expected
    )


def test_max_radius_finds_all_matches(spark, planted):
    texts, items, expected = planted
    assert collect_contamination_matches(
        spark, texts, items, MatchCriteria(radius=64, blocks=32)
    ) == pytest.approx(expected)


def test_default_radius_has_high_recall_and_sharding_preserves_results(spark, planted):
    texts, items, expected = planted
    actual = collect_contamination_matches(spark, texts, items)
    assert (
        {pair for pair, similarity in expected.items() if similarity > 0.85}
        <= actual.keys()
        <= expected.keys()
    )
    assert len(actual) > 0.97 * len(expected) > 150
    assert (
        collect_contamination_matches(spark, texts, items, MatchCriteria(), 300)
        == actual
    )


def test_finds_matches_just_above_similarity_threshold(spark):
    items = [(item, " ".join(f"w{item}x{i}" for i in range(13))) for item in range(200)]
    texts = {item: text.replace(f"w{item}x6", "other") for item, text in items}
    assert collect_contamination_matches(spark, texts, items) == {
        (item, item): 10 / 14 for item in texts
    }


def test_handles_formatting_edge_case_items_and_document_boundaries(spark):
    question = "Which élan, of these: is the largest planet?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, "zanzibar"),
        (5, "split over two documents"),
    ]
    texts = {
        1: "so… WHICH ÉLAN—of these\n“is” the **largest** planet",
        2: "In Zanzibar. It is split over",
        3: "two documents",
        4: "which élan of these",
        5: None,
    }
    single_partition_df = create_documents_df(spark, texts, 1).sortWithinPartitions(
        "doc_id"
    )
    result_df = find_contamination(
        single_partition_df, create_literal_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(result_df, "matches") == {
        1: [(1.0, 1, 1, 8)],
        2: [(1.0, None, 1, 1)],
        3: [],
        4: [],
        5: [],
    }


def test_document_shorter_than_item_is_compared_in_full(spark):
    item = [f"w{i}" for i in range(41)]
    fragments = {
        1: item[1:],
        2: [],
        3: item[:20] + item[21:],
        4: item[:20],
        5: item[20:],
        6: item[:1],
        7: item[:-2],
    }
    texts = {doc: " ".join(words) for doc, words in fragments.items()}
    single_partition_df = create_documents_df(spark, texts, 1).sortWithinPartitions(
        "doc_id"
    )
    result_df = find_contamination(
        single_partition_df,
        create_literal_df(spark, [(9, " ".join(item))], BENCHMARK_SCHEMA),
    )
    actual = {
        doc: matches
        for doc, matches in collect_by_doc_id(result_df, "matches").items()
        if matches
    }
    assert actual == {
        1: [(39 / 40, 9, 0, 40)],
        3: [(38 / 41, 9, 0, 40)],
        7: [(38 / 40, 9, 0, 39)],
    }


def test_reports_first_occurrence_of_heavily_repeated_item(spark):
    item = "".join(f"w{i} " for i in range(40))
    texts = {1: f"well then {item * 20_000}", 2: item * 20_000}
    result_df = find_contamination(
        create_documents_df(spark, texts, 1),
        create_literal_df(spark, [(9, item)], BENCHMARK_SCHEMA),
    )
    assert collect_by_doc_id(result_df, "matches") == {
        1: [(1.0, 9, 2, 40)],
        2: [(1.0, 9, 0, 40)],
    }


def test_line_matching_skips_short_or_common_lines_and_preserves_weights(spark):
    rng = random.Random(3)
    instruction, passage, seven_words, eight_words = (
        " ".join(generate_words(rng, count)) for count in (12, 40, 7, 8)
    )
    questions = [" ".join(generate_words(rng, 30)) for _ in range(6)]
    items = [
        (item, f"{instruction}{'!' * item}\n{passage}\n{questions[item]}")
        for item in range(5)
    ]
    items += [
        (item, f"{seven_words}\r\n\n{questions[5]}\n{eight_words}")
        for item in (5, 6, None)
    ] + [(7, None), (8, "\n")]
    near_duplicate = f"{seven_words} well {questions[5]} {eight_words}"
    texts = {
        1: instruction,
        2: passage,
        3: seven_words,
        4: eight_words.replace(" ", ", "),
        5: questions[0],
        6: near_duplicate,
    }
    docs = create_documents_df(
        spark, {doc: f"so then {text} and more" for doc, text in texts.items()}
    )
    benchmark_df = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    item_matches, line_matches = (
        collect_by_doc_id(
            find_contamination(docs, benchmark_df, line_words=min_words), "matches"
        )
        for min_words in (None, 8)
    )
    actual = {
        doc: {match.item_id for match in matches}
        for doc, matches in line_matches.items()
        if matches
    }
    assert actual == {2: set(range(5)), 4: {5, 6, None}, 5: {0}, 6: {5, 6, None}}
    assert [doc for doc, matches in item_matches.items() if matches] == [6]
    assert set(item_matches[6]) < set(line_matches[6])


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, {1: "some words"}),
        create_literal_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_by_doc_id(result_df, "contaminated") == {1: False}


def test_benchmark_contamination_query_on_sample_data(spark, sample_data, sample_texts):
    items = [row.text.lower() for row in benchmark(spark, sample_data).collect()]
    expected = {
        doc: any(item in text.lower() for item in items)
        for doc, text in sample_texts.items()
    }
    assert sum(expected.values()) > 10
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample_data), "contaminated"
        )
        == expected
    )
