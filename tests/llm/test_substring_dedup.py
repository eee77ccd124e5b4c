"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import pytest

from playmart.llm import queries
from playmart.llm.substring_dedup import remove_repeats, find_repeated_passages
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_words,
    find_duplicate_positions,
    generate_corpus_with_duplicates,
    split_words,
)


def expected(texts, window=50) -> dict:
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            " ".join(
                word
                for pos, word in enumerate(words_by_doc[doc_id])
                if pos not in duplicate_positions
            ),
            len(words_by_doc[doc_id]),
            len(duplicate_positions),
        )
        for doc_id, duplicate_positions in find_duplicate_positions(
            words_by_doc, window
        ).items()
    }


@pytest.mark.parametrize(("window", "partitions"), [(50, 1), (50, 24), (7, 5)])
def test_dedup_matches_brute_force(spark, tangled, window, partitions):
    deduped_df = remove_repeats(create_documents_df(spark, tangled, partitions), window)
    assert collect_by_doc_id(deduped_df, "text", "n_words", "n_removed") == expected(
        tangled, window
    )


def test_dedup_with_multi_hop_shuffle_and_no_broadcasts(
    spark, no_broadcasts, several_hops
):
    texts = generate_corpus_with_duplicates(seed=3)
    assert collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts, 8)),
        "text",
        "n_words",
        "n_removed",
    ) == expected(texts)


def test_detects_exact_window_at_every_alignment_but_not_shorter_passages(spark):
    rng = random.Random(6)
    source_texts = {}
    target_texts = {}
    for shift in range(60):
        passage = generate_words(rng, 50 if shift < 30 else 49)
        source_texts[shift] = " ".join(
            [*generate_words(rng, shift % 30), "<", *passage, ">"]
        )
        target_texts[100 + shift] = " ".join(
            ["[", *passage, "]", *generate_words(rng, 30)]
        )
    repeats_df = find_repeated_passages(
        create_documents_df(spark, source_texts, 1).union(
            create_documents_df(spark, target_texts, 2)
        )
    )
    assert sorted(map(tuple, repeats_df.collect())) == [
        (100 + shift, 1, 50, shift, shift + 1) for shift in range(30)
    ]


def test_detects_duplicate_when_source_is_not_first_document_with_anchor(spark):
    rng = random.Random(7)
    prefix = generate_words(rng, 40)
    suffix = generate_words(rng, 10)
    texts = {
        1: " ".join(prefix + generate_words(rng, 30)),
        2: " ".join(prefix + suffix),
        3: " ".join(["x", *prefix, *suffix]),
    }
    assert collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts)), "n_removed"
    ) == {1: 0, 2: 0, 3: 50}


def test_query_matches_reference_on_sample_data(spark, sample_data, sample_texts):
    assert collect_by_doc_id(
        queries.substring_dedup(spark, sample_data),
        "kept_sha256",
        "n_words",
        "n_removed",
    ) == {
        doc_id: (hashlib.sha256(text.encode()).hexdigest(), *counts)
        for doc_id, (text, *counts) in expected(sample_texts).items()
    }


def test_match_count_is_bounded_for_periodic_document(spark):
    repeats = find_repeated_passages(
        create_documents_df(spark, {1: "la " * 50, 2: "la " * 20_000}, 2)
    ).collect()
    assert len(repeats) <= 2 * 20_000 / 50
    assert {
        pos
        for repeat in repeats
        for pos in range(repeat.start, repeat.start + repeat.length)
    } == set(range(20_000))
