"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jaccard, queries
from playmart.llm.jaccard import (
    TokenGroupMatrix,
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    apply_random_edits,
    create_documents_df,
    compute_jaccard_components,
    generate_words,
    build_shingle_set,
    generate_corpus_with_duplicates,
)


def collect_components(spark, texts, *args, **kwargs) -> dict:
    return collect_by_doc_id(
        find_near_duplicate_components(
            create_documents_df(spark, texts), *args, **kwargs
        ),
        "n_shingles",
        "component_id",
    )


def test_token_group_matrix_bounds_overlap_per_group():
    matrix = TokenGroupMatrix(pa.array([[1, 2, 3], [3, 4], [9]]))
    assert matrix.overlap_bounds(np.array([2, 3, 5])).tolist() == [2, 1, 0]


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    # With 100, 80, 64 and 51 shingles, 80/100 and 64/80 meet the threshold but 51/64 does not.
    texts = {
        doc: " ".join(words[: size + 4])
        for doc, size in {4: 100, 3: 80, 2: 64, 1: 51}.items()
    }
    assert collect_components(spark, texts) == {
        4: (100, 2),
        3: (80, 2),
        2: (64, 2),
        1: (51, 1),
    }


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50), (1, 100)])
def test_components_match_brute_force(spark, tangled, width, percent):
    assert collect_components(
        spark, tangled, width, percent
    ) == compute_jaccard_components(tangled, width, percent)


def test_token_group_matrix_alone_finds_all_edges(spark, monkeypatch, no_broadcasts):
    texts = generate_corpus_with_duplicates(seed=2)
    monkeypatch.setattr(
        jaccard,
        "_links_to_leaders",
        lambda sets_df, _: sets_df.select("doc_id", "doc_id").limit(0),
    )
    assert collect_components(
        spark, texts, block_tokens=400
    ) == compute_jaccard_components(texts)


def test_large_cluster_near_similarity_threshold(spark):
    rng = random.Random(4)
    base = generate_words(rng, 150)
    texts = {
        doc: " ".join(apply_random_edits(rng, base, rng.randint(2, 7)))
        for doc in range(500)
    }
    expected = compute_jaccard_components(texts)
    assert 10 < len({component for _, component in expected.values()}) < 400
    assert collect_components(spark, texts, block_tokens=3000) == expected


def test_returns_all_similar_pairs_of_distinct_texts_and_one_per_exact_duplicate(
    spark, tangled
):
    shingles = {
        doc: build_shingle_set(tangled[doc])
        for doc in sorted(tangled, reverse=True)
        if build_shingle_set(tangled[doc])
    }
    canonical_ids = {tangled[doc]: doc for doc in shingles}
    pairs = [
        *combinations(sorted(canonical_ids.values(), reverse=True), 2),
        *((doc, canonical_ids[tangled[doc]]) for doc in shingles),
    ]
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
        if a != b
    ]
    actual = find_similar_pairs(
        create_documents_df(spark, tangled), block_tokens=500
    ).collect()
    assert sorted(actual) == sorted(pair for pair in scored_pairs if pair[2] >= 0.8)


def test_keeps_one_document_per_component(spark, tangled):
    canonical_ids = {
        component for _, component in compute_jaccard_components(tangled).values()
    }
    assert collect_by_doc_id(
        drop_near_duplicates(create_documents_df(spark, tangled)), "text"
    ) == {doc: tangled[doc] for doc in canonical_ids}


def test_near_duplicates_query_on_sample_data(spark, sample_data, sample_texts):
    actual = collect_by_doc_id(
        queries.near_duplicates(spark, sample_data), "n_shingles", "component_id"
    )
    assert actual == compute_jaccard_components(sample_texts)
