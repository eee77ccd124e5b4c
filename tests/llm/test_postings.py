"""Tests for the packed postings shuffle: correctness against a brute-force reference, and hot key handling."""

from collections import defaultdict

import numpy as np
import pytest

from playmart.llm.corpus import Corpus
from playmart.llm.postings import (
    Postings,
    SharedKeys,
    shuffle_postings,
    find_shared_spans,
    collect_spans_by_document,
)
from playmart.llm.text import TextBuffer
from playmart.sources.tables import create_literal_df
from tests.llm.corpora import collect_by_doc_id, create_documents_df, split_words


def make_word_postings_builder():
    return lambda batch: Postings.numbered(
        batch, *TextBuffer(batch["text"]).words().windows(1)
    )


@pytest.mark.parametrize("routing", [None, "several_hops"])
def test_shared_spans_cover_words_found_in_other_documents(
    spark, request, tangled, routing
):
    if routing:
        request.getfixturevalue(routing)
    doc_ids_by_word = defaultdict(set)
    for doc_id, text in tangled.items():
        for word in split_words(text):
            doc_ids_by_word[word].add(doc_id)
    expected = {
        doc_id: [
            pos
            for pos, w in enumerate(split_words(tangled[doc_id]))
            if doc_ids_by_word[w] != {doc_id}
        ]
        for doc_id in tangled
    }
    spans_df = find_shared_spans(
        Corpus(create_documents_df(spark, tangled, 9)).texts,
        make_word_postings_builder(),
        expected=20_000,
    )
    actual = collect_by_doc_id(collect_spans_by_document(spans_df), "starts", "ends")
    assert all(set(starts).isdisjoint(ends) for starts, ends in actual.values())
    assert {
        doc_id: [pos for span in zip(*actual.get(doc_id, ())) for pos in range(*span)]
        for doc_id in tangled
    } == expected


def test_hot_key_is_shuffled_once_per_chunk(spark):
    def combine_chunk(postings):
        shared_keys = SharedKeys(postings)
        return [np.empty(0)], shared_keys.replaced_by(
            shared_keys.postings.take(shared_keys.bounds[:-1])
        )

    texts_df = Corpus(
        create_documents_df(spark, dict.fromkeys(range(3000), "the"), 3)
    ).texts
    shuffled_df = shuffle_postings(
        texts_df,
        make_word_postings_builder(),
        combine_chunk,
        lambda postings: [postings.doc],
        ["doc_id"],
        3000,
    )
    assert shuffled_df.count() == 3


def test_task_output_is_independent_of_row_order(spark):
    def emit_first_doc_id(postings):
        return [postings.doc[:1]], postings

    for doc_ids in ([1, 2, 3], [3, 1, 2]):
        texts_df = Corpus(
            create_literal_df(
                spark, zip(doc_ids, "abc"), "doc_id bigint, text string"
            ).coalesce(1)
        ).texts
        assert shuffle_postings(
            texts_df,
            make_word_postings_builder(),
            emit_first_doc_id,
            lambda _: [[]],
            ["doc_id"],
            3,
        ).collect() == [(1,)]
