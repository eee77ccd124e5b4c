"""Tests for the perfect hash and for line deduplication against its reference implementation."""

import numpy as np
import pytest

from playmart.llm.corpus import Corpus
from playmart.llm.line_dedup import LineIndex, drop_repeated_lines
from playmart.llm.perfect_hash import PerfectHash
from tests.llm.corpora import collect_by_doc_id, create_documents_df, deduplicate_lines


def cleaned(docs, **kwargs) -> dict:
    return collect_by_doc_id(
        drop_repeated_lines(docs, **kwargs), "text", "n_lines", "n_dropped"
    )


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[:2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.slots(keys + np.uint64(1)).max(initial=-1) < count
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


def test_dedup_key_normalization_and_minimum_length(spark):
    texts = {
        5: "Subscribe today\nsubscribe today\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\nonly here twice\nonly here twice",
        7: " SUBSCRIBE today\t\r\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé\nSubscribe  today\nsubscribe today\n",
        9: "subscribe today",
    }
    assert cleaned(create_documents_df(spark, texts)) == {
        5: (texts[5], 6, 0),
        7: ("ÉÉÉÉÉÉÉÉÉ\néééééééééé\nSubscribe  today\n", 7, 3),
        9: ("", 1, 1),
    }


def test_sharded_index_lookup_with_broadcast(spark, tangled):
    docs = create_documents_df(spark, tangled)
    index = LineIndex.build(Corpus(docs), shard_lines=20)
    assert index.shard_count > 10
    assert cleaned(docs, index=index) == deduplicate_lines(tangled)


def test_sharded_index_lookup_without_broadcast(spark, tangled, no_broadcasts):
    docs = create_documents_df(spark, tangled)
    index = LineIndex.build(Corpus(docs), min_documents=1, shard_lines=200)
    assert cleaned(docs, index=index) == deduplicate_lines(tangled)
    assert cleaned(create_documents_df(spark, {1: "a line that no other has"})) == {
        1: ("a line that no other has", 1, 0)
    }


def test_existing_index_deduplicates_new_documents(spark):
    index = LineIndex.build(
        Corpus(
            create_documents_df(
                spark,
                {1: "all rights reserved\nonly said once", 2: "All rights reserved"},
            )
        )
    )
    new_docs = create_documents_df(spark, {3: "only said once\nall rights reserved"})
    assert cleaned(new_docs, index=index) == {3: ("only said once", 2, 1)}
