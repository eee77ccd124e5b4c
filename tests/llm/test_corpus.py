"""Tests for joining per-document results to the corpus and sampling excerpts."""

import pytest
from pyspark.sql.functions import lit

from playmart.llm import corpus
from playmart.operators.joins import BROADCAST_SETTING
from tests.llm.corpora import collect_by_doc_id, create_documents_df
from tests.support import get_executed_plan, create_session


@pytest.mark.parametrize(
    ("finding", "join"),
    [
        ("id", "BroadcastHashJoin"),
        ("sequence(id, id + 2)", "BroadcastHashJoin"),
        ("sequence(id, id + 2000)", "ShuffledHashJoin"),
        ("repeat('x', 20000)", "ShuffledHashJoin"),
    ],
)
def test_join_strategy_accounts_for_row_size(spark, finding, join):
    session = create_session(spark, {BROADCAST_SETTING: 100_000})
    results_df = session.range(10).selectExpr("id AS doc_id", f"{finding} AS finding")
    assert join in get_executed_plan(
        corpus.join_by_doc_id(
            create_documents_df(session, {1: "a", 2: "b"}), results_df
        )
    )


def test_excerpts_are_sampled_across_entire_text(spark):
    texts = {doc: f"{'a' * 100}{'é' * 100}{'z' * 100}{doc}" for doc in range(200)} | {
        200: "short",
        201: "",
        202: None,
    }
    excerpts = collect_by_doc_id(
        create_documents_df(spark, texts).withColumn(
            "text", corpus.sample_excerpt(lit(10))
        ),
        "text",
    )
    assert [excerpts.pop(doc) for doc in (200, 201, 202)] == ["short", "", None]
    assert all(
        len(excerpt) == 10 and excerpt in texts[doc]
        for doc, excerpt in excerpts.items()
    )
    assert {"a" * 10, "é" * 10, "z" * 10} <= set(excerpts.values())
