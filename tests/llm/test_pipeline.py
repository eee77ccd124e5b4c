"""Per-stage and end-to-end tests for the corpus pipeline on synthetic documents."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from playmart.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from playmart.sources.tables import create_literal_df
from playmart.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    generate_words,
    tokenize_texts,
)

FOOTER = "All rights reserved"
CLEAN_TEXTS = [" ".join(generate_words(random.Random(seed), 200)) for seed in range(5)]
BENCHMARK_ITEM = " ".join(generate_words(random.Random(99), 20))
TEXTS = {
    1: f"too short\n{FOOTER}",
    2: "buy it now " * 40,
    3: None,
    4: f"{CLEAN_TEXTS[0]}\n{FOOTER}",
    5: f"{CLEAN_TEXTS[1]}\n{FOOTER}",
    6: f"{CLEAN_TEXTS[1]} again",
    7: f"{CLEAN_TEXTS[2]} {BENCHMARK_ITEM}",
    8: CLEAN_TEXTS[3],
}
EXPECTED_RETAINED_TEXTS = {4: TEXTS[4], 5: CLEAN_TEXTS[1], 8: CLEAN_TEXTS[3]}


def write_input_tables(
    spark, data_dir, texts: list[tuple], benchmark_item: str = BENCHMARK_ITEM
) -> str:
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    create_literal_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(spark, [(1, benchmark_item)], BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    return write_input_tables(
        spark, tmp_path, [*TEXTS.items(), (8, TEXTS[8]), (None, CLEAN_TEXTS[4])]
    )


def test_each_stage_filters_documents_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    )
    input_dtypes, retained_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        retained_ids.append(sorted((row.doc_id for row in docs_df.collect()), key=str))
    assert retained_ids == [
        [4, 5, 6, 7, 8, 8, None],
        [4, 5, 6, 7, 8],
        [4, 5, 7, 8],
        [4, 5, 8],
    ]
    assert collect_by_doc_id(docs_df, "text", "n_chars", "row") == {
        doc_id: (text, len(text), "x")
        for doc_id, text in EXPECTED_RETAINED_TEXTS.items()
    }
    assert (
        corpus_pipeline.pack(spark, docs_df, folder).select("doc_id").distinct().count()
        == 3
    )


def test_run_packs_exactly_the_retained_documents(spark, folder):
    token_counts = Counter()
    for row in corpus_pipeline.run(spark, folder).collect():
        token_counts[row.doc_id] += len(row.ids) // 4
    assert token_counts == {
        doc_id: len(ids)
        for doc_id, ids in tokenize_texts(EXPECTED_RETAINED_TEXTS, 1).items()
    }


def test_benchmark_fragments_left_by_line_dedup_are_not_packed(spark, tmp_path):
    rng = random.Random(7)
    benchmark_item = "\n".join(
        " ".join(generate_words(rng, count)) for count in (12, 30, 4)
    )
    # Line dedup removes the item's middle line from document 2 because document 1 also contains it.
    # The item's first and last lines remain, since they are concatenated with text unique to document 2.
    texts = {
        1: f"{CLEAN_TEXTS[0]} {benchmark_item} {CLEAN_TEXTS[1]}",
        2: f"{CLEAN_TEXTS[2]} {benchmark_item} {CLEAN_TEXTS[3]}",
        3: CLEAN_TEXTS[4],
    }
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, list(texts.items()), benchmark_item)
    )
    assert {row.doc_id for row in packed_df.collect()} == {3}


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter(assert_true(col("doc_id") != 8, "stopped").isNull())

    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, folder, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    corpus_pipeline.main(["--data", folder, "--output", output_dir], spark)
    reported_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()[-5:]
    ]
    assert reported_counts == [
        [name, count] for (name, _), count in zip(stages, "75433")
    ]
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_pipeline(
            spark, write_input_tables(spark, tmp_path / "other", []), output_dir
        )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
