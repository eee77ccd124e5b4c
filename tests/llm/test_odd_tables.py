"""Tests for every operator on empty tables, null or duplicate IDs, very large texts and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playmart.llm.decontamination import find_contamination
from playmart.llm.jaccard import find_near_duplicate_components
from playmart.llm.language import identify_languages
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.packing import pack_sequences, build_piece_manifest
from playmart.llm.repetition import evaluate_repetition
from playmart.llm.substring_dedup import remove_repeats
from playmart.llm.suffix_dedup import remove_repeated_bytes
from playmart.llm.tables import BENCHMARK_SCHEMA
from playmart.llm.token_store import read_token_store, write_token_store
from playmart.llm.warc import read_warc, write_warc
from playmart.sources.tables import create_literal_df
from playmart.workspace import new_folder_path
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_words, tokenize_texts

TEXT = " ".join(f"w{i}" for i in range(60))
HUGE_TEXT = " ".join(generate_words(random.Random(10), 200_000))
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "a lesser text"),
    (None, TEXT),
    (2, None),
    (3, HUGE_TEXT),
    (4, HUGE_TEXT),
]


def token_counts(docs):
    path = new_folder_path(docs.sparkSession, "store")
    write_token_store(docs, path, 2)
    return read_token_store(docs.sparkSession, path).select("doc_id", "n_tokens")


def packed_counts(docs):
    return (
        build_piece_manifest(pack_sequences(docs, 1))
        .groupBy("doc_id")
        .agg(F.sum("length"))
    )


def archived(docs):
    path = new_folder_path(docs.sparkSession, "warc")
    write_warc(
        docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"}).withColumn(
            "url", lit("u")
        ),
        path,
    )
    return read_warc(docs.sparkSession, path).select("page_id", "refers_to")


def contaminated(docs):
    benchmark_df = create_literal_df(docs.sparkSession, [(1, TEXT)], BENCHMARK_SCHEMA)
    return find_contamination(docs, benchmark_df).select("doc_id", "contaminated")


def build_expected_per_row(
    text_result, short_result, null_result, huge_result
) -> list[tuple]:
    return [
        (
            doc,
            {TEXT: text_result, None: null_result, HUGE_TEXT: huge_result}.get(
                text, short_result
            ),
        )
        for doc, text in ROWS
    ]


def build_expected_per_document(*values) -> list[tuple]:
    return list(enumerate(values, 1))


def sizes() -> list[tuple]:
    return build_expected_per_document(
        *map(
            len,
            tokenize_texts({1: TEXT, 2: None, 3: HUGE_TEXT, 4: HUGE_TEXT}, 1).values(),
        )
    )


CASES = {
    "token store": (token_counts, sizes),
    "packing": (packed_counts, sizes),
    "archive": (archived, lambda: build_expected_per_document(None, None, 4, None)),
    "lines": (
        lambda docs: drop_repeated_lines(docs)["doc_id", "n_dropped"],
        lambda: build_expected_per_document(0, 0, 0, 1),
    ),
    "near duplicates": (
        lambda docs: find_near_duplicate_components(docs)["doc_id", "component_id"],
        lambda: build_expected_per_document(1, 2, 3, 3),
    ),
    "passages": (
        lambda docs: remove_repeats(docs)["doc_id", "n_removed"],
        lambda: build_expected_per_document(0, 0, 0, 200_000),
    ),
    "bytes": (
        lambda docs: remove_repeated_bytes(docs).selectExpr("doc_id", "length(kept)"),
        lambda: build_expected_per_document(len(TEXT), 0, len(HUGE_TEXT.encode()), 0),
    ),
    "rules": (
        lambda docs: evaluate_repetition(docs)["doc_id", "n_words"],
        lambda: build_expected_per_row(60, 3, 0, 200_000),
    ),
    "language": (
        lambda docs: identify_languages(docs, {"en": TEXT.encode()})[
            "doc_id", "closest"
        ],
        lambda: build_expected_per_row("en", "en", "und", "en"),
    ),
    "benchmark": (
        contaminated,
        lambda: build_expected_per_row(True, False, False, False),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, build_expected = CASES[name]
    docs = create_literal_df(spark, ROWS, "doc_id int, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    )
    assert sorted(map(tuple, operator(docs).collect()), key=str) == sorted(
        build_expected(), key=str
    )


@pytest.mark.parametrize("name", CASES)
def test_handles_empty_input(spark, name):
    assert (
        CASES[name][0](
            create_literal_df(spark, [], "doc_id bigint, text string")
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", CASES)
def test_handles_only_null_and_invalid_utf8_texts(spark, name):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, NULL), (3, string(x'61FF20E2')) AS docs(doc_id, text)"
    )
    assert sorted(row[0] for row in CASES[name][0](docs).collect()) == [1, 2, 3]
