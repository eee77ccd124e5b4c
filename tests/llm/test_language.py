"""Tests for language identification, covering held-out accuracy and texts whose language cannot be determined."""

import pytest

from playmart.llm import queries
from playmart.llm.language import fit_dictionaries, identify_languages
from playmart.llm.tables import documents
from playmart.sources.tables import create_literal_df
from tests.llm.corpora import collect_by_doc_id, create_documents_df

DICTIONARIES = {
    "en": b"the weather is fine and the children are playing in the garden",
    "de": "das wetter ist schön und die kinder spielen im garten".encode(),
}


def create_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, text string, lang string")


def test_held_out_accuracy_with_and_without_rejection(spark, large_data):
    predictions_df = queries.language_id(spark, large_data).filter(
        "held_out AND lang_pred != 'und'"
    )
    rows = predictions_df.join(
        documents(spark, large_data).select("doc_id", "lang"), "doc_id"
    ).collect()
    accepted = [row for row in rows if not row.rejected]
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) > 0.99 * len(rows) > 1500
    assert (
        sum(row.lang == row.lang_pred for row in accepted)
        > 0.995 * len(accepted)
        > 0.9 * len(rows)
    )


def test_handles_unambiguous_texts_ties_and_texts_without_letters(spark):
    texts = {
        1: "the children are playing",
        2: "DIE KINDER SPIELEN IM GARTEN",
        3: "語",
        4: "12 + 3",
        5: "",
        6: None,
    }
    actual = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), DICTIONARIES),
        "closest",
        "lang",
        "margin",
    )
    assert [actual[doc][:2] for doc in (1, 2)] == [("en", "en"), ("de", "de")]
    assert [actual[doc] for doc in (3, 4, 5, 6)] == [("en", "und", 0.0)] + 3 * [
        ("und", "und", 0.0)
    ]


def test_handles_one_or_zero_dictionaries(spark):
    docs = create_documents_df(spark, {1: "the children are playing", 2: "xyz"})
    predictions_df = identify_languages(docs, {"en": DICTIONARIES["en"]})
    assert collect_by_doc_id(predictions_df, "closest", "lang") == {
        1: ("en", "en"),
        2: ("en", "und"),
    }
    assert set(
        collect_by_doc_id(
            identify_languages(docs, {}), "closest", "lang", "margin"
        ).values()
    ) == {("und", "und", 0.0)}


def test_fit_skips_invalid_and_duplicate_rows(spark):
    rows = [(doc, "hello", "en") for doc in (1, 1, None)] + [
        (2, "hallo", None),
        (3, None, "de"),
        (4, "1", "fr"),
    ]
    assert fit_dictionaries(create_labelled_df(spark, rows)) == {"en": b"hello"}
    assert fit_dictionaries(create_labelled_df(spark, [])) == {}


def test_fit_builds_dictionary_for_language_with_one_distinct_row(spark):
    rows = [(1, "hello", "en"), (2, "hallo", "de"), (3, "salut", "fr")] * 500
    assert fit_dictionaries(create_labelled_df(spark, rows), 2) == {
        "de": b"hallo",
        "en": b"hello",
        "fr": b"salut",
    }


def test_boilerplate_header_does_not_dominate_dictionaries(spark):
    pages = {
        lang: "home | login | " * 8 + f"{content.decode()} " * 20
        for lang, content in DICTIONARIES.items()
    }
    rows = [
        (doc, f"{page}{doc}", lang) for doc in range(50) for lang, page in pages.items()
    ]
    dictionaries = fit_dictionaries(
        create_labelled_df(spark, rows), dictionary_bytes=2500
    )
    predictions_df = identify_languages(
        create_documents_df(
            spark, {1: "the children are playing", 2: "die kinder spielen"}
        ),
        dictionaries,
    )
    assert collect_by_doc_id(predictions_df, "lang") == {1: "en", 2: "de"}


def test_fit_limits_dictionary_size_and_language_count(spark):
    labelled_df = create_labelled_df(
        spark, [(doc, f"text number {doc} " * 50, f"l{doc % 3}") for doc in range(600)]
    )
    assert {
        len(content) for content in fit_dictionaries(labelled_df, 40, 1000).values()
    } == {1000}
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(labelled_df, max_languages=2)
