"""Tests for tokenization and token store round trips."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries, tokenizing
from playmart.llm.files import coalesce_ranges
from playmart.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    load_reference_tokenizer,
    generate_words,
    tokenize_texts,
)

EDGE_CASE_FRAGMENTS = [
    "a",
    "Zb",
    "é",
    "à",
    "語",
    "7",
    ".",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "\x1c",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.encoder_for(tokenizer.to_str())


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_KNOWN_WORDS", 50)
    for seed in range(4):
        text = " ".join(generate_words(random.Random(seed), 2000))
        assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        other_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encode_texts(tokenizing.encoder_for(other_tokenizer.to_str()), texts)
        == expected
    )


def test_part_files_contain_all_tokens_in_doc_id_order(spark, tangled, tmp_path):
    write_token_store(create_documents_df(spark, tangled), str(tmp_path), end_id=2)
    (dictionary_path,) = tmp_path.glob("*.dict")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary_path.read_bytes())
    )
    compressed = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("part-*")))
    stored_ids = np.frombuffer(
        decompressor.stream_reader(compressed, read_across_frames=True).read(), "<u2"
    )
    expected = tokenize_texts(tangled, 2)
    assert stored_ids.tolist() == [
        token_id for token_ids in expected.values() for token_id in token_ids
    ]
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_by_doc_id(
        read_token_store(spark, str(tmp_path)), "start", "n_tokens", "ids"
    ) == {
        doc_id: (start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), start in zip(expected.items(), starts)
    }


def test_reading_one_document_requires_only_its_byte_range(spark, tangled, tmp_path):
    index_df = write_token_store(
        create_documents_df(spark, tangled), str(tmp_path), end_id=70_000
    )
    doc_id = sorted(tangled)[100]
    selected_df = index_df.filter(index_df.doc_id == doc_id)
    entry = selected_df.first()
    for path in tmp_path.glob("part-*"):
        doc_bytes = (
            path.read_bytes()[entry.offset :][: entry.length]
            if path.name == entry.file
            else b""
        )
        path.write_bytes(bytes(entry.offset) + doc_bytes)
    expected = np.array(
        tokenize_texts({doc_id: tangled[doc_id]}, 70_000)[doc_id], "<u4"
    ).tobytes()
    assert collect_by_doc_id(
        read_token_store(spark, str(tmp_path), selected_df), "ids"
    ) == {doc_id: expected}


def test_dictionary_improves_compression_of_short_documents(
    spark, sample_texts, tmp_path
):
    short_texts = {doc_id: text[:300] for doc_id, text in sample_texts.items()}
    size_with_dict = sum(
        collect_by_doc_id(
            write_token_store(
                create_documents_df(spark, short_texts), str(tmp_path), end_id=2
            ),
            "length",
        ).values()
    )
    size_without_dict = sum(
        len(zstandard.compress(np.array(token_ids, "<u2").tobytes()))
        for token_ids in tokenize_texts(short_texts, 2).values()
    )
    assert size_with_dict < 0.8 * size_without_dict


def test_store_rejects_overwrite_and_detects_dictionary_mismatch(spark, tmp_path):
    docs_df = create_documents_df(spark, {1: "some words"})
    store_dir = tmp_path / "store"
    copy_dir = tmp_path / "copy"
    index_df = write_token_store(docs_df, str(store_dir), end_id=2)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), end_id=2)
    copy_dir.mkdir()
    for path in store_dir.glob("*.*"):
        (copy_dir / path.name).write_bytes(
            b"another" if path.suffix == ".dict" else path.read_bytes()
        )
    with pytest.raises(Exception, match="is not the one"):
        read_token_store(spark, str(copy_dir), index_df).collect()


def test_coalesce_ranges_respects_file_boundaries_and_gap_and_size_limits():
    files = list("aaaaab")
    offsets = [0, 10, 25, 100, 110, 170]
    lengths = [10, 10, 5, 10, 60, 1]
    assert list(coalesce_ranges(files, offsets, lengths, max_gap=5, max_read=50)) == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_query_matches_reference_on_sample_data(spark, sample_data, sample_texts):
    expected = tokenize_texts(sample_texts, 2)
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_by_doc_id(
        queries.token_store_round_trip(spark, sample_data),
        "start",
        "n_tokens",
        "ids_crc32",
    ) == {
        doc_id: (start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), start in zip(expected.items(), starts)
    }
