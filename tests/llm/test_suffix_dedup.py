"""Tests for induced sorting against Python's sort, and byte-level deduplication against a brute-force reference."""

import hashlib
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest

from playmart.llm import queries, suffix_dedup
from playmart.llm.induced_sort import iter_suffixes_descending
from playmart.llm.scratch import BucketQueue, ScratchSpace
from playmart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    find_duplicate_positions,
    generate_corpus_with_duplicates,
)


def expected(texts, window=50) -> dict:
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    result = {}
    for doc_id, duplicate_positions in find_duplicate_positions(
        bytes_by_doc, window
    ).items():
        starts = sorted(
            pos for pos in duplicate_positions if pos - 1 not in duplicate_positions
        )
        ends = sorted(
            pos + 1 for pos in duplicate_positions if pos + 1 not in duplicate_positions
        )
        retained_bytes = bytes(
            byte
            for pos, byte in enumerate(bytes_by_doc[doc_id])
            if pos not in duplicate_positions
        )
        result[doc_id] = (
            retained_bytes,
            len(bytes_by_doc[doc_id]),
            list(zip(starts, ends)),
        )
    return result


@pytest.mark.parametrize("memory_bytes", [256, 4096, 2**20])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 20, 256])
def test_suffix_order_and_lcp_match_naive_sort(tmp_path, alphabet, memory_bytes):
    rng = np.random.default_rng(alphabet)
    for size, copies, max_lcp in [
        (0, 1, 5),
        (1, 1, 5),
        (2, 1, 5),
        (300, 1, 3),
        (600, 1, 50),
        (40, 9, 50),
        (7, 60, 1000),
    ]:
        text = np.tile(rng.integers(alphabet, size=size, dtype=np.uint8), copies)
        content = text.tobytes()
        suffix_order = sorted(
            range(len(content)), key=lambda start: content[start:], reverse=True
        )
        lcp = [
            min(max_lcp, len(commonprefix([content[a:], content[b:]])))
            for a, b in zip([len(text), *suffix_order], suffix_order)
        ]
        with ScratchSpace(str(tmp_path), memory_bytes) as scratch:
            actual = [
                pair
                for block in iter_suffixes_descending(text, max_lcp, scratch)
                for pair in zip(*block)
            ]
        assert actual == list(zip(suffix_order, lcp))


def test_sort_peak_memory_is_under_half_the_suffix_array_size(tmp_path):
    size, checksum = 1_500_000, 0
    with ScratchSpace(str(tmp_path), 2**18) as scratch:
        text = scratch.zeros(size, np.uint8)
        text[:] = np.random.default_rng(0).integers(4, size=size)
        tracemalloc.start()
        for starts, _ in iter_suffixes_descending(text, 50, scratch):
            assert text[starts[0] :][:40].tobytes() >= text[starts[-1] :][:40].tobytes()
            checksum += starts.sum()
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert checksum == size * (size - 1) // 2
    assert peak_bytes < 8 * size / 2
    assert not list(tmp_path.iterdir())


def test_bucket_queue_preserves_order_after_spill(tmp_path):
    with ScratchSpace(str(tmp_path), 64) as scratch:
        queue = BucketQueue(scratch)
        for start in range(0, 100, 5):
            queue.push(start % 2, np.arange(start, start + 5))
        assert np.concatenate(list(queue.drain(0))).tolist() == [
            x for x in range(100) if x % 10 < 5
        ]
        assert np.concatenate(list(queue.drain(1, True))).tolist() == [
            x for x in range(99, 0, -1) if x % 10 >= 5
        ]


@pytest.mark.parametrize(("window", "partitions"), [(50, 1), (50, 12), (9, 4), (1, 2)])
def test_dedup_matches_brute_force(spark, tangled, window, partitions):
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, tangled, partitions), window
    )
    assert collect_by_doc_id(deduped_df, "kept", "n_bytes", "spans") == expected(
        tangled, window
    )


def test_dedup_with_spills_skewed_anchors_and_no_broadcasts(spark, no_broadcasts):
    boilerplate_texts = {
        n: f"{n * 7919} all rights reserved, in every form {n % 7}" * 3
        for n in range(99)
    }
    texts = generate_corpus_with_duplicates(seed=5, count=40) | boilerplate_texts
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, texts, 6), 36, shard_bytes=2000, memory_bytes=4096
    )
    assert collect_by_doc_id(deduped_df, "kept", "n_bytes", "spans") == expected(
        texts, 36
    )


def test_shard_size_is_bounded_regardless_of_corpus_size(spark, monkeypatch):
    original_search = suffix_dedup._search_shard

    def search_with_size_check(batches, window, scratch):
        batches = list(batches)
        assert (
            sum(
                len(segment)
                for batch in batches
                for segment in batch["bytes"].to_pylist()
            )
            < 4 * 1000
        )
        return original_search(batches, window, scratch)

    monkeypatch.setattr(suffix_dedup, "_search_shard", search_with_size_check)
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(1500)]
    texts = {
        doc_id: f"{digest[:15]} {digests[doc_id // 2][12:]} {digest[:15]}"
        for doc_id, digest in enumerate(digests)
    }
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, texts), shard_bytes=1000
    )
    assert collect_by_doc_id(deduped_df, "kept", "n_bytes", "spans") == expected(
        texts, 50
    )


def test_dedup_handles_long_runs_of_repeated_bytes_and_lines(spark):
    texts = {
        1: "=" * 500_000,
        2: f"<{'=' * 70}>",
        3: "the same again\n" * 30_000,
        4: "<" + "the same again\n" * 4,
    }
    actual = collect_by_doc_id(
        remove_repeated_bytes(create_documents_df(spark, texts)), "kept"
    )
    assert actual == {1: texts[1].encode(), 2: b"<>", 3: texts[3].encode(), 4: b"<"}


def test_query_matches_reference_on_sample_data(spark, sample_data, sample_texts):
    assert collect_by_doc_id(
        queries.suffix_array_dedup(spark, sample_data),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (retained_bytes, size, spans) in expected(sample_texts).items()
    }
