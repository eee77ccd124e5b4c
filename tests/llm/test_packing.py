"""Tests for the sum-of-squares bin packing heuristic and lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.packing import Piece, SumOfSquaresPacker, pack_lengths, pack_sequences
from tests.llm.corpora import create_documents_df, tokenize_texts


def sum_of_squares_after_placement(
    counts: Counter, level: int, length: int, capacity: int
) -> int:
    updated_counts = counts + Counter([level + length]) - Counter([level])
    return sum(
        count**2
        for fill_level, count in updated_counts.items()
        if fill_level < capacity
    )


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(3)
    packer = SumOfSquaresPacker(20)
    for doc in range(2000):
        length = rng.choice([3, 7, 11, 12, 20, rng.randint(1, 20)])
        counts = Counter(
            {level: len(windows) for level, windows in packer.open.items()}
        )
        levels = [0, *(level for level in +counts if level + length <= 20)]
        assert packer.best_level(length) == min(
            levels,
            key=lambda x: (sum_of_squares_after_placement(counts, x, length, 20), -x),
        )
        packer.place(Piece(doc, 0, length))


def test_short_documents_are_not_split_without_gap_filling():
    lengths = random.Random(5).choices(range(1, 70), k=5000)
    windows = pack_lengths(lengths, 100, max_gap=100)
    assert sorted(piece for window in windows for piece in window) == [
        (doc, 0, n) for doc, n in enumerate(lengths)
    ]
    assert sum(lengths) > 0.99 * 100 * len(windows)


def test_gap_filling_leaves_one_partial_window():
    fill_levels = sorted(
        sum(piece.length for piece in window)
        for window in pack_lengths([60] * 99, 100, max_gap=0)
    )
    assert fill_levels == [40] + [100] * 59


@pytest.mark.parametrize("capacity", [1, 64, 2048])
def test_packing_round_trip_preserves_all_documents(spark, tangled, capacity):
    texts = dict(list(tangled.items())[-40:]) if capacity == 1 else tangled
    sequences = pack_sequences(
        create_documents_df(spark, texts),
        1,
        capacity=capacity,
        stream_text_bytes=50_000,
    ).collect()
    pieces_by_doc = defaultdict(dict)
    expected = tokenize_texts(texts, 1)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert (piece.offset, piece.doc_tokens) == (
                offset,
                len(expected[piece.doc_id]),
            ) and piece.length > 0
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[
                offset : offset + piece.length
            ]
            offset += piece.length
        assert offset == len(token_ids) == sequence.n_tokens <= capacity
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert {
        doc: [token for start in sorted(pieces) for token in pieces[start]]
        for doc, pieces in pieces_by_doc.items()
    } == expected


def test_sequences_are_independent_of_input_partitioning(spark, tangled):
    single_partition, multi_partition = (
        pack_sequences(
            create_documents_df(spark, tangled, n), 1, stream_text_bytes=50_000
        ).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)


def test_sequence_packing_query_on_sample_data(spark, sample_data, sample_texts):
    pieces = queries.sequence_packing(spark, sample_data).collect()
    token_ids = tokenize_texts(sample_texts, 1)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )
