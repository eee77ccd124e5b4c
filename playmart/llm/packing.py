"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm balances the number of open
bins across fill levels, so the next item is likely to fill some bin exactly, whatever its length.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr, inline, lit, pmod, xxhash64

from playmart.llm.arrays import sizes_to_bounds, bytes_to_arrow, nested, parent_indices
from playmart.llm.corpus import Corpus, group_round_robin
from playmart.llm.hashing import mix64
from playmart.llm.text import TextBuffer, slice_batches
from playmart.llm.tokenizing import ENCODE_BYTES, Encoding, replace_invalid_utf8

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


class SumOfSquaresPacker:
    """An online bin packer. ``counts[level]`` is the number of open bins that hold ``level`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity, np.int32)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.full: list[list[Piece]] = []

    def best_level(self, length: int) -> int:
        """Return the fill level of the bin to add to (0 for a new bin) that minimizes the sum of squared counts.

        Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, 2**30)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.counts[length:] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> None:
        level = self.best_level(piece.length)
        target_bin = []
        if level:
            target_bin = self.open[level].pop()
            self.counts[level] -= 1
        target_bin.append(piece)
        level += piece.length
        if level == self.capacity:
            self.full.append(target_bin)
        else:
            self.open[level].append(target_bin)
            self.counts[level] += 1

    def finish(self, max_gap: int) -> list[list[Piece]]:
        """Fill gaps larger than ``max_gap``, fullest bin first, by splitting up the emptiest bins. Return all bins."""
        bins = [
            open_bin
            for level in sorted(self.open, reverse=True)
            for open_bin in self.open[level]
        ]
        for i, open_bin in enumerate(bins):
            gap = self.capacity - sum(piece.length for piece in open_bin)
            while gap > max_gap and i < len(bins) - 1:
                doc_idx, start, length = bins[-1].pop()
                open_bin.append(Piece(doc_idx, start, min(length, gap)))
                if length > gap:
                    bins[-1].append(Piece(doc_idx, start + gap, length - gap))
                elif not bins[-1]:
                    bins.pop()
                gap -= open_bin[-1].length
        return self.full + bins


def pack_lengths(lengths: list[int], capacity: int, max_gap: int) -> list[list[Piece]]:
    """Pack documents of the given lengths in order. Long documents are split into full bins plus a remainder."""
    packer = SumOfSquaresPacker(capacity)
    for doc_idx, length in enumerate(lengths):
        for start in range(0, length, capacity):
            packer.place(Piece(doc_idx, start, min(capacity, length - start)))
    return packer.finish(max_gap)


def pack_sequences(
    docs: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 2048,
    max_gap: int = 32,
    stream_text_bytes: int = 2**24,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Each output row is one sequence: its unpadded ``ids`` as little-endian unsigned 32-bit integers, and the ``pieces``
    it consists of. A piece covers ``length`` ids from ``start`` in its document, placed at ``offset`` in the sequence.

    Documents are hash-partitioned by doc_id into streams of about ``stream_text_bytes``, each packed independently, so
    the result does not depend on input partitioning or task retries. A document is split only if it is longer than a
    sequence, or to fill a gap larger than ``max_gap`` at the end of its stream. Set ``max_gap`` to ``capacity`` to
    disable gap filling.

    A null or empty text is encoded as just ``end_id``, and empty input returns no sequences. See ``Corpus`` for how
    null and duplicate doc_ids are handled. Other columns are ignored.
    """
    corpus = Corpus(docs)
    encoding = Encoding.load(corpus.spark, tokenizer_path, end_id)
    # Include per-document overhead, since even an empty document takes a row and a piece.
    n_streams = (corpus.text_bytes + 64 * corpus.count) // stream_text_bytes + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, bounds = encoding.encode(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], bytes_to_arrow(ids, bounds * ids.itemsize)],
                ["doc_id", "ids"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_stream(
            pa.concat_batches(list(batches)), encoding.id_type, capacity, max_gap
        )

    encoded = replace_invalid_utf8(corpus.texts).mapInArrow(
        encode, "doc_id bigint, ids binary"
    )
    with_stream = encoded.withColumn(
        "stream", pmod(xxhash64("doc_id"), lit(n_streams)).cast("int")
    )
    return group_round_robin(with_stream, "stream", n_streams).applyInArrow(
        pack, SEQUENCES_SCHEMA
    )


def _pack_stream(
    batch: pa.RecordBatch, id_type: np.dtype, capacity: int, max_gap: int
) -> Iterator[pa.RecordBatch]:
    encoded = TextBuffer(batch["ids"])
    order = np.argsort(mix64(batch["doc_id"].to_numpy().view(np.uint64)))
    ids = np.frombuffer(encoded.data, id_type)
    doc_ids = batch["doc_id"].to_numpy()[order]
    doc_starts = encoded.bounds[order] // ids.itemsize
    doc_lengths = np.diff(encoded.bounds)[order] // ids.itemsize
    sequences = pack_lengths(doc_lengths.tolist(), capacity, max_gap)
    chunk_size = max(2**20 // capacity, 1)
    for chunk_start in range(0, len(sequences), chunk_size):
        chunk = sequences[chunk_start : chunk_start + chunk_size]
        n_pieces = np.fromiter(map(len, chunk), np.int64)
        doc_idx, start, length = np.array(
            [piece for sequence in chunk for piece in sequence]
        ).T
        piece_bounds = sizes_to_bounds(length)
        bounds = piece_bounds[sizes_to_bounds(n_pieces)]
        pieces = [
            doc_ids[doc_idx],
            start,
            length,
            doc_lengths[doc_idx],
            piece_bounds[:-1] - bounds[parent_indices(n_pieces)],
        ]
        packed_ids = np.concatenate(
            [ids[i : i + n] for i, n in zip(doc_starts[doc_idx] + start, length)],
            dtype="<u4",
        )
        yield pa.record_batch(
            {
                "sequence_id": (batch["stream"][0].as_py() << 32)
                + chunk_start
                + np.arange(len(chunk)),
                "n_tokens": np.diff(bounds),
                "ids": bytes_to_arrow(packed_ids, 4 * bounds),
                "pieces": nested(
                    pa.StructArray.from_arrays(pieces, _PIECE_FIELDS),
                    sizes_to_bounds(n_pieces),
                ),
            }
        )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's token ``ids`` and their CRC-32 checksum."""
    token_ids = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", token_ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
