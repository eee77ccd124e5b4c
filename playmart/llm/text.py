"""Text batches as contiguous UTF-8 buffers, so tasks can use vectorized operations instead of Python strings."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    sizes_to_bounds,
    bytes_to_arrow,
    parent_indices,
    concat_ranges,
    run_bounds,
    run_start_mask,
    segment_sums,
)
from playmart.llm.hashing import hash_spans, hash_windows

# Intermediate arrays use tens of bytes per byte of text. At this slice size they fit in the CPU caches.
SLICE_BYTES = 2**19


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, more: np.ndarray | int = 0
) -> Iterator[tuple[int, int]]:
    """Split a column into (offset, length) slices of about ``target_bytes``, counting ``more`` extra bytes per row."""
    starts = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy() + more)[
        :-1
    ]
    bounds = run_bounds(run_start_mask(starts // target_bytes))
    return zip(bounds[:-1].tolist(), np.diff(bounds).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each, to bound a task's memory usage."""
    for batch in batches:
        for offset, length in slice_bounds(batch["text"], target_bytes):
            yield batch.slice(offset, length)


class TextBuffer:
    """A batch of texts in a single byte buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the bytes of each span."""
        return bytes_to_arrow(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_bounds(ends - starts),
        )

    def words(self, word_mask: np.ndarray | None = None) -> "Words":
        """Split the texts into maximal runs of ``word_mask`` bytes. By default, split on ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """Words as byte spans. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as small, collision-free integers. The codes are valid only within this batch."""
        return (
            self.texts.cut(self.starts, self.ends)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word windows that lie within one text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            hash_windows(self.hashes(), width)[concat_ranges(self.bounds[:-1], counts)],
            counts,
        )

    def joined(self, keep_mask: np.ndarray) -> pa.StringArray:
        """For each text, join the words selected by ``keep_mask`` with single spaces."""
        rows = parent_indices(self.counts)[keep_mask]
        starts = self.starts[keep_mask]
        needs_space = np.append(rows[1:] == rows[:-1], False)[: len(rows)]
        sizes = self.ends[keep_mask] - starts + needs_space
        data = self.texts.data[concat_ranges(starts, sizes)]
        word_bounds = sizes_to_bounds(sizes)
        data[word_bounds[1:][needs_space] - 1] = 0x20
        return bytes_to_arrow(
            data,
            word_bounds[sizes_to_bounds(segment_sums(keep_mask, self.bounds))],
            pa.string(),
        )
