"""Arrays and queues that spill to disk when they exceed a task's memory budget."""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import numpy as np


class ScratchSpace(ExitStack):
    """Per-task scratch space that limits each array or queue to ``memory_bytes`` of memory.

    The rest spills to anonymous temporary files in ``folder``, which are deleted when this context or the task ends.
    Spilling is disabled if ``folder`` is None.
    """

    def __init__(self, folder: str | None, memory_bytes: int):
        super().__init__()
        self.folder = folder
        self.memory_bytes = memory_bytes
        # Processing a block needs about a dozen arrays at eight bytes per item.
        self.block_items = max(memory_bytes // 64, 2)

    def fits(self, size_bytes: int) -> bool:
        return self.folder is None or size_bytes <= self.memory_bytes

    def file(self) -> BinaryIO:
        return self.enter_context(tempfile.TemporaryFile(dir=self.folder))

    def zeros(self, size: int, kind: type) -> np.ndarray:
        if self.fits(size * np.dtype(kind).itemsize):
            return np.zeros(size, kind)
        return np.asarray(np.memmap(self.file(), kind, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        """Split ``range(size)`` into slices small enough to process in memory."""
        return [
            slice(start, min(start + self.block_items, size))
            for start in range(0, size, self.block_items)
        ]


class Spool:
    """An append-only array whose final length is not known in advance."""

    def __init__(self, scratch: ScratchSpace, kind: type):
        self._scratch, self._kind = scratch, kind
        self._held, self._file = bytearray(), None
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        self._held += values.astype(self._kind).tobytes()
        self.size += len(values)
        if not self._scratch.fits(len(self._held)):
            self._flush()

    def _flush(self) -> None:
        self._file = self._file or self._scratch.file()
        self._file.write(self._held)
        self._file.flush()
        self._held = bytearray()

    def array(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._held, self._kind)
        self._flush()
        return np.asarray(np.memmap(self._file, self._kind, "r"))


class BucketQueue:
    """A priority queue of 64-bit items with few distinct priorities. Each bucket keeps its runs in insertion order."""

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._file = None
        self._held_bytes = 0
        # Each run is either an in-memory array or an (offset, size) reference into the spill file.
        self._runs: dict[int, deque[np.ndarray | tuple[int, int]]] = defaultdict(deque)

    def push(self, bucket: int, items: np.ndarray) -> None:
        if self._scratch.fits(self._held_bytes + items.nbytes):
            self._held_bytes += items.nbytes
            self._runs[bucket].append(items.copy())
        else:
            self._file = self._file or self._scratch.file()
            self._runs[bucket].append(
                (self._file.seek(0, os.SEEK_END), self._file.write(items.tobytes()))
            )

    def drain(self, bucket: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield a bucket's items in blocks of whole runs, including any pushed during iteration."""
        runs = self._runs[bucket]
        while runs:
            block, size = [], 0
            while runs and size < self._scratch.block_items:
                block.append(
                    self._load(runs.pop())[::-1]
                    if newest_first
                    else self._load(runs.popleft())
                )
                size += len(block[-1])
            yield np.concatenate(block)

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._held_bytes -= run.nbytes
            return run
        self._file.seek(run[0])
        return np.frombuffer(self._file.read(run[1]), np.int64)

    def close(self) -> None:
        if self._file:
            self._file.close()
