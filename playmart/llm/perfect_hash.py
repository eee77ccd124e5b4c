"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1, using about 3.3 bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys are hashed into a
bit array. Those without a collision set their bit, and the rest move on to a smaller array at the next level. A key's
slot is the rank of its bit: the number of set bits before it.
"""

import numpy as np

from playmart.llm.arrays import sizes_to_bounds
from playmart.llm.hashing import mix64


class PerfectHash:
    """``bits`` holds the bit arrays of all levels as 64-bit words, and ``levels`` holds each level's size in bits."""

    def __init__(self, bits: np.ndarray, levels: list[int]):
        self.bits, self.levels = bits, levels
        self._set_before = sizes_to_bounds(np.bitwise_count(bits))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct 128-bit keys, given as rows of two 64-bit halves."""
        bitmaps = []
        while len(keys):
            if len(bitmaps) == 64:
                raise ValueError("The keys of a perfect hash must be distinct.")
            size = 64 * (len(keys) // 32 + 1)
            positions = _hash_to_slots(keys, len(bitmaps), size)
            bitmaps.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~bitmaps[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *bitmaps]), bitorder="little"
        ).view("<u8")
        return cls(bits, [len(bitmap) for bitmap in bitmaps])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original key set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, size in enumerate(self.levels):
            word_idx, bit_idx = np.divmod(
                bit_offset + _hash_to_slots(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word_idx] << (63 - bit_idx).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._set_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            bit_offset = bit_offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0], level) ^ keys[:, 1]) % np.uint64(size)).astype(
        np.int64
    )
