"""Vectorized 64-bit hashing of words and sliding windows."""

import numpy as np

from playmart.llm.arrays import sizes_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit values. Different seeds give uncorrelated results."""
    mixed = values + np.uint64(int(_GOLDEN_GAMMA) * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, chunk_counts) << 3
    chunk_sizes = np.minimum(np.repeat(lengths, chunk_counts) - offsets, 8)
    chunks = (
        _sliding_uint64(data)[np.repeat(starts, chunk_counts) + offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    hash_sums = np.add.reduceat(
        mix64(chunks + offsets.view(np.uint64) * _GOLDEN_GAMMA),
        sizes_to_bounds(chunk_counts)[:-1],
    )
    return mix64(hash_sums + lengths.view(np.uint64))


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` items by repeated doubling, given hashes of ``current_width`` windows."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a cheap hash of every window of ``width`` bytes. Use only where collisions cannot affect correctness."""
    current_width = min(width, 8)
    hashes = (
        _sliding_uint64(data)[: max(len(data) - current_width + 1, 0)]
        & _LOW_BYTE_MASKS[current_width]
    ) * _GOLDEN_GAMMA
    hashes ^= hashes >> 29
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * (_MIX_MULTIPLIER_1 + np.uint64(2 * current_width))
            ^ hashes[step:]
        )
        current_width = current_width + step
    return hashes * _MIX_MULTIPLIER_2


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
