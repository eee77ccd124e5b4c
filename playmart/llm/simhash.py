"""SimHash fingerprints and an index for finding all fingerprints within a given Hamming distance.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

from playmart.llm.arrays import concat_ranges


def fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each span of features, setting each bit by a weighted majority vote of the feature hashes.

    Weights are integers, so identical spans get identical fingerprints regardless of position.
    """
    result = np.zeros((len(starts), 8), np.uint8)
    cumulative_votes = np.zeros((len(hashes) + 1, 8), np.int64)
    for byte_idx, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        signs = 2 * np.unpackbits(column[:, None], axis=1).view(np.int8) - 1
        np.cumsum(signs * weights[:, None], axis=0, out=cumulative_votes[1:])
        result[:, byte_idx] = np.packbits(
            cumulative_votes[ends] > cumulative_votes[starts], axis=1
        )[:, 0]
    return result.view(np.uint64).ravel()


class HammingIndex:
    """An index that splits fingerprints into ``blocks`` bit ranges, with one sorted table per block.

    Two fingerprints within ``radius`` differ by at most ``radius // blocks`` bits in at least one block. Probing every
    value within that distance of each query block therefore gives no false negatives.
    """

    def __init__(self, stored: np.ndarray, radius: int, blocks: int):
        if not 4 <= blocks <= 64:
            raise ValueError("A fingerprint is cut into 4 to 64 blocks.")
        self.stored = stored
        self.radius = radius
        self.tables = []
        bit_bounds = [64 * block // blocks for block in range(blocks + 1)]
        for low, high in zip(bit_bounds, bit_bounds[1:]):
            values = np.arange(2 ** (high - low), dtype=np.uint16)
            flip_masks = values[np.bitwise_count(values) <= radius // blocks]
            keys = _block(stored, low, high)
            order = np.argsort(keys)
            self.tables.append(
                (low, high, flip_masks, np.isin(values, keys), keys[order], order)
            )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, stored index) pairs within the Hamming radius."""
        pairs = []
        for low, high, flip_masks, is_present, keys, order in self.tables:
            probes = (_block(queries, low, high)[:, None] ^ flip_masks).ravel()
            hits = np.flatnonzero(is_present[probes])
            starts = np.searchsorted(keys, probes[hits])
            counts = np.searchsorted(keys, probes[hits], "right") - starts
            query_idx = np.repeat(hits // len(flip_masks), counts)
            stored_idx = order[concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self.stored[stored_idx])
                <= self.radius
            )
            pairs.append(
                query_idx[within_radius] * len(self.stored) + stored_idx[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.stored))


def _block(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> np.uint64(low) & np.uint64(2 ** (high - low) - 1)).astype(
        np.uint16
    )
