"""External-memory induced suffix sorting (SA-IS) of one shard, with longest common prefix (LCP) lengths.

See Nong et al., "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011), and Bingmann et al.,
"Inducing Suffix and LCP Arrays in External Memory" (2016).

A suffix is S-type if it is smaller than the next suffix and L-type if it is larger. An LMS (leftmost S-type, or S*)
suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending scan pops suffixes
from a priority queue and pushes their L-type predecessors; a descending scan does the same for S-type predecessors.
LMS suffixes are sorted by naming the LMS substrings and recursively sorting the suffixes of the reduced string. Scans
process blocks of (start, LCP) tuples, each packed into one integer. Queues and arrays spill to disk according to the
``ScratchSpace`` limits.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

from playmart.llm.arrays import run_start_mask
from playmart.llm.scratch import BucketQueue, ScratchSpace, Spool

SuffixBlocks = Iterator[tuple[np.ndarray, np.ndarray]]

_LCP_BITS = 16
_MAX_LCP = 2**_LCP_BITS - 1
_EMPTY_ARRAY = np.empty(0, np.int64)


def iter_suffixes_descending(
    text: np.ndarray, max_lcp: int, scratch: ScratchSpace
) -> SuffixBlocks:
    """Yield (starts, lcp) blocks for all suffixes of ``text`` in descending order.

    ``lcp`` is the length of the prefix each suffix shares with the previous one, capped at ``max_lcp``.
    """
    if not 0 < max_lcp <= _MAX_LCP:
        raise ValueError(f"The depth must be from 1 to {_MAX_LCP}.")
    if len(text):
        level = _RecursionLevel(text, scratch)
        yield from level.induce(level.sorted_stars(max_lcp), max_lcp)


def compute_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes by direct comparison, capped at ``limit``."""
    limit = np.minimum(limit, len(text) - np.maximum(left, right))
    lcp, active, num_compared = (
        np.zeros(len(left), np.int64),
        np.flatnonzero(limit > 0),
        0,
    )
    while len(active):
        # Most pairs differ immediately, so a longer lookahead pays off as fewer pairs remain.
        offsets = num_compared + np.arange(
            min(num_compared + 1, max(8, 2**16 // len(active)))
        )
        lookahead = [
            text.take(side[active] + offsets[:, None], mode="clip")
            for side in (left, right)
        ]
        lcp[active] += np.logical_and.accumulate(lookahead[0] == lookahead[1]).sum(
            axis=0
        )
        num_compared += len(offsets)
        active = active[(lcp[active] == num_compared) & (limit[active] > num_compared)]
    return np.minimum(lcp, limit)


class _RecursionLevel:
    """One SA-IS recursion level: a text, its suffix types and its symbol buckets."""

    def __init__(self, text: np.ndarray, scratch: ScratchSpace):
        self.text, self.scratch = text, scratch
        self.is_small = scratch.zeros(len(text), bool)
        for block in reversed(scratch.blocks(len(text) - 1)):
            symbols = text[block]
            next_symbols = text[block.start + 1 : block.stop + 1]
            # A run of equal symbols takes its type from the next mismatch, or else from the suffix after the block.
            mismatches = np.append(
                np.flatnonzero(symbols != next_symbols), len(symbols)
            )
            is_s_type = np.append(symbols < next_symbols, self.is_small[block.stop])[
                mismatches
            ]
            self.is_small[block] = np.repeat(
                is_s_type, np.diff(mismatches, prepend=-1)
            )[:-1]
        lms_positions = Spool(scratch, np.int64)
        for block in scratch.blocks(len(text) - 1):
            precedes_lms = (
                ~self.is_small[block] & self.is_small[block.start + 1 : block.stop + 1]
            )
            lms_positions.append(block.start + 1 + np.flatnonzero(precedes_lms))
        self.stars = lms_positions.array()
        # Each sampled symbol gets its own bucket, which is streamed. The symbols in between are rare and fit in memory.
        sample_size = max(
            min(len(text) // 256 + 1, 64), 4 * len(text) // scratch.block_items
        )
        sampled = text[
            np.random.default_rng(0).integers(len(text), size=sample_size)
        ].astype(np.int64)
        self.borders = np.unique(
            [*sampled, *(sampled + 1), text.min(), int(text.max()) + 1]
        )

    def sorted_stars(self, max_lcp: int) -> SuffixBlocks:
        """Yield the LMS suffixes in descending order, with LCP lengths within each block."""
        count = len(self.stars)
        names = self.scratch.zeros(count, np.int32 if count < 2**31 else np.int64)
        substring_order = Spool(self.scratch, np.int64)
        name = count
        previous_index = count - 1
        unsorted_blocks = (
            (self.stars[block], np.zeros_like(self.stars[block]))
            for block in self.scratch.blocks(count)
        )
        for starts, _ in self.induce(unsorted_blocks, 0):
            starts = starts[
                self.is_small[starts] & ~self.is_small[starts - 1] & (starts > 0)
            ]
            if len(starts):
                lms_indices = np.searchsorted(self.stars, starts)
                is_new = ~self._same_stretch(
                    lms_indices, np.append(previous_index, lms_indices[:-1])
                )
                names[lms_indices] = name - np.cumsum(is_new)
                name = name - is_new.sum()
                previous_index = lms_indices[-1]
                substring_order.append(lms_indices)
        if name:
            sorted_blocks = iter_suffixes_descending(names, max_lcp, self.scratch)
        else:
            sorted_indices = substring_order.array()
            sorted_blocks = (
                (sorted_indices[block], 0) for block in self.scratch.blocks(count)
            )
        for lms_indices, reduced_lcp in sorted_blocks:
            starts = self.stars[lms_indices]
            # Shared names give a lower bound on the LCP, so only the symbols beyond it are compared.
            known_lcp = np.minimum(
                self.stars[lms_indices + reduced_lcp] - starts, max_lcp
            )[1:]
            extra_lcp = compute_lcp(
                self.text,
                starts[1:] + known_lcp,
                starts[:-1] + known_lcp,
                max_lcp - known_lcp,
            )
            yield starts, np.append(0, known_lcp + extra_lcp)

    def _same_stretch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of LMS substrings is equal. The last LMS substring never compares equal."""
        starts = [self.stars[side] for side in (left, right)]
        lengths = [
            self.stars.take(side + 1, mode="clip") - start + 1
            for side, start in zip((left, right), starts)
        ]
        comparable = (lengths[0] == lengths[1]) & (lengths[0] > 1)
        return comparable & (
            compute_lcp(self.text, *starts, lengths[0] * comparable) == lengths[0]
        )

    def induce(self, lms_blocks: SuffixBlocks, max_lcp: int) -> SuffixBlocks:
        """Induce all suffixes in descending order. The output is only as sorted as the input LMS suffixes."""
        seeds = BucketQueue(self.scratch)
        l_type_queue = BucketQueue(self.scratch)
        for starts, lcp in lms_blocks:
            order = self._by_symbol(starts)
            self._push(seeds, starts[order], lcp[order])
        for starts, lcp in self._scan(seeds, True, max_lcp):
            is_l_type = ~self.is_small[starts]
            self._push(l_type_queue, starts[is_l_type], lcp[is_l_type])
        yield from self._scan(l_type_queue, False, max_lcp)

    def _scan(self, seeds: BucketQueue, ascending: bool, max_lcp: int) -> SuffixBlocks:
        """Merge the seeds with the suffixes that they induce, bucket by bucket."""
        queue = BucketQueue(self.scratch)
        previous_start = len(self.text)
        if ascending:
            self._push(queue, np.array([len(self.text) - 1]), np.array([0]))
        for bucket in range(len(self.borders) - 1)[:: 1 if ascending else -1]:
            low, high = self.borders[bucket : bucket + 2]
            blocks = chain(
                queue.drain(bucket),
                map(_realign_reversed_lcp, seeds.drain(bucket, newest_first=True)),
            )
            for items in (
                blocks
                if high - low == 1
                else self._settle(queue, seeds, bucket, ascending)
            ):
                starts, lcp = items >> _LCP_BITS, items & _MAX_LCP
                if max_lcp:
                    # A run's first tuple is pushed with LCP 0 because its neighbour is not yet known. Compute it here.
                    run_starts = np.flatnonzero(lcp == 0)
                    lcp[run_starts] = compute_lcp(
                        self.text,
                        starts[run_starts],
                        np.append(previous_start, starts)[run_starts],
                        max_lcp,
                    )
                    previous_start = starts[-1]
                yield starts, lcp
                parents = self._parents(starts, ascending)
                if high - low > 1:
                    symbols = self.text[starts[parents] - 1]
                    parents = parents[(symbols < low) | (symbols >= high)]
                parents = parents[self._by_symbol(starts[parents] - 1)]
                children = starts[parents] - 1
                child_lcp = np.zeros(len(parents), np.int64)
                if max_lcp:
                    # The LCP of adjacent suffixes with the same first symbol is 1 plus the LCP of their parents.
                    repeats = np.flatnonzero(~run_start_mask(self.text[children]))
                    parent_lcp = _range_minima(
                        lcp.astype(np.uint16),
                        parents[repeats - 1] + 1,
                        parents[repeats] + 1,
                    )
                    child_lcp[repeats] = np.minimum(parent_lcp + 1, max_lcp)
                self._push(queue, children, child_lcp)
        queue.close()
        seeds.close()

    def _settle(
        self, queue: BucketQueue, seeds: BucketQueue, bucket: int, ascending: bool
    ) -> list[np.ndarray]:
        """Sort a bucket of several rare symbols in memory, including the suffixes it induces into itself."""
        low, high = self.borders[bucket : bucket + 2]
        induced = np.concatenate([_EMPTY_ARRAY, *queue.drain(bucket)])
        seeded = np.concatenate(
            [
                _EMPTY_ARRAY,
                *map(_realign_reversed_lcp, seeds.drain(bucket, newest_first=True)),
            ]
        )

        def merge_by_symbol(*parts: np.ndarray) -> np.ndarray:
            items = np.concatenate(parts)
            symbols = self.text[items >> _LCP_BITS]
            return items[
                _stable_argsort(symbols - low if ascending else high - symbols)
            ]

        def filter_local_parents(items: np.ndarray) -> np.ndarray:
            symbols = self.text[(items >> _LCP_BITS) - 1]
            items = items[(symbols >= low) & (symbols < high)]
            return items[self._parents(items >> _LCP_BITS, ascending)]

        # Iterate to a fixed point, re-sorting only the few suffixes that induce into this bucket.
        induced_parents = filter_local_parents(induced)
        seed_parents = filter_local_parents(seeded)
        children = _EMPTY_ARRAY
        while len(
            parents := filter_local_parents(
                merge_by_symbol(induced_parents, children, seed_parents)
            )
        ) > len(children):
            children = (parents >> _LCP_BITS) - 1 << _LCP_BITS
        return (
            [merge_by_symbol(induced, children, seeded)]
            if len(induced) + len(seeded)
            else []
        )

    def _parents(self, starts: np.ndarray, ascending: bool) -> np.ndarray:
        """Return the indices of suffixes whose predecessor is L-type (ascending scan) or S-type (descending scan)."""
        return np.flatnonzero((self.is_small[starts - 1] != ascending) & (starts > 0))

    def _by_symbol(self, starts: np.ndarray) -> np.ndarray:
        return _stable_argsort(self.text[starts])

    def _push(self, queue: BucketQueue, starts: np.ndarray, lcp: np.ndarray) -> None:
        """Push suffixes to their buckets. They must already be sorted by first symbol."""
        items = starts << _LCP_BITS | lcp
        bounds = np.searchsorted(self.text[starts].astype(np.int64), self.borders)
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            queue.push(bucket, items[bounds[bucket] : bounds[bucket + 1]])


def _realign_reversed_lcp(items: np.ndarray) -> np.ndarray:
    """Shift the LCP values of reversed tuples by one so that each refers to the preceding tuple again."""
    return items & ~_MAX_LCP | np.append(0, items[:-1] & _MAX_LCP)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative keys, using NumPy's much faster sort on packed integers."""
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table, covering each range with two power-of-two windows."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        np.minimum(
            table[level, : -(2**level)],
            table[level, 2**level :],
            out=table[level + 1, : -(2**level)],
        )
    return np.minimum(
        table[levels, starts], table[levels, ends - (1 << levels)]
    ).astype(np.int64)
