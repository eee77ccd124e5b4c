"""NumPy helpers for ragged arrays, represented as in Arrow by flat values and their offsets (``bounds``)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each flat value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def reduce_per_run(
    reduction: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every value in it. Runs must be non-empty."""
    return np.repeat(reduction.reduceat(values, bounds[:-1]), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list."""
    return np.diff(sizes_to_bounds(values)[bounds])


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every sliding window of ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span. Spans may overlap."""
    max_ends = np.zeros(size, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends) > np.arange(size)


def find_consecutive_spans(
    groups: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent rows with the same group and consecutive positions into (group, start, end) spans."""
    bounds = run_bounds(run_start_mask(groups, positions - np.arange(len(positions))))
    starts = positions[bounds[:-1]]
    return groups[bounds[:-1]], starts, starts + np.diff(bounds)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list column, treating nulls as empty lists."""
    return lists.flatten().to_numpy(), list_sizes(lists)


def list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def nested(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def bytes_to_arrow(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string column from flat bytes and offsets."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )
