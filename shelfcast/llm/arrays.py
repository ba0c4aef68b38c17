"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.functions.hashing import GOLDEN_GAMMA, mix64


def hash_to_range(hashes: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Map each hash to an integer in `[0, limit)` using its upper 32 bits."""
    return ((hashes >> 32) * np.asarray(limit, np.uint64) >> 32).view(np.int64)


def rolling_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes. Each pass doubles the width covered."""
    window_hashes = mix64(hashes + np.uint64(seed)) if seed else hashes
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_hashes = mix64(
            window_hashes[:-step] * GOLDEN_GAMMA + window_hashes[step:]
        )
        current_size = current_size + step
    return window_hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def min_per_run(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the minimum of each element's run. The `run_starts` mask marks the first element of each run."""
    return np.minimum.reduceat(values, np.flatnonzero(run_starts))[
        np.cumsum(run_starts) - 1
    ]


def sort_within_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a copy of the values, sorted within each segment."""
    sorted_values = values.copy()
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        sorted_values[start:end].sort()
    return sorted_values


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last item, is less than `limit`."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists have length 0."""
    sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False), sizes


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
