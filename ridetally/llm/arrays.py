"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position, one entry per position."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (left, right) pairs and their counts. Values must fit uint32."""
    right_bits = int(right.max(initial=0)).bit_length()
    key_dtype = (
        np.uint32
        if int(left.max(initial=1)).bit_length() + right_bits <= 32
        else np.uint64
    )
    keys = left.astype(key_dtype) << right_bits | right.astype(key_dtype, copy=False)
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    distinct = keys[starts].astype(np.int64)
    return (
        distinct >> right_bits,
        distinct & (1 << right_bits) - 1,
        np.diff(starts, append=len(keys)),
    )


def weighted_rows(
    table: np.ndarray, group_ids: np.ndarray, row_idx: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the group ID, weights and ``table`` rows for each run of equal group IDs."""
    weights = weights.astype(table.dtype)
    for start, stop in pairwise(
        [*np.flatnonzero(run_starts(group_ids)).tolist(), len(group_ids)]
    ):
        yield group_ids[start], weights[start:stop], table.take(
            row_idx[start:stop], axis=0
        )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose size, excluding the last item, fits ``limit``."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))
