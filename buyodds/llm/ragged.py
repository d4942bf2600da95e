"""Ragged arrays, stored as flat values plus offsets (``bounds``): the start of each list and the end of the last."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each list."""
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(bounds)], pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to the longest list and at least one column wide."""
    values, bounds = flatten_lists(lists)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[owners(bounds), concat_ranges(0, lengths)] = values
    return matrix


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each with a total size below ``limit`` plus the size of its last item."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // limit
    split_points = [
        *np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(),
        len(sizes),
    ]
    return (slice(start, stop) for start, stop in pairwise(split_points))
