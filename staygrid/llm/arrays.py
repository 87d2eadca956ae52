"""Ragged array helpers for tasks. Rows are stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the finaliser's two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts`, `lengths` and `step`."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def filter_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recompute the row offsets after filtering the values by `mask`."""
    return np.searchsorted(np.flatnonzero(mask), offsets)


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that may exceed `target_size` by less than one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    indices = pc.index_in(values.ravel(), pa.array(value_set)).fill_null(-1)
    return indices.to_numpy().reshape(values.shape)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an array column, treating null arrays as empty rows."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_binary_array(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column encoded by `to_binary_array`."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(column).to_numpy() // values.itemsize
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as raw bytes so that Spark can shuffle it without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
