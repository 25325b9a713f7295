"""Indexing helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*pair) for pair in pairwise([0, *boundaries.tolist(), len(values)])
        )


def iter_duplicate_key_groups(
    batch: pa.RecordBatch, key: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of two or more consecutive rows with the same `key`."""
    return (
        batch[run]
        for run in iter_run_slices(batch[key].to_numpy())
        if run.stop - run.start > 1
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding their last item, is below `limit`."""
    return iter_run_slices(lengths_to_offsets(sizes)[:-1] // limit)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique integers. Sorting is faster than ``np.unique``'s hashing."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_code_points(text: str) -> np.ndarray:
    """Convert `text` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_list_array(values: np.ndarray | pa.Array, lengths) -> pa.ListArray:
    """Split `values` into Arrow lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array over the buffer `data`, split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
