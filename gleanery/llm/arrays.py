"""Array helpers for executor-side code. Ragged lists are stored as one flat array plus the length of each list."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the finalizer multipliers, and the increment (2^64 divided by the golden ratio).
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is a bijection."""
    values = values ^ (values >> 30)
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each item in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unique_per_list(
    items: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct items, their frequencies within the list, and the new list lengths."""
    items = items.copy()
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        items[start:end].sort()
    is_run_start = np.ones(len(items) + 1, bool)
    is_run_start[1:-1] = items[1:] != items[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        items[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )


def to_binary(items: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each list into a binary value. Spark transfers these far faster than arrays, which it copies per element."""
    offsets = pa.array(counts_to_offsets(counts) * items.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat items and list lengths. The column must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, np.diff(offsets) // items.itemsize
