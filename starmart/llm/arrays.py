"""NumPy helpers for ragged arrays and 64-bit hashes.

A ragged array is one flat array plus its *offsets*: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges, each with a total weight below ``limit`` when its last row is excluded."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    result[nonempty_rows] = ufunc.reduceat(values, offsets[nonempty_rows])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of bytes. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row, so Spark can transfer it without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`to_binary_column`, but encode non-negative integers as varints.

    Each byte holds seven bits of the value, so small values take fewer bytes.
    """
    lengths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_column(data, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`encode_varints` into a flat array of integers."""
    data, _ = flatten_bytes(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - offset_from_end] & 127
        )
    return values


class HashIndex:
    """A lookup index over a sorted array of distinct hashes, bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray) -> None:
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._first = lengths_to_offsets(
            np.bincount(self._slots(hashes), minlength=2**prefix_bits)
        ).astype(np.int32)

    def find(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        positions = self._first[self._slots(query_hashes)].astype(np.int64)
        candidates = self._hashes[positions]
        pending = np.flatnonzero(candidates < query_hashes)
        while len(pending):
            positions[pending] += 1
            candidates[pending] = self._hashes[positions[pending]]
            pending = pending[candidates[pending] < query_hashes[pending]]
        return np.where(
            (candidates == query_hashes) & (positions < len(self._hashes) - 1),
            positions,
            -1,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
