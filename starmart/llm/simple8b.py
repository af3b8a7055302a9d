"""Simple-8b codec, from Anh and Moffat, "Index compression using 64-bit words" (2010), with an escape selector.

The low four bits of a word select how many equal-width values fill the other sixty. Selector 0 is the escape: its
word stores the index of an oversized value in an exception list. Words never span blocks, so blocks can be decoded
independently. All words with the same selector are packed or unpacked in a single vectorized operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import lengths_to_offsets

SELECTOR_BITS = 4
ESCAPE = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_VALUES = 1024


class PackedValues(NamedTuple):
    """Encoded values. ``block_words`` holds the starting word offset of each block of ``BLOCK_VALUES`` values."""

    words: np.ndarray
    block_words: np.ndarray
    exceptions: np.ndarray


def encode(values: np.ndarray, exception_offset: int = 0) -> PackedValues:
    """Pack unsigned integers greedily. Exception indices start at ``exception_offset`` to allow appending to a file."""
    best_selectors = _best_selectors(values)
    starts = _find_word_starts(COUNTS.astype(np.uint8).take(best_selectors))
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64)
    exceptions = values[starts[selectors == ESCAPE]].astype(np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            fields = np.arange(len(word_indices))[None] + exception_offset
        else:
            fields = values[starts[word_indices] + np.arange(COUNTS[selector])[:, None]]
        words[word_indices] |= np.bitwise_or.reduce(
            fields.astype(np.uint64) << _shifts(selector)
        )
    return PackedValues(
        words,
        np.searchsorted(starts, np.arange(0, len(values), BLOCK_VALUES)),
        exceptions,
    )


def decode(words: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """Decode any contiguous sequence of complete words."""
    selectors = (words & np.uint64(2**SELECTOR_BITS - 1)).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS.take(selectors))
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        fields = (words[word_indices] >> _shifts(selector)) & np.uint64(
            2 ** WIDTHS[selector] - 1
        )
        value_indices = offsets[word_indices] + np.arange(COUNTS[selector])[:, None]
        values[value_indices] = exceptions[fields] if selector == ESCAPE else fields
    return values


def _shifts(selector: int) -> np.ndarray:
    return (SELECTOR_BITS + WIDTHS[selector] * np.arange(COUNTS[selector])).astype(
        np.uint64
    )[:, None]


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values into a word starting there."""
    fit_counts = np.zeros(len(values), np.uint8)
    for selector in range(len(COUNTS) - 1, ESCAPE, -1):
        count = COUNTS[selector]
        fits = np.zeros(-(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, bool)
        np.less(values, 2 ** int(WIDTHS[selector]), out=fits[: len(values)])
        window_size = 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits[:-step] &= fits[step:]
            window_size += step
        fits.reshape(-1, BLOCK_VALUES)[:, BLOCK_VALUES - count + 1 :] = False
        if not fits.any():
            break
        fit_counts += fits[: len(values)]
    # If a selector fits, so do all higher ones, so the count identifies the best. A count of zero maps to ESCAPE.
    return -fit_counts % np.uint8(len(COUNTS))


def _find_word_starts(step_sizes: np.ndarray) -> np.ndarray:
    """Find each word's start position by following ``step_sizes`` through all blocks in parallel."""
    is_start = np.zeros(len(step_sizes) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(step_sizes), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions += step_sizes[positions]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])
