"""Vectorized 64-bit hashing of words, shingles and token sets for batches of texts.

Words are split on ASCII whitespace. Only the letters A to Z are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    reduce_rows,
    mix64,
    element_row_indices,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LONG_SPAN = 64
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# A token stores its hash in the low bits. The high bits are reserved for its frequency level.
TOKEN_BITS = 56
TOKEN_MASK = np.uint64(2**TOKEN_BITS - 1)


def find_word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start byte and length of every word, and the per-text offsets into those arrays."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts,
        np.searchsorted(starts, text_offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, vectorized across spans in eight-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        (blocks[starts] & BYTE_MASKS.take(lengths, mode="clip"))
        ^ (lengths.view(np.uint64) * GOLDEN_GAMMA)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, min(lengths.max(initial=0), LONG_SPAN), 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lowercased word and the per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    starts, lengths, offsets = find_word_spans(data, text_offsets)
    is_upper = (data - np.uint8(ord("A")) < 26).view(np.uint8)
    return (
        hash_spans(data + is_upper * np.uint8(ord("a") - ord("A")), starts, lengths),
        offsets,
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        hashes[concat_ranges(starts[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


@dataclass(frozen=True)
class TokenSets:
    """One set of tokens per row, each sorted in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        offsets: np.ndarray,
        frequency_levels: np.ndarray | None = None,
    ) -> TokenSets:
        """Deduplicate and sort each row's ``hashes``. Tokens with lower ``frequency_levels`` sort first."""
        tokens = hashes & TOKEN_MASK
        rows = element_row_indices(offsets)
        if frequency_levels is not None:
            tokens |= frequency_levels.astype(np.uint64) << TOKEN_BITS
        is_first = np.diff(rows, prepend=-1) != 0
        # Sorting by row index and the token's leading bits is several times faster than lexsort and nearly always enough.
        row_bits = len(offsets).bit_length()
        sorted_tokens = tokens[
            np.argsort((rows.view(np.uint64) << 64 - row_bits) | (tokens >> row_bits))
        ]
        if np.any((sorted_tokens[1:] < sorted_tokens[:-1]) & ~is_first[1:]):
            sorted_tokens = tokens[np.lexsort((tokens, rows))]
        is_first[1:] |= sorted_tokens[1:] != sorted_tokens[:-1]
        unique_indices = np.flatnonzero(is_first)
        return cls(
            sorted_tokens[unique_indices], np.searchsorted(unique_indices, offsets)
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def keys(self) -> np.ndarray:
        """A hash of each set."""
        return reduce_rows(np.add, self._scrambled, self.bounds)

    @cached_property
    def checks(self) -> np.ndarray:
        """A secondary hash. Combined with the key, it makes collisions negligible at any corpus size."""
        return reduce_rows(np.add, mix64(self._scrambled), self.bounds)

    @cached_property
    def _scrambled(self) -> np.ndarray:
        return mix64(self.tokens & TOKEN_MASK)

    def prefixes(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, position and value of the first ``lengths`` tokens of each set."""
        rows = np.repeat(np.arange(len(lengths)), lengths)
        positions = concat_ranges(0, lengths)
        return rows, positions, self.tokens[self.bounds[rows] + positions]

    def parities(self, rows: np.ndarray, positions: np.ndarray | int = 0) -> np.ndarray:
        """Return a 128-bit XOR bitmap of each row's tokens from ``positions`` onward, as two 64-bit columns.

        Each token flips one bit, so the Hamming distance of two bitmaps is a lower bound on how many tokens differ.
        """
        halves = []
        tokens = np.append(np.uint64(0), self.tokens)
        for in_half in (tokens >> 6 & 1, ~tokens >> 6 & 1):
            prefix_xor = np.bitwise_xor.accumulate(in_half << (tokens & 63))
            halves.append(
                prefix_xor[self.bounds[rows] + positions]
                ^ prefix_xor[self.bounds[rows + 1]]
            )
        return np.column_stack(halves)

    def union_sizes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the size of the token set union for each pair of rows."""
        rows = np.column_stack([left, right]).ravel()
        lengths = self.sizes[rows]
        return TokenSets.of(
            self.tokens[concat_ranges(self.bounds[rows], lengths)],
            lengths_to_offsets(lengths)[::2],
        ).sizes
