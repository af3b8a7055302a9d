"""Exact similarity join between two tiles of sets, using a dual traversal of their signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np

from starmart.llm.arrays import element_row_indices
from starmart.llm.neighborhoods import JaccardThreshold

LEAF_SETS = 48


def build_shared_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words per set, with one bit for each token that appears in two or more sets.

    No two tokens share a bit, so the popcount of the AND of two bitmaps is exactly their sets' intersection size.
    """
    _, codes, counts = np.unique(
        tokens[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (element_row_indices(offsets)[shared_mask], bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return bitmaps


@dataclass(frozen=True, eq=False)
class Node:
    """A signature tree node: its ``rows``, the bitwise OR of their bitmaps and their minimum and maximum set sizes."""

    rows: np.ndarray
    signature: np.ndarray
    smallest: int
    largest: int
    children: tuple[Node, ...] = ()


@dataclass(frozen=True)
class SignatureJoin:
    """Similarity join over sets represented by their :func:`build_shared_bitmaps` bitmaps and full sizes."""

    bitmaps: np.ndarray
    sizes: np.ndarray
    jaccard: JaccardThreshold

    def tree(self, rows: np.ndarray) -> Node:
        """Build a tree over ``rows``. Sets with the same lowest token are likely to be similar, so they share subtrees."""
        word_indices = np.argmax(self.bitmaps[rows] != 0, axis=1)
        first_words = self.bitmaps[rows, word_indices]
        return self._node(
            rows[
                np.lexsort((self.sizes[rows], first_words & -first_words, word_indices))
            ]
        )

    def links(self, left: Node, right: Node) -> tuple[np.ndarray, np.ndarray]:
        """Return all similar pairs with one row from each tree. A self-join returns each pair once."""
        matches = [self._leaf_links(*leaves) for leaves in self.leaf_pairs(left, right)]
        left_rows, right_rows = np.concatenate(
            [np.empty((2, 0), np.int64), *matches], axis=1
        )
        return left_rows, right_rows

    def leaf_pairs(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Yield candidate leaf pairs, pruning node pairs whose overlap upper bound is below the threshold."""
        max_overlap = min(
            int(np.bitwise_count(left.signature & right.signature).sum()),
            left.largest,
            right.largest,
        )
        if max_overlap < self.jaccard.needed_overlap(left.smallest, right.smallest):
            return
        if not left.children and not right.children:
            yield left, right
            return
        child_pairs = product(left.children or [left], right.children or [right])
        for pair in (
            combinations_with_replacement(left.children, 2)
            if left is right
            else child_pairs
        ):
            yield from self.leaf_pairs(*pair)

    def _node(self, rows: np.ndarray) -> Node:
        if len(rows) <= LEAF_SETS:
            signature = np.bitwise_or.reduce(self.bitmaps[rows])
            children = ()
        else:
            children = tuple(self._node(half) for half in np.array_split(rows, 2))
            signature = children[0].signature | children[1].signature
        return Node(
            rows,
            signature,
            int(self.sizes[rows].min()),
            int(self.sizes[rows].max()),
            children,
        )

    def _leaf_links(self, left: Node, right: Node) -> np.ndarray:
        word_indices = np.flatnonzero(left.signature & right.signature)
        left_bitmaps = self.bitmaps[left.rows][:, word_indices]
        right_bitmaps = self.bitmaps[right.rows][:, word_indices]
        overlaps = np.bitwise_count(left_bitmaps[:, None] & right_bitmaps[None]).sum(
            axis=2, dtype=np.int64
        )
        is_similar = overlaps >= self.jaccard.needed_overlap(
            self.sizes[left.rows, None], self.sizes[right.rows]
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        return np.stack([left.rows[left_indices], right.rows[right_indices]])
