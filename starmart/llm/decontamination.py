"""Detect benchmark contamination in documents by approximate string matching with the q-gram lemma.

If a passage of m characters occurs with at most k edits, at least m - q + 1 - k * q of its q-grams are preserved, on at
most k + 1 adjacent diagonals. As in Rasmussen et al., "Efficient q-Gram Filters for Finding All epsilon-Matches
over a Given Length" (2006), shared q-grams are counted in overlapping bands of diagonals. Edit distance is computed
only for bands that reach the threshold, and only those within the edit budget are aligned, so there are no false
negatives and most of the corpus is never aligned. The corpus is not shuffled.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
)
from starmart.llm.documents import replace_invalid_utf8, select_document_columns
from starmart.llm.tasks import Columns, map_partitions, checkpoint_to_scratch
from starmart.operators.frames import union_all

MATCH_SCHEMA = (
    "doc_id long, item_id long, start long, end long, edits int, coverage double"
)
# The benchmark is processed in blocks of about this many characters to limit the size of each broadcast.
BLOCK_CHARS = 2**21
CHUNK_BYTES = 2**19
HIT_BATCH_SIZE = 2**21
ALIGNMENT_BATCH_SIZE = 2**12
CANDIDATE_BATCH_SIZE = 2**14
WORD_BITS = 64
SPACE, GAP = ord(" "), 0


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: ``passage`` characters of a benchmark item, with up to ``error_percent`` of them edited.

    A passage may start at any character of the item. A shorter item is a single passage, but items under ``min_chars``
    are skipped to avoid chance matches. Matching is case-insensitive, and runs of whitespace and punctuation are
    collapsed to one space.
    """

    passage: int = 80
    error_percent: int = 10
    q: int = 8
    min_chars: int = 30

    def __post_init__(self) -> None:
        if not (
            0 < self.q <= self.min_chars <= self.passage and self.error_percent >= 0
        ):
            raise ValueError(
                "a search needs 0 < q <= min_chars <= passage and no negative error"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a passage, capped so that at least one q-gram stays intact."""
        return np.minimum(length * self.error_percent // 100, length // self.q - 1)

    @property
    def step(self) -> int:
        """The stride between bands. Bands are two strides wide, so one of them covers all diagonals of a match."""
        return max(int(self.budget(self.passage)), 1)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row for each pair of document row and benchmark item (``item_id``, ``text``) that share a passage.

    ``start`` and ``end`` span all matches, as zero-based code point offsets with an exclusive end. ``edits`` is the
    edit distance of the best match, and ``coverage`` is the fraction of the item's passages that were found. Null and
    empty texts never match. Duplicate documents are each reported, while duplicate items are deduplicated. Null ids
    are passed through, other columns are ignored, and invalid UTF-8 is replaced with U+FFFD.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    texts_df = replace_invalid_utf8(select_document_columns(docs_df, "doc_id", "text"))
    match_dfs = []
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).distinct()
        broadcast_items = docs_df.sparkSession.sparkContext.broadcast(
            [tuple(item) for item in block_df.collect()]
        )
        match_dfs.append(
            map_partitions(
                texts_df,
                partial(_scan, broadcast_items, search),
                MATCH_SCHEMA,
                CHUNK_BYTES,
            )
        )
    return union_all(match_dfs)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, search: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, preserving all columns. The anti join is null-safe."""
    contaminated_df = checkpoint_to_scratch(
        find_contamination(docs_df, benchmark_df, search).select("doc_id").distinct(),
        "leaks",
    )
    return docs_df.join(
        contaminated_df,
        docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that case-folds letters, marks and numbers and maps other characters to a space.

    Code points outside the Basic Multilingual Plane (BMP) are left unchanged.
    """
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    bmp = map(chr, range(2**16))
    table[: 2**16] = [
        ord(char.casefold()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in bmp
    ]
    return table


class _NormalizedTexts:
    """Normalized texts concatenated into one code point array, with ``GAP`` padding after each."""

    def __init__(self, texts: Sequence[str], gap_size: int) -> None:
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = lengths_to_offsets(self.lengths + gap_size)[:-1]
        codes = _build_normalization_table().take(
            np.frombuffer(
                (" " * gap_size).join([*texts, ""]).encode("utf-32-le"), np.uint32
            )
        )
        codes[
            concat_ranges(self.starts + self.lengths, np.full(len(texts), gap_size))
        ] = GAP
        self.is_kept = codes != SPACE
        self.is_kept[1:] |= codes[:-1] > SPACE
        self.codes = codes[self.is_kept]


class _QGramIndex:
    """An inverted index of q-gram positions in the passages of a block of benchmark items."""

    def __init__(self, texts: Sequence[str], search: MatchConfig) -> None:
        self.search = search
        self.codes = _NormalizedTexts(texts, 1).codes
        self.bits = min(len(self.codes).bit_length() + 5, 23)
        gap_positions = np.flatnonzero(self.codes == GAP)
        item_starts = np.append(0, gap_positions + 1)[:-1]
        item_lengths = (
            gap_positions - item_starts - (self.codes[gap_positions - 1] == SPACE)
        )
        item_lengths[item_lengths < search.min_chars] = 0

        max_offsets = np.maximum(item_lengths - search.passage, 0)
        self.passage_counts = np.where(item_lengths > 0, max_offsets + 1, 0)
        self.items = np.repeat(np.arange(len(texts)), self.passage_counts)
        self.starts = concat_ranges(item_starts, self.passage_counts)
        self.lengths = np.minimum(item_lengths[self.items], search.passage)
        self.last_grams = self.starts + self.lengths - search.q
        self.needed = (
            self.lengths - search.q + 1 - search.q * search.budget(self.lengths)
        )

        positions = concat_ranges(
            item_starts, np.maximum(item_lengths - search.q + 1, 0)
        )
        self.needed_at = np.ones(len(self.codes), np.int64)
        self.needed_at[positions] = self.needed[
            np.searchsorted(self.last_grams, positions)
        ]
        slots = self.slots(self.codes)[positions]
        self.places = positions[np.argsort(slots)]
        self.bounds = lengths_to_offsets(
            np.bincount(slots, minlength=2**self.bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.bounds) > 0

    def slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only add hits, so they cause no false negatives."""
        hashes = np.zeros(max(len(codes) - self.search.q + 1, 0), np.uint32)
        for offset in range(self.search.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> 32 - self.bits

    def regions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate passages and the first diagonal of each candidate's band.

        A candidate shares enough q-grams with a band of ``codes`` and passes the edit distance prefilter.
        """
        slots = self.slots(codes)
        index_size = len(self.codes)
        step = self.search.step
        doc_positions = np.flatnonzero(self.is_used.take(slots))
        posting_starts = self.bounds[slots[doc_positions]]
        counts = self.bounds[slots[doc_positions] + 1] - posting_starts
        for start, stop in split_by_weight(counts, HIT_BATCH_SIZE):
            hit_batch = slice(
                start,
                np.searchsorted(
                    doc_positions, doc_positions[stop - 1] + self.search.passage + step
                ),
            )
            positions = self.places[
                concat_ranges(posting_starts[hit_batch], counts[hit_batch])
            ]
            hits = (
                np.repeat(doc_positions[hit_batch], counts[hit_batch])
                - positions
                + index_size
            ) // step * index_size + positions
            passages, bands = self._dense_bands(
                np.sort(np.concatenate([hits, hits + index_size]))
            )
            diagonals = (bands - 1) * step - index_size
            is_candidate = np.ones(len(passages), bool)
            for batch in _batch_slices(len(passages), CANDIDATE_BATCH_SIZE):
                is_candidate[batch] = self._may_match(
                    codes, passages[batch], diagonals[batch]
                )
            passages = passages[is_candidate]
            diagonals = diagonals[is_candidate]
            for batch in _batch_slices(len(passages), ALIGNMENT_BATCH_SIZE):
                yield passages[batch], diagonals[batch]

    def _dense_bands(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages and bands that reach the q-gram threshold.

        ``hits`` must be sorted and encoded as band * index_size + position. A hit can only start a match if enough
        hits follow within one passage length.
        """
        index_size = len(self.codes)
        positions = hits - hits // index_size * index_size
        last_required_hits = hits.take(
            np.arange(len(hits)) + self.needed_at[positions] - 1, mode="clip"
        )
        seed_indices = np.flatnonzero(
            last_required_hits - hits <= self.search.passage - self.search.q
        )
        offsets = hits[seed_indices] // index_size * len(self.starts)
        range_starts = offsets + np.searchsorted(
            self.last_grams, positions[seed_indices]
        )
        range_ends = offsets + np.searchsorted(
            self.starts, positions[seed_indices], side="right"
        )
        # Adjacent hits cover nearly the same passages, so trim overlapping ranges to avoid duplicate candidates.
        range_starts[1:] = np.maximum(range_starts[1:], range_ends[:-1])
        bands, passages = np.divmod(
            concat_ranges(range_starts, range_ends - range_starts), len(self.starts)
        )
        low = bands * index_size + self.starts[passages]
        high = bands * index_size + self.last_grams[passages]
        is_dense = (
            np.searchsorted(hits, high, side="right") - np.searchsorted(hits, low)
            >= self.needed[passages]
        )
        return passages[is_dense], bands[is_dense]

    def _may_match(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidates cheaply, returning False only where :meth:`align` would exceed the edit budget.

        Each dynamic programming row is stored as bit vectors of positive and negative deltas, as in Hyyrö,
        "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003). All candidates pass if
        the band is wider than a machine word.
        """
        width = 4 * self.search.step
        lengths = self.lengths[passages]
        if width > WORD_BITS:
            return np.ones(len(passages), bool)
        masks, offsets = self._match_masks(
            codes, self.starts[passages], diagonals - self.search.step, lengths.max()
        )
        horiz_pos, horiz_neg, zero_cost_steps = np.zeros((3, len(passages)), np.uint64)
        for row in range(lengths.max()):
            match_mask = masks.take(offsets + row)
            match_mask[lengths <= row] = ~np.uint64(0)
            diag_zero = (
                (((match_mask & horiz_pos) + horiz_pos) ^ horiz_pos)
                | match_mask
                | horiz_neg
            )
            vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
            vert_neg = diag_zero & horiz_pos
            zero_cost_steps += diag_zero & 1
            diag_zero >>= 1
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
        min_edits = edits = np.uint64(lengths.max()) - zero_cost_steps
        for lane in range(width - 1):
            edits = edits + (horiz_pos >> lane & 1) - (horiz_neg >> lane & 1)
            min_edits = np.minimum(min_edits, edits)
        return min_edits <= self.search.budget(lengths)

    def _match_masks(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
        num_rows: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match bitmasks for ``num_rows`` characters from each start, and each passage's offset into them.

        A mask has one bit per diagonal (lane), set where ``codes`` matches the passage character. Overlapping
        passages in the same band share their masks.
        """
        new_mask_counts = np.full(len(starts), num_rows)
        start_deltas = np.diff(starts)
        np.minimum(
            start_deltas,
            num_rows,
            out=new_mask_counts[1:],
            where=(np.diff(diagonals) == 0) & (start_deltas >= 0),
        )
        positions = concat_ranges(starts + num_rows - new_mask_counts, new_mask_counts)
        pattern = self.codes.take(positions, mode="clip")
        doc_positions = positions + np.repeat(diagonals, new_mask_counts)
        masks = np.zeros(len(positions), np.uint64)
        for lane in range(4 * self.search.step):
            masks |= (codes.take(doc_positions + lane, mode="wrap") == pattern).astype(
                np.uint64
            ) << lane
        return masks, np.cumsum(new_mask_counts) - num_rows

    def align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return (passage, edits, start, end) rows for matches within the edit budget.

        The loop is vectorized across candidates and advances one character at a time. Each dynamic programming cell
        encodes edits * width + the starting lane of its path.
        """
        step = self.search.step
        lengths = self.lengths[passages]
        width, max_length = 4 * step, lengths.max()
        origins = self.starts[passages] + diagonals - step
        lanes = np.arange(width, dtype=np.int32)[:, None]
        pattern = self.codes.take(
            self.starts[passages] + np.arange(max_length)[:, None], mode="clip"
        )
        text = codes.take(origins + np.arange(max_length + width)[:, None], mode="wrap")
        cells = np.repeat(lanes, len(passages), axis=1)
        insertion_costs = lanes * np.int32(width)
        final_cells = cells.copy()
        is_end = np.bincount(lengths) > 0
        for row in range(max_length):
            next_cells = cells + (text[row : row + width] != pattern[row]) * np.int32(
                width
            )
            np.minimum(
                next_cells[:-1], cells[1:] + np.int32(width), out=next_cells[:-1]
            )
            cells = _running_minimum(next_cells - insertion_costs) + insertion_costs
            if is_end[row + 1]:
                np.copyto(final_cells, cells, where=lengths == row + 1)
        edits, start_lanes = np.divmod(final_cells.min(axis=0), width)
        alignments = np.column_stack(
            [
                passages,
                edits,
                origins + start_lanes,
                origins + lengths + final_cells.argmin(axis=0),
            ]
        )
        return alignments[edits <= self.search.budget(lengths)]


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _running_minimum(rows: np.ndarray) -> np.ndarray:
    """Compute ``np.minimum.accumulate`` in place. A stride-doubling scan compares whole rows, which is much faster."""
    for power in range((len(rows) - 1).bit_length()):
        rows[2**power :] = np.minimum(rows[2**power :], rows[: -(2**power)])
    return rows


def _scan(
    items: Broadcast[list[tuple]], search: MatchConfig, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index = _QGramIndex([text for _, text in items.value], search)
    item_ids = pa.array([item_id for item_id, _ in items.value], pa.int64())
    for chunk in chunks:
        # The gap is wider than any band, so a match cannot span two documents.
        normalized = _NormalizedTexts(
            chunk["text"].fill_null("").to_pylist(), 6 * search.step
        )
        matches = _find_passages(index, normalized)
        if len(matches):
            matches[:, 1] = index.items[matches[:, 1]]
            item_matches, counts = _merge_matches(matches)
            rows, item_indices, start, end, edits = item_matches.T
            ids = {
                "doc_id": chunk["doc_id"].take(rows),
                "item_id": item_ids.take(item_indices),
            }
            yield {
                **ids,
                "start": start,
                "end": end,
                "edits": edits,
                "coverage": counts / index.passage_counts[item_indices],
            }


def _find_passages(index: _QGramIndex, normalized: _NormalizedTexts) -> np.ndarray:
    """Return one row per matching document and passage: both indices, the original text span and the minimum edits."""
    matches = [np.empty((0, 5), np.int64)]
    original_positions = np.flatnonzero(normalized.is_kept)
    num_unmerged = 0
    for region in index.regions(normalized.codes):
        passages, edits, starts, ends = index.align(normalized.codes, *region).T
        rows = (
            np.searchsorted(
                normalized.starts,
                original_positions[(starts + ends) // 2],
                side="right",
            )
            - 1
        )
        starts = np.maximum(
            original_positions.take(starts, mode="clip") - normalized.starts[rows], 0
        )
        ends = np.minimum(
            original_positions.take(ends - 1, mode="clip")
            + 1
            - normalized.starts[rows],
            normalized.lengths[rows],
        )
        matches.append(np.column_stack([rows, passages, starts, ends, edits]))
        num_unmerged += len(rows)
        # Repetitive text matches the same passages many times, so merge periodically to limit memory use.
        if num_unmerged > len(matches[0]) + ALIGNMENT_BATCH_SIZE:
            matches = [_merge_matches(np.vstack(matches))[0]]
            num_unmerged = 0
    return _merge_matches(np.vstack(matches))[0]


def _merge_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group matches by their first two columns. Return each group's overall span and minimum edits, and its size."""
    rows, keys, starts, ends, edits = matches[
        np.lexsort((matches[:, 1], matches[:, 0]))
    ].T
    group_offsets = find_run_offsets(rows, keys)
    group_starts = group_offsets[:-1]
    spans = np.minimum.reduceat(starts, group_starts), np.maximum.reduceat(
        ends, group_starts
    )
    return np.column_stack(
        [
            rows[group_starts],
            keys[group_starts],
            *spans,
            np.minimum.reduceat(edits, group_starts),
        ]
    ), np.diff(group_offsets)
