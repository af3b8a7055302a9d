"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Each line is treated as a set of words. Exact duplicates are found by grouping. Near-duplicate candidates come from
the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), with words ordered by ascending frequency and a bitmap filter in place of their suffix filter. Only candidate
lines are read again for verification. Each line's search stops at its first match, so pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    to_binary_column,
    flatten_bytes,
    reduce_rows,
    mix64,
    element_row_indices,
    concat_ranges,
    find_run_offsets,
)
from starmart.llm.documents import deduplicate_by_id
from starmart.llm.neighborhoods import (
    TILE_SETS,
    TOKENS_PER_WITNESS,
    VOTE_SCHEMA,
    JaccardThreshold,
    assign_neighborhoods,
    find_any_match,
    tally_votes,
)
from starmart.llm.rarity import MAX_COMMON_TOKENS, TokenFrequencies
from starmart.llm.tasks import (
    Columns,
    repartition_by_group_id,
    choose_group_count,
    map_chunks,
    map_groups,
    checkpoint_to_scratch,
)
from starmart.llm.words import TokenSets, hash_words
from starmart.operators.joins import lookup_join

# One posting per prefix word per line. The slot packs the word hash above the set size, so that it sorts by both.
POSTING_DTYPE = np.dtype(
    [("slot", "<u8"), ("key", "<u8"), ("suffix_parity", "<u8", 2), ("position", "<i4")]
)
SIZE_BITS = 29
MAX_SIZE = 2**SIZE_BITS - 1
WORDS_PER_BUCKET = 2**21
# A word in this many prefixes would skew its bucket. Its postings are salted across all buckets and skip the filters.
HOT_WORD_THRESHOLD = 2**19
SAMPLES_PER_HOT_WORD = 4096
UNFILTERED = -1
# A line with this many candidates is in a large near-duplicate cluster, which is cheaper to verify than to filter.
CANDIDATE_THRESHOLD = 16


def remove_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Drop the lines from :func:`find_duplicate_lines`, returning ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    The remaining lines keep their order and content. A null text stays null and has no lines, an empty text has one
    blank line, and a document whose lines are all removed is kept with an empty text.
    """
    docs = deduplicate_by_id(docs, "text")
    removed = (
        find_duplicate_lines(docs, percent)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("removed"))
    )
    doc_lines = docs.join(removed, "doc_id", "left").select(
        "doc_id", "removed", _split_lines().alias("lines")
    )
    boundaries = F.concat(
        F.coalesce("removed", F.array()), F.array(F.lit(-1), F.array_size("lines"))
    )
    doc_lines = doc_lines.withColumn("edges", F.sort_array(boundaries))
    retained_slices = F.transform(
        F.slice("edges", 1, F.size("edges") - 1),
        lambda boundary, index: F.slice(
            "lines", boundary + 2, F.get("edges", index + 1) - boundary - 1
        ),
    )
    return doc_lines.select(
        "doc_id",
        F.array_join(F.flatten(retained_slices), "\n").alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        (F.size("edges") - 2).cast("long").alias("n_removed"),
    )


def find_duplicate_lines(
    docs: DataFrame,
    percent: int = 80,
    tile_sets: int = TILE_SETS,
    hot_word_threshold: int = HOT_WORD_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and the 0-based ``line_no`` of each line at least ``percent`` similar to an earlier line.

    Lines are split on line feeds and ordered by document id, then line number. Similarity is the Jaccard index of
    their lower-cased words, compared by 56-bit hashes. The earlier line counts even if it is itself a duplicate.
    Blank lines never match. Ids are handled as in :func:`deduplicate_by_id`; other columns are ignored.
    ``tile_sets`` and ``hot_word_threshold`` only affect how the work is partitioned.
    """
    jaccard = JaccardThreshold(percent)
    docs = deduplicate_by_id(docs, "text")
    location = F.struct("doc_id", "line_no")
    lines = map_chunks(
        docs, _compute_line_keys, "doc_id long, line_no int, key long, check long"
    )
    lines = checkpoint_to_scratch(
        lines.select(
            F.struct("key", "check").alias("identity"), location.alias("place")
        ),
        "lines",
    )
    first_occurrences = lines.groupBy("identity").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    first_occurrences = checkpoint_to_scratch(first_occurrences, "first-lines")
    exact_matches = lookup_join(
        lines, first_occurrences.filter(F.col("copies") > 1), "identity", "place"
    )

    members = assign_neighborhoods(
        _compute_pivot_votes(docs, jaccard, hot_word_threshold), jaccard, tile_sets
    )
    members = members.join(first_occurrences.select("identity.key", "first.*"), "key")
    candidates_by_doc = members.groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "key", "hubs", "load")).alias("wanted")
    )
    candidates_with_text = F.transform(
        "wanted", lambda line: line.withField("text", F.get("lines", line["line_no"]))
    )
    members = (
        docs.join(candidates_by_doc, "doc_id")
        .withColumn("lines", _split_lines())
        .select("doc_id", F.inline(candidates_with_text))
    )
    near_duplicates = find_any_match(
        members, partial(_verify_duplicates, jaccard), "doc_id long, line_no int"
    )
    return checkpoint_to_scratch(
        exact_matches.filter("place != first").select("place.*").union(near_duplicates),
        "repeated-lines",
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _explode_lines(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return every line in the chunk with its document id and line number."""
    lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
    offsets = lines.offsets.to_numpy()
    return (
        lines.flatten(),
        chunk["doc_id"].to_numpy()[element_row_indices(offsets)],
        concat_ranges(0, np.diff(offsets)),
    )


def _compute_line_keys(chunk: pa.RecordBatch) -> Columns:
    lines, doc_ids, line_numbers = _explode_lines(chunk)
    sets = TokenSets.of(*hash_words(lines))
    non_blank = np.flatnonzero(sets.sizes)
    return {
        "doc_id": doc_ids[non_blank],
        "line_no": line_numbers[non_blank],
        "key": sets.keys[non_blank],
        "check": sets.checks[non_blank],
    }


def _compute_pivot_votes(
    docs: DataFrame, jaccard: JaccardThreshold, hot_word_threshold: int
) -> DataFrame:
    """Emit a pivot vote for each prefix word that gives a line a candidate match."""
    sc = docs.sparkSession.sparkContext
    frequencies = TokenFrequencies.count(
        docs, lambda texts: (hash_words(texts)[0], None)
    )
    frequencies_bc = sc.broadcast(frequencies)
    bucket_count = choose_group_count(
        docs.sparkSession, frequencies.total, WORDS_PER_BUCKET
    )
    hot_words_bc = sc.broadcast(
        _find_hot_words(docs, jaccard, frequencies_bc, hot_word_threshold)
    )
    build_postings = partial(
        _build_prefix_postings, jaccard, frequencies_bc, hot_words_bc, bucket_count
    )
    postings = map_chunks(docs, build_postings, "bucket long, postings binary")
    return map_groups(
        repartition_by_group_id(postings, "bucket"),
        "bucket",
        partial(_filter_postings, jaccard),
        VOTE_SCHEMA,
    )


def _find_hot_words(
    docs: DataFrame,
    jaccard: JaccardThreshold,
    rarity: Broadcast[TokenFrequencies],
    hot_word_threshold: int,
) -> HashIndex:
    """Estimate the hot prefix words from a sample. This only mitigates skew and does not affect the result."""

    def extract_prefix_words(chunk: pa.RecordBatch) -> Columns:
        sets = rarity.value.ordered_sets(*hash_words(_explode_lines(chunk)[0]))
        return {"word": mix64(sets.prefixes(jaccard.prefix_lengths(sets.sizes))[2])}

    fraction = min(SAMPLES_PER_HOT_WORD / hot_word_threshold, 1.0)
    counts = (
        map_chunks(docs.sample(fraction, seed=0), extract_prefix_words, "word long")
        .groupBy("word")
        .count()
    )
    hot_words = (
        counts.filter(F.col("count") >= hot_word_threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_COMMON_TOKENS)
    )
    return HashIndex(np.sort(hot_words.toArrow()["word"].to_numpy().view(np.uint64)))


def _build_prefix_postings(
    jaccard: JaccardThreshold,
    rarity: Broadcast[TokenFrequencies],
    crowded_words: Broadcast[HashIndex],
    bucket_count: int,
    chunk: pa.RecordBatch,
) -> Columns:
    """Build the chunk's prefix postings, packed into one row per word bucket."""
    lines, doc_ids, _ = _explode_lines(chunk)
    sets = rarity.value.ordered_sets(*hash_words(lines))
    rows, positions, words = sets.prefixes(jaccard.prefix_lengths(sets.sizes))
    hashes = mix64(words)
    is_hot = crowded_words.value.find(hashes) >= 0

    postings = np.empty(len(rows), POSTING_DTYPE)
    postings["slot"], postings["key"] = (hashes << SIZE_BITS) | sets.sizes[rows].view(
        np.uint64
    ), sets.keys[rows]
    postings["suffix_parity"] = sets.parities(rows, positions)
    postings["position"] = np.where(is_hot, UNFILTERED, positions)

    buckets = (
        (hashes + mix64(doc_ids.view(np.uint64))[rows] * is_hot) >> 32
    ) * np.uint64(bucket_count) >> 32
    order = np.argsort(buckets)
    offsets = find_run_offsets(buckets[order])
    return {
        "bucket": buckets[order[offsets[:-1]]],
        "postings": to_binary_column(postings.take(order), offsets),
    }


def _filter_postings(jaccard: JaccardThreshold, bucket: pa.Table) -> Iterator[Columns]:
    postings = flatten_bytes(bucket["postings"])[0].view(POSTING_DTYPE)
    order = np.argsort(postings["key"] * GOLDEN_GAMMA + postings["slot"])
    distinct = order[
        find_run_offsets(postings["key"][order], postings["slot"][order])[:-1]
    ]
    postings = postings.take(distinct[np.argsort(postings["slot"][distinct])])

    is_hot = postings["position"] == UNFILTERED
    hot_postings = postings.compress(is_hot)
    regular_postings = postings.compress(~is_hot)
    yield tally_votes(
        hot_postings["key"],
        _unpack_set_sizes(hot_postings),
        hot_postings["slot"] >> SIZE_BITS,
    )

    candidates = regular_postings.compress(_candidate_mask(jaccard, regular_postings))
    list_offsets = find_run_offsets(candidates["slot"] >> SIZE_BITS)
    pivots = np.repeat(
        reduce_rows(np.minimum, candidates["key"], list_offsets), np.diff(list_offsets)
    )
    yield tally_votes(candidates["key"], _unpack_set_sizes(candidates), pivots)


def _unpack_set_sizes(postings: np.ndarray) -> np.ndarray:
    return (postings["slot"] & np.uint64(MAX_SIZE)).view(np.int64)


def _candidate_mask(jaccard: JaccardThreshold, postings: np.ndarray) -> np.ndarray:
    """Flag postings that may match another line, using a vectorized scan of the larger lines in each posting list."""
    slots = postings["slot"].copy()
    parities = postings["suffix_parity"].copy()
    sizes = _unpack_set_sizes(postings)
    positions = postings["position"].astype(np.int64)
    max_match_sizes = np.clip(jaccard.largest_partners(sizes, positions), 0, MAX_SIZE)
    scan_ends = np.searchsorted(
        slots,
        (slots >> SIZE_BITS << SIZE_BITS) | max_match_sizes.astype(np.uint64),
        side="right",
    )
    candidate_counts = np.zeros(len(slots), np.int64)
    is_candidate = np.zeros(len(slots), bool)
    active, step = np.arange(len(slots)), 1
    while len(
        active := active[
            (active + step < scan_ends[active])
            & (candidate_counts[active] < CANDIDATE_THRESHOLD)
        ]
    ):
        candidates = active[sizes[active] <= max_match_sizes[active + step]]
        # The only shared words that can precede a witness (a required prefix match) are earlier witnesses.
        left_pos = positions[candidates]
        right_pos = positions[candidates + step]
        prefix_mismatches = (
            left_pos
            + right_pos
            - 2
            * np.minimum(
                np.minimum(left_pos, right_pos), sizes[candidates] // TOKENS_PER_WITNESS
            )
        )
        candidates = candidates[
            _may_match(
                jaccard,
                sizes,
                parities,
                candidates,
                candidates + step,
                prefix_mismatches,
            )
        ]
        candidate_counts[candidates] += 1
        is_candidate[candidates + step] = True
        step += 1
    is_unscanned = np.arange(len(slots)) < np.maximum.accumulate(
        np.where(candidate_counts >= CANDIDATE_THRESHOLD, scan_ends, 0)
    )
    return is_candidate | (candidate_counts > 0) | is_unscanned


def _may_match(
    jaccard: JaccardThreshold,
    sizes: np.ndarray,
    parities: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    prefix_mismatches: np.ndarray | int = 0,
) -> np.ndarray:
    """Apply the bitmap and length filters to pairs. ``prefix_mismatches`` counts unshared words not in the bitmaps."""
    left_sizes = sizes[left]
    right_sizes = sizes[right]
    differing_bits = np.bitwise_count(
        parities.take(left, axis=0) ^ parities.take(right, axis=0)
    )
    min_distances = np.maximum(
        differing_bits[:, 0] + differing_bits[:, 1] + prefix_mismatches,
        np.abs(left_sizes - right_sizes),
    )
    return min_distances * (100 + jaccard.percent) <= (left_sizes + right_sizes) * (
        100 - jaccard.percent
    )


def _verify_duplicates(
    jaccard: JaccardThreshold, rows: pa.RecordBatch, meetings: np.ndarray
) -> Columns:
    """Return the lines that match an earlier line in their tile pair, scanning backward until the first match."""
    tile_pair_ids = element_row_indices(meetings)
    rows = rows.take(
        np.lexsort(
            (rows["line_no"].to_numpy(), rows["doc_id"].to_numpy(), tile_pair_ids)
        )
    )
    sets = TokenSets.of(*hash_words(rows["text"]))
    tile_pair_starts = meetings[tile_pair_ids]
    active, step = np.arange(len(rows)), 1
    matched = np.zeros(len(rows), bool)
    parities = sets.parities(active)
    while len(
        active := active[(active - step >= tile_pair_starts[active]) & ~matched[active]]
    ):
        candidates = active[
            _may_match(jaccard, sets.sizes, parities, active, active - step)
        ]
        if len(candidates):
            union_sizes = sets.union_sizes(candidates, candidates - step)
            matched[candidates] = (
                100
                * (sets.sizes[candidates] + sets.sizes[candidates - step] - union_sizes)
                >= jaccard.percent * union_sizes
            )
        step += 1
    return {name: rows[name].filter(matched) for name in ("doc_id", "line_no")}
