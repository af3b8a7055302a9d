"""Similarity digests based on Roussev, "Data Fingerprinting with Similarity Digests" (2010).

Each sliding window of bytes is ranked by how rare its entropy is in the corpus. A window is selected as a statistically
improbable feature if it is the rarest in enough runs of consecutive windows. Selection depends only on the surrounding
bytes, so an edit affects only nearby features. Features are inserted into a sequence of small Bloom filters, and
digests are compared by their bit overlap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
)
from starmart.llm.documents import select_document_columns
from starmart.llm.tasks import Columns, map_chunks, map_partitions
from starmart.llm.words import hash_spans

WINDOW_BYTES = 32
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5
# Bit overlap only counts above the expected random overlap plus this many standard deviations.
CHANCE_MARGIN = 4
CHUNK_BYTES = 2**18

# A window's entropy is log2(WINDOW_BYTES) - sum(n * log2(n)) / WINDOW_BYTES over its byte counts n. The sum is stored
# in fixed point (units of 1/256) so rolling updates do not drift, and is binned in steps of 1/8 into entropy classes.
_ENTROPY_TERMS = np.rint(
    [count * np.log2(max(count, 1)) * 256 for count in range(WINDOW_BYTES + 1)]
).astype(np.int32)
CLASS_SHIFT = 5
NUM_CLASSES = (int(_ENTROPY_TERMS[-1]) >> CLASS_SHIFT) + 1
# From this class on, entropy is under two bits per byte. Such repetitive windows are rare but uninformative.
FIRST_REPETITIVE_CLASS = (
    int(WINDOW_BYTES * (np.log2(WINDOW_BYTES) - 2) * 256) >> CLASS_SHIFT
)


def compute_entropy_ranks(docs_df: DataFrame) -> np.ndarray:
    """Rank entropy classes by corpus frequency, rarest first and repetitive classes last. Ties favor higher entropy.

    Fingerprints are only comparable if they were computed with the same ranks, so store the ranks alongside them.
    """
    counts_df = map_partitions(
        select_document_columns(docs_df, "text"),
        _count_classes,
        "class int, count long",
        CHUNK_BYTES,
    )
    counts = dict(counts_df.groupBy("class").agg(F.sum("count")).collect())
    order = sorted(
        range(NUM_CLASSES),
        key=lambda class_id: (
            class_id >= FIRST_REPETITIVE_CLASS,
            counts.get(class_id, 0),
            class_id,
        ),
    )
    return np.argsort(order)


def fingerprint_documents(docs_df: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and the Base64-encoded ``fingerprint`` of the text for each input row.

    A text shorter than one window is a single feature. Null and empty texts get an empty fingerprint. Duplicate rows
    and null ids are passed through, and other columns are ignored.
    """
    return compare_texts(select_document_columns(docs_df, "doc_id", "text"), ranks, [])


def compare_texts(
    df: DataFrame,
    ranks: np.ndarray,
    others: Sequence[str],
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint ``text`` and the text columns in ``others``, and compare ``text`` with each of them row by row.

    Returns ``passthrough_columns``, ``fingerprint`` and, for each column X in ``others``, ``X_fingerprint`` and the
    :func:`likeness` score ``near_X``.
    """
    passthrough_fields = [
        f"`{name}` {dtype}" for name, dtype in df.select(*passthrough_columns).dtypes
    ]
    added_fields = [
        "fingerprint string",
        *[f"`{name}_fingerprint` string, `near_{name}` double" for name in others],
    ]
    df = df.select(*dict.fromkeys([*passthrough_columns, "text", *others]))
    return map_chunks(
        df,
        partial(_compare_chunk, ranks, others),
        ", ".join(passthrough_fields + added_fields),
        CHUNK_BYTES,
    )


def compute_fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """Return each text's Bloom filters in Base64, filled in order with ``FEATURES_PER_FILTER`` unique features each."""
    data, text_offsets = flatten_bytes(texts)
    lengths = np.diff(text_offsets)
    short_text_starts = text_offsets[:-1][(lengths > 0) & (lengths < WINDOW_BYTES)]
    starts = np.sort(
        np.concatenate(
            [_select_feature_starts(data, text_offsets, ranks), short_text_starts]
        )
    )
    rows = np.searchsorted(text_offsets, starts, side="right") - 1
    hashes = hash_spans(data, starts, np.minimum(lengths[rows], WINDOW_BYTES))
    unique_indices = np.sort(
        np.unique(hashes + rows.view(np.uint64) * GOLDEN_GAMMA, return_index=True)[1]
    )
    rows = rows[unique_indices]
    hashes = hashes[unique_indices]

    feature_counts = np.bincount(rows, minlength=len(lengths))
    filter_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[rows] + concat_ranges(0, feature_counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return [
        base64.b64encode(filters[start:stop].tobytes()).decode()
        for start, stop in pairwise(filter_offsets)
    ]


def likeness(one: str, other: str) -> float:
    """Return the containment score of the smaller fingerprint in the larger, from 0 to 1.

    Each filter is scored against its best match, from 0 for chance-level overlap to 1 for the maximum possible
    overlap. Identical fingerprints score 1, and an empty fingerprint scores 0 against any non-empty one.
    """
    if one == other or not one or not other:
        return float(one == other)
    digests = map(_decode_bloom_filters, sorted([one, other]))
    (small_filters, small_bits), (large_filters, large_bits) = sorted(
        digests, key=lambda digest: digest[1].sum()
    )
    weighted_sum = 0.0
    for bitmap, bit_count in zip(small_filters, small_bits.tolist()):
        expected_overlap = large_bits * (bit_count / FILTER_BITS)
        stddev = np.sqrt(
            expected_overlap
            * (1 - large_bits / FILTER_BITS)
            * (1 - bit_count / FILTER_BITS)
        )
        cutoff = expected_overlap + CHANCE_MARGIN * np.maximum(stddev, 1)
        overlap = np.bitwise_count(bitmap & large_filters).sum(axis=1)
        scores = (overlap - cutoff) / np.maximum(
            np.minimum(large_bits, bit_count) - cutoff, 1
        )
        weighted_sum += bit_count * max(scores.max(), 0)
    return min(weighted_sum / small_bits.sum(), 1.0)


def _decode_bloom_filters(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    filters = np.frombuffer(base64.b64decode(fingerprint), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )
    return filters, np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def compute_entropy_classes(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window at each byte, or ``NUM_CLASSES`` if it runs past the end of its text."""
    padded = np.concatenate(
        [np.zeros(WINDOW_BYTES, np.uint8), data, np.zeros(WINDOW_BYTES, np.uint8)]
    )
    counts_ahead, counts_behind = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (padded[distance:] == padded[:-distance]).view(np.uint8)
        counts_ahead[:-distance] += is_equal
        counts_behind[distance:] += is_equal
    # Rolling update: sliding the window decrements the outgoing byte's count and increments the incoming byte's.
    deltas = np.diff(_ENTROPY_TERMS)
    sums = _ENTROPY_TERMS[-1] + np.cumsum(
        deltas.take(counts_behind[WINDOW_BYTES:])
        - deltas.take(counts_ahead[:-WINDOW_BYTES]),
        dtype=np.int32,
    )
    classes = sums[WINDOW_BYTES - 1 : -1] >> CLASS_SHIFT
    tail_lengths = np.minimum(np.diff(text_offsets), WINDOW_BYTES - 1)
    classes[concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = NUM_CLASSES
    return classes


def _select_feature_starts(
    data: np.ndarray, text_offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows that are rarest in at least ``MIN_POPULARITY`` runs of ``WINDOW_BYTES`` windows.

    Ties favor the leftmost window. Enough positions without a valid window separate adjacent texts that no run can
    include windows from both.
    """
    padding = np.full(WINDOW_BYTES - 1, NUM_CLASSES, np.int32)
    classes = np.concatenate(
        [padding, compute_entropy_classes(data, text_offsets), padding]
    )
    min_keys = (np.append(ranks, NUM_CLASSES) << 32).take(classes) | np.arange(
        len(classes)
    )
    for power in range(WINDOW_BYTES.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(2**power)], min_keys[2**power :])
    run_offsets = find_run_offsets(min_keys)
    selected_keys = min_keys[run_offsets[:-1][np.diff(run_offsets) >= MIN_POPULARITY]]
    return (selected_keys[selected_keys >> 32 < NUM_CLASSES] & (2**32 - 1)) - len(
        padding
    )


def _count_classes(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(NUM_CLASSES + 1, np.int64)
    for chunk in chunks:
        counts += np.bincount(
            compute_entropy_classes(*flatten_bytes(chunk["text"])),
            minlength=NUM_CLASSES + 1,
        )
    observed_classes = np.flatnonzero(counts[:NUM_CLASSES])
    yield {"class": observed_classes, "count": counts[observed_classes]}


def _compare_chunk(
    ranks: np.ndarray, others: Sequence[str], chunk: pa.RecordBatch
) -> Columns:
    texts = (
        pa.concat_arrays([chunk[name] for name in ("text", *others)])
        .fill_null("")
        .dictionary_encode()
    )
    batch_ranges = split_by_weight(
        np.diff(flatten_bytes(texts.dictionary)[1]), CHUNK_BYTES
    )
    digest_lookup = np.array(
        [
            digest
            for start, stop in batch_ranges
            for digest in compute_fingerprints(texts.dictionary[start:stop], ranks)
        ],
        object,
    )
    text_digests, *other_digests = (
        digest_lookup[texts.indices.to_numpy()].reshape(-1, len(chunk)).tolist()
    )
    columns = {
        **dict(zip(chunk.schema.names, chunk.columns)),
        "fingerprint": text_digests,
    }
    for name, digests in zip(others, other_digests):
        columns |= {
            f"{name}_fingerprint": digests,
            f"near_{name}": list(map(likeness, text_digests, digests)),
        }
    return columns
