"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution and the maximum-likelihood estimates of every order. The
weights depend on the token's context counts, bucketed by powers of two. They are fitted by expectation-maximization
on leave-one-out counts: each training document is predicted from the counts of all the others.

The model is as large as the corpus, so it stays distributed and is never collected or pruned. The corpus is split into
blocks. Each block sends its distinct n-grams to hash-partitioned shards and receives their corpus counts in the same
order. N-grams are deduplicated per block, and requests are pre-aggregated in pools when there are many blocks, so
frequent words cause no hot keys at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    lengths_to_offsets,
    flatten_bytes,
    reduce_rows,
    mix64,
    element_row_indices,
    decode_varints,
    find_run_offsets,
    encode_varints,
)
from starmart.llm.tasks import (
    Columns,
    repartition_by_group_id,
    choose_group_count,
    map_chunks,
    map_cogroups,
    map_groups,
    checkpoint_to_scratch,
)
from starmart.llm.words import hash_words
from starmart.operators.frames import union_all

START, END = mix64(np.array([1, 2], np.uint64))
BLOCK_BYTES = 2**23
GRAMS_PER_SHARD = 2**20
# Maximum number of blocks that send requests to one task, since every block requests the most frequent words.
POOL_BLOCKS = 2**18
MAX_ORDER = 5
# When fitting weights, estimates are quantized to powers of sqrt(2) to limit the number of distinct events.
STEPS_PER_HALVING = 2
STEP_BITS = 7
BUCKET_BITS = 6
EM_TOLERANCE = 1e-6

BLOCK_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, codes binary"
REQUEST_SCHEMA = "block long, shard long, grams binary, counts binary"
RESPONSE_SCHEMA = "block long, shard long, counts binary, known long"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame, trains: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score every row. See :meth:`CountedCorpus.scores`."""
    corpus = CountedCorpus.of(docs, trains, order, block_bytes)
    return corpus.scores(corpus.learn_weights())


@dataclass(frozen=True)
class TrainingStats:
    """The model order and size statistics of the training corpus."""

    order: int
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The uniform probability over the vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.vocabulary + 1)

    def usable(self, bucket: int) -> np.ndarray:
        """Return a 0/1 mask of the estimates (uniform first) whose context count is nonzero in this bucket."""
        context_buckets = _unpack(np.array([bucket]), self.order - 1, BUCKET_BITS)[:, 0]
        return np.array([1, self.tokens, *context_buckets]).clip(max=1).astype(float)


@dataclass(frozen=True)
class CountedCorpus:
    """The tokenized ``blocks`` of a corpus, and the training ``counts`` of the n-grams in each."""

    blocks: DataFrame
    counts: DataFrame
    training: TrainingStats

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        trains: Column,
        order: int = 3,
        block_bytes: int = BLOCK_BYTES,
        pool_blocks: int = POOL_BLOCKS,
    ) -> CountedCorpus:
        """Count n-grams up to ``order`` in the rows where ``trains`` is true. Null is treated as false.

        ``block_bytes`` and ``pool_blocks`` only affect how the work is partitioned.
        """
        if not 1 <= order <= MAX_ORDER or pool_blocks < 2:
            raise ValueError(
                f"the order must be from 1 to {MAX_ORDER}, and a pool needs two blocks or more"
            )
        is_training = F.coalesce(trains, F.lit(False)).alias("trains")
        input_df = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), is_training
        )
        blocks, block_id_bound = _assign_block_ids(
            map_chunks(input_df, _encode_block, BLOCK_SCHEMA, block_bytes)
        )

        doc_lengths = blocks.select(F.inline(F.arrays_zip("trains", "lengths")))
        totals = doc_lengths.agg(
            F.sum("lengths"),
            F.count_if("trains"),
            F.sum(F.when(F.col("trains"), F.col("lengths"))),
        )
        total_tokens, train_docs, train_tokens = (
            value or 0 for value in totals.first()
        )
        shard_count = choose_group_count(
            docs.sparkSession, total_tokens, GRAMS_PER_SHARD
        )
        # Count one order at a time, highest first, to minimize peak disk usage.
        counts = [
            _count_ngrams(blocks, block_id_bound, length, shard_count, pool_blocks)
            for length in range(order, 0, -1)
        ]
        vocab_size = counts[-1].agg(F.sum("known")).first()[0] or 0
        return cls(
            blocks,
            union_all(counts).drop("known"),
            TrainingStats(order, train_docs, train_tokens, vocab_size),
        )

    def learn_weights(self) -> dict[int, list[float]]:
        """Fit interpolation weights per context-count bucket, from the uniform estimate to the highest order."""
        events = self._map_blocks(
            partial(_count_deleted_events, self.training),
            "bucket long, steps long, count long",
        )
        events = events.groupBy("bucket", "steps").agg(F.sum("count").alias("count"))
        weights = map_groups(
            events,
            "bucket",
            partial(_fit_bucket_weights, self.training),
            "bucket long, weights array<double>",
        )
        return dict(checkpoint_to_scratch(weights, "weights").collect())

    def scores(self, weights: dict[int, list[float]]) -> DataFrame:
        """Return one row per input row, with the log10 probability of its text as ``score``.

        Tokens are the lowercased words plus an end marker, so a null or empty text has one token. ``n_known`` of the
        ``n_tokens`` occur among the ``train_tokens``. ``base_score`` is a baseline: the log10 probability under add-one
        smoothed unigrams. Duplicate rows are counted separately, null ids are preserved, and other columns are
        ignored. Without training data, both scores are 0. Buckets missing from ``weights`` use equal weights.
        """
        return self._map_blocks(
            partial(_score_block, self.training, weights), SCORE_SCHEMA
        )

    def _map_blocks(
        self, func: Callable[[pa.Table, pa.Table], Columns], ddl: str
    ) -> DataFrame:
        return map_cogroups(
            repartition_by_group_id(self.blocks, "block"),
            repartition_by_group_id(self.counts, "block"),
            "block",
            func,
            ddl,
        )


class _Block:
    """The decoded tokens and document offsets of a stored block."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.bounds = lengths_to_offsets(self.lengths)
        self.is_training = np.repeat(self.trains, self.lengths)
        self._tokens = (
            flatten_bytes(row["vocabulary"])[0]
            .view(np.uint64)
            .copy()[decode_varints(row["codes"])]
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        hashes = self._tokens
        for _ in range(length - 1):
            hashes = mix64(self.previous(hashes, START) * GOLDEN_GAMMA + self._tokens)
        return np.unique(hashes, return_inverse=True)

    def counts(
        self, answers: pa.Table, length: int, deleted: bool = False
    ) -> np.ndarray:
        """Return the training count of the n-gram ending at each token, excluding its own document if ``deleted``."""
        _, codes = self.grams(length)
        counts = decode_varints(
            answers.filter(pc.field("length") == length).sort_by("shard")["counts"]
        )[codes]
        if deleted:
            ngram_doc_keys = codes * len(self.lengths) + element_row_indices(
                self.bounds
            )
            _, key_codes, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            counts -= in_doc_counts[key_codes] * self.is_training
        return counts


def _encode_block(chunk: pa.RecordBatch) -> Columns:
    """Dictionary-encode the chunk's tokens by descending frequency, so that most codes take one or two bytes."""
    word_hashes, offsets = hash_words(chunk["text"])
    vocabulary, codes, counts = np.unique(
        np.insert(word_hashes, offsets[1:], END),
        return_inverse=True,
        return_counts=True,
    )
    by_frequency = np.argsort(-counts, kind="stable")
    return {
        "doc_ids": [chunk["doc_id"].to_pylist()],
        "trains": [chunk["trains"].to_pylist()],
        "lengths": [np.diff(offsets) + 1],
        "vocabulary": [vocabulary[by_frequency].tobytes()],
        "codes": encode_varints(
            np.argsort(by_frequency)[codes], np.array([0, len(codes)])
        ),
    }


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the blocks and assign nearly contiguous ids, round-robin across partitions.

    Returns the blocks and an exclusive upper bound on their ids.
    """
    blocks = checkpoint_to_scratch(
        blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )
    partition_id = F.shiftright("block", 33)
    row_index = F.col("block") % 2**33
    partition_count, max_rows = (
        (max_id or 0) + 1
        for max_id in blocks.agg(F.max(partition_id), F.max(row_index)).first()
    )
    return (
        blocks.withColumn("block", row_index * partition_count + partition_id),
        max_rows * partition_count,
    )


def _count_ngrams(
    blocks: DataFrame,
    block_id_bound: int,
    length: int,
    shard_count: int,
    pool_blocks: int,
) -> DataFrame:
    """Return n-gram counts per block and shard. ``known`` sums to the number of distinct training n-grams."""
    requests = map_chunks(
        blocks,
        partial(_build_count_requests, length, shard_count),
        REQUEST_SCHEMA,
        chunk_bytes=1,
    )
    return checkpoint_to_scratch(
        _resolve_count_requests(requests, block_id_bound, pool_blocks), "gram-counts"
    ).withColumn("length", F.lit(length))


def _resolve_count_requests(
    questions: DataFrame, block_id_bound: int, pool_blocks: int
) -> DataFrame:
    """Resolve count requests, recursively merging them into pools while ``block_id_bound`` exceeds ``pool_blocks``."""
    if block_id_bound <= pool_blocks:
        return map_groups(
            repartition_by_group_id(questions, "shard"),
            "shard",
            lambda shard: [_build_count_responses(shard)],
            RESPONSE_SCHEMA,
        )
    pools = -(-block_id_bound // pool_blocks)
    pool_id = F.col("shard") * pools + F.col("block") % pools
    questions = questions.withColumn("pool", pool_id)
    totals = _resolve_count_requests(
        map_groups(
            questions, "pool", partial(_merge_pool_requests, pools), REQUEST_SCHEMA
        ),
        pools,
        pool_blocks,
    )
    return map_cogroups(
        questions,
        checkpoint_to_scratch(totals, "pool-counts").withColumn("pool", pool_id),
        "pool",
        _build_count_responses,
        RESPONSE_SCHEMA,
    )


def _build_count_requests(
    length: int, shard_count: int, row: pa.RecordBatch
) -> Columns:
    block = _Block(row)
    ngrams, codes = block.grams(length)
    shard_ids = (ngrams >> 32) * np.uint64(shard_count) >> 32
    offsets = find_run_offsets(shard_ids)
    return {
        "block": np.repeat(row["block"].to_numpy(), len(offsets) - 1),
        "shard": shard_ids[offsets[:-1]],
        "grams": to_binary_column(ngrams, offsets),
        "counts": encode_varints(
            np.bincount(codes[block.is_training], minlength=len(ngrams)), offsets
        ),
    }


def _sum_ngram_counts(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their total counts, and the index of each requested n-gram among them."""
    ngrams, codes = np.unique(
        flatten_bytes(questions["grams"])[0].view(np.uint64), return_inverse=True
    )
    return (
        ngrams,
        np.bincount(codes, decode_varints(questions["counts"])).astype(np.int64),
        codes,
    )


def _merge_pool_requests(pools: int, questions: pa.Table) -> Iterator[Columns]:
    ngrams, totals, _ = _sum_ngram_counts(questions)
    offsets = np.array([0, len(ngrams)])
    yield {
        "block": [questions["block"][0].as_py() % pools],
        "shard": [questions["shard"][0].as_py()],
        "grams": to_binary_column(ngrams, offsets),
        "counts": encode_varints(totals, offsets),
    }


def _build_count_responses(
    questions: pa.Table, pool_answer: pa.Table | None = None
) -> Columns:
    """Build a shard's responses by summing its request counts, or a pool's from the totals in ``pool_answer``."""
    _, totals, codes = _sum_ngram_counts(questions)
    known_count = np.count_nonzero(totals)
    if pool_answer is not None:
        totals = decode_varints(pool_answer["counts"])
        known_count = pool_answer["known"][0].as_py()
    return {
        "block": questions["block"].to_numpy(),
        "shard": questions["shard"].to_numpy(),
        "counts": encode_varints(
            totals[codes],
            lengths_to_offsets(pc.binary_length(questions["grams"]).to_numpy() // 8),
        ),
        "known": known_count * (np.arange(len(questions)) == 0),
    }


def _assign_buckets(block: _Block, context_counts: list[np.ndarray]) -> np.ndarray:
    """Return each token's bucket id, which packs the bit lengths of its context counts."""
    buckets = np.zeros(block.bounds[-1], np.int64)
    for i, counts in enumerate(context_counts):
        buckets |= np.frexp(counts)[1] << BUCKET_BITS * i
    return buckets


def _unpack(values: np.ndarray, field_count: int, bits: int) -> np.ndarray:
    return (values >> bits * np.arange(field_count)[:, None]) & (2**bits - 1)


def _count_deleted_events(
    training: TrainingStats, row: pa.Table, answers: pa.Table
) -> Columns:
    """Count the block's training tokens by bucket and quantized leave-one-out estimates."""
    block = _Block(row)
    counts = [
        block.counts(answers, length + 1, deleted=True)
        for length in range(training.order)
    ]
    context_counts = [
        block.previous(lower_order, max(training.documents - 1, 0))
        for lower_order in counts[:-1]
    ]
    other_doc_tokens = np.repeat(
        training.tokens - block.lengths * block.trains, block.lengths
    )

    step_bits = STEP_BITS * training.order
    events = _assign_buckets(block, context_counts) << step_bits
    for i, (count, context_count) in enumerate(
        zip(counts, [other_doc_tokens, *context_counts])
    ):
        seen = np.flatnonzero((count > 0) & block.is_training)
        steps = (
            np.rint(
                np.log2(context_count[seen] / count[seen]) * STEPS_PER_HALVING
            ).astype(np.int64)
            + 1
        )
        events[seen] |= steps << STEP_BITS * i
    events = np.sort(events[block.is_training])
    offsets = find_run_offsets(events)
    distinct_events = events[offsets[:-1]]
    return {
        "bucket": distinct_events >> step_bits,
        "steps": distinct_events & (2**step_bits - 1),
        "count": np.diff(offsets),
    }


def _fit_bucket_weights(training: TrainingStats, events: pa.Table) -> Iterator[Columns]:
    """Fit one bucket's weights by expectation-maximization. A pseudocount of 1 keeps every usable weight positive."""
    events, bucket = events.sort_by("steps"), events["bucket"][0].as_py()
    steps = _unpack(events["steps"].to_numpy(), training.order, STEP_BITS)
    counts = events["count"].to_numpy()
    estimates = np.where(steps > 0, 0.5 ** ((steps - 1) / STEPS_PER_HALVING), 0)
    estimates = np.vstack([np.full(len(counts), training.uniform), estimates])
    usable_mask = training.usable(bucket)
    weights = usable_mask / usable_mask.sum()
    delta = 1.0
    while delta > EM_TOLERANCE:
        expected_counts = (
            weights * (estimates @ (counts / (weights @ estimates))) + usable_mask
        )
        new_weights = expected_counts / expected_counts.sum()
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    yield {"bucket": [bucket], "weights": [weights]}


def _score_block(
    training: TrainingStats,
    weights: dict[int, list[float]],
    row: pa.Table,
    answers: pa.Table,
) -> Columns:
    block = _Block(row)
    counts = [block.counts(answers, length + 1) for length in range(training.order)]
    context_counts = [
        block.previous(lower_order, training.documents) for lower_order in counts[:-1]
    ]
    buckets, codes = np.unique(
        _assign_buckets(block, context_counts), return_inverse=True
    )
    bucket_weights = np.array(
        [weights.get(bucket) or training.usable(bucket) for bucket in buckets.tolist()]
    )
    uniform_weights, *order_weights = bucket_weights.T / bucket_weights.sum(axis=1)

    probs = uniform_weights[codes] * training.uniform
    for weight, count, context_count in zip(
        order_weights, counts, [training.tokens, *context_counts]
    ):
        probs += weight[codes] * count / np.maximum(context_count, 1)
    baseline_probs = (counts[0] + 1) / (training.tokens + training.vocabulary + 1)
    return {
        "doc_id": block.doc_ids,
        "held_out": ~block.trains,
        "n_tokens": block.lengths,
        "n_known": reduce_rows(np.add, np.minimum(counts[0], 1), block.bounds),
        "train_tokens": np.full(len(block.lengths), training.tokens),
        "base_score": reduce_rows(np.add, np.log10(baseline_probs), block.bounds),
        "score": reduce_rows(np.add, np.log10(probs), block.bounds),
    }
