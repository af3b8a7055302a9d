"""Order tokens by ascending corpus frequency.

Prefix filtering is exact under any global token order; the choice of order only affects performance. It is therefore
enough to track the common tokens, which fit in a fixed-size table. All other tokens are treated as equally rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import HashIndex, find_run_offsets
from starmart.llm.tasks import Columns, map_partitions, checkpoint_to_scratch
from starmart.llm.words import TOKEN_BITS, TOKEN_MASK, TokenSets

# Returns the tokens of a batch of texts and, optionally, the key of the set each token belongs to.
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray | None]]

MAX_COMMON_TOKENS = 2**20
LEVELS_PER_DOUBLING = 4
# Each task pre-aggregates this many tokens at a time and emits those seen at least MIN_PARTIAL_COUNT times.
PARTIAL_COUNT_TOKENS = 3 * 2**20
MIN_PARTIAL_COUNT = 3


@dataclass(frozen=True)
class TokenFrequencies:
    """Common ``tokens`` in ascending order, with their log-scale counts (``levels``) and minimum set keys (``holders``)."""

    tokens: np.ndarray
    levels: np.ndarray
    holders: np.ndarray
    total: int

    @classmethod
    def count(cls, docs: DataFrame, tokenize: Tokenize) -> TokenFrequencies:
        """Count the tokens of every text and keep up to ``MAX_COMMON_TOKENS`` of the most common."""
        partial_counts_df = map_partitions(
            docs.select("text"),
            lambda chunks: _count_partition_tokens(
                tokenize(chunk["text"]) for chunk in chunks
            ),
            "token long, count long, holder long",
        )
        counts_df = partial_counts_df.groupBy("token").agg(
            F.sum("count").alias("count"), F.min("holder").alias("holder")
        )
        counts_df = checkpoint_to_scratch(
            counts_df.withColumn(
                "level", F.floor(F.log2("count") * LEVELS_PER_DOUBLING)
            ),
            "token-counts",
        )

        is_total = F.col("token").isNull()
        level_stats = counts_df.groupBy("level").agg(
            F.count("token"), F.sum(F.when(is_total, F.col("count")).otherwise(0))
        )
        level_stats = sorted(level_stats.collect(), reverse=True)
        cumulative_counts = accumulate(num_tokens for _, num_tokens, _ in level_stats)
        levels = [
            row.level
            for row, num_tokens in zip(level_stats, cumulative_counts)
            if num_tokens <= MAX_COMMON_TOKENS
        ]
        common_table = (
            counts_df.filter(~is_total & F.col("level").isin(levels))
            .drop("count")
            .toArrow()
            .sort_by("token")
        )
        tokens, min_set_keys = (
            common_table[name].to_numpy().view(np.uint64)
            for name in ("token", "holder")
        )
        return cls(
            tokens,
            common_table["level"].to_numpy().astype(np.uint8),
            min_set_keys,
            sum(row[2] for row in level_stats),
        )

    def ordered_sets(self, hashes: np.ndarray, offsets: np.ndarray) -> TokenSets:
        """Return each row's distinct tokens, rarest first."""
        return TokenSets.of(
            hashes, offsets, np.append(self.levels, np.uint8(0))[self._find(hashes)]
        )

    def holders_of(self, common_tokens: np.ndarray) -> np.ndarray:
        return self.holders[self._find(common_tokens)]

    def _find(self, tokens: np.ndarray) -> np.ndarray:
        return self._index.find(tokens << 64 - TOKEN_BITS)

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.tokens << 64 - TOKEN_BITS)


def has_min_count(ordered_tokens: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the tokens from :meth:`TokenFrequencies.ordered_sets` known to occur at least ``count`` times."""
    return (ordered_tokens >> TOKEN_BITS) >= max(
        np.log2(count) * LEVELS_PER_DOUBLING, 1
    )


def _count_partition_tokens(
    chunks: Iterable[tuple[np.ndarray, np.ndarray | None]],
) -> Iterator[Columns]:
    """Yield partial token counts for a partition, followed by its total in a row with a null token."""
    buffer, total = [], 0
    for tokens, set_keys in chunks:
        buffer.append((tokens & TOKEN_MASK, set_keys))
        total += len(tokens)
        if sum(len(chunk) for chunk, _ in buffer) >= PARTIAL_COUNT_TOKENS:
            yield _count_tokens(*zip(*buffer))
            buffer = []
    if buffer:
        yield _count_tokens(*zip(*buffer))
    if total:
        yield {"token": [None], "count": [total], "holder": [None]}


def _count_tokens(
    token_chunks: tuple[np.ndarray, ...], set_key_chunks: tuple[np.ndarray | None, ...]
) -> Columns:
    tokens = np.concatenate(token_chunks)
    tokens.sort()
    # After sorting, a token occurs at least n times if it equals the token n - 1 positions ahead.
    shifted = tokens[MIN_PARTIAL_COUNT - 1 :]
    repeats = shifted[shifted == tokens[: len(shifted)]]
    offsets = find_run_offsets(repeats)
    tokens = min_set_keys = repeats[offsets[:-1]]
    if set_key_chunks[0] is not None:
        index = HashIndex(tokens << 64 - TOKEN_BITS)
        min_set_keys = np.full(len(tokens) + 1, np.iinfo(np.int64).max)
        for chunk, set_keys in zip(token_chunks, set_key_chunks):
            np.minimum.at(
                min_set_keys,
                index.find(chunk << 64 - TOKEN_BITS),
                set_keys.view(np.int64),
            )
    return {
        "token": tokens,
        "count": np.diff(offsets) + MIN_PARTIAL_COUNT - 1,
        "holder": min_set_keys[: len(tokens)],
    }
