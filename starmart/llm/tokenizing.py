"""Batch-encode texts into token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    HashIndex,
    to_binary_column,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from starmart.llm.words import hash_spans, find_word_spans

# A worker clears its word cache once it holds more than this many token ids.
REMEMBERED_IDS = 2**23
WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file accessible to every executor, and the end-of-document token id.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each distinct word is then
    encoded once per worker and cached, which produces the same ids many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text counts. Each text ends with ``end_id``; nulls count as empty."""
        if self.by_word:
            ids, offsets = _get_word_cache(self.path).encode(texts)
        else:
            encodings = _load(self.path).encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            offsets = lengths_to_offsets(
                np.array([len(encoding) for encoding in encodings])
            )
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _WordCache:
    """A cache of each word's token ids, keyed by the word's 64-bit hash."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        starts, lengths, word_offsets = find_word_spans(data, text_offsets)
        hashes = hash_spans(data, starts, lengths)
        unique_hashes = np.sort(hashes)
        unique_hashes = unique_hashes[
            np.diff(unique_hashes, prepend=~unique_hashes[:1]) != 0
        ]
        codes = HashIndex(unique_hashes).find(hashes)

        positions = np.searchsorted(self._hashes, unique_hashes)
        is_miss = (
            np.append(self._hashes, ~unique_hashes[-1:])[positions] != unique_hashes
        )
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        misses = word_indices[is_miss]
        words = to_binary_column(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        )
        self._learn(
            positions[is_miss],
            unique_hashes[is_miss],
            words.cast(pa.large_string()).to_pylist(),
        )

        positions += np.cumsum(is_miss) - is_miss
        counts = self._counts[positions][codes]
        return (
            self._ids[concat_ranges(self._starts[positions][codes], counts)],
            lengths_to_offsets(counts)[word_offsets],
        )

    def _learn(
        self, positions: np.ndarray, hashes: np.ndarray, words: list[str]
    ) -> None:
        ids = [self._ids]
        counts = np.zeros(len(words), np.int32)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(
            self._starts, positions, len(self._ids) + lengths_to_offsets(counts)[:-1]
        )
        self._counts = np.insert(self._counts, positions, counts)
        self._ids = np.concatenate(ids)

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)


@lru_cache(maxsize=1)
def _get_word_cache(path: str) -> _WordCache:
    return _WordCache(_load(path))


@lru_cache(maxsize=1)
def _load(path: str) -> Tokenizer:
    # Disable tokenizer threads because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
