"""Test the vectorized helpers against pure Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import rarity
from starmart.llm.arrays import HashIndex, decode_varints, encode_varints
from starmart.llm.documents import deduplicate_by_id
from starmart.llm.words import TokenSets, hash_shingles, hash_words
from tests.expected import rows_of
from tests.llm.corpus import make_document_rows, make_invalid_id_documents, words_of

TEXT_FRAGMENTS = st.sampled_from([*"aAbZ@[ \t\n\r\x0b\x0c\x1c\0éÉ ", "a" * 7, "a" * 31])
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=8)
UINT64_VALUES = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**64 - 1])
property_settings = settings(deadline=None, database=None, derandomize=True)


def assert_hashes_match_items(hashes, offsets, rows):
    """Assert that offsets match the row lengths and that hashes are equal exactly when items are equal."""
    assert np.diff(offsets).tolist() == list(map(len, rows))
    items = [item for row in rows for item in row]
    assert (
        len(set(zip(items, hashes.tolist())))
        == len(set(items))
        == len(set(hashes.tolist()))
    )


@property_settings
@given(TEXTS)
def test_hashes_uniquely_identify_words_and_shingles(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = list(map(words_of, texts))
    assert_hashes_match_items(*hash_words(column), words)
    shingles = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in words
    ]
    assert_hashes_match_items(*hash_shingles(column, 3), shingles)


@property_settings
@given(st.lists(st.lists(st.integers(0, 9) | st.integers(0, 2**56 - 1))))
def test_token_sets_are_sorted_when_only_low_bits_differ(rows):
    sets = TokenSets.of(
        np.array(sum(rows, []), np.uint64), np.cumsum([0, *map(len, rows)])
    )
    assert [sets.tokens[a:b].tolist() for a, b in pairwise(sets.bounds)] == [
        sorted(set(row)) for row in rows
    ]


@property_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_varint_round_trip(values):
    column = encode_varints(
        np.array(values, np.int64), np.array([0, len(values) // 2, len(values)])
    )
    assert decode_varints(column).tolist() == values


@property_settings
@given(st.sets(UINT64_VALUES).map(sorted), st.lists(UINT64_VALUES))
def test_hash_index_finds_only_indexed_keys(keys, probes):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probes, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(value) if value in keys else -1 for value in keys + probes
    ]


def test_collects_only_most_frequent_tokens_and_sorts_them_last(documents, monkeypatch):
    monkeypatch.setattr(rarity, "MAX_COMMON_TOKENS", 2)
    docs = documents(
        make_document_rows(["top " * 99 + "second " * 30 + "third " * 9 + "rare"] * 2)
    )
    frequencies = rarity.TokenFrequencies.count(
        docs, lambda texts: (hash_words(texts)[0], None)
    )
    assert (len(frequencies.tokens), frequencies.total) == (2, 278)
    sets = frequencies.ordered_sets(
        *hash_words(pa.array(["top third second", "third", "second", "top"]))
    )
    assert sets.tokens[:3].tolist() == sets.tokens[3:].tolist()


def test_deduplicate_by_id_keeps_max_row(documents):
    assert rows_of(
        deduplicate_by_id(documents(make_invalid_id_documents()), "text")
    ) == [(1, "one two"), (2, "zebra"), (3, None)]
