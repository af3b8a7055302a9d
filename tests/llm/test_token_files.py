"""Tests that Simple-8b and token files round-trip exactly the token IDs produced by full-text tokenization."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import simple8b, tokenizing
from starmart.llm.documents import read_documents
from starmart.llm.queries import token_file_digests, load_word_vocabulary
from starmart.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.expected import rows_of
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_documents,
    make_invalid_id_documents,
)

BIT_WIDTH_RUNS = st.lists(
    st.tuples(st.integers(0, 64), st.sampled_from([1, 2, 7, 130, 1100])), max_size=6
)
TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\r\x0b\x0c\x1c\x85 ́ΣİeA'1!", "'s", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def encode_whole():
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_block_greedily(values):
    """Encode a single block one word at a time, as a reference implementation of Simple-8b."""
    words, escape_count = [], 0
    while values:
        for selector in range(1, 16):
            count, width = int(simple8b.COUNTS[selector]), int(
                simple8b.WIDTHS[selector]
            )
            if count <= len(values) and max(values[:count]) < 2**width:
                words.append(
                    selector
                    + sum(
                        value << 4 + width * i for i, value in enumerate(values[:count])
                    )
                )
                break
        else:
            words.append(escape_count << 4)
            escape_count += 1
        values = values[count:]
    return words


@hypothesis_settings
@given(BIT_WIDTH_RUNS)
def test_simple8b_packs_greedily_and_decodes_from_any_block(runs):
    rng = np.random.default_rng(len(runs))
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.empty(0, np.uint64), *parts])
    words, block_offsets, exceptions = simple8b.encode(values)
    first_block = encode_block_greedily(values[: simple8b.BLOCK_VALUES].tolist())
    assert words[: len(first_block)].tolist() == first_block
    for block, offset in enumerate([*block_offsets, len(words)]):
        assert np.array_equal(
            simple8b.decode(words[offset:], exceptions),
            values[block * simple8b.BLOCK_VALUES :],
        )


@hypothesis_settings
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encode_whole, texts):
    ids, lengths = load_word_vocabulary().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(encode_whole, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(encode_whole, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 3)
    for text in ("one two three four", "two five", "five one"):
        assert load_word_vocabulary().encode(pa.array([text]))[
            0
        ].tolist() == encode_whole(text)


def test_edge_case_and_duplicate_rows_round_trip_in_order(
    spark, documents, encode_whole, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_documents() + make_invalid_id_documents()
    output_dir = tmp_path / "with space"
    write_token_files(documents(rows), str(output_dir), load_word_vocabulary())
    (output_dir / "ids-of-a-lost-task.s8b").write_bytes(b"made-up remains")

    rows.sort(key=lambda row: [(value is not None, value) for value in row[:2]])
    token_ids = [encode_whole(row[1]) for row in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert (
        list(
            map(
                tuple,
                read_token_files(spark, str(output_dir)).orderBy("start").collect(),
            )
        )
        == expected
    )
    assert len(list(output_dir.glob("*.s8b"))) > 3
    with pytest.raises(FileExistsError):
        write_token_files(documents([]), str(output_dir), load_word_vocabulary())


def test_skewed_doc_id_is_split_across_tasks_in_order(
    spark, documents, encode_whole, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (i if i >= 400 else None, f"entry {i:03d}", None, None, None)
        for i in range(800)
    ]
    write_token_files(documents(rows), str(tmp_path), load_word_vocabulary())
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == [
        encode_whole(row[1]) for row in rows
    ]
    assert (
        max(
            entry.documents
            for entry in spark.read.parquet(f"{tmp_path}/manifest").collect()
        )
        < 200
    )


def test_task_rolls_over_to_new_file_at_token_limit(
    spark, documents, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    write_token_files(
        documents(make_document_rows(["word " * 500_000] * 4)),
        str(tmp_path),
        load_word_vocabulary(),
        file_ids=10,
    )
    stored_df = read_token_files(spark, str(tmp_path)).select("start", "n_tokens")
    assert rows_of(stored_df) == [(500_001 * i, 500_001) for i in range(4)]
    files = list(tmp_path.glob("*.s8b"))
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 2 * 2_000_000
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(files[0].read_bytes()[8:]))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, lengths = tokenizing.Vocabulary(path, end_id=50256).encode(
        pa.array(["Two  spaces\n", None])
    )
    assert (
        Tokenizer.from_file(path).decode(ids.tolist()) == "Two  spaces\n"
        and lengths[1] == 1
    )


def test_empty_input_produces_empty_output(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path), load_word_vocabulary())
    assert rows_of(read_token_files(spark, str(tmp_path))) == []


def test_supplied_corpus_digests_match_full_text_encoding(
    spark, supplied, encode_whole
):
    expected, offset = [], 0
    for doc_id, text in rows_of(
        read_documents(spark, supplied).select("doc_id", "text")
    ):
        ids = encode_whole(text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert rows_of(token_file_digests(spark, supplied)) == expected
