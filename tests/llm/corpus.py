"""Small corpora in invented languages. Every text, name and number here is made up for the tests."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.made_up import build_arrow_table

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_DDL = "item_id bigint, text string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or".split(),
    "bb": "sch ung keit ü ein ver ach ber ie tz pf ö".split(),
    "cc": "ción ado ñ os ez ll ue rr ga ja bo í".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def perturb_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = [f"x{rng.randrange(50)}"] * rng.randint(0, 1)
    return " ".join(words)


def make_document_rows(texts: Sequence[str | None], lang: str = "aa") -> list[tuple]:
    """Build document rows with non-contiguous IDs that start below 0."""
    return [
        (3 * i - 7, text, lang, f"s{i % 3}", text and len(text) or 0)
        for i, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Rows with unique ids and every kind of awkward text, and nulls in all other columns."""
    rng = Random(5)
    long_text = generate_text(rng, 250_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "\n\n",
        "a",
        "A",
        "a b",
        "É é",
        "名前 🎬",
        "\0",
        "x" * 70_000,
        "a " * 5000,
        long_text,
    ]
    texts += [
        long_text.replace(" ", "\n", 2000),
        "12 34",
        "a b c",
        "same old text",
        "same old text",
        None,
    ]
    rows = make_document_rows(texts) + [
        (2**63 - 1, generate_text(rng, 30), None, None, None),
        (-(2**63), "x", "bb", "", -1),
    ]
    return rows + [
        (1000 + i, generate_text(rng, 40, lang), lang, "s0", 0)
        for i, lang in enumerate([*SYLLABLES] * 4)
    ]


def make_invalid_id_documents() -> list[tuple]:
    """Build rows that violate the primary key: duplicate rows, a duplicate ID and a null ID."""
    rows = [
        (1, "one two"),
        (1, "one two"),
        (2, "apple"),
        (2, "zebra"),
        (None, "no id"),
        (3, None),
        (3, None),
    ]
    return [(doc_id, text, "aa", "s", 0) for doc_id, text in rows]


def write_corpus(
    folder: Path, documents: Sequence[tuple], benchmark: Sequence[tuple] = ()
) -> str:
    pq.write_table(
        build_arrow_table(documents, DOCUMENTS_DDL), folder / "documents.parquet"
    )
    pq.write_table(
        build_arrow_table(benchmark, BENCHMARK_DDL), folder / "benchmark.parquet"
    )
    return str(folder)
