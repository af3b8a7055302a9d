"""Check the filtered containment join against a brute-force scan of every block."""

import re
from random import Random

import pytest

from starmart.llm import licenses
from starmart.llm.license_texts import TEMPLATES
from starmart.llm.licenses import find_matching_blocks, scan_licenses
from starmart.llm.queries import license_labels
from starmart.runtime import materialize
from tests.expected import rows_of
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    perturb_words,
    make_invalid_id_documents,
)


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_each_block_meeting_containment_threshold_is_reported_once(documents, percent):
    rng = Random(percent)
    notices = [
        perturb_words(rng, text, num_edits)
        for _, text in TEMPLATES
        for num_edits in (0, 1, 6)
    ]
    rows = make_document_rows(
        [
            f"{generate_text(rng, rng.choice([0, 3, 500, 510, 1020]))} {notice}"
            for notice in notices
        ]
    )
    expected = []
    for doc_id, text, *_ in rows:
        words = split(text)
        for template_id, (label, template) in enumerate(TEMPLATES):
            template_words, block_size = (
                set(split(template)),
                len(split(template)) * 5 // 4,
            )
            for start in [
                pos for pos, word in enumerate(words) if word in template_words
            ]:
                overlap = len(
                    template_words.intersection(words[start : start + block_size])
                )
                if 100 * overlap >= percent * len(template_words):
                    expected.append(
                        (
                            doc_id,
                            template_id,
                            label,
                            start,
                            overlap / len(template_words),
                        )
                    )
    assert rows_of(find_matching_blocks(documents(rows), percent=percent)) == expected


def test_repeated_rarest_word_does_not_duplicate_matches(documents):
    docs = documents(make_document_rows(["rare one rare two three", "one two three"]))
    assert rows_of(find_matching_blocks(docs, [("own", "rare one two three")])) == [
        (-7, 0, "own", start, 1.0) for start in (0, 1)
    ]


def test_phrases_are_counted_and_templates_add_labels(documents):
    texts = [
        "CC-BY, cc_by and Cc\nBy-NC. All rights reserved",
        "Licensed under the Apache License, Version 2.0.",
        "mit Licensed under the Apache License, Version 2.0.",
        "acc by; ccé by; general public licenses; ALL RİGHTS RESERVED",
        "Released under the\nMIT License.",
    ]
    assert [
        row[1:] for row in rows_of(scan_licenses(documents(make_document_rows(texts))))
    ] == [
        (11, 4, 0, 8, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (8, 0, None, None, "", "apache-2.0", 1.0),
        (9, 0, None, None, "", "apache-2.0", 1.0),
        (10, 0, None, None, "", "", 0.0),
        (5, 0, None, None, "", "mit", 1.0),
    ]


def test_returns_one_row_per_edge_case_or_duplicate_row(documents):
    rows = make_edge_case_documents() + make_invalid_id_documents()
    notices = [
        (doc_id, "cc by sa " * 20_000, None, None, None)
        for doc_id in (None, 9000, 9000)
    ]
    actual = scan_licenses(documents(rows + notices)).collect()
    unlicensed = [
        (doc_id, len(split(text)), 0, None, None, "", "", 0.0)
        for doc_id, text, *_ in rows
    ]
    licensed = [
        (row[0], 60_000, 20_000, 0, 59_997, "cc-by", "cc-by,cc-by-sa", 1.0)
        for row in notices
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(
        unlicensed + licensed, key=repr
    )


def test_empty_input_returns_no_rows(documents):
    assert rows_of(scan_licenses(documents([]))) == []


def test_tokenizes_on_non_alphanumeric_ascii_characters(documents):
    rows = make_document_rows(
        [f"CC{chr(code)}BY" for code in [*range(256), 0x2003, 0x1F3AC]]
    )
    expected = [
        (doc_id, len(split(text)), int(split(text) == ["cc", "by"]))
        for doc_id, text, *_ in rows
    ]
    assert (
        rows_of(scan_licenses(documents(rows)).select("doc_id", "n_words", "n_base"))
        == expected
    )


def test_phrases_and_templates_without_words_match_nothing(documents):
    actual = scan_licenses(
        documents(make_document_rows(["cc by"])), {"--": "dashes"}, [("blank", " ")]
    )
    assert rows_of(actual) == [(-7, 2, 0, None, None, "", "", 0.0)]


def test_scans_documents_once_without_python_udfs(spark, supplied, capsys, monkeypatch):
    stage_dfs = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df, label: stage_dfs.append(df) or materialize(df, label),
    )
    stage_dfs.append(license_labels(spark, supplied))
    for df in stage_dfs:
        df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert ["documents.parquet" in str(df.inputFiles()) for df in stage_dfs] == [
        True,
        False,
    ]
