"""Check each pipeline stage on synthetic documents designed to exercise it."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from starmart.llm.documents import COLUMN_TYPES, read_documents
from starmart.runtime import materialize, run_concurrently
from tests.expected import rows_of
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
    make_invalid_id_documents,
    words_of,
    write_corpus,
)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    rng = Random(12)
    clean_rows = [
        (i, generate_text(rng, 90, lang), lang, f"s{i % 2}", 0)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    question = generate_text(rng, 30)
    bad_texts = {
        100: None,
        101: "12 + 30",
        102: clean_rows[0][1],
        103: clean_rows[3][1] + " more",
        104: f"so {question.upper()}",
    }
    rows = clean_rows + [
        (doc_id, text, None, "s0", None) for doc_id, text in bad_texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, rows, [(1, question)])

    outputs = [read_documents(spark, corpus_dir)]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir), name))
    _, language_filtered, deduplicated, decontaminated, mixed, tokens = map(
        rows_of, outputs
    )
    assert all(output.dtypes == list(COLUMN_TYPES.items()) for output in outputs[:-1])
    assert [row[0] for row in language_filtered[len(clean_rows) :]] == [102, 103, 104]
    assert [row[0] for row in deduplicated[len(clean_rows) :]] == [104]
    assert decontaminated == clean_rows
    assert Counter(row[3] for row in mixed for _ in words_of(row[1])) == {
        "s0": 900,
        "s1": 1800,
    }
    assert [row[0] for row in tokens] == [row[0] for row in mixed]
    assert (
        rows_of(corpus_pipeline.run_pipeline(spark, corpus_dir, f"{tmp_path}/tokens"))
        == tokens
    )
    assert list(tmp_path.glob("tokens/*.s8b"))


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_invalid_ids_and_empty_input(
    spark, documents, tmp_path, name, stage
):
    corpus_dir = write_corpus(tmp_path, [], [(1, None)])
    datasets = [make_edge_case_documents(), make_invalid_id_documents(), []]
    edge_case_output, invalid_id_output, empty_output = run_concurrently(
        spark, lambda rows: rows_of(stage(spark, documents(rows), corpus_dir)), datasets
    )
    expected_ids = {
        "language_id": [None, 1, 1, 2, 2],
        "near_duplicates": [1, 2, 3],
        "decontamination": [None, 1, 1, 2, 2, 3, 3],
        "source_mixing": [1, 2],
        "token_files": [None, 1, 1, 2, 2, 3, 3],
    }
    assert [row[0] for row in invalid_id_output] == expected_ids[name]
    assert edge_case_output and empty_output == []
