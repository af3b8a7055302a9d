"""One text with bytes that are no UTF-8 must not stop a job. The damage is made up for the test."""

from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.documents import read_documents
from starmart.llm.fingerprints import compute_entropy_ranks, fingerprint_documents
from starmart.runtime import run_concurrently
from tests.expected import rows_of
from tests.llm.corpus import SYLLABLES, generate_text, write_corpus

DOCUMENT_COUNT = 2 * len(SYLLABLES)


@pytest.fixture(scope="module")
def mended(tmp_path_factory):
    rng = Random(14)
    question = generate_text(rng, 30)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 30, lang)} \ufffd mail a@example.org\n{question} cc by\ufffd",
            lang,
            "s",
            0,
        )
        for doc_id, lang in enumerate([*SYLLABLES] * 2)
    ]
    return write_corpus(tmp_path_factory.mktemp("mended"), rows, [(1, question)])


@pytest.fixture(scope="module")
def broken(spark, mended, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("broken"))
    corrupt_text = F.replace("text", F.lit("\ufffd"), F.lit(b"\xff").cast("string"))
    read_documents(spark, mended).withColumn("text", corrupt_text).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.read.parquet(f"{mended}/benchmark.parquet").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    assert read_documents(spark, corpus_dir).filter(F.is_valid_utf8("text")).isEmpty()
    return corpus_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.token_file_digests,
        queries.license_labels,
        queries.personal_data_spans,
        queries.predicted_languages,
    ],
)
def test_character_operators_decode_invalid_utf8_as_replacement_characters(
    spark, mended, broken, query
):
    actual, expected = run_concurrently(
        spark, lambda corpus_dir: rows_of(query(spark, corpus_dir)), [broken, mended]
    )
    assert actual == expected and len(actual) == DOCUMENT_COUNT


def test_byte_operators_accept_invalid_utf8(spark, broken):
    def fingerprint_corpus(spark, corpus_dir):
        docs = read_documents(spark, corpus_dir)
        return fingerprint_documents(docs, compute_entropy_ranks(docs))

    jobs = [
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
    ]
    jobs += [queries.source_mix, fingerprint_corpus]
    assert set(
        run_concurrently(spark, lambda job: len(job(spark, broken).collect()), jobs)
    ) == {DOCUMENT_COUNT}
