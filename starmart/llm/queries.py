"""Queries that run each corpus operator with production settings on a folder's full documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.documents import read_benchmark, read_documents
from starmart.llm.interpolation import score_documents
from starmart.llm.language_id import LanguageModel, identify_languages
from starmart.llm.licenses import scan_licenses
from starmart.llm.line_dedup import remove_duplicate_lines
from starmart.llm.mixing import plan_mix, round_robin_weights
from starmart.llm.near_duplicates import cluster_similar_documents
from starmart.llm.personal_data import PiiDetector, format_spans, find_personal_data
from starmart.llm.personal_examples import generate_examples
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import Vocabulary
from starmart.runtime import create_scratch_folder

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
HELD_OUT_FOLD = 2


def is_held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the held-out fold, one of ``num_folds``, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        HELD_OUT_FOLD
    )


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2,
        by_word=True,
    )


def stored_token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files to ``folder`` or scratch space, and return each document's offset, length and checksum."""
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, load_word_vocabulary())
    tokens_df = read_token_files(docs.sparkSession, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    return score_documents(read_documents(spark, source_dir), ~is_held_out(7))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark passage, with the benchmark item and match position."""
    return find_contamination(
        read_documents(spark, source_dir), read_benchmark(spark, source_dir)
    )


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum, as read back from the corpus's token files."""
    return stored_token_digests(read_documents(spark, source_dir))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read_documents(spark, source_dir))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_similar_documents(read_documents(spark, source_dir))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line in the corpus."""
    return remove_duplicate_lines(read_documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with round-robin source weights of 1, 2, 3."""
    return plan_mix(read_documents(spark, source_dir), SOURCE_WEIGHTS)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the certain (format-validated) spans."""
    docs = read_documents(spark, source_dir)
    pii_df = find_personal_data(docs, PiiDetector.train(generate_examples(docs)))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three quarters of the corpus."""
    docs = read_documents(spark, source_dir)
    predictions_df = identify_languages(
        docs, LanguageModel.train(docs.filter(~is_held_out(4)))
    )
    return predictions_df.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score", "confidence"
    )
