"""Helpers for the documents table: reading, deduplication by id and deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tasks import checkpoint_to_scratch

COLUMN_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def select_document_columns(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and cast them to their standard types. Other columns are dropped to avoid name collisions."""
    return docs_df.select(*[F.col(name).cast(COLUMN_TYPES[name]) for name in columns])


def replace_invalid_utf8(docs_df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, for operators that decode characters."""
    return docs_df.withColumn("text", F.make_valid_utf8("text"))


def deduplicate_by_id(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id`` and ``columns`` with one row per id, for operators that need a unique key.

    Rows with a null id are dropped. Among duplicates, the maximum row ordered by ``columns`` is kept. If the ids are
    already unique and non-null, the only cost is one aggregation over ``doc_id``.
    """
    docs_df = select_document_columns(docs_df, "doc_id", *columns)
    num_rows, num_distinct_ids = docs_df.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if num_rows == num_distinct_ids:
        return docs_df
    deduped_df = (
        docs_df.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
    )
    return checkpoint_to_scratch(deduped_df.select("doc_id", "row.*"), "documents")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_excerpt(length: int) -> Column:
    """Return up to ``length`` characters of ``text``, starting at a deterministic offset derived from its hash."""
    max_offset = F.greatest(F.length("text") - length, F.lit(0))
    return F.make_valid_utf8(
        F.substring("text", F.pmod(F.hash("text"), max_offset + 1) + 1, length)
    )
