"""Convert raw documents to token files in five stages, each reading the previous stage's output.

A stage takes the Spark session, the documents and the input table directory. All but the last return only the
document columns. Empty input produces empty output.

Usage: spark-submit corpus_pipeline.py TABLES_FOLDER TOKEN_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.documents import (
    COLUMN_TYPES,
    read_benchmark,
    read_documents,
    select_document_columns,
)
from starmart.llm.language_id import LanguageModel, keep_known_languages
from starmart.llm.mixing import mix_documents
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.queries import SOURCE_WEIGHTS, stored_token_digests
from starmart.llm.tasks import freeing_shuffles
from starmart.runtime import materialize_result, session_builder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, contains no letters or matches none of the languages labeled in ``docs``."""
    return keep_known_languages(docs, LanguageModel.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates.

    Blank texts are kept, duplicate ids count once and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for any id whose text contains a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(
        select_document_columns(docs, *COLUMN_TYPES), read_benchmark(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Texts without words are dropped."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location, length and checksum."""
    return stored_token_digests(docs, folder)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Once a stage's result is written, its temporary files and the previous result are deleted, so scratch space never
    holds more than two results. Without a ``token_folder``, the token files are deleted when the application exits.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        options = {"folder": token_folder} if stage is write_tokens else {}
        return materialize_result(
            spark,
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir, **options),
            name,
        )

    with freeing_shuffles(spark):
        return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn documents into token files.")
    parser.add_argument(
        "sf_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    arguments = vars(parser.parse_args())
    run_pipeline(session_builder("corpus-pipeline").getOrCreate(), **arguments)
