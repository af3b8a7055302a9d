"""Build the customer, film and category dimensions for both load profiles.

The direct profile keeps only rows whose foreign keys all resolve, and preserves nulls. The lake profile keeps every
row, using '' for a missing value and null for an unmatched foreign key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_FILM,
    STAR_CUSTOMER,
    STAR_FILM,
    Table,
)
from starmart.operators.frames import move_columns_first
from starmart.operators.joins import lookup_join
from starmart.plans.lookups import get_main_categories, with_geography
from starmart.sources.operational import Source, parquet_source
from starmart.sources.warehouse import create_scratch_warehouse


def build_direct_customers(source: Source) -> DataFrame:
    return with_geography(source["customer"], source)


def build_lake_customers(source: Source) -> DataFrame:
    source = source.with_blank_text()
    return with_geography(source["customer"], source, "left")


def films_with_language(source: Source, how: str) -> DataFrame:
    languages = source["language"].select(
        "language_id", F.col("name").alias("language")
    )
    return lookup_join(source["film"], languages, "language_id", "film_id", how)


def _build_films(source: Source, how: str) -> DataFrame:
    return films_with_language(source, how).join(
        get_main_categories(source), "film_id", how
    )


def build_direct_films(source: Source) -> DataFrame:
    return _build_films(source, "inner")


def build_lake_films(source: Source, raw_codes: bool = False) -> DataFrame:
    """Build a row for every film, replacing null or negative release years and language ids with 0.

    With ``raw_codes``, ``language`` and ``category`` hold the film's two language ids instead of names, for
    compatibility with consumers that depend on that schema.
    """
    int_cols = ("release_year", "language_id", "original_language_id")
    films = _build_films(source.with_blank_text(), "left").withColumns(
        {name: F.greatest(name, F.lit(0)) for name in int_cols}
    )
    if raw_codes:
        return films.withColumns(
            {
                "language": F.col("language_id"),
                "category": F.col("original_language_id"),
            }
        )
    return films


def build_lake_categories(source: Source) -> DataFrame:
    return source.with_blank_text()["category"]


def _stored(table: Table, df: DataFrame) -> DataFrame:
    warehouse = create_scratch_warehouse(df.sparkSession)
    with warehouse.transaction() as transaction:
        transaction.replace(table, df)
    return move_columns_first(warehouse.read(table), *table.key)


def dim_customer_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customers whose address, city and country all exist, with surrogate keys from 1 in id order."""
    return _stored(
        DIM_CUSTOMER, build_direct_customers(parquet_source(spark, source_dir))
    )


def dim_customer_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all customers and any matching geography, with surrogate keys from 1 in id order."""
    return _stored(
        STAR_CUSTOMER, build_lake_customers(parquet_source(spark, source_dir))
    ).drop("create_date")


def dim_film_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one row per film that has a language and a category, with surrogate keys from 1 in id order."""
    return _stored(DIM_FILM, build_direct_films(parquet_source(spark, source_dir)))


def dim_film_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all films with their language and category names, language codes and surrogate keys from 1 in id order."""
    return _stored(STAR_FILM, build_lake_films(parquet_source(spark, source_dir))).drop(
        "last_update"
    )


def dim_category_load(
    spark: SparkSession, source_dir: str, loads: int = 2
) -> DataFrame:
    """Upsert the categories into a new dimension ``loads`` times; only the first load writes anything."""
    warehouse = create_scratch_warehouse(spark)
    categories = build_lake_categories(parquet_source(spark, source_dir))
    for _ in range(loads):
        with warehouse.transaction() as transaction:
            transaction.upsert(DIM_CATEGORY, categories)
    return move_columns_first(warehouse.read(DIM_CATEGORY), "category_id")
