"""Key, length and referential integrity checks for source, staging and star schema tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, day_of
from starmart.model import MAX_LENGTHS, STAR, Table
from starmart.operators.constraints import (
    Constraints,
    count_violations,
    find_orphan_keys,
)
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.plans.dimensions import films_with_language
from starmart.plans.lake_load import refresh_star
from starmart.plans.lookups import get_category_links, with_geography
from starmart.sources.operational import Source, parquet_source
from starmart.sources.transactions import Store
from starmart.sources.warehouse import create_scratch_warehouse

# Foreign keys that the loads join on. Column X_id references table X.
SOURCE_FOREIGN_KEYS = {
    "rental": ("inventory_id", "customer_id"),
    "inventory": ("film_id",),
    "customer": ("address_id",),
    "address": ("city_id",),
    "city": ("country_id",),
    "film": ("language_id",),
    "film_category": ("film_id", "category_id"),
}

STAGING_CONSTRAINTS = {
    "dim_customer": Constraints(
        keys=["customer_id"], max_lengths=MAX_LENGTHS["dim_customer"]
    ),
    "dim_film": Constraints(keys=["film_id"], max_lengths=MAX_LENGTHS["dim_film"]),
    "dim_date": Constraints(keys=["date_key"]),
    "fact_rentals": Constraints(
        foreign_keys={
            "customer_id": "dim_customer",
            "film_id": "dim_film",
            "date_key": "dim_date",
        }
    ),
}


def build_staging_tables(source: Source) -> dict[str, DataFrame]:
    """Build the star schema's staging tables, before any rows are merged, truncated or dropped."""
    customers = union_all([source["customer"], source["customer_feed"]])
    categories = (
        get_category_links(source)
        .join(source["category"], "category_id")
        .withColumnRenamed("name", "category")
    )
    rentals = source["rental"].withColumn("date_key", date_key(day_of("rental_date")))
    return {
        "dim_customer": with_geography(customers, source, "left"),
        "dim_film": films_with_language(source, "left").join(
            categories, "film_id", "left"
        ),
        "dim_date": rentals.select("date_key").dropna().distinct(),
        "fact_rentals": lookup_join(
            rentals, source["inventory"], "inventory_id", "rental_id", "left"
        ),
    }


def audit_star(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Check stored star schema tables against their declared key, length and foreign key constraints."""
    constraints = {
        table.name: Constraints(
            keys=sorted({*table.primary_key, *table.key}),
            max_lengths=MAX_LENGTHS.get(table.name, {}),
            foreign_keys={
                parent.primary_key[0]: parent.name for parent in table.parents
            },
        )
        for table in tables
    }
    snapshot = store.snapshot()
    return count_violations(
        {table.name: snapshot.read(table) for table in tables}, constraints
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orphaned foreign key values in the source tables, with the number of rows referencing each."""
    source = parquet_source(spark, source_dir)
    return union_all(
        find_orphan_keys(
            source[name], source[column.removesuffix("_id")], column
        ).select(
            F.lit(f"src_{name}").alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
            "row_count",
        )
        for name, columns in SOURCE_FOREIGN_KEYS.items()
        for column in columns
    )


def constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the staged rows that violate each warehouse constraint."""
    return count_violations(
        build_staging_tables(parquet_source(spark, source_dir)), STAGING_CONSTRAINTS
    )


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh, then count the constraint violations in the stored tables."""
    warehouse = create_scratch_warehouse(spark)
    refresh_star(parquet_source(spark, source_dir), warehouse)
    return audit_star(warehouse, STAR)
