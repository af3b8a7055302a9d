"""Erase customer PII from the star schema and its published datasets, preserving keys and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import STAR_CUSTOMER, STAR_FACT, Table
from starmart.operators.joins import lookup_join
from starmart.plans.customer_changes import ATTRIBUTES
from starmart.plans.lake_load import refresh_star
from starmart.plans.publishing import (
    PARTITION_DATE_COLUMNS,
    publish_star,
    published_location,
    read_published,
    list_superseded_files,
)
from starmart.runtime import materialized, run_concurrently
from starmart.sources.lake import (
    DAY_PARTITION,
    has_data_files,
    overwrite_day_partitions,
)
from starmart.sources.operational import parquet_source
from starmart.sources.warehouse import Warehouse, create_scratch_warehouse

PII_COLUMNS = {STAR_CUSTOMER: ATTRIBUTES, STAR_FACT: ("customer_name",)}


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Null out the PII of each ``customer_id`` in ``customers``, in the warehouse and its published datasets.

    Only files and day partitions that still contain the PII are rewritten, so an interrupted run is safe to retry.
    No files are deleted. The returned superseded files may still contain the PII, and the erasure is complete only
    once they have been expired. If the facts were compacted, register the star schema again, or the catalog keeps
    reading the stale monthly partitions. Erase the source data too, or the next load restores the PII.
    """
    with warehouse.transaction() as transaction:
        keys = _get_erasure_keys(customers, transaction.read(STAR_CUSTOMER))

        def erase_table_pii(table: Table) -> None:
            affected_df = lookup_join(
                transaction.read(table), keys, "customer_key", *table.key
            ).select(*table.key)
            transaction.upsert(
                table,
                affected_df.withColumns(dict.fromkeys(PII_COLUMNS[table], F.lit(None))),
            )

        run_concurrently(warehouse.spark, erase_table_pii, PII_COLUMNS)

    if has_data_files(warehouse.spark, published_location(warehouse, STAR_CUSTOMER)):
        # The published data may come from an older snapshot with different surrogate keys.
        with materialized(
            _get_erasure_keys(customers, read_published(warehouse, STAR_CUSTOMER))
        ) as keys:
            run_concurrently(
                warehouse.spark,
                lambda table: _erase_published(warehouse, table, keys),
                PII_COLUMNS,
            )
    return list_superseded_files(warehouse)


def _get_erasure_keys(customers: DataFrame, dimension: DataFrame) -> DataFrame:
    return dimension.join(customers, "customer_id", "left_semi").select(
        "customer_key", F.lit(True).alias("erase")
    )


def _erase_published(warehouse: Warehouse, table: Table, keys: DataFrame) -> None:
    pii_cols = PII_COLUMNS[table]
    df = lookup_join(
        read_published(warehouse, table), keys, "customer_key", *table.key, "left"
    )
    affected_df = df.filter(F.col("erase") & F.coalesce(*pii_cols).isNotNull())
    days = [day for (day,) in affected_df.select(DAY_PARTITION).distinct().collect()]
    if days:
        df = df.filter(
            F.col(DAY_PARTITION).isin(days)
            | F.col(DAY_PARTITION).isNull() & (None in days)
        )
        erased_df = df.withColumns(
            {name: F.when(F.col("erase").isNull(), F.col(name)) for name in pii_cols}
        )
        with materialized(table.conform(erased_df)) as output_df:
            overwrite_day_partitions(
                output_df,
                PARTITION_DATE_COLUMNS[table.name],
                published_location(warehouse, table),
            )


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and publish the star schema, erase inactive customers' PII, and return all published customers."""
    source = parquet_source(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    refresh_star(source, warehouse)
    publish_star(warehouse, just_refreshed=True)
    erase_customers(warehouse, source["customer"].filter(F.col("active") == 0))

    count_exprs = F.count("*").alias("rental_count"), F.count("customer_name").alias(
        "named_count"
    )
    return (
        read_published(warehouse, STAR_CUSTOMER)
        .join(
            read_published(warehouse, STAR_FACT)
            .groupBy("customer_key")
            .agg(*count_exprs),
            "customer_key",
            "left",
        )
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "address",
            "rental_count",
            "named_count",
        )
        .fillna(0, ["rental_count", "named_count"])
    )
