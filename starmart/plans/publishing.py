"""Publish the star schema as Parquet datasets partitioned by day, and register its tables in the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import (
    CORE_STAR,
    DIM_DATE,
    RENTAL,
    SOURCE_TABLES,
    STAR,
    STAR_FACT,
    Table,
)
from starmart.operators.frames import move_columns_first, create_local_frame, union_all
from starmart.plans.date_dimension import build_rental_calendar
from starmart.plans.export import export_tables
from starmart.plans.lake_load import refresh_from_landing, refresh_star
from starmart.runtime import run_concurrently, create_scratch_folder
from starmart.sources.catalog import Catalog, create_scratch_catalog
from starmart.sources.lake import (
    DAY_PARTITION,
    MONTH_PARTITION,
    compact_by_month,
    get_compaction,
    read_dataset,
    read_months,
    list_superseded_folders,
    overwrite_day_partitions,
)
from starmart.sources.landing import LandingArea, create_scratch_landing
from starmart.sources.operational import parquet_source
from starmart.sources.warehouse import Warehouse, create_scratch_warehouse

# The column that each published table's day partition is derived from.
PARTITION_DATE_COLUMNS = {
    "dim_customer": "create_date",
    "dim_film": "last_update",
    "dim_category": "last_update",
    "dim_date": "date",
    "fact_rentals": "rental_date",
}


def published_location(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/published/{table.name}"


def read_published(warehouse: Warehouse, table: Table) -> DataFrame:
    return read_dataset(
        warehouse.spark, published_location(warehouse, table), table.ddl
    )


def publish_star(warehouse: Warehouse, just_refreshed: bool = False) -> None:
    """Publish a consistent snapshot of the five star schema tables, partitioned by day.

    Republishing overwrites each partition and supersedes those that no longer have rows. If the warehouse was
    ``just_refreshed``, its facts are already clustered by day, which avoids a shuffle.
    """
    snapshot = warehouse.snapshot()

    def publish_table(table: Table) -> None:
        location = published_location(warehouse, table)
        is_clustered = just_refreshed and table == STAR_FACT
        overwrite_day_partitions(
            snapshot.read(table),
            PARTITION_DATE_COLUMNS[table.name],
            location,
            whole=True,
            arranged=is_clustered,
        )

    run_concurrently(warehouse.spark, publish_table, STAR)


def load_lake(
    landing: LandingArea, warehouse: Warehouse, raw_codes: bool = False
) -> None:
    """Cleanse the landing files, rebuild the star schema from those files only, and publish it."""
    refresh_from_landing(landing.source(), warehouse, raw_codes)
    publish_star(warehouse, just_refreshed=True)


def register_star(warehouse: Warehouse, catalog: Catalog) -> None:
    """Register the published datasets and all their day partitions in the catalog. Idempotent."""
    catalog.create_database(f"{warehouse.root}/_catalog")

    def register_table(table: Table) -> None:
        catalog.register_days(
            table.name, published_location(warehouse, table), table.ddl
        )

    run_concurrently(warehouse.spark, register_table, STAR)


def compact_facts(warehouse: Warehouse, catalog: Catalog, today: date) -> None:
    """Compact the published facts for completed months, and point the catalog at the compacted data."""
    daily_path = published_location(warehouse, STAR_FACT)
    monthly_path = f"{warehouse.root}/compacted/{STAR_FACT.name}"
    compact_by_month(
        warehouse.spark, daily_path, STAR_FACT.ddl, monthly_path, before=today
    )
    register_star(warehouse, catalog)


def list_superseded_files(warehouse: Warehouse) -> DataFrame:
    """List the warehouse and published dataset files that are no longer referenced and can be expired."""
    superseded_folders = [
        list_superseded_folders(warehouse.spark, published_location(warehouse, table))
        for table in STAR
    ]
    return warehouse.unused_files(also_in=sum(superseded_folders, []))


def list_published_partitions(warehouse: Warehouse) -> DataFrame:
    """List the current partitions of each published ``dataset``, with their row count and id range."""

    def get_partition_stats(table: Table) -> DataFrame:
        return (
            read_published(warehouse, table)
            .groupBy(F.lit(table.name).alias("dataset"), DAY_PARTITION)
            .agg(
                F.count("*").alias("row_count"),
                F.min(*table.key).alias("min_id"),
                F.max(*table.key).alias("max_id"),
            )
        )

    return union_all(run_concurrently(warehouse.spark, get_partition_stats, STAR))


def create_star_tables(catalog: Catalog, location: str) -> None:
    """Create a database with empty star schema tables for SQL users to populate. Existing tables keep their data."""
    catalog.create_database(location)
    for table in CORE_STAR:
        catalog.create_table(table)


def lake_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the source tables to the landing area, run the lake load and return the published facts.

    The ``landing_rental`` feed is used in place of the ``rental`` table.
    """
    source = parquet_source(spark, source_dir)
    landing = create_scratch_landing(spark)
    warehouse = create_scratch_warehouse(spark)
    export_tables(
        source.with_tables(rental=source["landing_rental"]),
        SOURCE_TABLES,
        landing,
        count=False,
    )
    load_lake(landing, warehouse)
    facts = read_published(warehouse, STAR_FACT).drop(DAY_PARTITION, "first_load")
    return move_columns_first(
        facts, "rental_id", "rental_key", "rental_date", "return_date"
    )


def _build_published_star(spark: SparkSession, source_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    refresh_star(parquet_source(spark, source_dir), warehouse)
    publish_star(warehouse, just_refreshed=True)
    return warehouse


def lake_publish_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema twice, and list the resulting partitions with their row count and id range."""
    warehouse = _build_published_star(spark, source_dir)
    publish_star(warehouse)
    return list_published_partitions(warehouse)


def external_tables_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and register the star schema, and return a summary of each catalog table."""
    catalog = create_scratch_catalog(spark)
    register_star(_build_published_star(spark, source_dir), catalog)
    return union_all(
        catalog.whole_table(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(catalog.properties(name)["classification"]).alias("classification"),
            F.count("*").alias("row_count"),
            F.count_distinct(DAY_PARTITION).alias("day_count"),
            F.min(DAY_PARTITION).alias("first_day"),
            F.max(DAY_PARTITION).alias("last_day"),
        )
        for name in catalog.table_names()
    )


def star_tables_create(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the star schema tables, load the date dimension, rerun the setup and list each table's columns."""
    catalog = create_scratch_catalog(spark)
    location = create_scratch_folder(spark, "catalog")
    create_star_tables(catalog, location)
    build_rental_calendar(parquet_source(spark, source_dir)["rental"]).write.insertInto(
        catalog.full_name(DIM_DATE.name)
    )
    create_star_tables(catalog, location)

    def describe_table(name: str) -> DataFrame:
        table_df = catalog.table(name)
        columns = [
            {
                "table_name": name,
                "column_name": column,
                "position": position,
                "data_type": data_type,
            }
            for position, (column, data_type) in enumerate(table_df.dtypes, start=1)
        ]
        schema_df = create_local_frame(
            spark,
            columns,
            "table_name string, column_name string, position int, data_type string",
        )
        return schema_df.withColumn("row_count", table_df.agg(F.count("*")).scalar())

    return union_all(map(describe_table, catalog.table_names()))


def lake_month_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the rentals by day, compact them into monthly partitions and return statistics for each month."""
    base_dir = create_scratch_folder(spark, "lake")
    daily_path = f"{base_dir}/by_day"
    monthly_path = f"{base_dir}/by_month"
    overwrite_day_partitions(
        parquet_source(spark, source_dir)["rental"], "rental_date", daily_path
    )
    compact_by_month(spark, daily_path, RENTAL.ddl, monthly_path)
    return (
        read_months(spark, get_compaction(spark, daily_path), RENTAL.ddl)
        .groupBy(MONTH_PARTITION, DAY_PARTITION, "_metadata.file_name")
        .agg(
            F.count("*").alias("rows"),
            F.min("rental_id").alias("lowest"),
            F.max("rental_id").alias("highest"),
        )
        .groupBy(MONTH_PARTITION)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct(DAY_PARTITION).alias("day_count"),
            F.min("lowest").alias("min_rental_id"),
            F.max("highest").alias("max_rental_id"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
