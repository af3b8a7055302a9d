"""Preview load inputs and reconcile the rentals accepted by the direct and lake load profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleansing import text_or_empty
from starmart.functions.dates import day_of
from starmart.operators.frames import union_all
from starmart.plans.dimensions import build_direct_customers, build_direct_films
from starmart.plans.facts import join_rental_dimensions, reject_reason
from starmart.plans.lookups import truncate_rental_dates
from starmart.sources.operational import parquet_source


def staging_preview(spark: SparkSession, source_dir: str, size: int = 5) -> DataFrame:
    """Return the ``size`` rows with the lowest ids in each of the four main tables, with the table's row count."""
    source = parquet_source(spark, source_dir)
    labels = {
        "customer": F.col("last_name"),
        "rental": day_of("rental_date"),
        "film": F.col("title"),
        "inventory": F.col("film_id"),
    }

    def preview_table(name: str) -> DataFrame:
        df = source[name].select(
            F.col(f"{name}_id").alias("row_id"), labels[name].alias("label")
        )
        head = (
            df.orderBy("row_id")
            .limit(size)
            .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
        )
        return head.select(F.posexplode("rows").alias("index", "row")).select(
            F.lit(name).alias("table_name"),
            (F.col("index") + 1).alias("position"),
            "row.row_id",
            text_or_empty(F.col("row.label")).alias("label"),
            df.agg(F.count("*")).scalar().alias("total_rows"),
        )

    return union_all(map(preview_table, labels))


def _flag_members(
    df: DataFrame, dimension: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    return df.select(join_key).join(
        dimension.select(join_key, F.lit(True).alias(flag_column)), join_key, "left"
    )


def load_profile_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rentals accepted by both loads, only the direct load, only the lake load, or neither, per rental date."""
    source = parquet_source(spark, source_dir)
    customers = _flag_members(
        source["customer"],
        build_direct_customers(source),
        "customer_id",
        "complete_customer",
    )
    films = _flag_members(
        source["film"], build_direct_films(source), "film_id", "complete_film"
    )
    in_direct = (
        F.col("complete_customer").isNotNull() & F.col("complete_film").isNotNull()
    )
    in_lake = reject_reason("rental_date", "return_date").isNull()
    return (
        join_rental_dimensions(
            truncate_rental_dates(source), source["inventory"], customers, films, "left"
        )
        .groupBy("rental_date")
        .agg(
            F.count("*").alias("source_count"),
            F.count_if(in_direct & in_lake).alias("in_both"),
            F.count_if(in_direct & ~in_lake).alias("direct_only"),
            F.count_if(~in_direct & in_lake).alias("lake_only"),
            F.count_if(~in_direct & ~in_lake).alias("in_neither"),
        )
    )
