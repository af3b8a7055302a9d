"""Approximate reports based on fixed-size sketches with a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, seconds_between
from starmart.model import Table
from starmart.operators.ranking import frequent_items, with_share
from starmart.plans.lookups import (
    truncate_rental_dates,
    with_categories,
    with_inventory_attribute,
)
from starmart.plans.synthetic_rentals import film_rental_counts
from starmart.sources.operational import Source, parquet_source
from starmart.sources.warehouse import create_scratch_warehouse

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
LOAN_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    "rental_month date, store_id bigint, rental_count bigint, customers binary",
    ("rental_month", "store_id"),
)


def sketch_customers(source: Source) -> DataFrame:
    """Build a HyperLogLog sketch of active customers for each month and store."""
    rentals = with_inventory_attribute(
        truncate_rental_dates(source).dropna(subset=["rental_date", "customer_id"]),
        source,
        "store_id",
    )
    return rentals.groupBy(
        month_start(F.col("rental_date")).alias("rental_month"), "store_id"
    ).agg(
        F.count("*").alias("rental_count"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per month and store, per month, per store and overall."""
    return sketches.cube(*CUSTOMER_SKETCHES.key).agg(
        F.sum("rental_count").alias("rental_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer sketches and use them to estimate distinct customers at every aggregation level."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            CUSTOMER_SKETCHES, sketch_customers(parquet_source(spark, source_dir))
        )
    return estimate_customers(warehouse.read(CUSTOMER_SKETCHES))


def approx_loan_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile loan duration in seconds for each category."""
    source = parquet_source(spark, source_dir)
    start = F.col("rental_date")
    end = F.col("return_date")
    duration_seconds = seconds_between(start, end).cast("double")
    quantiles = F.percentile_approx(
        duration_seconds, list(LOAN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_categories(source["rental"].filter(end >= start), source)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("loan_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(LOAN_QUANTILES)],
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return all customers and films with at least ``min_share`` of rentals, and none below ``0.8 * min_share``.

    Customer counts are estimated with a sketch to avoid a shuffle. Film counts need a join through inventory, and
    pre-aggregating by inventory item to keep that join small already yields exact counts.
    """
    source = parquet_source(spark, source_dir)
    threshold = 0.9 * min_share
    customers = frequent_items(
        source["rental"], "customer_id", threshold, error=0.05 * min_share
    )
    films = with_share(
        film_rental_counts(source["rental"], source["inventory"]),
        "rental_count",
        "share",
    )
    films = films.filter(F.col("share") >= threshold).drop("share")
    heavy_hitters = customers.select(F.lit("customer"), "*").union(
        films.select(F.lit("film"), "*")
    )
    return heavy_hitters.toDF("kind", "item_id", "rental_estimate")
