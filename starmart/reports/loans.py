"""Inventory reports: overdue rentals, outstanding loans, overlapping loans and utilization."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import seconds_between, timestamp_ntz_literal
from starmart.operators.series import get_date_range, fill_missing_dates
from starmart.operators.timelines import Timelines, max_before, sum_before
from starmart.plans.lookups import (
    filter_dated_rentals,
    truncate_rental_dates,
    with_inventory_attribute,
    with_due_date,
)
from starmart.sources.operational import parquet_source

SECONDS_PER_DAY = 24 * 60 * 60


def overdue_rentals(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 6, 1)
) -> DataFrame:
    """Find rentals that were returned late or are still overdue on the ``as_of`` date."""
    source = parquet_source(spark, source_dir)
    days_late = F.datediff(F.least("return_date", F.lit(as_of)), "due_date")
    status = F.when(F.col("return_date") <= as_of, "returned_late").otherwise(
        "still_out"
    )
    return (
        with_due_date(truncate_rental_dates(source), source)
        .filter(days_late > 0)
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            "due_date",
            days_late.alias("days_late"),
            status.alias("status"),
        )
    )


def loans_out_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new loans and end-of-day outstanding loans for each store and day.

    Uses a running sum of rental (+1) and return (-1) events, so the cost is independent of loan duration.
    """
    source = parquet_source(spark, source_dir)
    clamped_return_date = F.when(
        F.col("return_date").isNotNull(), F.greatest("rental_date", "return_date")
    )
    event_counts = (
        with_inventory_attribute(
            filter_dated_rentals(truncate_rental_dates(source)), source, "store_id"
        )
        .select(
            "store_id",
            F.posexplode(F.array("rental_date", clamped_return_date)).alias(
                "is_return", "snapshot_date"
            ),
        )
        .groupBy("store_id", "snapshot_date")
        .agg(
            F.sum(1 - F.col("is_return")).alias("started"),
            F.sum("is_return").alias("returned"),
        )
    )
    daily_counts = fill_missing_dates(
        event_counts,
        "store_id",
        "snapshot_date",
        *get_date_range(source["rental"], "rental_date"),
    )
    store_window = Window.partitionBy("store_id").orderBy("snapshot_date")
    return daily_counts.withColumn(
        "loans_out", F.sum(F.col("started") - F.col("returned")).over(store_window)
    ).drop("returned")


def overlapping_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rentals that overlap earlier loans of the same copy, with those loans' count and latest return time.

    Uses a single sweep-line pass over each copy's start and return events to avoid pairwise comparisons.
    """
    rentals = parquet_source(spark, source_dir)["rental"]
    loans = rentals.filter(
        F.col("inventory_id").isNotNull()
        & (F.col("return_date") > F.col("rental_date"))
    )
    # Returns sort before starts at the same timestamp, so back-to-back loans do not count as overlapping.
    endpoints = F.posexplode(F.array("return_date", "rental_date")).alias(
        "is_start", "time"
    )
    events = loans.select("rental_id", "inventory_id", "return_date", endpoints)
    is_start = F.col("is_start") == 1
    delta = F.when(is_start, 1).otherwise(-1)
    running_state = Timelines(
        events, "inventory_id", ["time", "is_start", "rental_id"]
    ).scan(
        events,
        blocking_count=sum_before(delta),
        busy_until=max_before(F.col("return_date")),
    )
    overlaps = running_state.filter(is_start & (F.col("blocking_count") > 0))
    return overlaps.select("rental_id", "inventory_id", "blocking_count", "busy_until")


def seconds_on_loan(rentals: DataFrame, start: date, end: date) -> DataFrame:
    """Return the ``seconds`` each rented copy was on loan within ``[start, end)``, counting overlaps once."""
    loans = filter_dated_rentals(rentals).select(
        "inventory_id",
        "rental_id",
        F.greatest("rental_date", timestamp_ntz_literal(start)).alias("out"),
        F.least("return_date", timestamp_ntz_literal(end)).alias("back"),
    )
    loans = loans.filter(
        F.col("inventory_id").isNotNull() & (F.col("back") > F.col("out"))
    )
    loans = Timelines(loans, "inventory_id", ["out", "rental_id"]).scan(
        loans, covered=max_before(F.col("back"))
    )
    non_overlapping_seconds = seconds_between(
        F.greatest("out", "covered"), F.greatest("back", "covered")
    )
    return loans.groupBy("inventory_id").agg(
        F.sum(non_overlapping_seconds).alias("seconds")
    )


def film_utilization(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2023, 6, 1),
    end: date = date(2024, 6, 1),
) -> DataFrame:
    """Return each film's inventory utilization and number of idle copies within ``[start, end)``."""
    source = parquet_source(spark, source_dir)
    loan_days = (
        F.coalesce(F.sum("seconds").cast("double"), F.lit(0.0)) / SECONDS_PER_DAY
    )
    return (
        source["inventory"]
        .filter(F.col("film_id").isNotNull())
        .join(seconds_on_loan(source["rental"], start, end), "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.count_if(F.col("seconds").isNull()).alias("idle_copies"),
            loan_days.alias("loan_days"),
            (loan_days / (F.count("*") * (end - start).days)).alias("utilization"),
        )
    )
