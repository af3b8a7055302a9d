"""Rental demand over time by store, day type and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import is_weekend, month_start
from starmart.functions.holidays import is_us_holiday
from starmart.operators.series import date_spine, get_date_range, fill_missing_dates
from starmart.plans.lookups import (
    get_category_links,
    filter_dated_rentals,
    truncate_rental_dates,
    with_categories,
    with_inventory_attribute,
    with_film_details,
)
from starmart.sources.operational import Source, parquet_source

WORKDAY = "workday"


def count_per_day_and_category(source: Source) -> DataFrame:
    """Return the ``rental_count`` per day and category. A rental counts once for every category of its film."""
    rentals = with_categories(
        filter_dated_rentals(truncate_rental_dates(source)), source
    )
    return rentals.groupBy("rental_date", "category_id").agg(
        F.count("*").alias("rental_count")
    )


def daily_rental_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily rentals per store with a 7-day average, week-over-week change and running total."""
    source = parquet_source(spark, source_dir)
    rentals = with_inventory_attribute(
        filter_dated_rentals(truncate_rental_dates(source)), source, "store_id"
    )
    daily_counts = rentals.groupBy("store_id", "rental_date").agg(
        F.count("*").alias("rental_count")
    )
    store_window = Window.partitionBy("store_id").orderBy("rental_date")
    return fill_missing_dates(
        daily_counts,
        "store_id",
        "rental_date",
        *get_date_range(source["rental"], "rental_date"),
    ).withColumns(
        {
            "avg_7d": F.avg("rental_count").over(store_window.rowsBetween(-6, 0)),
            "week_change": F.col("rental_count")
            - F.lag("rental_count", 7).over(store_window),
            "running_total": F.sum("rental_count").over(store_window),
        }
    )


def holiday_weekend_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's rentals per holiday, weekend day and workday, with the ``lift`` over workdays."""
    source = parquet_source(spark, source_dir)
    holiday = is_us_holiday("rental_date")
    weekend = is_weekend(F.col("rental_date"))
    day_type = F.when(holiday, "holiday").when(weekend, "weekend").otherwise(WORKDAY)
    calendar = date_spine(spark, *get_date_range(source["rental"], "rental_date")).toDF(
        "rental_date"
    )
    day_type_counts = calendar.groupBy(day_type.alias("day_type")).agg(
        F.count("*").alias("day_count")
    )

    # With only three day types, the day counts and each category's rental counts fit in a small array and map.
    per_category = (
        count_per_day_and_category(source)
        .groupBy("category_id", day_type.alias("day_type"))
        .agg(F.sum("rental_count").alias("rental_count"))
        .groupBy("category_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("day_type", "rental_count"))
            ).alias("counts")
        )
        .withColumn(
            "day_types",
            day_type_counts.agg(
                F.collect_list(F.struct("day_type", "day_count"))
            ).scalar(),
        )
    )
    rental_count = F.coalesce(F.try_element_at("counts", "day_type"), F.lit(0))
    daily_avg = rental_count / F.col("day_count")
    workday_avg = F.max(F.when(F.col("day_type") == WORKDAY, daily_avg)).over(
        Window.partitionBy("category_id")
    )
    return per_category.select("category_id", "counts", F.inline("day_types")).select(
        "category_id",
        "day_type",
        "day_count",
        rental_count.alias("rental_count"),
        daily_avg.alias("per_day"),
        F.try_divide(daily_avg, workday_avg).alias("lift"),
    )


def category_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly category shares that sum to 1, allocating each rental evenly across its film's categories."""
    source = parquet_source(spark, source_dir)
    category_links = get_category_links(source)
    category_links = category_links.join(
        category_links.groupBy("film_id").agg(F.count("*").alias("categories")),
        "film_id",
    )
    # Pre-aggregate integer counts by the film's number of categories, so the floating-point sums have few terms.
    return (
        with_film_details(
            filter_dated_rentals(truncate_rental_dates(source)), source, category_links
        )
        .groupBy(
            month_start(F.col("rental_date")).alias("rental_month"),
            "category_id",
            "categories",
        )
        .count()
        .groupBy("rental_month", "category_id")
        .agg(
            F.sum("count").alias("rental_count"),
            F.sum(F.col("count") / F.col("categories")).alias("allocated"),
        )
        .withColumn(
            "share",
            F.col("allocated")
            / F.sum("allocated").over(Window.partitionBy("rental_month")),
        )
    )
