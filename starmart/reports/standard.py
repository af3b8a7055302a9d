"""The five standard reports and the rental cube. Facts are pre-aggregated by key before dimension joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleansing import full_name
from starmart.operators.joins import lookup_join
from starmart.operators.keys import assign_surrogate_keys
from starmart.reports.star import Star
from starmart.runtime import materialize
from starmart.sources.operational import parquet_source

TOP_CUSTOMERS = 10


def _count_by(facts: DataFrame, *group_columns: str | Column) -> DataFrame:
    return facts.groupBy(*group_columns).agg(F.count("*").alias("rental_count"))


def _sum_by(counts: DataFrame, group_column: str) -> DataFrame:
    return counts.groupBy(group_column).agg(F.sum("rental_count").alias("rental_count"))


def count_per_customer(star: Star) -> DataFrame:
    return _count_by(star.facts, "customer_key")


def count_per_customer_id(star: Star) -> DataFrame:
    counts = count_per_customer(star).join(star.customers, "customer_key")
    return counts.select("customer_id", "customer_key", "rental_count")


def count_per_date(star: Star) -> DataFrame:
    return _count_by(star.facts, "rental_date")


def count_per_weekday(star: Star) -> DataFrame:
    weekdays = star.dates.select(F.col("date").alias("rental_date"), "day_of_week")
    return _sum_by(count_per_date(star).join(weekdays, "rental_date"), "day_of_week")


def count_per_category(star: Star, join_on: str = "key") -> DataFrame:
    """Count rentals per category name. Use ``join_on="id"`` when the fact table's key columns hold natural ids."""
    categories = star.films.select(
        F.col(f"film_{join_on}").alias("film_key"), "category"
    )
    return _sum_by(
        _count_by(star.facts, "film_key").join(categories, "film_key"), "category"
    )


def busiest_customers(
    star: Star, size: int = TOP_CUSTOMERS, join_on: str = "key"
) -> DataFrame:
    """Return top customers by rentals, breaking ties by lowest id. See :func:`count_per_category` for ``join_on``."""
    join_key = F.col(f"customer_{join_on}").alias("customer_key")
    customer_names = star.customers.select(
        join_key, "customer_id", full_name().alias("full_name")
    )
    ranked = (
        count_per_customer(star)
        .join(customer_names, "customer_key")
        .orderBy(F.desc("rental_count"), "customer_id")
    )
    return ranked.limit(size).select("customer_id", "full_name", "rental_count")


# The five standard reports. The first column of each is its grouping key.
REPORTS = {
    "customer": count_per_customer_id,
    "date": count_per_date,
    "weekday": count_per_weekday,
    "category": count_per_category,
    "top_customers": busiest_customers,
}


def count_cube(star: Star) -> DataFrame:
    """Count rentals and exact distinct customers by country, category and quarter, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 for country, 2 for category and 1 for quarter. Each customer
    has one country, so distinct counts are additive across countries and only the other two columns need a large cube.
    """
    quarter = F.concat(F.year("rental_date"), F.lit("-Q"), F.quarter("rental_date"))
    facts = lookup_join(
        star.facts, star.films.select("film_key", "category"), "film_key", "rental_id"
    )
    base_counts = _count_by(
        facts, "customer_key", "category", quarter.alias("year_quarter")
    )
    base_counts = base_counts.join(
        star.customers.select("customer_key", "country"), "customer_key"
    )

    grouping_sets = [["category", "year_quarter"], ["category"], ["year_quarter"], []]
    per_country = base_counts.groupingSets(
        [["country", *columns] for columns in grouping_sets],
        "country",
        *grouping_sets[0],
    ).agg(
        F.grouping_id().alias("level"),
        F.sum("rental_count").alias("rental_count"),
        F.count_distinct("customer_key").alias("customer_count"),
    )
    group_columns = ["level", "category", "year_quarter"]
    return (
        per_country.groupingSets(
            [["country", *group_columns], group_columns], "country", *group_columns
        )
        .agg(
            (F.grouping("country") * 4 + F.col("level")).cast("int").alias("rolled_up"),
            F.sum("rental_count").alias("rental_count"),
            F.sum("customer_count").alias("customer_count"),
        )
        .select(
            "rolled_up",
            "country",
            "category",
            "year_quarter",
            "rental_count",
            "customer_count",
        )
    )


def rentals_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals per customer, using the ``customer_key`` that an initial direct load would assign."""
    star = Star.over(parquet_source(spark, source_dir), check_customers=False)
    customer_keys = assign_surrogate_keys(
        materialize(star.customers.select("customer_id"), "customers"),
        "customer_id",
        "customer_key",
    )
    counts = count_per_customer(star).withColumnRenamed("customer_key", "customer_id")
    return counts.join(customer_keys, "customer_id").select(
        "customer_key", "rental_count"
    )


def rentals_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals per day. Rentals with a null date are grouped into a single row."""
    return count_per_date(Star.over(parquet_source(spark, source_dir)))


def rentals_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals per day of the week, excluding those with a null date."""
    return count_per_weekday(Star.over(parquet_source(spark, source_dir)))


def rentals_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals per category name. Each rental counts once, under its film's primary category."""
    return count_per_category(Star.over(parquet_source(spark, source_dir)))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customers' full names and rental counts. Customers with the same name stay separate."""
    return busiest_customers(
        Star.over(parquet_source(spark, source_dir), check_customers=False)
    ).drop("customer_id")


def rental_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals and distinct customers by country, category and quarter, with all subtotals."""
    return count_cube(
        Star.over(parquet_source(spark, source_dir), check_customers=False)
    )
