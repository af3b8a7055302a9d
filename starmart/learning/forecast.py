"""Forecast daily demand as a category's current level times a seasonal factor for the day type."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.functions.holidays import is_us_holiday
from starmart.operators.series import date_spine, get_date_range
from starmart.reports.demand import count_per_day_and_category
from starmart.runtime import materialize
from starmart.sources.operational import parquet_source

# Day types 0 to 6 are the days of the week.
HOLIDAY_DAY_TYPE = 7
HALF_LIFE_DAYS = 14
# Prior strength: estimates based on about this many rentals or fewer are dominated by the prior.
PRIOR_RENTALS = 100


def _day_type(column: str) -> Column:
    return F.when(is_us_holiday(column), HOLIDAY_DAY_TYPE).otherwise(F.weekday(column))


def forecast_demand(
    counts_df: DataFrame, history_start: date | None, start: date, end: date
) -> DataFrame:
    """Return the ``forecast`` and a daily-mean ``baseline`` per category and day from ``start`` to ``end``.

    Only counts before ``start`` are used, and missing days count as 0. Seasonal factors are shared by all categories.
    Levels are exponentially weighted toward recent days, and small categories shrink toward their long-run share.
    """
    counts_df = counts_df.filter(F.col("rental_date") < start)
    count = F.col("rental_count")
    recency_weight = F.pow(
        0.5, F.datediff(F.lit(start), "rental_date") / HALF_LIFE_DAYS
    )
    agg_exprs = F.sum(count).alias("rentals"), F.sum(count * recency_weight).alias(
        "recent"
    )

    calendar_df = date_spine(
        counts_df.sparkSession, history_start, start - timedelta(days=1)
    ).toDF("rental_date")
    daily_totals_df = counts_df.groupBy("rental_date").agg(
        F.sum(count).alias("rental_count")
    )
    day_type_stats = (
        calendar_df.join(daily_totals_df, "rental_date", "left")
        .fillna(0)
        .groupBy(_day_type("rental_date").alias("kind"))
        .agg(
            *agg_exprs,
            F.count("*").alias("days"),
            F.sum(recency_weight).alias("recent_days"),
        )
        .collect()
    )
    num_days = max(sum(r.days for r in day_type_stats), 1)
    num_rentals = max(sum(r.rentals for r in day_type_stats), 1)
    seasonal_factors = [1.0] * (HOLIDAY_DAY_TYPE + 1)
    for r in day_type_stats:
        seasonal_factors[r.kind] = (r.rentals + PRIOR_RENTALS) / (
            r.days * num_rentals / num_days + PRIOR_RENTALS
        )
    exposure = sum(r.recent_days * seasonal_factors[r.kind] for r in day_type_stats)

    expected_recent = (
        F.col("rentals") / num_rentals * sum(r.recent for r in day_type_stats)
    )
    level = (
        expected_recent
        * (F.col("recent") + PRIOR_RENTALS)
        / (expected_recent + PRIOR_RENTALS)
        / exposure
    )
    seasonal_factor = F.get(
        literal_array(seasonal_factors, "double"), _day_type("forecast_date")
    )
    return (
        counts_df.groupBy("category_id")
        .agg(*agg_exprs)
        .withColumn("forecast_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumns(
            {
                "forecast": level * seasonal_factor,
                "baseline": F.col("rentals") / num_days,
            }
        )
        .select("category_id", "forecast_date", "forecast", "baseline")
    )


def daily_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 5, 1),
    end: date = date(2024, 5, 31),
) -> DataFrame:
    """Return each category's daily forecast from ``start`` to ``end`` alongside the actuals."""
    source = parquet_source(spark, source_dir)
    counts_df = materialize(count_per_day_and_category(source), "daily-counts")
    history_start, _ = get_date_range(source["rental"], "rental_date")
    actuals_df = counts_df.withColumnsRenamed(
        {"rental_date": "forecast_date", "rental_count": "actual"}
    )
    return (
        forecast_demand(counts_df, history_start, start, end)
        .join(actuals_df, ["category_id", "forecast_date"], "left")
        .select(
            "category_id",
            "forecast_date",
            "forecast",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            "baseline",
        )
    )
