"""Date spines, distinct dates and gap filling for daily time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_of


def get_date_range(df: DataFrame, time_col: str) -> tuple[date | None, date | None]:
    """Return the earliest and latest date in a column, or ``(None, None)`` if it has no non-null values."""
    return tuple(
        df.agg(F.min(time_col).cast("date"), F.max(time_col).cast("date")).first()
    )


def date_spine(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return one row per ``date`` from ``start_date`` to ``end_date`` inclusive, or no rows if either is None."""
    num_days = (
        max((end_date - start_date).days + 1, 0) if start_date and end_date else 0
    )
    offsets = spark.range(num_days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date).cast("date"), F.col("id").cast("int")).alias(
            "date"
        )
    )


def get_distinct_dates(df: DataFrame, *time_cols: str) -> DataFrame:
    """Return each distinct non-null ``date`` across ``time_cols``, using a single scan."""
    return (
        df.select(F.explode(F.array(*map(day_of, time_cols))).alias("date"))
        .dropna()
        .distinct()
    )


def fill_missing_dates(
    df: DataFrame, group_col: str, date_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Give every group a row for each day from ``first`` to ``last``, with 0 in the other columns of new rows.

    ``counts`` has at most one row per group and day, so a group is never larger than the calendar. Each row
    expands over the gap that follows it, which needs no join with a calendar.
    """
    range_start = F.lit(start).cast("date")
    range_end = F.lit(end).cast("date")
    row_date = F.col(date_col)
    date_window = Window.partitionBy(group_col).orderBy(date_col)
    fill_start = F.when(
        F.lag(date_col).over(date_window).isNull(), range_start
    ).otherwise(row_date)
    fill_end = F.coalesce(F.date_sub(F.lead(date_col).over(date_window), 1), range_end)
    measure_cols = [name for name in df.columns if name not in (group_col, date_col)]
    return (
        df.filter(row_date.between(range_start, range_end))
        .withColumn("_covered", F.sequence(fill_start, fill_end))
        .withColumn("_day", F.explode("_covered"))
        .select(
            group_col,
            F.col("_day").alias(date_col),
            *[
                F.when(F.col("_day") == row_date, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ],
        )
    )
