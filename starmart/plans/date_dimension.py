"""The date dimension and the monthly job that refreshes its holiday flags for the year ahead."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, day_name, is_weekend
from starmart.functions.holidays import is_us_holiday, us_holiday_name
from starmart.model import DIM_DATE
from starmart.operators.changes import MergePolicy
from starmart.operators.series import date_spine, get_date_range, get_distinct_dates
from starmart.sources.operational import parquet_source
from starmart.sources.transactions import Store
from starmart.sources.warehouse import create_scratch_warehouse

CALENDAR_START = date(2000, 1, 1)


def build_date_dimension(
    dates: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Build a dimension row for each ``date`` in ``dates``.

    Uses US federal holidays unless ``holidays`` provides a custom list in a ``date`` column.
    """
    date_col = F.col("date")
    is_holiday = (
        is_us_holiday("date")
        if holidays is None
        else date_col.isin(holidays.select("date").dropna())
    )
    return dates.select(
        date_key(date_col).alias("date_key"),
        date_col,
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        F.year(date_col).alias("year"),
        day_name(date_col).alias("day_of_week"),
        is_holiday.alias("is_holiday"),
        is_weekend(date_col).alias("is_weekend"),
        F.quarter(date_col).alias("quarter"),
    )


def build_rental_calendar(
    rentals: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Build a dimension row for each distinct rental or return date in ``rentals``."""
    return build_date_dimension(
        get_distinct_dates(rentals, "rental_date", "return_date"), holidays
    )


def us_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return the ``date`` and ``holiday`` name of every actual and observed federal holiday in a range of years."""
    dates = date_spine(spark, date(first_year, 1, 1), date(last_year, 12, 31))
    return dates.withColumn("holiday", us_holiday_name("date")).dropna()


def get_refresh_period(as_of: date) -> tuple[date, date]:
    """Return the first day of the ``as_of`` month and the last day of the month 365 days after that."""
    start_date = as_of.replace(day=1)
    year_ahead = start_date + timedelta(days=365)
    return start_date, year_ahead.replace(
        day=monthrange(year_ahead.year, year_ahead.month)[1]
    )


def refresh_holidays(
    store: Store, as_of: date, holidays: DataFrame | None = None
) -> None:
    """Upsert the dates in :func:`get_refresh_period`, updating only ``is_holiday`` on existing rows."""
    dates = date_spine(store.spark, *get_refresh_period(as_of))
    with store.transaction() as transaction:
        transaction.upsert(
            DIM_DATE,
            build_date_dimension(dates, holidays),
            MergePolicy(update=["is_holiday"]),
        )


def dim_date_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the date dimension with only the dates that have a rental or a return."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            DIM_DATE, build_rental_calendar(parquet_source(spark, source_dir)["rental"])
        )
    return warehouse.read(DIM_DATE)


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a calendar with holiday flags from 2000 to the end of the year after the latest rental."""
    _, latest = get_date_range(
        parquet_source(spark, source_dir)["rental"], "rental_date"
    )
    return build_date_dimension(
        date_spine(spark, CALENDAR_START, latest and date(latest.year + 1, 12, 31))
    )
