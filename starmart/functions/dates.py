"""Calendar arithmetic on dates and wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from calendar import SATURDAY
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names in the order of Spark's ``weekday``.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_of(name: str) -> Column:
    """Cast the named timestamp column to a date, preserving the column name."""
    return F.col(name).cast("date")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_key(date_col: Column) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def day_name(date_col: Column) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col))


def is_weekend(date_col: Column) -> Column:
    return F.weekday(date_col) >= int(SATURDAY)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")
