"""United States federal holidays as an expression on a date column, valid for any year."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, THURSDAY, FRIDAY = 0, 3, 4


class Holiday(NamedTuple):
    """A holiday on a fixed date or, if ``weekday`` is set, on the first such weekday on or after that date."""

    name: str
    month: int
    day: int
    weekday: int | None = None
    since: int = 1871
    until: int = 9999


# The federal holidays in calendar order, with the years in which each rule applied.
FEDERAL_HOLIDAYS = (
    Holiday("New Year's Day", 1, 1),
    Holiday("Martin Luther King Jr. Day", 1, 15, MONDAY, since=1986),
    Holiday("Washington's Birthday", 2, 22, since=1879, until=1970),
    Holiday("Washington's Birthday", 2, 15, MONDAY, since=1971),
    Holiday("Memorial Day", 5, 30, since=1888, until=1970),
    Holiday("Memorial Day", 5, 25, MONDAY, since=1971),
    Holiday("Juneteenth", 6, 19, since=2021),
    Holiday("Independence Day", 7, 4),
    Holiday("Labor Day", 9, 1, MONDAY, since=1894),
    Holiday("Columbus Day", 10, 12, since=1937, until=1970),
    Holiday("Columbus Day", 10, 8, MONDAY, since=1971),
    Holiday("Veterans Day", 11, 11, since=1938, until=1970),
    Holiday("Veterans Day", 10, 22, MONDAY, since=1971, until=1977),
    Holiday("Veterans Day", 11, 11, since=1978),
    Holiday("Thanksgiving", 11, 22, THURSDAY),
    Holiday("Christmas Day", 12, 25),
)


def _holiday_name_sql(date_sql: str, holidays: Iterable[Holiday]) -> str:
    """Build a SQL CASE expression that maps the date expression ``date_sql`` to its holiday name."""
    cases = []
    for holiday in holidays:
        if holiday.weekday is None:
            day_condition = f"day({date_sql}) = {holiday.day}"
        else:
            day_condition = (
                f"day({date_sql}) IN {tuple(range(holiday.day, holiday.day + 7))}"
            )
            day_condition += f" AND weekday({date_sql}) = {holiday.weekday}"
        year_condition = f"year({date_sql}) >= {holiday.since} AND year({date_sql}) <= {holiday.until}"
        name = holiday.name.replace("'", "''")
        cases.append(
            f"WHEN month({date_sql}) = {holiday.month} AND {day_condition} AND {year_condition} THEN '{name}'"
        )
    return f"CASE {' '.join(cases)} END"


def us_holiday_name(column: str) -> Column:
    """Return the name of the holiday that falls or is observed on the date in ``column``, or null.

    A Saturday holiday is also observed on the Friday before, and a Sunday holiday on the Monday after.
    """
    date_sql = f"`{column}`"
    weekend_sql = f"date_add({date_sql}, CASE weekday({date_sql}) WHEN {FRIDAY} THEN 1 WHEN {MONDAY} THEN -1 END)"
    observed_sql = _holiday_name_sql(
        weekend_sql,
        (holiday for holiday in FEDERAL_HOLIDAYS if holiday.weekday is None),
    )
    return F.expr(
        f"coalesce({_holiday_name_sql(date_sql, FEDERAL_HOLIDAYS)}, {observed_sql} || ' (observed)')"
    )


def is_us_holiday(column: str) -> Column:
    return us_holiday_name(column).isNotNull()
