from datetime import date, datetime

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from starmart.functions.cleansing import (
    digits_or_zero,
    full_name,
    nan_to_null,
    parse_day,
    text_or_empty,
)
from starmart.functions.dates import seconds_between
from starmart.operators.series import date_spine
from starmart.plans.date_dimension import (
    build_date_dimension,
    get_refresh_period,
    us_holidays,
)
from tests.expected import rows_of


@pytest.fixture
def evaluate(frame):
    def run(column_fn, dtype, values):
        df = frame(f"value {dtype}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return run


def test_digits_or_zero_parses_only_ascii_digits(evaluate):
    # The malformed IDs are synthetic test data.
    malformed = ["-3", "+3", "1.0", "", " 4", "5\n", "１２", "9" * 20, "NA", None]
    numbers = evaluate(
        digits_or_zero,
        "string",
        ["12", "007", "0" * 30 + "1", str(2**63 - 1), *malformed],
    )
    assert numbers == [12, 7, 1, 2**63 - 1] + [0] * len(malformed)


def test_parse_day_accepts_only_valid_well_formed_dates(evaluate):
    # The malformed timestamps are synthetic test data.
    malformed = [
        "",
        "2005-02-30",
        "2005-05-24 junk",
        "2005-05-24 24:00:00",
        "2005-05-24\n",
        "0000-01-01",
        "2005-5-24",
    ]
    days = evaluate(
        parse_day, "string", ["2005-05-24", "2005-05-24 22:53:30", *malformed]
    )
    assert days == [date(2005, 5, 24)] * 2 + [None] * len(malformed)


def test_parse_day_accepts_fractional_seconds_only_when_enabled(evaluate):
    timestamps = ["2005-05-24 22:53:30.123456"]
    assert evaluate(parse_day, "string", timestamps) == [None]
    assert evaluate(
        lambda col: parse_day(col, fractional_seconds=True), "string", timestamps
    ) == [date(2005, 5, 24)]


def test_missing_values_are_normalized(evaluate):
    assert evaluate(text_or_empty, "int", [None, 7]) == ["", "7"]
    assert evaluate(nan_to_null, "double", [float("nan"), None, 1.5]) == [
        None,
        None,
        1.5,
    ]


def test_full_name_propagates_null(frame):
    names_df = frame("first_name string, last_name string", [("a", None)])
    assert rows_of(names_df.select(full_name())) == [(None,)]
    assert rows_of(names_df.fillna("").select(full_name())) == [("a ",)]


def test_durations_ignore_daylight_saving(frame):
    df = frame(
        "start timestamp_ntz, end timestamp_ntz",
        [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4))],
    )
    assert rows_of(df.select(seconds_between(F.col("start"), F.col("end")))) == [
        (3 * 3600,)
    ]


def test_holidays_include_actual_and_observed_days(spark):
    days = [f"{day:%m-%d}" for day, _ in rows_of(us_holidays(spark, 2021, 2021))]
    assert (
        days
        == "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31".split()
    )


def test_observed_holidays_match_pandas_calendar(spark):
    observed_holidays = {
        day for day, _ in rows_of(us_holidays(spark, 1980, 2060)) if day.weekday() < 5
    }
    assert observed_holidays == set(
        USFederalHolidayCalendar().holidays("1980-01-01", "2060-12-31").date
    )


def test_date_dimension_accepts_custom_holidays(spark, frame):
    dates_df = date_spine(spark, date(2005, 5, 28), date(2005, 5, 30))
    rows = rows_of(
        build_date_dimension(
            dates_df,
            frame("date date", [(date(2005, 5, 29),), (date(2005, 5, 29),), (None,)]),
        )
    )
    assert rows[0] == (
        20050528,
        date(2005, 5, 28),
        28,
        5,
        2005,
        "Saturday",
        False,
        True,
        2,
    )
    assert [row[6] for row in rows] == [False, True, False]
    assert (
        rows_of(
            build_date_dimension(dates_df, frame("date date", [])).select("is_holiday")
        )
        == [(False,)] * 3
    )


@pytest.mark.parametrize(
    ("as_of", "last"),
    [
        (date(2024, 5, 26), date(2025, 5, 31)),
        (date(2024, 1, 26), date(2024, 12, 31)),
        (date(2024, 6, 26), date(2025, 6, 30)),
        (date(2023, 3, 26), date(2024, 2, 29)),
    ],
)
def test_refresh_period_aligns_to_month_boundaries(as_of, last):
    assert get_refresh_period(as_of) == (as_of.replace(day=1), last)
