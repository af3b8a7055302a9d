"""Parse manually entered and raw landing text into typed values. These expressions never fail on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_PATTERN = "[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
FRACTION_PATTERN = r"(?:\.[0-9]{1,6})?"


def _is_full_match(text: Column, pattern: str) -> Column:
    # Anchor with \z because "$" also matches before a trailing newline.
    return text.rlike(rf"\A{pattern}\z")


def parse_digits(text: Column, kind: str = "bigint") -> Column:
    """Parse a string of ASCII digits as type ``kind``. Return null for any other input or on overflow."""
    return F.when(_is_full_match(text, DIGITS_PATTERN), text.try_cast(kind))


def digits_or_zero(text: Column, kind: str = "bigint") -> Column:
    """Like :func:`parse_digits`, but default to 0 for missing or malformed values."""
    return F.coalesce(parse_digits(text, kind), F.lit(0))


def parse_day(text: Column, fractional_seconds: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` time into a date. Return null if either part is invalid."""
    time_pattern = (
        TIME_PATTERN + FRACTION_PATTERN if fractional_seconds else TIME_PATTERN
    )
    return F.when(
        _is_full_match(text, f"{DATE_PATTERN}(?: {time_pattern})?"),
        text.try_cast("date"),
    )


def text_or_empty(value: Column) -> Column:
    """Cast a value of any type to string, replacing null with ''."""
    return F.coalesce(value.cast("string"), F.lit(""))


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is null or empty, which are indistinguishable in CSV."""
    return text_or_empty(text) == ""


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.when(~F.isnan(number), number)


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` as stored, separated by a space. Return null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def first_failure(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
