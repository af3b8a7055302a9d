"""Profile malformed values in the landed rental feed and reconcile the feed with the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleansing import (
    first_failure,
    is_missing,
    parse_day,
    parse_digits,
)
from starmart.model import RENTAL
from starmart.plans.lookups import truncate_rental_dates
from starmart.plans.rental_feed import get_latest_versions
from starmart.sources.operational import parquet_source

COMPARED_COLUMNS = (
    "customer_id",
    "inventory_id",
    "rental_date",
    "return_date",
    "staff_id",
)


def landing_damage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values that are valid, missing or malformed (lost in cleansing), per extract date and column.

    All columns are aggregated in a single pass and then unpivoted.
    """
    column_stats = []
    for name, data_type in RENTAL.types.items():
        raw_value = F.col(name)
        valid_count = F.count(
            parse_digits(raw_value) if data_type == "bigint" else parse_day(raw_value)
        )
        missing_count = F.count_if(is_missing(raw_value))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                valid_count.alias("valid_count"),
                missing_count.alias("missing_count"),
                (F.count("*") - valid_count - missing_count).alias("damaged_count"),
                F.max(F.length(raw_value)).alias("max_length"),
            )
        )
    by_extract_date = parquet_source(spark, source_dir)["landing_rental"].groupBy(
        "extract_date"
    )
    return by_extract_date.agg(F.array(*column_stats).alias("tallies")).select(
        "extract_date", F.inline("tallies")
    )


def landing_source_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals found only in the source table or only in the feed, and those whose latest landed row differs."""
    source = parquet_source(spark, source_dir)
    values = F.struct(*COMPARED_COLUMNS)
    source_rentals = (
        truncate_rental_dates(source)
        .fillna(0)
        .select("rental_id", values.alias("source"))
    )
    landed_rentals = get_latest_versions(source["landing_rental"]).select(
        "rental_id", values.alias("landed")
    )
    joined = source_rentals.join(landed_rentals, "rental_id", "full")
    source_row = F.col("source")
    landed_row = F.col("landed")
    status = first_failure(
        only_source=landed_row.isNull(),
        only_landing=source_row.isNull(),
        different=source_row != landed_row,
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~source_row[name].eqNullSafe(landed_row[name]), name)
            for name in COMPARED_COLUMNS
        ],
    )
    return joined.filter(~source_row.eqNullSafe(landed_row)).select(
        "rental_id",
        status.alias("status"),
        F.when(source_row != landed_row, changed_columns).alias("changed_columns"),
    )
