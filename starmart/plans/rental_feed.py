"""Shared tables and helpers for the batch and streaming jobs that process the landed rental feed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleansing import first_failure
from starmart.functions.dates import month_start
from starmart.model import RENTAL, Table
from starmart.operators.changes import KEEP_EXISTING, OVERWRITE_IF_NEWER
from starmart.plans.facts import join_rental_dimensions
from starmart.runtime import materialized, meanwhile
from starmart.sources.landing import cleanse, deduplicate_cleansed
from starmart.sources.transactions import Transaction
from starmart.sources.warehouse import WarehouseTransaction

CHANGE_DDL = "change_id bigint, rental_id bigint, rental_date date, inventory_id bigint, customer_id bigint, return_date date"
RENTAL_VERSIONS = Table("rental_versions", CHANGE_DDL, ("rental_id",))
RAW_TEXT_COLUMNS = {f"{name}_text": name for name in RENTAL.columns}
QUARANTINE = Table(
    "quarantined_rentals",
    f"{CHANGE_DDL}, reject_reason string, extract_date date, "
    + ", ".join(f"{n} string" for n in RAW_TEXT_COLUMNS),
    ("change_id",),
)


def with_raw_text(landed: DataFrame) -> DataFrame:
    """Copy each landed field to ``<column>_text`` to preserve its raw value through cleansing."""
    return landed.withColumns(
        {raw_name: F.col(name) for raw_name, name in RAW_TEXT_COLUMNS.items()}
    )


def get_latest_versions(landed: DataFrame) -> DataFrame:
    """Return the latest cleansed row for each rental with a valid id."""
    return deduplicate_cleansed(cleanse(landed, RENTAL), RENTAL)


def first_invalid_field() -> Column:
    """Return the name of the first required field that is missing or invalid in a cleansed row, or null if none is."""
    return first_failure(
        rental_id=F.col("rental_id") == 0,
        rental_date=F.col("rental_date").isNull(),
        inventory_id=F.col("inventory_id") == 0,
        customer_id=F.col("customer_id") == 0,
    )


def join_landed_dimensions(
    rentals: DataFrame, inventory: DataFrame, customers: DataFrame, films: DataFrame
) -> DataFrame:
    """Left join cleansed rows using :func:`join_rental_dimensions`. Id 0 marks an unparseable id and never matches."""
    return join_rental_dimensions(
        rentals,
        inventory.filter(F.col("inventory_id") != 0),
        customers.filter(F.col("customer_id") != 0),
        films.filter(F.col("film_id") != 0),
        "left",
    )


@contextmanager
def usable_rows(
    transaction: Transaction, landed: DataFrame, reject_reason: Column
) -> Iterator[DataFrame]:
    """Cleanse ``landed`` in one pass and yield the rows that have no ``reject_reason``.

    Rejected rows are deduplicated and written to the quarantine table with their raw text.
    """
    spark = landed.sparkSession
    is_rejected = F.col("reject_reason").isNotNull()
    checked = cleanse(with_raw_text(landed), RENTAL).withColumn(
        "reject_reason", reject_reason
    )
    checked = checked.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in RAW_TEXT_COLUMNS}
    )
    with (
        materialized(QUARANTINE.conform(checked)) as df,
        meanwhile(
            spark,
            lambda: transaction.upsert(
                QUARANTINE, df.filter(is_rejected).distinct(), KEEP_EXISTING
            ),
        ),
    ):
        yield RENTAL_VERSIONS.conform(df.filter(~is_rejected))


def upsert_versions(
    transaction: WarehouseTransaction, versions_table: Table, landed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest version of each rental into ``versions_table`` and return the replaced and added rows.

    Duplicates and late-arriving older rows have no effect. Each change is returned only once, so every
    incrementally maintained downstream table needs its own versions table.
    """
    transaction.upsert(versions_table, get_latest_versions(landed), OVERWRITE_IF_NEWER)
    return transaction.turnover(versions_table)


def iter_monthly_batches(feed: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield the start date and rows of each ``extract_date`` month in the feed, oldest first."""
    extract_date = F.col("extract_date")
    for (month,) in sorted(feed.select(month_start(extract_date)).distinct().collect()):
        yield month, feed.filter(extract_date.between(month, F.last_day(F.lit(month))))
