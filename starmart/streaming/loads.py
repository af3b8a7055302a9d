"""Streaming jobs that incrementally load the clean change feed, the fact table and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleansing import is_missing
from starmart.model import (
    CUSTOMER_FEED,
    DIM_DATE,
    LANDING_RENTAL,
    STAR_CUSTOMER,
    STAR_FACT,
    Table,
)
from starmart.operators.changes import KEEP_EXISTING
from starmart.plans.customer_changes import CUSTOMER_VERSIONS, apply_edits
from starmart.plans.rental_changes import merge_into_star
from starmart.plans.rental_feed import (
    CHANGE_DDL,
    QUARANTINE,
    first_invalid_field,
    usable_rows,
)
from starmart.sources.operational import Source
from starmart.sources.warehouse import WarehouseTransaction
from starmart.streaming.runner import StreamJob

CLEAN_CHANGES = Table("clean_rental_changes", CHANGE_DDL, ("change_id",))


def landing_ingest() -> StreamJob:
    """Build a job that ingests each change once, either parsed into the clean table or quarantined as raw text."""

    def process_batch(transaction: WarehouseTransaction, batch: DataFrame) -> None:
        invalid_return_date = F.col("return_date").isNull() & ~is_missing(
            F.col("return_date_text")
        )
        reject_reason = F.coalesce(
            first_invalid_field(), F.when(invalid_return_date, "return_date")
        )
        with usable_rows(transaction, batch, reject_reason) as valid_rows:
            transaction.upsert(CLEAN_CHANGES, valid_rows.distinct(), KEEP_EXISTING)

    return StreamJob(
        "landing_ingest", LANDING_RENTAL, [CLEAN_CHANGES, QUARANTINE], process_batch
    )


def fact_load(source: Source) -> StreamJob:
    """Build a job that merges the rental landing feed into the fact table and date dimension."""

    def process_batch(transaction: WarehouseTransaction, batch: DataFrame) -> None:
        merge_into_star(transaction, batch, source["inventory"])

    return StreamJob("fact_load", LANDING_RENTAL, [STAR_FACT, DIM_DATE], process_batch)


def customer_upsert(source: Source) -> StreamJob:
    """Build a job that upserts each customer's latest change by ``change_id``, regardless of arrival order."""

    def process_batch(transaction: WarehouseTransaction, changes: DataFrame) -> None:
        apply_edits(transaction, changes, source)

    return StreamJob(
        "customer_upsert",
        CUSTOMER_FEED,
        [STAR_CUSTOMER, CUSTOMER_VERSIONS],
        process_batch,
    )
