"""Apply batches of the landed rental feed to stored tables. Every job here is idempotent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.model import DIM_DATE, RENTAL, STAR_FACT, Table
from starmart.operators.changes import (
    KEEP_EXISTING,
    OVERWRITE_IF_NEWER,
    MergePolicy,
    latest_per_key,
    net_counts,
    with_actions,
)
from starmart.operators.frames import union_all
from starmart.plans.date_dimension import build_rental_calendar
from starmart.plans.facts import reject_reason, get_dimension_lookups
from starmart.plans.lake_load import SKIPPED_RENTALS
from starmart.plans.rental_feed import (
    QUARANTINE,
    RENTAL_VERSIONS,
    get_latest_versions,
    join_landed_dimensions,
    iter_monthly_batches,
    upsert_versions,
    first_invalid_field,
    usable_rows,
    with_raw_text,
)
from starmart.runtime import materialize, materialized, meanwhile
from starmart.sources.landing import cleanse, deduplicate_cleansed
from starmart.sources.operational import Source, parquet_source
from starmart.sources.transactions import Store
from starmart.sources.warehouse import (
    Warehouse,
    WarehouseTransaction,
    create_scratch_warehouse,
)

LOAN_DDL = "rental_date date, return_date date, customer_id bigint, inventory_id bigint"
COMPLETED_RENTALS = Table(
    "fact_completed_rentals",
    f"rental_id bigint, rental_key bigint, {LOAN_DDL}, batch_month date",
    ("rental_id",),
    surrogate="rental_key",
)
CURRENT_RENTALS = Table(
    "fact_current_rentals", f"rental_id bigint, {LOAN_DDL}", ("rental_id",)
)
ACCEPTED_RENTALS = RENTAL_VERSIONS.plus("film_id bigint").named("accepted_rentals")
REJECTED_RENTALS = QUARANTINE.named("rejected_rentals")
DAILY_COUNTS = Table(
    "daily_counts",
    "rental_date date, rental_count bigint, open_count bigint",
    ("rental_date",),
)
COUNTED_VERSIONS = RENTAL_VERSIONS.named("daily_counts_versions")
# Stored alongside the star schema: the latest landed version of each rental, whether or not it was loaded as a fact.
FACT_VERSIONS = RENTAL_VERSIONS.named("fact_rentals_versions")


def merge_into_star(
    transaction: WarehouseTransaction, landed: DataFrame, inventory: DataFrame
) -> None:
    """Merge landed rentals into the fact table and date dimension, using the current dimension keys.

    Only a rental's latest version is applied, so duplicates and late-arriving older rows have no effect. A version
    with no rental date, or with an unknown inventory item, film or customer, deletes the fact and is recorded in
    ``skipped_rentals``. Open rentals are loaded as facts.
    """
    with (
        transaction.upserting(
            FACT_VERSIONS, get_latest_versions(landed), OVERWRITE_IF_NEWER
        ) as new_versions,
        materialized(
            _select_fact_columns(
                join_landed_dimensions(
                    new_versions, inventory, *get_dimension_lookups(transaction)
                )
            )
        ) as checked,
    ):
        rejected = checked.filter(F.col("reject_reason").isNotNull())
        spark = inventory.sparkSession
        calendar = build_rental_calendar(checked)
        rental_ids = checked.select("rental_id")
        with (
            meanwhile(
                spark, lambda: transaction.upsert(DIM_DATE, calendar, KEEP_EXISTING)
            ),
            meanwhile(
                spark,
                lambda: transaction.replace_matching(
                    SKIPPED_RENTALS, rental_ids, rejected
                ),
            ),
        ):
            transaction.merge(
                STAR_FACT,
                checked.filter(F.col("reject_reason").isNull()),
                rejected.select("rental_id"),
            )


def _select_fact_columns(joined: DataFrame) -> DataFrame:
    """Select the fact table columns and add ``reject_reason``."""
    return joined.select(
        *[name for name in STAR_FACT.columns if name in joined.columns],
        date_key(F.col("rental_date")).alias("date_key"),
        reject_reason("rental_date").alias("reject_reason"),
    )


def append_completed(store: Store, landed: DataFrame, batch_month: date) -> None:
    """Append the batch's rentals that have both a rental date and a return date, skipping those already stored."""
    completed = cleanse(landed, RENTAL).dropna(subset=["rental_date", "return_date"])
    deduplicated = deduplicate_cleansed(completed, RENTAL).withColumn(
        "batch_month", F.lit(batch_month)
    )
    with store.transaction() as transaction:
        transaction.upsert(COMPLETED_RENTALS, deduplicated, KEEP_EXISTING)


def merge_late_changes(store: Store, landed: DataFrame) -> DataFrame:
    """Merge returns, corrections and new rentals into the fact table, and quarantine invalid rows.

    A null return date never overwrites an existing one. Returns the ``rental_id`` and ``action`` of each changed fact.
    """
    merge_policy = MergePolicy(
        combine={
            "return_date": lambda existing, incoming: F.coalesce(incoming, existing)
        }
    )
    with (
        store.transaction() as transaction,
        usable_rows(transaction, landed, first_invalid_field()) as valid_rows,
        transaction.upserting(
            CURRENT_RENTALS, latest_per_key(valid_rows, ["rental_id"]), merge_policy
        ) as changed,
    ):
        return materialize(changed.select("rental_id", "action"), "actions")


def split_rejects(store: Store, landed: DataFrame, source: Source) -> None:
    """Store each rental's latest row as accepted, or quarantine it with its first failed check.

    Rows without a valid id cannot be grouped by rental, so each is rejected individually. The checks run on
    narrow, typed rows; the raw text is joined back afterwards for the few that fail.
    """
    has_invalid_id = F.col("rental_id") == 0
    cleansed = RENTAL_VERSIONS.conform(cleanse(landed, RENTAL)).withColumn(
        "stray_row", F.when(has_invalid_id, F.col("change_id"))
    )
    customers = source["customer"].select("customer_id")
    films = source["film"].select("film_id")
    with (
        store.transaction() as transaction,
        materialized(latest_per_key(cleansed, ["rental_id", "stray_row"])) as latest,
    ):
        checked = join_landed_dimensions(
            latest.filter(~has_invalid_id), source["inventory"], customers, films
        )
        checked = checked.withColumn(
            "reject_reason", reject_reason("rental_date", "return_date")
        )
        transaction.replace(
            ACCEPTED_RENTALS, checked.filter(F.col("reject_reason").isNull())
        )

        invalid_id_rows = latest.filter(has_invalid_id).withColumn(
            "reject_reason", F.lit("id")
        )
        raw_text = with_raw_text(landed).drop(*RENTAL.columns)
        with materialized(
            union_all(
                [checked.filter(F.col("reject_reason").isNotNull()), invalid_id_rows]
            )
        ) as rejected:
            transaction.replace(
                REJECTED_RENTALS,
                QUARANTINE.conform(rejected.join(raw_text, "change_id")).distinct(),
            )


def _count_per_day(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy("rental_date").agg(
        F.count("*").alias("rental_count"),
        F.count_if(F.col("return_date").isNull()).alias("open_count"),
    )


def refresh_daily_counts(warehouse: Warehouse, landed: DataFrame) -> None:
    """Incrementally update the daily rental counts: subtract the versions a batch replaces and add the new ones."""
    with warehouse.transaction() as transaction:
        transaction.create(DAILY_COUNTS)
        replaced, added = upsert_versions(transaction, COUNTED_VERSIONS, landed)
        if not added.isEmpty():
            existing = transaction.read(DAILY_COUNTS)
            counts = net_counts(
                DAILY_COUNTS.key,
                [existing, _count_per_day(added)],
                [_count_per_day(replaced)],
            )
            transaction.replace(DAILY_COUNTS, counts)


def landing_rental_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every landed row with typed ids and dates. Unparseable ids become 0 and unparseable dates become null."""
    cleansed = cleanse(
        with_raw_text(parquet_source(spark, source_dir)["landing_rental"]), RENTAL
    )
    return (
        cleansed.withColumn("last_update", F.col("last_update_text"))
        .select("change_id", *RENTAL.columns)
        .fillna("")
    )


def fact_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the feed's completed rentals month by month, continuing the surrogate key sequence across batches.

    The last batch is then replayed to simulate a retry after an interrupted run with an unknown outcome; it adds no rows.
    """
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.create(COMPLETED_RENTALS)
    batches = list(
        iter_monthly_batches(parquet_source(spark, source_dir)["landing_rental"])
    )
    for month, batch in batches + batches[-1:]:
        append_completed(warehouse, batch, month)
    return warehouse.read(COMPLETED_RENTALS)


def fact_late_changes_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every source rental, merge the feed, and return each fact with its merge action."""
    source = parquet_source(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(CURRENT_RENTALS, source["rental"])
    actions = merge_late_changes(warehouse, source["landing_rental"])
    return with_actions(warehouse.read(CURRENT_RENTALS), actions, CURRENT_RENTALS.key)


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the landed rentals that cannot be loaded as facts, each with its first failed check."""
    source = parquet_source(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    split_rejects(warehouse, source["landing_rental"], source)
    return warehouse.read(REJECTED_RENTALS).select(
        "change_id", "rental_id", "reject_reason"
    )


def daily_counts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the feed month by month to a stored table of total and open rental counts per day."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.create(DAILY_COUNTS)
    for _, batch in iter_monthly_batches(
        parquet_source(spark, source_dir)["landing_rental"]
    ):
        refresh_daily_counts(warehouse, batch)
    return warehouse.read(DAILY_COUNTS)
