"""Streaming jobs that incrementally update small aggregate reports from each micro-batch's net change."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleansing import full_name
from starmart.model import LANDING_RENTAL, RENTAL, Table
from starmart.operators.changes import MergePolicy, net_counts
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.plans.rental_feed import RENTAL_VERSIONS, upsert_versions
from starmart.plans.synthetic_rentals import customer_rental_counts
from starmart.reports.demand import count_per_day_and_category
from starmart.reports.standard import TOP_CUSTOMERS
from starmart.runtime import materialized
from starmart.sources.operational import Source
from starmart.sources.warehouse import WarehouseTransaction
from starmart.streaming.runner import StreamJob

CATEGORY_COUNTS = Table(
    "daily_category_counts",
    "rental_date date, category_id bigint, rental_count bigint",
    ("rental_date", "category_id"),
)
CUSTOMER_COUNTS = Table(
    "customer_counts",
    "customer_id bigint, country_id bigint, full_name string, rental_count bigint",
    ("customer_id",),
)
COUNTRY_TOP_CUSTOMERS = Table(
    "country_top_customers",
    "country_id bigint, position int, customer_id bigint, full_name string, rental_count bigint",
    ("country_id", "position"),
)
OPEN_VERSIONS = RENTAL_VERSIONS.named("open_rentals_versions")
OPEN_PER_DAY = Table(
    "open_rentals_per_day",
    "customer_id bigint, rental_date date, open_count bigint",
    ("customer_id", "rental_date"),
)
OPEN_COUNTS = Table(
    "open_rentals",
    "customer_id bigint, open_count bigint, oldest_rental_date date",
    ("customer_id",),
)


def daily_category_counts(source: Source) -> StreamJob:
    """Build a job that counts incoming rentals by rental date and each of the film's categories."""

    def process_batch(transaction: WarehouseTransaction, rentals: DataFrame) -> None:
        batch_counts = count_per_day_and_category(source.with_tables(rental=rentals))
        counts = net_counts(
            CATEGORY_COUNTS.key, [transaction.read(CATEGORY_COUNTS), batch_counts]
        )
        transaction.replace(CATEGORY_COUNTS, counts)

    return StreamJob("daily_category_counts", RENTAL, [CATEGORY_COUNTS], process_batch)


def top_customers_per_country(source: Source, size: int = TOP_CUSTOMERS) -> StreamJob:
    """Build a job that maintains each country's top ``size`` customers by rental count.

    Counts only increase, so only the previous top customers and the rows written by the batch need to be ranked.
    """

    def process_batch(transaction: WarehouseTransaction, rentals: DataFrame) -> None:
        sum_policy = MergePolicy(
            update=["rental_count"], combine={"rental_count": operator.add}
        )
        with materialized(customer_rental_counts(rentals)) as counts:
            # Start the joins from the batch so that its size bounds every intermediate result.
            enriched = counts.join(source["customer"], "customer_id").join(
                source["address"], "address_id"
            )
            cities = source["city"].join(source["country"], "country_id", "left_semi")
            enriched = lookup_join(enriched, cities, "city_id", "customer_id")
            transaction.upsert(
                CUSTOMER_COUNTS,
                enriched.withColumn("full_name", full_name()),
                sum_policy,
            )

        _, added = transaction.turnover(CUSTOMER_COUNTS)
        previous_top = (
            transaction.read(COUNTRY_TOP_CUSTOMERS)
            .drop("position")
            .join(added, "customer_id", "left_anti")
        )
        new_top = top_per_group(
            added.unionByName(previous_top),
            ["country_id"],
            "rental_count",
            "customer_id",
            size,
        )
        transaction.replace(COUNTRY_TOP_CUSTOMERS, new_top)

    return StreamJob(
        "top_customers", RENTAL, [CUSTOMER_COUNTS, COUNTRY_TOP_CUSTOMERS], process_batch
    )


def _count_open(versions: DataFrame) -> DataFrame:
    is_open = (
        F.col("rental_date").isNotNull()
        & F.col("return_date").isNull()
        & (F.col("customer_id") != 0)
    )
    return (
        versions.filter(is_open)
        .groupBy(*OPEN_PER_DAY.key)
        .agg(F.count("*").alias("open_count"))
    )


def open_rentals() -> StreamJob:
    """Build a job that maintains each customer's open rental count and oldest open rental date.

    A minimum cannot be retracted when a rental is returned, so daily counts are stored as intermediate state. Each
    batch recomputes only the customers whose open rentals changed.
    """

    def process_batch(transaction: WarehouseTransaction, batch: DataFrame) -> None:
        replaced, added = upsert_versions(transaction, OPEN_VERSIONS, batch)
        aggs = F.sum("open_count").alias("open_count"), F.min("rental_date").alias(
            "oldest_rental_date"
        )
        with materialized(
            net_counts(OPEN_PER_DAY.key, [_count_open(added)], [_count_open(replaced)])
        ) as delta:
            affected_ids = delta.select("customer_id").distinct()
            existing = transaction.read(OPEN_PER_DAY).join(
                affected_ids, "customer_id", "left_semi"
            )
            with materialized(
                net_counts(OPEN_PER_DAY.key, [existing, delta])
            ) as daily_counts:
                transaction.replace_matching(OPEN_PER_DAY, affected_ids, daily_counts)
                transaction.replace_matching(
                    OPEN_COUNTS,
                    affected_ids,
                    daily_counts.groupBy("customer_id").agg(*aggs),
                )

    return StreamJob(
        "open_rentals",
        LANDING_RENTAL,
        [OPEN_VERSIONS, OPEN_PER_DAY, OPEN_COUNTS],
        process_batch,
    )
