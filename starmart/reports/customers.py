"""Customer reports: activity profiles, cohort retention, sessionization and identity resolution."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, seconds_between
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.timelines import Timelines, max_before, sum_before
from starmart.plans.lookups import (
    get_category_links,
    truncate_rental_dates,
    with_film_details,
)
from starmart.sources.operational import parquet_source

SESSION_GAP = timedelta(minutes=30)


def customer_activity_profile(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 6, 1)
) -> DataFrame:
    """Return each customer's rental recency, frequency, distinct film count and favorite category."""
    source = parquet_source(spark, source_dir)
    # A film counts towards each of its categories, but only the row with its lowest category id counts towards
    # the totals. This computes both in a single pass over the rentals without double counting.
    category_links = get_category_links(source)
    category_links = category_links.join(
        category_links.groupBy("film_id").agg(F.min("category_id").alias("lowest")),
        "film_id",
    )
    include_in_totals = F.col("category_id").eqNullSafe(F.col("lowest"))
    per_film = (
        with_film_details(truncate_rental_dates(source), source, category_links, "left")
        .groupBy("customer_id", "film_id", "category_id", "lowest")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(F.col("return_date").isNull()).alias("open"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
        )
    )
    date_range_aggs = F.min("first_rental").alias("first_rental"), F.max(
        "last_rental"
    ).alias("last_rental")
    per_category = per_film.groupBy("customer_id", "category_id").agg(
        F.sum("rentals").alias("category_rentals"),
        F.sum(F.when(include_in_totals, F.col("rentals"))).alias("rental_count"),
        F.sum(F.when(include_in_totals, F.col("open"))).alias("open_count"),
        F.count(F.when(include_in_totals, F.col("film_id"))).alias("film_count"),
        *date_range_aggs,
    )
    count_columns = ["rental_count", "open_count", "film_count"]
    category_sort_key = F.when(
        F.col("category_id").isNotNull(),
        F.struct(-F.col("category_rentals"), "category_id"),
    )
    profiles = per_category.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        *date_range_aggs,
        F.datediff(F.lit(as_of), F.max("last_rental")).alias("days_since_last"),
        F.min_by("category_id", category_sort_key).alias("favorite_category_id"),
    )
    return (
        source["customer"]
        .select("customer_id")
        .join(profiles, "customer_id", "left")
        .fillna(0, count_columns)
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each monthly cohort that is active 0, 1, 2, ... months after its first rental."""
    rentals = truncate_rental_dates(parquet_source(spark, source_dir)).dropna(
        subset=["customer_id", "rental_date"]
    )
    # The collected set is bounded by the number of calendar months, regardless of a customer's rental volume.
    active_months = rentals.groupBy("customer_id").agg(
        F.collect_set(month_start(F.col("rental_date"))).alias("months")
    )
    return (
        active_months.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def customer_visits(
    spark: SparkSession, source_dir: str, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each customer's rentals into numbered visits. A gap longer than ``pause`` starts a new visit."""
    rentals = parquet_source(spark, source_dir)["rental"].dropna(
        subset=["customer_id", "rental_date"]
    )
    timelines = Timelines(rentals, "customer_id", ["rental_date", "rental_id"])
    rental_time = F.col("rental_date")
    is_same_visit = (
        seconds_between(F.col("previous"), rental_time) <= pause.total_seconds()
    )
    new_visit_flag = F.when(is_same_visit, 0).otherwise(1)

    rentals = timelines.scan(rentals, previous=max_before(rental_time))
    rentals = timelines.scan(rentals, earlier_visits=sum_before(new_visit_flag))
    return rentals.groupBy(
        "customer_id",
        (F.col("earlier_visits") + new_visit_flag).cast("int").alias("visit_no"),
    ).agg(
        F.min(rental_time).alias("visit_start"),
        F.max(rental_time).alias("visit_end"),
        F.count("*").alias("rental_count"),
    )


def _normalize_text(name: str) -> Column:
    return F.lower(F.trim(name))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Cluster duplicate accounts and label each account with its cluster's lowest customer id and size.

    Accounts match on email, or on full name and address, and matches are transitive. Each account is linked only
    to the lowest id with the same match key, so n matching accounts produce n edges rather than n^2.
    """
    email, first_name, last_name = map(
        _normalize_text, ("email", "first_name", "last_name")
    )
    has_name_and_address = (
        (first_name != "") & (last_name != "") & F.col("address_id").isNotNull()
    )
    match_key_array = F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when(
            has_name_and_address,
            F.array(first_name, last_name, F.col("address_id").cast("string")),
        ),
    )
    match_keys = customers.select(
        "customer_id", F.explode(match_key_array).alias("trait")
    ).dropna()
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("accounts")
    )
    edges = lookup_join(
        match_keys, key_stats.filter(F.col("accounts") > 1), "trait", "customer_id"
    )

    members = connected_components(edges.select("customer_id", "lowest")).toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("customer_id", F.col("cluster_id"))
    assignments = lookup_join(
        members, cluster_sizes, "cluster_id", "customer_id"
    ).unionByName(roots)
    return customers.join(assignments, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster duplicate customer accounts, ignoring case and leading or trailing spaces."""
    return resolve_identities(parquet_source(spark, source_dir)["customer"])
