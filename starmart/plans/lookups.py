"""Lookup joins over the normalized source tables, shared by loads and reports.

Lookup tables are joined to each other first, so the rental table is shuffled at most once per join key.
A lookup table is broadcast only if its files are small enough; otherwise, hot keys are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_of
from starmart.operators.joins import lookup_join
from starmart.sources.operational import Source


def with_geography(
    customers: DataFrame, source: Source, how: str = "inner"
) -> DataFrame:
    """Join customers to their address, city and country via ``address_id``.

    With ``how="left"``, unmatched customers are kept, with nulls for the failed lookup and those that depend on it.
    """
    cities = source["city"].join(source["country"], "country_id", how)
    addresses = lookup_join(source["address"], cities, "city_id", "address_id", how)
    return lookup_join(customers, addresses, "address_id", "customer_id", how)


def get_category_links(source: Source) -> DataFrame:
    """Return the deduplicated ``film_id`` to ``category_id`` mappings whose category exists."""
    return (
        source["film_category"]
        .join(source["category"], "category_id", "left_semi")
        .distinct()
    )


def get_main_categories(source: Source) -> DataFrame:
    """Return one ``category`` name per categorized film, choosing the category with the highest id."""
    film_categories = source["film_category"].join(source["category"], "category_id")
    return film_categories.groupBy("film_id").agg(
        F.max_by("name", "category_id").alias("category")
    )


def truncate_rental_dates(source: Source) -> DataFrame:
    """Return the rentals with ``rental_date`` and ``return_date`` truncated to dates."""
    return source["rental"].withColumns(
        {name: day_of(name) for name in ("rental_date", "return_date")}
    )


def filter_dated_rentals(rentals: DataFrame) -> DataFrame:
    return rentals.filter(F.col("rental_date").isNotNull())


def with_inventory_attribute(
    rentals: DataFrame, source: Source, attribute: str
) -> DataFrame:
    """Add an inventory ``attribute`` (``film_id`` or ``store_id``), dropping rentals that have no value for it."""
    return lookup_join(
        rentals,
        source["inventory"].select("inventory_id", attribute).dropna(),
        "inventory_id",
        "rental_id",
    )


def with_film_details(
    rentals: DataFrame, source: Source, details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rentals to ``details`` on the inventory's ``film_id``, one row per match. "left" keeps unmatched rentals."""
    inventory = lookup_join(
        source["inventory"].select("inventory_id", "film_id"),
        details,
        "film_id",
        "inventory_id",
        how,
    )
    return lookup_join(rentals, inventory, "inventory_id", "rental_id", how)


def with_categories(rentals: DataFrame, source: Source) -> DataFrame:
    """Join rentals to their film's categories, producing one row per rental and category."""
    return with_film_details(rentals, source, get_category_links(source))


def with_due_date(rentals: DataFrame, source: Source) -> DataFrame:
    """Add ``due_date`` as ``rental_date`` plus the film's ``rental_duration``, dropping rentals that lack either."""
    durations = source["film"].select("film_id", "rental_duration").dropna()
    due_date = F.date_add(day_of("rental_date"), F.col("rental_duration"))
    return with_film_details(
        filter_dated_rentals(rentals), source, durations
    ).withColumn("due_date", due_date)


def get_customer_film_rentals(source: Source) -> DataFrame:
    """Return the rentals with a non-null ``rental_date``, ``customer_id`` and ``film_id``."""
    return with_inventory_attribute(
        filter_dated_rentals(source["rental"]).filter(F.col("customer_id").isNotNull()),
        source,
        "film_id",
    )
