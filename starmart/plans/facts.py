"""Join rentals to inventory, films and customers, and derive reject reasons for invalid fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleansing import first_failure, full_name
from starmart.model import STAR_CUSTOMER, STAR_FILM
from starmart.operators.joins import HotKeys, lookup_join
from starmart.plans.lookups import truncate_rental_dates
from starmart.sources.operational import parquet_source
from starmart.sources.transactions import TableReader


def join_rental_dimensions(
    rentals: DataFrame,
    inventory: DataFrame,
    customers: DataFrame,
    films: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Add ``film_id`` and all columns of ``customers`` and ``films`` to each rental. Null join keys never match.

    With ``how="left"``, unmatched rentals are kept with a null ``has_copy``, ``has_customer`` or ``has_film``.
    """
    matched = F.lit(True)
    inventory_films = inventory.select(
        "inventory_id", "film_id", matched.alias("has_copy")
    )
    inventory_films = lookup_join(
        inventory_films,
        films.withColumn("has_film", matched),
        "film_id",
        "inventory_id",
        how,
    )
    hot_keys = HotKeys(rentals, "inventory_id", "customer_id")
    # Join customers first: the added columns go through the second shuffle, and names tend to be shorter than titles.
    joined_df = lookup_join(
        rentals,
        customers.withColumn("has_customer", matched),
        "customer_id",
        "rental_id",
        how,
        hot_keys,
    )
    return lookup_join(
        joined_df, inventory_films, "inventory_id", "rental_id", how, hot_keys
    )


def get_dimension_lookups(reader: TableReader) -> tuple[DataFrame, DataFrame]:
    """Read the customer and film dimensions, selecting the keys and names that the fact table needs."""
    customers = reader.read(STAR_CUSTOMER).select(
        "customer_id", "customer_key", full_name().alias("customer_name")
    )
    return customers, reader.read(STAR_FILM).select(
        "film_id", "film_key", F.col("title").alias("film_title")
    )


def with_date_key(
    rentals: DataFrame,
    dates: DataFrame,
    date_col: str = "rental_date",
    key_col: str = "date_key",
) -> DataFrame:
    """Add the date dimension key for ``date_col``. The key is null if the date is null or not in the dimension."""
    # Safe to broadcast: eight bytes per calendar day, regardless of the number of rentals.
    date_keys = F.broadcast(
        dates.select(F.col("date").alias(date_col), F.col("date_key").alias(key_col))
    )
    return rentals.join(date_keys, date_col, "left")


def reject_reason(*required_date_cols: str) -> Column:
    """Return the first check a rental fails after a left :func:`join_rental_dimensions`, or null if it is valid."""
    return first_failure(
        date=F.coalesce(
            *[F.when(F.col(name).isNull(), True) for name in required_date_cols]
        ),
        inventory=F.col("has_copy").isNull(),
        customer=F.col("has_customer").isNull(),
        film=F.col("has_film").isNull(),
    )


def rentals_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all rentals enriched with the customer's name and the film's id and title.

    Missing values default to '' or 0, while unmatched foreign keys produce null.
    """
    source = parquet_source(spark, source_dir).with_blank_text()
    customers = source["customer"].select("customer_id", "first_name", "last_name")
    films = source["film"].select("film_id", "title")
    film_id = F.when(F.col("has_copy"), F.coalesce("film_id", F.lit(0)))
    return join_rental_dimensions(
        truncate_rental_dates(source), source["inventory"], customers, films, "left"
    ).select(
        "rental_id",
        "rental_date",
        "return_date",
        "first_name",
        "last_name",
        film_id.alias("film_id"),
        "title",
    )
