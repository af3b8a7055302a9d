"""The star schema that reports query: the rental fact table and its three dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import DIM_CUSTOMER, DIM_DATE, DIM_FILM, FACT_RENTALS
from starmart.plans.date_dimension import build_rental_calendar
from starmart.plans.dimensions import build_direct_customers, build_direct_films
from starmart.plans.facts import join_rental_dimensions
from starmart.plans.lookups import truncate_rental_dates, with_film_details
from starmart.sources.operational import Source
from starmart.sources.transactions import TableReader


@dataclass(frozen=True)
class Star:
    facts: DataFrame
    customers: DataFrame
    films: DataFrame
    dates: DataFrame

    @classmethod
    def stored(cls, reader: TableReader) -> Star:
        """Read a stored star schema, regardless of which jobs loaded it."""
        return cls(*map(reader.read, (FACT_RENTALS, DIM_CUSTOMER, DIM_FILM, DIM_DATE)))

    @classmethod
    def over(cls, source: Source, check_customers: bool = True) -> Star:
        """Build the direct load's tables as views over the source, with natural ids in place of surrogate keys.

        Reports that join ``customers`` after aggregating can pass ``check_customers=False`` to avoid shuffling rentals
        by customer. The facts then include rentals with no match in the customer dimension.
        """
        customers = build_direct_customers(source).withColumn(
            "customer_key", F.col("customer_id")
        )
        films = build_direct_films(source).withColumn("film_key", F.col("film_id"))
        rentals = truncate_rental_dates(source)
        film_ids = films.select("film_id")
        if check_customers:
            facts = join_rental_dimensions(
                rentals, source["inventory"], customers.select("customer_id"), film_ids
            )
        else:
            facts = with_film_details(rentals, source, film_ids)
        facts = facts.withColumnsRenamed(
            {"customer_id": "customer_key", "film_id": "film_key"}
        )
        return cls(facts, customers, films, build_rental_calendar(source["rental"]))
