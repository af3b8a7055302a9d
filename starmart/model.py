"""Table definitions for the operational database, its two change feeds and the star schema."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's name, schema and keys.

    ``key`` is the natural key that loads match on. ``surrogate`` names the surrogate key column generated by the
    warehouse. ``parents`` are the tables referenced by foreign keys, each named after the parent's primary key.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    surrogate: str | None = None
    parents: tuple[Table, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.surrogate,) if self.surrogate else self.key

    def plus(self, ddl: str) -> Table:
        """Return a copy of this table definition with the columns in ``ddl`` appended."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)

    def conform(self, df: DataFrame, without: Container[str | None] = ()) -> DataFrame:
        """Select this table's columns from ``df``, in order and cast to the declared types."""
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.types.items()
            if name not in without
        ]
        return df.selectExpr(*casts)


COUNTRY = Table("country", "country_id bigint, country string", ("country_id",))
CITY = Table("city", "city_id bigint, city string, country_id bigint", ("city_id",))
ADDRESS = Table(
    "address", "address_id bigint, address string, city_id bigint", ("address_id",)
)
CUSTOMER = Table(
    "customer",
    "customer_id bigint, first_name string, last_name string, email string, address_id bigint, active int, "
    "create_date timestamp_ntz",
    ("customer_id",),
)
LANGUAGE = Table("language", "language_id bigint, name string", ("language_id",))
CATEGORY = Table(
    "category",
    "category_id bigint, name string, last_update timestamp_ntz",
    ("category_id",),
)
FILM = Table(
    "film",
    "film_id bigint, title string, description string, release_year int, language_id bigint, "
    "original_language_id bigint, rental_duration int, length int, last_update timestamp_ntz",
    ("film_id",),
)
FILM_CATEGORY = Table(
    "film_category", "film_id bigint, category_id bigint", ("film_id", "category_id")
)
INVENTORY = Table(
    "inventory",
    "inventory_id bigint, film_id bigint, store_id bigint",
    ("inventory_id",),
)
RENTAL = Table(
    "rental",
    "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
    "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz",
    ("rental_id",),
)
SOURCE_TABLES = {
    table.name: table
    for table in (
        COUNTRY,
        CITY,
        ADDRESS,
        CUSTOMER,
        LANGUAGE,
        CATEGORY,
        FILM,
        FILM_CATEGORY,
        INVENTORY,
        RENTAL,
    )
}

# In both feeds a higher change_id means a later change, and rows with the same change_id are duplicates.
CUSTOMER_FEED = Table(
    "customer_feed",
    f"change_id bigint, extract_date date, {CUSTOMER.ddl}, last_update timestamp_ntz",
    ("change_id",),
)
LANDING_RENTAL = Table(
    "landing_rental",
    "change_id bigint, extract_date date, "
    + ", ".join(f"{name} string" for name in RENTAL.columns),
    ("change_id",),
)
FEEDS = {table.name: table for table in (CUSTOMER_FEED, LANDING_RENTAL)}

DIM_CUSTOMER = Table(
    "dim_customer",
    "customer_key bigint, customer_id bigint, first_name string, last_name string, email string, "
    "address string, city string, country string",
    ("customer_id",),
    surrogate="customer_key",
)
DIM_FILM = Table(
    "dim_film",
    "film_key bigint, film_id bigint, title string, description string, release_year int, language string, "
    "category string",
    ("film_id",),
    surrogate="film_key",
)
DIM_CATEGORY = Table(
    "dim_category",
    "category_key bigint, category_id bigint, name string",
    ("category_id",),
    surrogate="category_key",
)
DIM_DATE = Table(
    "dim_date",
    "date_key int, date date, day int, month int, year int, day_of_week string, is_holiday boolean, "
    "is_weekend boolean, quarter int",
    ("date_key",),
)
FACT_RENTALS = Table(
    "fact_rentals",
    "rental_key bigint, rental_date date, customer_key bigint, return_date date, film_key bigint, date_key int, "
    "rental_id bigint",
    ("rental_id",),
    surrogate="rental_key",
    parents=(DIM_CUSTOMER, DIM_FILM, DIM_DATE),
)
CORE_STAR = (DIM_CUSTOMER, DIM_FILM, DIM_DATE, FACT_RENTALS)

# The stored star schema shared by all jobs. Columns that a job does not populate are null. Dimensions include the date
# their rows are published under. Facts include denormalized names, except in the direct load, which records the run
# that inserted them.
STAR_CUSTOMER = DIM_CUSTOMER.plus("create_date date")
STAR_FILM = DIM_FILM.plus(
    "language_id bigint, original_language_id bigint, last_update date"
)
STAR_CATEGORY = DIM_CATEGORY.plus("last_update date")
STAR_FACT = FACT_RENTALS.plus("customer_name string, film_title string, first_load int")
STAR = (STAR_CUSTOMER, STAR_FILM, STAR_CATEGORY, DIM_DATE, STAR_FACT)

# Maximum string length, in code points, that the warehouse allows in each column.
MAX_LENGTHS = {
    "dim_customer": {
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "address": 100,
        "city": 50,
        "country": 50,
    },
    "dim_film": {"title": 255, "language": 50, "category": 50},
    "dim_date": {"day_of_week": 20},
}
