"""A small rental chain full of traps. All of it, including names, emails and damaged text, is made up for the tests.

It has ids that are 0, negative or huge, a customer, a copy and a film that each hold about a third of the rows,
times with microseconds or inside a daylight-saving gap, repeated and late feed rows, and a null wherever one is
allowed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.operational import DECLARED_TABLES
from tests.expected import FILE_NAMES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
HUGE, UNKNOWN = 2**62, 9_999

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Ana",
    "ANA",
    " ana ",
    "ana\t",
    "Zoë",
    "ZOË",
    "名前",
    "🎬" * 51,
    'a "b", c\\',
]
EXTENDED_EDGE_CASE_STRINGS = [
    *EDGE_CASE_STRINGS,
    "one\r\ntwo\nthree\r",
    '\x00"',
    "x" * 40_000,
]
BAD_IDS = [None, "", "NA", "007", "1.0", "-3", "+4", " 4", "5\n", "１２", "9" * 20, "0"]
BAD_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2024-02-10",
    "2024-02-30 10:00:00",
    "2024-02-10 25:61:00",
    "2024-02-10 24:00:00",
    "2024-02-10T10:00:00",
    "2024-02-10 10:00:00.5",
    "2024-02-10 10:00:00\n",
    "2024-2-1",
    "10/02/2024",
    "0000-00-00 00:00:00",
]
BASE_TIMESTAMPS = [
    datetime(2023, 5, 30, 23, 50),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 10, 12, 0, 0, 123456),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 10, 2, 15),
    datetime(2024, 3, 31, 23, 30),
    datetime(2024, 5, 27, 9, 0),
    datetime(2024, 5, 31, 23, 30),
]
TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 30, 95)] + [
    timedelta(minutes=60, microseconds=1)
]
RENTAL_DURATIONS = [timedelta(days=days) for days in (-1, 0, 1, 1, 8)] + [
    timedelta(minutes=30)
]
ARRIVAL_DATES = [
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 31),
    date(2024, 5, 2),
]


def build_arrow_table(rows: Sequence[Sequence], ddl: str) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table and feed as Parquet. Any missing from `tables` are written empty."""
    for name, table in DECLARED_TABLES.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), table.ddl),
            output_dir / f"{FILE_NAMES[name]}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def make_ids(count: int) -> list[int]:
        return [-2, 0, *range(1, 2 * count, 2), HUGE]

    def random_fk(parent_ids: list[int], skewed: bool = False) -> int | None:
        if skewed and rng.random() < 1 / 3:
            return 1
        return choice([None, UNKNOWN]) if rng.random() < 0.1 else choice(parent_ids)

    def random_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.05
            else choice(BASE_TIMESTAMPS) + choice(TIME_OFFSETS)
        )

    def make_customer(customer_id: int) -> tuple:
        email = choice(
            [
                None,
                "",
                "none",
                "a@x.example",
                " A@X.example ",
                f"{rng.randrange(40)}@x.example",
            ]
        )
        return (
            customer_id,
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS[:8]),
            email,
            random_fk(address_ids, skewed=True),
            choice([None, 0, 1]),
            random_timestamp(),
        )

    def make_rental(rental_id: int) -> tuple:
        start = random_timestamp()
        end = (
            None
            if rng.random() < 0.15
            else (start or BASE_TIMESTAMPS[0]) + choice(RENTAL_DURATIONS)
        )
        customer_id = random_fk(customer_ids + late_customer_ids, skewed=True)
        return (
            rental_id,
            start,
            random_fk(inventory_ids, skewed=True),
            customer_id,
            end,
            choice([None, 1, 2]),
            random_timestamp(),
        )

    def stringify_or_corrupt(
        value: int | datetime | None, is_timestamp: bool
    ) -> str | None:
        if rng.random() < 0.08:
            return choice(BAD_TIMESTAMPS if is_timestamp else BAD_IDS)
        return None if value is None else str(value)[:19]

    def make_film(film_id: int) -> tuple:
        year = choice([None, -1, 0, 1999])
        rental_days = choice([None, 3, 3, 7, 7])
        length = choice([None, -1, 90])
        return (
            film_id,
            choice(EDGE_CASE_STRINGS),
            choice(EXTENDED_EDGE_CASE_STRINGS),
            year,
            random_fk(language_ids),
            random_fk(language_ids),
            rental_days,
            length,
            random_timestamp(),
        )

    def make_change_feed(rows: list[tuple]) -> list[tuple]:
        changes = [
            (change_id, choice(ARRIVAL_DATES), *row)
            for change_id, row in enumerate(rows, start=-5)
        ]
        return changes + rng.sample(changes, len(changes) // 10)

    country_ids = make_ids(3)
    city_ids = make_ids(6)
    address_ids = make_ids(15)
    language_ids = make_ids(2)
    category_ids = make_ids(6)
    customer_ids = make_ids(40)
    late_customer_ids = [-7, 4, 500, 501]
    film_ids = make_ids(25)
    inventory_ids = make_ids(70)
    rentals = [make_rental(rental_id) for rental_id in make_ids(900)]
    rental_versions = rentals[20:] + [
        make_rental(choice(rentals)[0] + choice([0, 0, 1])) for _ in range(400)
    ]
    film_categories = [
        (film_id, choice([*category_ids, UNKNOWN]))
        for film_id in [*film_ids, UNKNOWN]
        for _ in range(choice(range(4)))
    ]
    updated_customer_ids = [
        random_fk(customer_ids + late_customer_ids[:3], skewed=True) or 1
        for _ in range(200)
    ]
    return {
        "country": [
            (country_id, choice(EDGE_CASE_STRINGS)) for country_id in country_ids
        ],
        "city": [
            (city_id, choice(EDGE_CASE_STRINGS), random_fk(country_ids))
            for city_id in city_ids
        ],
        "address": [
            (address_id, choice(EXTENDED_EDGE_CASE_STRINGS), random_fk(city_ids))
            for address_id in address_ids
        ],
        "customer": [make_customer(customer_id) for customer_id in customer_ids],
        "customer_feed": make_change_feed(
            [
                (*make_customer(customer_id), random_timestamp() or BASE_TIMESTAMPS[0])
                for customer_id in updated_customer_ids
            ]
        ),
        "language": [
            (language_id, choice(EDGE_CASE_STRINGS)) for language_id in language_ids
        ],
        "category": [
            (category_id, choice(EDGE_CASE_STRINGS[:7]), random_timestamp())
            for category_id in category_ids
        ],
        "film": [make_film(film_id) for film_id in film_ids],
        "film_category": film_categories + film_categories[:3],
        "inventory": [
            (inventory_id, random_fk(film_ids, skewed=True), choice([None, 0, 1, 2]))
            for inventory_id in inventory_ids
        ],
        "rental": rentals,
        "landing_rental": make_change_feed(
            [
                tuple(
                    stringify_or_corrupt(v, i in (1, 4, 6)) for i, v in enumerate(row)
                )
                for row in rental_versions
            ]
        ),
    }
