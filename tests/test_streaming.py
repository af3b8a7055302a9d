"""Check that streaming jobs reach the same final state regardless of batch order, batch size and restarts."""

import shutil
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.model import LANDING_RENTAL, RENTAL
from starmart.plans.rental_changes import DAILY_COUNTS, refresh_daily_counts
from starmart.plans.rental_feed import QUARANTINE
from starmart.runtime import materialize, run_concurrently
from starmart.sources.operational import parquet_source
from starmart.sources.warehouse import Warehouse
from starmart.streaming import counts, loads
from starmart.streaming.runner import StreamJob
from tests.expected import rows_of
from tests.made_up import build_arrow_table, write_tables

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)

# Synthetic landing rows: rental 1 is returned, rental 2 is reassigned to another customer, rental 3 is
# reassigned to an unknown customer, and two rows are malformed.
OLDER_EVENTS = [
    (1, MONDAY, "1", "2024-03-04 10:00:00", "1", "10", "", "1", ""),
    (2, MONDAY, "2", "2024-03-04 10:00:00", "1", "10", None, "1", ""),
    (3, MONDAY, "3", "2024-03-04", "2", "20", None, "1", ""),
    (4, MONDAY, "x", "2024-03-04", "2", "20", None, "1", ""),
]
NEWER_EVENTS = [
    (5, TUESDAY, "1", "2024-03-04 10:00:00", "1", "10", "2024-03-05 09:00:00", "1", ""),
    (6, TUESDAY, "002", "2024-03-05 10:00:00", "1", "20", "", "1", ""),
    (7, TUESDAY, "3", "2024-03-04", "2", "99", "NaT", "1", ""),
]
parametrize_delivery_order = pytest.mark.parametrize(
    "deliveries",
    [
        [OLDER_EVENTS, NEWER_EVENTS + OLDER_EVENTS[:1]],
        [NEWER_EVENTS + NEWER_EVENTS, OLDER_EVENTS + NEWER_EVENTS[2:]],
    ],
    ids=["in order", "late"],
)


def make_rental_row(
    rental_id: int, day: date | None, inventory_id: int, customer_id: int
) -> tuple:
    return (
        rental_id,
        day and datetime(day.year, day.month, day.day, 12),
        inventory_id,
        customer_id,
        None,
        1,
        None,
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = {
        "country": [(1, "Here")],
        "city": [(1, "Town", 1)],
        "address": [(1, "Street", 1)],
        "customer": [(n, "No.", str(n), None, 1, 1, None) for n in (10, 20, 30)],
        "language": [(1, "Ours")],
        "film": [(n, "Title", None, None, 1, None, 3, None, None) for n in (5, 6)],
        "category": [(1, "One", None), (2, "Two", None)],
        "film_category": [(5, 1), (5, 2), (6, 2)],
        "inventory": [(1, 5, 1), (2, 6, 1)],
    }
    return parquet_source(spark, write_tables(tmp_path_factory.mktemp("shop"), tables))


@pytest.fixture
def deliver(tmp_path, warehouse):
    """Return a function that writes each batch to an input file, then runs the job until idle, one file per trigger."""

    def process_batches(job, *batches):
        input_dir = tmp_path / job.name
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            pq.write_table(
                build_arrow_table(rows, job.arrivals.ddl),
                input_dir / f"{uuid4().hex}.parquet",
            )
        job.catch_up(str(input_dir), warehouse, files_per_batch=1)

    return process_batches


@parametrize_delivery_order
def test_each_change_is_ingested_exactly_once(warehouse, deliver, deliveries):
    for rows in deliveries:
        deliver(loads.landing_ingest(), rows)
    assert [row[0] for row in rows_of(warehouse.read(loads.CLEAN_CHANGES))] == [
        1,
        2,
        3,
        5,
        6,
    ]
    quarantined = warehouse.read(QUARANTINE).select(
        "change_id", "reject_reason", "rental_id_text", "return_date_text"
    )
    assert rows_of(quarantined) == [
        (4, "rental_id", "x", None),
        (7, "return_date", "3", "NaT"),
    ]


@parametrize_delivery_order
def test_returns_and_corrections_decrement_open_rental_counts(
    warehouse, deliver, deliveries
):
    for rows in deliveries:
        deliver(counts.open_rentals(), rows)
    assert rows_of(warehouse.read(counts.OPEN_COUNTS)) == [
        (20, 1, TUESDAY),
        (99, 1, MONDAY),
    ]


def test_jobs_sharing_warehouse_each_process_every_change(warehouse, tmp_path, frame):
    landing_df = frame(LANDING_RENTAL.ddl, OLDER_EVENTS + NEWER_EVENTS)
    landing_df.write.parquet(f"{tmp_path}/inbox")
    queries = [
        job.start(f"{tmp_path}/inbox", warehouse)
        for job in (counts.open_rentals(), loads.landing_ingest())
    ]
    refresh_daily_counts(warehouse, landing_df)
    for query in queries:
        query.awaitTermination()
    assert rows_of(warehouse.read(DAILY_COUNTS)) == [(MONDAY, 2, 1), (TUESDAY, 1, 1)]
    assert rows_of(warehouse.read(counts.OPEN_COUNTS)) == [
        (20, 1, TUESDAY),
        (99, 1, MONDAY),
    ]
    assert warehouse.read(loads.CLEAN_CHANGES).count() == 5


def test_customer_can_enter_top_n_in_later_batch(shop, warehouse, deliver):
    job = counts.top_customers_per_country(shop, size=2)
    deliver(
        job,
        [
            make_rental_row(n, MONDAY, 1, customer_id)
            for n, customer_id in enumerate([10, 10, 20, 20, 30, 99])
        ],
    )
    deliver(
        job, [make_rental_row(10, None, 1, 30)], [make_rental_row(11, MONDAY, 1, 30)]
    )
    assert rows_of(warehouse.read(counts.COUNTRY_TOP_CUSTOMERS)) == [
        (1, 1, 30, "No. 30", 3),
        (1, 2, 10, "No. 10", 2),
    ]


def test_batch_replayed_after_crash_is_counted_once(shop, warehouse, deliver, frame):
    job = counts.daily_category_counts(shop)
    first_batch = [make_rental_row(1, TUESDAY, 1, 10), make_rental_row(2, None, 1, 10)]
    # Simulate a crash after the warehouse commits the first batch but before the stream's checkpoint records it.
    deliver(job)
    job.commit(warehouse, frame(RENTAL.ddl, first_batch), batch_id=0)

    deliver(job, first_batch)
    deliver(
        job, [make_rental_row(3, MONDAY, 2, 10), make_rental_row(4, TUESDAY, 2, 10)]
    )
    assert rows_of(warehouse.read(counts.CATEGORY_COUNTS)) == [
        (MONDAY, 2, 1),
        (TUESDAY, 1, 1),
        (TUESDAY, 2, 2),
    ]


def test_stream_fails_when_warehouse_is_restored_without_checkpoint(
    spark, shop, warehouse, deliver, tmp_path
):
    job = counts.daily_category_counts(shop)
    deliver(job, [make_rental_row(1, MONDAY, 2, 10)])
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    deliver(job, [make_rental_row(2, MONDAY, 2, 10)])

    restored_warehouse = Warehouse(spark, str(tmp_path / "restored"))
    with pytest.raises(StreamingQueryException, match="restore both together"):
        job.catch_up(str(tmp_path / job.name), restored_warehouse)
    assert rows_of(restored_warehouse.read(counts.CATEGORY_COUNTS)) == [(MONDAY, 2, 1)]
    assert rows_of(warehouse.read(counts.CATEGORY_COUNTS)) == [(MONDAY, 2, 2)]


def test_batch_does_not_rewrite_open_counts_of_other_customers(warehouse, deliver):
    deliver(counts.open_rentals(), OLDER_EVENTS[:2])
    unaffected_files = set(warehouse.read(counts.OPEN_COUNTS).inputFiles())
    deliver(counts.open_rentals(), OLDER_EVENTS[2:])
    assert unaffected_files < set(warehouse.read(counts.OPEN_COUNTS).inputFiles())


def test_batch_cleans_up_scratch_files(spark, deliver):
    files = []

    def process_batch(_, rentals):
        run_concurrently(
            spark,
            lambda label: files.extend(materialize(rentals, label).inputFiles()),
            ["one", "other"],
        )

    deliver(
        StreamJob("materializing", RENTAL, [], process_batch),
        [make_rental_row(1, MONDAY, 1, 10)],
    )
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
