"""Tests for the shared transaction semantics and backend-specific guarantees of the Parquet and database stores."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.model import Table
from starmart.operators.changes import KEEP_EXISTING, MergePolicy
from starmart.sources.database import (
    Database,
    get_configured_database,
    create_scratch_database,
)
from starmart.sources.warehouse import (
    MANIFESTS_FOLDER,
    MAX_SMALL_FILES,
    Warehouse,
    WriteConflict,
)
from tests.expected import rows_of

ITEMS = Table(
    "items",
    "item_key bigint, id bigint, name string, version int",
    ("id",),
    surrogate="item_key",
)
SALES = Table(
    "sales", "sale_id bigint, item_key bigint", ("sale_id",), parents=(ITEMS,)
)
EVENTS = Table("events", "id bigint, happened timestamp_ntz", ("id",))
EXISTING_ROWS = [(1, 10, "a", 5), (2, 20, "b", 5)]


@pytest.fixture
def upsert(frame):
    def upsert_items(store, rows, on_match=MergePolicy()):
        with store.transaction() as transaction:
            transaction.upsert(
                ITEMS, frame("id bigint, name string, version int", rows), on_match
            )

    return upsert_items


@pytest.mark.parametrize(
    ("on_match", "expected"),
    [
        (MergePolicy(), [(1, 10, "old", 4), (2, 20, None, 6)]),
        (MergePolicy(update=["version"]), [(1, 10, "a", 4), (2, 20, "b", 6)]),
        (MergePolicy(version="version"), [(1, 10, "a", 5), (2, 20, None, 6)]),
        (
            MergePolicy(combine={"name": lambda old, new: F.coalesce(new, old)}),
            [(1, 10, "old", 4), (2, 20, "b", 6)],
        ),
        (KEEP_EXISTING, EXISTING_ROWS),
    ],
    ids=["overwrite", "one column", "newer wins", "combine", "keep stored"],
)
def test_upsert_preserves_surrogate_keys_and_is_idempotent(
    store, upsert, on_match, expected
):
    upsert(store, [row[1:] for row in EXISTING_ROWS])
    for _ in range(2):
        upsert(store, [(10, "old", 4), (20, None, 6), (5, "c ", 1)], on_match)
        assert rows_of(store.read(ITEMS)) == [*expected, (3, 5, "c ", 1)]


def test_failed_transaction_rolls_back(store, upsert, frame):
    upsert(store, [row[1:] for row in EXISTING_ROWS])
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.replace(
            ITEMS, frame("id bigint, name string, version int", [(7, "x", 1)])
        )
        raise InterruptedError
    assert rows_of(store.read(ITEMS)) == EXISTING_ROWS


def test_replace_resets_key_sequence_and_append_continues_it(store, upsert, frame):
    upsert(store, [row[1:] for row in EXISTING_ROWS])
    df = frame("id bigint, name string, version int", [(7, "x", 1), (3, "y", 1)])
    with store.transaction() as transaction:
        transaction.replace(ITEMS, df.filter("id = 7"))
    with store.transaction() as transaction:
        transaction.append(ITEMS, df.filter("id = 3"))
    assert rows_of(store.read(ITEMS)) == [(1, 7, "x", 1), (2, 3, "y", 1)]


def test_update_rewrites_only_affected_files(warehouse, upsert):
    upsert(warehouse, [(10, "a", 1)])
    unaffected_files = warehouse.read(ITEMS).inputFiles()
    upsert(warehouse, [(20, "b", 1), (30, "c", 1)])
    snapshot_df = warehouse.read(ITEMS)
    upsert(warehouse, [(10, "a", 1), (20, "changed", 1)])
    assert set(unaffected_files) < set(warehouse.read(ITEMS).inputFiles())
    assert rows_of(warehouse.read(ITEMS).select("name")) == [
        ("a",),
        ("c",),
        ("changed",),
    ]
    assert rows_of(snapshot_df.select("name")) == [("a",), ("b",), ("c",)]
    (unused_file,) = warehouse.unused_files().collect()
    assert rows_of(warehouse.spark.read.parquet(unused_file.path).select("name")) == [
        ("b",),
        ("c",),
    ]


def test_small_files_are_compacted(warehouse, frame):
    df = frame(EVENTS.ddl, [(n, None) for n in range(200)])
    for batch_df in (
        df.filter("id > 0").repartition(MAX_SMALL_FILES),
        df.filter("id = 0"),
    ):
        with warehouse.transaction() as transaction:
            transaction.append(EVENTS, batch_df)
    assert len(warehouse.read(EVENTS).inputFiles()) == 2
    assert rows_of(warehouse.read(EVENTS)) == rows_of(df)


def test_key_sequence_continues_after_explicit_keys(store, upsert, frame):
    upsert(store, [(10, "a", 1)])
    with store.transaction() as transaction:
        transaction.append(ITEMS, frame(ITEMS.ddl, [(50, 20, "b", 1)]))
    upsert(store, [(30, "c", 1)])
    assert rows_of(store.read(ITEMS).select("item_key")) == [(1,), (50,), (51,)]


@pytest.mark.parametrize("rows", [[(10, None, 1)], []], ids=["same rows", "no rows"])
def test_noop_upsert_commits_nothing(warehouse, upsert, rows):
    upsert(warehouse, [(10, None, 1)])
    upsert(warehouse, rows)
    assert warehouse.version() == 1


def test_concurrent_writes_to_same_table_fail_on_second_commit(
    spark, warehouse, frame, upsert
):
    with pytest.raises(WriteConflict), warehouse.transaction() as slow_transaction:
        slow_transaction.append(ITEMS, frame(ITEMS.ddl, EXISTING_ROWS))
        upsert(Warehouse(spark, str(warehouse.root)), [(7, "faster", 1)])
    assert rows_of(warehouse.read(ITEMS)) == [(1, 7, "faster", 1)]


def test_concurrent_writes_to_different_tables_both_commit(
    spark, warehouse, frame, upsert
):
    with warehouse.transaction() as slow_transaction:
        slow_transaction.append(EVENTS, frame(EVENTS.ddl, [(1, None)]))
        upsert(Warehouse(spark, str(warehouse.root)), [(7, "faster", 1)])
    assert (warehouse.read(ITEMS).count(), warehouse.read(EVENTS).count()) == (1, 1)


def test_unknown_table_and_schema_mismatch_are_rejected(warehouse):
    assert warehouse.unused_files().isEmpty()
    with pytest.raises(LookupError):
        warehouse.read(ITEMS)
    with pytest.raises(
        ValueError, match="other columns"
    ), warehouse.transaction() as transaction:
        transaction.create(ITEMS, ITEMS.plus("extra int"))


def test_failed_statement_rolls_back_database_transaction(database, upsert, frame):
    upsert(database, [row[1:] for row in EXISTING_ROWS])
    with pytest.raises(
        Py4JJavaError, match="foreign key"
    ), database.transaction() as transaction:
        transaction.replace(ITEMS, frame(ITEMS.ddl, [(1, 7, "x", 1)]))
        transaction.replace(SALES, frame(SALES.ddl, [(1, 99)]))
    assert rows_of(database.read(ITEMS)) == EXISTING_ROWS
    assert sorted(database.table_names()) == ["items", "sales"]


def test_bulk_load_deduplicates_rows_from_retried_task(database, frame, monkeypatch):
    original_send = Database.send

    def send_with_duplicates(self, name, df, key):
        monkeypatch.undo()
        original_send(self, name, df.union(df.filter("id < 5")), key)

    monkeypatch.setattr(Database, "send", send_with_duplicates)
    rows = [(n, None) for n in range(20)]
    database.bulk_load(EVENTS, frame(EVENTS.ddl, rows))
    assert rows_of(database.read(EVENTS)) == rows


def test_bulk_load_rejects_duplicate_keys_in_input(database, frame):
    with pytest.raises(ValueError, match="repeat"):
        database.bulk_load(EVENTS, frame(EVENTS.ddl, [(1, None), (1, None)]))
    assert database.table_names() == []


def test_read_partitions_are_balanced_with_skewed_ids(database, frame):
    rows = [(n, None) for n in [-(2**63), *range(98), 2**63 - 1]]
    database.bulk_load(EVENTS, frame(EVENTS.ddl, rows))
    df = database.read_table(EVENTS.name)
    assert rows_of(df) == rows
    assert [
        size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count())
    ] == [25] * 4


def test_keyless_table_and_query_are_read_in_parallel(database, frame, caplog):
    rows = [(n, None if n % 10 == 0 else n // 2) for n in range(100)]
    database.execute(database.dialect.create_table(SALES, SALES.name, with_keys=False))
    database.send(SALES.name, frame(SALES.ddl, rows), SALES.key)
    query = 'SELECT * FROM "sales"'
    for df in (
        database.read_table(SALES.name),
        database.read_table(SALES.name, split_by="item_key"),
        database.read_query(query, split_by="item_key"),
    ):
        assert rows_of(df) == rows
        assert (
            max(size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count()))
            <= 26
        )
    assert rows_of(database.read_query(query)) == rows and "single task" in caplog.text


def test_commit_writes_manifests_only_for_changed_tables(warehouse, upsert, frame):
    with warehouse.transaction() as transaction:
        transaction.append(EVENTS, frame(EVENTS.ddl, [(1, None)]))
    before = (warehouse.root / MANIFESTS_FOLDER).files()
    upsert(warehouse, [(10, "a", 1)])
    assert [
        name.split("-")[0]
        for name in (warehouse.root / MANIFESTS_FOLDER).files().keys() - before
    ] == [ITEMS.name]
    assert ".parquet" not in str((warehouse.root / "_commits").latest_record())


@pytest.fixture
def machine_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.usefixtures("machine_in_new_york")
def test_database_preserves_wall_clock_timestamps(database, frame):
    timestamps = [datetime(2023, 11, 5, hour, 30, 0, 123456) for hour in range(8)] + [
        None
    ]
    database.bulk_load(EVENTS, frame(EVENTS.ddl, list(enumerate(timestamps))))
    assert (
        database.number(
            """SELECT "id" FROM "events" WHERE "happened" = '2023-11-05 01:30:00.123456'"""
        )
        == 1
    )
    assert rows_of(database.read(EVENTS)) == list(enumerate(timestamps))


@pytest.mark.usefixtures("machine_in_new_york")
def test_jdbc_write_rejects_timestamp_in_dst_gap(database, frame):
    with pytest.raises(PySparkException, match="run the JVMs in UTC"):
        database.bulk_load(
            EVENTS, frame(EVENTS.ddl, [(1, datetime(2024, 3, 10, 2, 30))])
        )


def test_connection_settings_are_read_from_session_config(spark, configure, tmp_path):
    with pytest.raises(ValueError, match="spark.starmart.jdbc.shop.url"):
        get_configured_database(spark, "shop")
    configure(
        {"spark.starmart.jdbc.shop.url": f"jdbc:derby:{tmp_path}/shop;create=true"}
    )
    assert get_configured_database(spark, "shop").table_names() == []


def test_scratch_runs_in_shared_database_are_isolated(
    spark, configure, frame, tmp_path
):
    configure(
        {"spark.starmart.jdbc.scratch.url": f"jdbc:derby:{tmp_path}/shared;create=true"}
    )
    for run in range(2):
        database = create_scratch_database(spark)
        database.bulk_load(EVENTS, frame(EVENTS.ddl, [(run, None)]))
        assert database.table_names() == [EVENTS.name] and rows_of(
            database.read(EVENTS)
        ) == [(run, None)]


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.starmart.jdbc.scratch.url"):
        create_scratch_database(spark)


def test_merge_updates_inserts_and_deletes_in_one_write(warehouse, upsert, frame):
    upsert(warehouse, [(10, "a", 1), (20, "b", 2), (30, "c", 3), (40, "d", 4)])
    with warehouse.transaction() as transaction:
        updates_df = frame("id bigint, name string", [(20, None), (50, "f"), (5, "e")])
        transaction.merge(
            ITEMS, updates_df, frame("id bigint", [(40,), (99,), (None,)])
        )
    retained_rows = [(1, 10, "a", 1), (2, 20, None, 2), (3, 30, "c", 3)]
    assert rows_of(warehouse.read(ITEMS)) == [
        *retained_rows,
        (5, 5, "e", None),
        (6, 50, "f", None),
    ]
    assert len((warehouse.root / ITEMS.name).folders()) == 2
