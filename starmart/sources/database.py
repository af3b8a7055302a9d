"""Atomic writes to relational database tables.

Spark tasks write only to staging tables. Set-based statements then apply the staged rows in a single database
transaction, so task and job retries cannot cause duplicate rows or partial loads.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import Table
from starmart.runtime import is_local, create_scratch_folder
from starmart.sources.jdbc import DEFAULT_CONNECTIONS, JdbcClient
from starmart.sources.transactions import ORIGIN, ChangeSet, Transaction

SETTINGS_PREFIX = "spark.starmart.jdbc."


class Database(JdbcClient):
    """A relational database that stores tables with declared schemas."""

    def read(self, table: Table) -> DataFrame:
        return table.conform(self.read_table(table.name))

    def snapshot(self) -> Database:
        """Return ``self``. Separate connections cannot share a snapshot, so read only between loads."""
        return self

    def bulk_load(
        self, table: Table, df: DataFrame, next_id: int | None = None
    ) -> None:
        """Create a table from complete rows. It is indexed after loading and becomes visible only once finished.

        If ``next_id`` is set, the database generates ids for later inserts starting from that value.
        """
        with closing(StagingArea(self)) as staging:
            name = self.dialect.table(staging.stage(table, df, next_id))
            self.execute(
                *[
                    f"ALTER TABLE {name} ADD {constraint}"
                    for constraint in self.dialect.key_constraints(table)
                ],
                f"RENAME TABLE {name} TO {self.dialect.table(table.name)}",
            )

    def insert_without_ids(self, table: Table, df: DataFrame) -> None:
        """Insert ``df`` atomically with database-generated ids. The input keys only identify rows during staging."""
        with closing(StagingArea(self)) as staging:
            self.execute(
                self.dialect.insert_from(
                    table, staging.stage(table, df), without=table.primary_key
                )
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit. Each table can be written once per transaction."""
        with closing(StagingArea(self)) as staging:
            transaction = DatabaseTransaction(self, staging)
            yield transaction
            self.execute(*transaction.statements())


class StagingArea:
    """Uniquely named staging tables without constraints, loaded in parallel by Spark tasks."""

    def __init__(self, database: JdbcClient) -> None:
        self._database = database
        self._names: list[str] = []

    def stage(self, table: Table, df: DataFrame, next_id: int | None = None) -> str:
        """Write each row exactly once to a new staging table and return its name. Keys must be unique and non-null."""
        row_count, distinct_key_count = df.agg(
            F.count("*"), F.count_distinct(*table.key)
        ).first()
        if distinct_key_count != row_count:
            raise ValueError(
                f"the rows for {table.name} repeat or lack a value of {table.key}"
            )
        database = self._database
        name = f"staging_{uuid4().hex}"
        database.execute(
            database.dialect.create_table(table, name, with_keys=False, next_id=next_id)
        )
        self._names.append(name)
        df = table.conform(df)
        database.send(name, df, table.key)
        while (
            database.number(f"SELECT COUNT(*) FROM {database.dialect.table(name)}")
            > row_count
        ):
            self._remove_repeats(table, name)
            staged_keys_df = database.read_table(name).select(*table.key)
            database.send(
                name,
                table.conform(df.join(staged_keys_df, list(table.key), "left_anti")),
                table.key,
            )
        return name

    def close(self) -> None:
        """Drop the staging tables created by this instance."""
        for name in set(self._names).intersection(self._database.table_names()):
            self._database.execute(f"DROP TABLE {self._database.dialect.table(name)}")

    def _remove_repeats(self, table: Table, name: str) -> None:
        """Delete all copies of duplicate rows, which occur when a task commits and is then lost and retried."""
        dialect = self._database.dialect
        staging = dialect.table(name)
        first_col = dialect.quote(table.key[0])
        key_cols = dialect.quote_all(table.key)
        duplicates = f"(SELECT {first_col} FROM {staging} GROUP BY {key_cols} HAVING COUNT(*) > 1) repeats"
        self._database.execute(
            f"DELETE FROM {staging} WHERE {first_col} IN (SELECT {first_col} FROM {duplicates})"
        )


class DatabaseTransaction(Transaction):
    """A transaction that stages rows immediately and defers the SQL that applies them until commit."""

    def __init__(self, database: Database, staging: StagingArea) -> None:
        super().__init__(last_keys={})
        self._database = database
        self._dialect = database.dialect
        self._staging = staging
        self._cleared: list[Table] = []
        self._writes: list[tuple[Table, str]] = []

    def create(self, *tables: Table) -> None:
        existing_tables = self._database.table_names()
        for table in tables:
            if table.name not in existing_tables:
                self._database.execute(
                    self._dialect.create_table(table, table.name, with_keys=True)
                )

    def statements(self) -> list[str]:
        """Return the pending SQL. Facts are deleted first and written last to satisfy foreign key constraints."""
        cleared = sorted(self._cleared, key=lambda table: not table.parents)
        writes = sorted(self._writes, key=lambda write: bool(write[0].parents))
        return [
            f"DELETE FROM {self._dialect.table(table.name)}" for table in cleared
        ] + [sql for _, sql in writes]

    def _stored(self, table: Table) -> DataFrame:
        return self._database.read(table).withColumn(ORIGIN, F.lit(None).cast("string"))

    def is_empty(self, table: Table) -> bool:
        if any(written_table == table for written_table, _ in self._writes):
            raise ValueError(f"{table.name} was already written in this transaction")
        exists_query = self._dialect.one_row(
            f"SELECT 1 FROM {self._dialect.table(table.name)}"
        )
        return table in self._cleared or self._database.number(exists_query) is None

    def _clear(self, table: Table) -> None:
        self._cleared.append(table)

    def _write(self, table: Table, changes: ChangeSet) -> None:
        if changes.inserts is not None:
            self._writes.append(
                (
                    table,
                    self._dialect.insert_from(
                        table, self._staging.stage(table, changes.inserts)
                    ),
                )
            )
        if changes.updates is not None:
            self._writes.append(
                (
                    table,
                    self._dialect.update_from(
                        table, self._staging.stage(table, changes.updates)
                    ),
                )
            )


def get_configured_database(
    spark: SparkSession, role: str, table_prefix: str = ""
) -> Database:
    """Return the database configured under ``spark.starmart.jdbc.<role>.``.

    Supported settings are ``url`` (required), ``connections``, and any JDBC connection property, such as ``user``.
    """
    prefix = f"{SETTINGS_PREFIX}{role}."
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if "url" not in settings:
        raise ValueError(f"set {prefix}url to a database that all executors can reach")
    url = settings.pop("url")
    connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
    return Database(spark, url, settings, connections, table_prefix)


def create_scratch_database(spark: SparkSession) -> Database:
    """Return the ``scratch`` database with a unique table prefix, or embedded Derby if a local session has none.

    The embedded database needs no server, but is only accessible from this process.
    """
    if not is_local(spark) or spark.conf.get(f"{SETTINGS_PREFIX}scratch.url", None):
        return get_configured_database(
            spark, "scratch", table_prefix=f"t{uuid4().hex[:12]}_"
        )
    folder = urlparse(create_scratch_folder(spark, "database")).path
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{folder}/tables;create=true", connections=4)
