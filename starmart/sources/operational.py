"""Storage-independent access to the operational source tables that every job reads."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.model import FEEDS, SOURCE_TABLES
from starmart.runtime import materialize
from starmart.sources.database import Database

DECLARED_TABLES = SOURCE_TABLES | FEEDS


class Source:
    """Source tables accessed by name, such as ``source["rental"]``. Each is opened lazily on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def with_tables(self, **tables: DataFrame) -> Source:
        """Return a new source with the given tables overridden."""
        return Source(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def with_blank_text(self) -> Source:
        """Return a source with null strings replaced by '', so a null after an outer join means an unmatched row."""
        return Source(self.spark, lambda name: self[name].fillna(""))


def parquet_source(
    spark: SparkSession, folder: str, use_declared_schema: bool = True
) -> Source:
    """Return a source that reads ``src_<table>.parquet`` tables and ``<feed>.parquet`` feeds from ``folder``.

    If ``use_declared_schema`` is false, any table can be read and its schema is inferred from the files.
    """

    def open_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(DECLARED_TABLES[name].ddl)
            if use_declared_schema
            else spark.read
        )
        prefix = "" if name in FEEDS else "src_"
        return reader.parquet(f"{folder}/{prefix}{name}.parquet")

    return Source(spark, open_table)


def database_source(database: Database, use_declared_schema: bool = True) -> Source:
    """Return a source that reads each database table over parallel JDBC connections.

    With ``use_declared_schema``, each table is extracted to scratch storage once. This gives a load a consistent
    view of the table across reads and avoids repeated database scans.
    """
    if use_declared_schema:
        return Source(
            database.spark,
            lambda name: materialize(database.read(DECLARED_TABLES[name]), name),
        )
    return Source(database.spark, database.read_table)
