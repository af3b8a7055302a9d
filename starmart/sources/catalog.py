"""Discover Parquet datasets and register them as tables in the session catalog."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.files import Folder
from starmart.model import Table
from starmart.runtime import run_concurrently
from starmart.sources.lake import (
    DAY_PARTITION,
    MONTH_PARTITION,
    NULL_PARTITION,
    get_compaction,
    few_listing_tasks,
    has_data_files,
    is_visible,
)

log = logging.getLogger(__name__)

CREATED = "created"
UPDATED = "updated"
UNCHANGED = "unchanged"
MISSING = "missing"
FAILED = "failed"
# Table property that stores the dataset location a table was registered for.
DATASET_PROPERTY = "starmart.dataset"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset at a fully qualified path. ``nested`` means its files are in non-partition subfolders."""

    location: str
    schema: StructType
    partitioned_by: Sequence[str] = ()
    nested: bool = False


def inspect_dataset(spark: SparkSession, location: str) -> Dataset:
    """Infer a dataset's partition layout and merged schema."""
    folder, partitioned_by = Folder(spark, location), []
    while partitions := [name for name in folder.folders() if "=" in name]:
        partitioned_by.append(partitions[0].split("=")[0])
        folder /= partitions[0]
    nested = not partitioned_by and any(map(is_visible, folder.folders()))
    with few_listing_tasks(spark):
        schema = (
            spark.read.options(mergeSchema=True, recursiveFileLookup=nested)
            .parquet(location)
            .schema
        )
    return Dataset(location, schema, partitioned_by, nested)


class Catalog:
    """A single database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark = spark
        self.database = database

    def create_database(
        self, location: str, description: str = "Film-rental warehouse"
    ) -> None:
        """Create the database if it does not exist. Spark deletes ``location`` if the database is dropped."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"COMMENT {_quote_literal(description)} LOCATION {_quote_literal(str(Folder(self.spark, location)))}"
        )

    def full_name(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def whole_table(self, name: str) -> DataFrame:
        """Return a table with its files listed once up front, for queries that scan every partition anyway."""
        df = self.table(name)
        with few_listing_tasks(self.spark):
            df.inputFiles()
        return df

    def read(self, table: Table) -> DataFrame:
        return self.whole_table(table.name).select(table.columns)

    def table_names(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def column_names(self, name: str) -> list[str]:
        """Return a table's column names from the catalog, even if its data files are missing."""
        return [
            row.col_name
            for row in self.spark.sql(
                f"SHOW COLUMNS IN {self.full_name(name)}"
            ).collect()
        ]

    def properties(self, name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}").collect()
        )

    def create_table(self, table: Table) -> None:
        """Create a managed table if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table.name)} ({table.ddl}) USING parquet"
        )

    def register(self, name: str, dataset: Dataset) -> None:
        """Create an external table if it does not exist, and sync its partition metadata.

        No files are moved, and dropping the table does not delete them.
        """
        table = self.full_name(name)
        location = _quote_literal(dataset.location)
        clauses = ["OPTIONS (recursiveFileLookup 'true')"] if dataset.nested else []
        if dataset.partitioned_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(_quote_identifier, dataset.partitioned_by))})"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({dataset.schema.toDDL()}) USING parquet {' '.join(clauses)} "
            f"LOCATION {location} TBLPROPERTIES ('classification' = 'parquet', '{DATASET_PROPERTY}' = {location})"
        )
        if dataset.partitioned_by:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)

    def register_days(self, name: str, location: str, ddl: str) -> None:
        """Register a dataset partitioned by day. Call this again after every write or compaction.

        Once the dataset has been compacted, ``name`` is a view that reads compacted months from
        ``<name>_by_month`` and all other months from ``<name>_by_day``.
        """
        ddl = f"{ddl}, {DAY_PARTITION} date"
        daily_dataset = Dataset(
            str(Folder(self.spark, location)), StructType.fromDDL(ddl), [DAY_PARTITION]
        )
        compaction = get_compaction(self.spark, location)
        if compaction is None:
            return self.register(name, daily_dataset)
        monthly_schema = StructType.fromDDL(f"{ddl}, {MONTH_PARTITION} string")
        self.register(f"{name}_by_day", daily_dataset)
        self.register(
            f"{name}_by_month",
            Dataset(compaction.location, monthly_schema, [MONTH_PARTITION]),
        )
        if (
            name in self.table_names()
            and self.properties(name).get(DATASET_PROPERTY) == daily_dataset.location
        ):
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")

        months = ", ".join(map(_quote_literal, compaction.months or [""]))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} AS "
            f"SELECT * EXCEPT ({MONTH_PARTITION}) FROM {self.full_name(f'{name}_by_month')} "
            f"WHERE coalesce({MONTH_PARTITION}, '{NULL_PARTITION}') IN ({months}) "
            f"UNION ALL SELECT * FROM {self.full_name(f'{name}_by_day')} "
            f"WHERE coalesce(date_format({DAY_PARTITION}, 'yyyy-MM'), '{NULL_PARTITION}') NOT IN ({months})"
        )

    def crawl(self, root: str) -> dict[str, str]:
        """Register every dataset directly under ``root`` and return each table's status.

        Schema changes are applied to the catalog. Tables with missing data and unreadable datasets (for example,
        files with conflicting column types) are only reported.
        """
        self.create_database(f"{root}/_catalog")
        folder = Folder(self.spark, root)
        existing_tables = self.table_names()
        locations: dict[str, str] = {}
        for child in filter(is_visible, folder.folders()):
            name, location = (
                re.sub("[^a-z0-9_]", "_", child.lower()),
                f"{folder}/{child}",
            )
            if (
                has_data_files(self.spark, location)
                and locations.setdefault(name, location) != location
            ):
                raise ValueError(
                    f"{locations[name]} and {location} would both become the table {name}"
                )

        def sync_table(name: str) -> str:
            try:
                dataset = inspect_dataset(self.spark, locations[name])
            except (PySparkException, Py4JJavaError) as error:
                log.error(
                    "%s cannot be read: %s",
                    locations[name],
                    " ".join(str(error).splitlines()[:2]),
                )
                return FAILED
            status = (
                self._follow_schema(name, dataset)
                if name in existing_tables
                else CREATED
            )
            self.register(name, dataset)
            return status

        statuses = dict(
            zip(locations, run_concurrently(self.spark, sync_table, locations))
        )
        for name in existing_tables:
            if name not in locations and self.properties(name).get(
                DATASET_PROPERTY, ""
            ).startswith(f"{folder}/"):
                log.warning("the data of %s is gone; the table stays registered", name)
                statuses[name] = MISSING
        return statuses

    def _follow_schema(self, name: str, dataset: Dataset) -> str:
        """Apply additive schema changes in place. For any other change, drop the table so it can be re-registered."""
        if self.properties(name).get(DATASET_PROPERTY) != dataset.location:
            raise ValueError(
                f"the table {name} exists but was not registered for {dataset.location}"
            )
        catalog_types = {
            field.name: field.dataType for field in self.table(name).schema
        }
        dataset_types = {field.name: field.dataType for field in dataset.schema}
        if catalog_types == dataset_types:
            return UNCHANGED
        if catalog_types.items() <= dataset_types.items() and set(
            dataset.partitioned_by
        ) <= set(catalog_types):
            new_columns = StructType(
                [field for field in dataset.schema if field.name not in catalog_types]
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} ADD COLUMNS ({new_columns.toDDL()})"
            )
        else:
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")
        return UPDATED


def create_scratch_catalog(spark: SparkSession) -> Catalog:
    """Return a catalog with a unique database name, to isolate a run from earlier ones."""
    return Catalog(spark, f"starmart_{uuid4().hex}")
