"""Transactional write API shared by the Parquet warehouse and the relational database backend."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Set
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import Table
from starmart.operators.changes import (
    INSERTED,
    OVERWRITE,
    UPDATED,
    MergePolicy,
    changed_rows,
)
from starmart.operators.keys import get_max_value, with_running_offset
from starmart.runtime import materialized

log = logging.getLogger(__name__)

# Column identifying the storage unit, such as a file, that contains a row. Null if the backend has no such units.
ORIGIN = "_origin"
# Above this limit the keys are too large to broadcast, so pre-filtering by them would not avoid a shuffle.
MAX_FILTER_KEYS = 2**22


@dataclass
class ChangeSet:
    """Full rows to insert or update, and the ``origins`` of the existing rows that the updates replace."""

    inserts: DataFrame | None = None
    updates: DataFrame | None = None
    origins: Set[str] = frozenset()


class Transaction(ABC):
    """An atomic set of changes to any number of tables.

    Different tables may be written from different threads.
    """

    def __init__(self, last_keys: dict[str, int]) -> None:
        """``last_keys`` caches each table's maximum surrogate key, if known, and is updated in place."""
        self._last_keys = last_keys

    @abstractmethod
    def create(self, *tables: Table) -> None:
        """Create each table if it does not exist."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Surrogate keys restart from 1."""
        self._clear(table)
        self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, assigning the next surrogate keys in natural key order unless it supplies its own."""
        self.create(table)
        if table.surrogate is None or table.surrogate in df.columns:
            self._last_keys.pop(table.name, None)
            self._write(table, ChangeSet(inserts=df))
        else:
            with materialized(table.conform(df, without=[table.surrogate])) as new_rows:
                self._write(
                    table, ChangeSet(inserts=self._in_key_order(table, new_rows))
                )

    def upsert(
        self, table: Table, df: DataFrame, on_match: MergePolicy = OVERWRITE
    ) -> None:
        """Insert rows with a new natural key and apply ``on_match`` to matched rows.

        ``df`` must have one row per non-null key and may omit columns. Existing surrogate keys are preserved and
        unchanged rows are skipped, so repeating an upsert writes nothing.
        """
        with self.upserting(table, df, on_match):
            pass

    @contextmanager
    def upserting(
        self, table: Table, df: DataFrame, on_match: MergePolicy = OVERWRITE
    ) -> Iterator[DataFrame]:
        """Run :meth:`upsert` and yield the inserted or modified rows with an ``action`` column."""
        self.create(table)
        omitted_cols = [
            name
            for name in table.columns
            if name not in df.columns or name == table.surrogate
        ]
        with materialized(table.conform(df, without=omitted_cols)) as incoming:
            if self.is_empty(table):
                new_rows = incoming.withColumns(
                    {name: F.lit(None) for name in omitted_cols}
                )
                self._write(
                    table, ChangeSet(inserts=self._in_key_order(table, new_rows))
                )
                yield incoming.withColumn("action", F.lit(INSERTED))
            else:
                with self._changed(table, incoming, on_match) as changed:
                    self._apply(table, changed)
                    yield changed.select(*incoming.columns, "action")

    @abstractmethod
    def is_empty(self, table: Table) -> bool:
        """Return whether the table is known to have no rows."""

    def _stored_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read existing rows in the key range of ``df``. Files are clustered by key, so most are skipped."""
        leading_col = table.key[0]
        min_key, max_key = df.agg(F.min(leading_col), F.max(leading_col)).first()
        return self._stored(table).filter(
            F.col(leading_col).between(F.lit(min_key), F.lit(max_key))
        )

    @contextmanager
    def _changed(
        self, table: Table, incoming: DataFrame, on_match: MergePolicy
    ) -> Iterator[DataFrame]:
        """Yield :func:`changed_rows`. A narrow update compares only its own columns first to prune unchanged rows."""
        existing = self._stored_near(table, incoming)
        key = list(table.key)
        diff_cols = [
            name
            for name in incoming.columns
            if name in (*key, *(on_match.update or ()), on_match.version)
        ]
        with ExitStack() as stack:
            if on_match.update and 2 * len(diff_cols) <= len(table.columns):
                narrow_diff = changed_rows(
                    existing.select(diff_cols),
                    incoming.select(diff_cols),
                    key,
                    on_match,
                )
                keys = stack.enter_context(materialized(narrow_diff.select(key)))
                row_count, *non_null_counts = keys.agg(
                    F.count("*"), *map(F.count, key)
                ).first()
                # The semi join would drop rows with a null key.
                if row_count == min(non_null_counts) and row_count <= MAX_FILTER_KEYS:
                    existing, incoming = existing.join(
                        keys, key, "left_semi"
                    ), incoming.join(keys, key, "left_semi")
            yield stack.enter_context(
                materialized(changed_rows(existing, incoming, key, on_match))
            )

    def _apply(self, table: Table, changed: DataFrame) -> None:
        counts = changed.groupBy("action", ORIGIN).count().collect()
        inserted, updated = (
            sum(n for action, _, n in counts if action == kind)
            for kind in (INSERTED, UPDATED)
        )
        changes = ChangeSet(origins={origin for _, origin, _ in counts if origin})
        if inserted:
            changes.inserts = self._in_key_order(
                table, changed.filter(F.col("action") == INSERTED)
            )
        if updated:
            changes.updates = changed.filter(F.col("action") == UPDATED)
        if counts:
            self._write(table, changes)
        log.info("%s: %d inserted, %d updated", table.name, inserted, updated)

    def _in_key_order(self, table: Table, new_rows: DataFrame) -> DataFrame:
        """Sort rows by natural key and assign surrogate keys if the table uses them."""
        if table.surrogate is None:
            return new_rows.orderBy(*table.key)
        if self.is_empty(table):
            max_key = 0
        else:
            max_key = self._last_keys.get(table.name) or get_max_value(
                self._stored(table), table.surrogate
            )
        keyed_rows, row_count = with_running_offset(
            new_rows, *table.key, F.lit(1), table.surrogate, start=max_key + 1
        )
        self._last_keys[table.name] = max_key + row_count
        return keyed_rows

    @abstractmethod
    def _stored(self, table: Table) -> DataFrame:
        """Read the table with an ``ORIGIN`` column."""

    @abstractmethod
    def _clear(self, table: Table) -> None:
        """Truncate the table within this transaction."""

    @abstractmethod
    def _write(self, table: Table, changes: ChangeSet) -> None:
        """Append the inserts and replace existing rows with the updates, matching on the natural key."""


class TableReader(Protocol):
    """Read interface for declared tables, implemented by stores, their snapshots and ``Catalog``."""

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""


class Store(TableReader, Protocol):
    """A table storage backend: a ``Warehouse`` or a ``Database``."""

    spark: SparkSession

    def snapshot(self) -> TableReader:
        """Return a multi-table view with the strongest consistency the store supports."""

    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction that commits on exit. An error leaves every table unchanged."""
