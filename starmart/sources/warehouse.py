"""Parquet tables under one root directory, with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and a failed overwrite loses data. Each write therefore goes
to a new folder and creates a new manifest of the table's files. A versioned JSON commit points to each table's
manifest, and readers use the latest commit. Files are never modified or deleted, so existing DataFrames stay valid.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from itertools import accumulate
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import Folder
from starmart.model import Table
from starmart.operators.changes import overlaid
from starmart.operators.frames import create_empty_frame, create_local_frame, union_all
from starmart.operators.joins import fits_broadcast
from starmart.operators.positions import (
    POSITION,
    build_position_masks,
    drop_masked_rows,
)
from starmart.runtime import compressed_writer, materialized, create_scratch_folder
from starmart.sources.transactions import ORIGIN, ChangeSet, Transaction

MAX_SMALL_FILES = 32
SMALL_FILE_BYTES = 8 * 1024**2
MERGED_FILE_BYTES = 32 * 1024**2
MANIFESTS_FOLDER = "_lists"
NO_FILES = ""
POSITIONS_PER_FILE = 2**36
# Files are rewritten in groups of about this many masks, keeping each broadcast near 10 MB regardless of table size.
MASKS_PER_COPY = 2**16


class WriteConflict(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed, so the job can be retried."""


class CheckpointMismatch(RuntimeError):
    """A stream's checkpoint is out of sync with the batches applied to the warehouse. Nothing was committed."""


@dataclass
class Commit:
    """Metadata for one version of the warehouse.

    Records each table's schema, manifest and maximum surrogate key, and each stream's ID and last batch ID.
    """

    schemas: dict[str, str] = field(default_factory=dict)
    file_lists: dict[str, str] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    stream_ids: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def with_changes(self, before: Commit, after: Commit) -> Commit:
        """Rebase the changes from ``before`` to ``after`` onto this commit, raising if they conflict."""
        merged = asdict(self)
        for field_name, entries in merged.items():
            old, new = getattr(before, field_name), getattr(after, field_name)
            for name in [
                name
                for name in old.keys() | new.keys()
                if old.get(name) != new.get(name)
            ]:
                if entries.pop(name, None) != old.get(name):
                    raise WriteConflict(f"another job changed {name}")
                if name in new:
                    entries[name] = new[name]
        return Commit(**merged)


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


class Warehouse:
    """A set of Parquet tables with one writer per table at a time, and any number of readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = self.root / "_commits"
        versions = [
            int(name.removesuffix(".json"))
            for name in self._commits.files()
            if name.endswith(".json")
        ]
        self._version = max(versions, default=0)
        self.file_list = lru_cache(maxsize=16)(self._read_file_list)

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        version = self._version
        while self._commits.holds(_commit_name(version + 1)):
            version += 1
        self._version = version
        return version

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, for consistent multi-table reads during concurrent commits."""
        return Snapshot(self, self._load(self.version()))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[WarehouseTransaction]:
        """Open a transaction that commits on exit if anything changed."""
        before = self._load(self.version())
        after = deepcopy(before)
        yield WarehouseTransaction(self, before, after)
        if after != before:
            self._commit(before, after)

    def unused_files(self, also_in: Collection[str] = ()) -> DataFrame:
        """Return the ``path``, ``bytes`` and ``written`` time of data files not referenced by the latest commit.

        Scans the table folders and any extra folders in ``also_in``. A running job may still be reading or about
        to commit these files, so call this only when no jobs are running.
        """
        commit = self._load(self.version())
        folders = [
            f"{self.root}/{name}" for name in commit.file_lists if self.root.holds(name)
        ]
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        files = reader.load([*folders, *also_in]).selectExpr(
            "path", "length AS bytes", "modificationTime AS written"
        )
        manifests = [
            f"{self.root}/{MANIFESTS_FOLDER}/{name}"
            for name in commit.file_lists.values()
            if name != NO_FILES
        ]
        same_file = F.substring_index("path", "/", -1) == F.substring_index(
            "file", "/", -1
        )
        return files.join(
            self.spark.read.schema("file string").json(manifests),
            same_file,
            "left_anti",
        )

    def _read_file_list(self, name: str) -> Mapping[str, int]:
        """Read a manifest as a mapping of file path to size. Manifests are immutable."""
        entries = (
            []
            if name == NO_FILES
            else self.root.read_json(f"{MANIFESTS_FOLDER}/{name}")
        )
        return {entry["file"]: entry["bytes"] for entry in entries}

    def _commit(self, before: Commit, after: Commit) -> None:
        while True:
            version = self.version()
            commit = self._load(version).with_changes(before, after)
            with suppress(FileExistsError):
                return self._commits.publish_json(
                    _commit_name(version + 1), asdict(commit)
                )

    def _load(self, version: int) -> Commit:
        return (
            Commit(**self._commits.read_json(_commit_name(version)))
            if version
            else Commit()
        )


class Snapshot:
    """A view of the tables as of one commit."""

    def __init__(self, warehouse: Warehouse, commit: Commit) -> None:
        self._spark = warehouse.spark
        self._root = warehouse.root
        self._commit = commit
        self._file_list = warehouse.file_list

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._commit.file_lists:
            raise LookupError(
                f"the warehouse at {self._root} has no table {table.name}"
            )
        return self._scan(table, self._files(table))

    def _files(self, table: Table) -> Mapping[str, int]:
        return self._file_list(self._commit.file_lists[table.name])

    def _scan(self, table: Table, files: Collection[str]) -> DataFrame:
        if not files:
            return create_empty_frame(self._spark, table.ddl)
        return self._spark.read.schema(table.ddl).parquet(
            *[f"{self._root}/{path}" for path in files]
        )


class WarehouseTransaction(Snapshot, Transaction):
    """A pending commit. Reads include the transaction's own uncommitted writes."""

    def __init__(self, warehouse: Warehouse, before: Commit, after: Commit) -> None:
        Snapshot.__init__(self, warehouse, after)
        Transaction.__init__(self, after.last_keys)
        self._before = before

    def create(self, *tables: Table) -> None:
        for table in tables:
            existing_ddl = self._commit.schemas.setdefault(table.name, table.ddl)
            if existing_ddl != table.ddl:
                raise ValueError(
                    f"{table.name} is stored with other columns: {existing_ddl}"
                )
            self._commit.file_lists.setdefault(table.name, NO_FILES)

    def claim_batch(self, stream: str, stream_id: str, batch_id: int) -> bool:
        """Record a micro-batch in this transaction. Return False if it is a replay of the last applied batch.

        Batch IDs are scoped to one checkpoint, identified by ``stream_id``. Continuing with a different checkpoint,
        or after the checkpoint or warehouse was rolled back, would skip or double-count rows.
        """
        last_id = self._commit.last_batches.get(stream, -1)
        if self._commit.stream_ids.setdefault(
            stream, stream_id
        ) != stream_id or batch_id not in (last_id, last_id + 1):
            raise CheckpointMismatch(
                f"the warehouse has applied batch {last_id} of {stream} under checkpoint "
                f"{self._commit.stream_ids[stream]}, but got batch {batch_id} of {stream_id}; restore both together"
            )
        self._commit.last_batches[stream] = batch_id
        return batch_id > last_id

    def replace_matching(
        self, table: Table, keys: DataFrame, df: DataFrame | None = None
    ) -> None:
        """Delete rows matching ``keys``, whose columns are a prefix of the table's key, and insert ``df``.

        Only files containing a match are rewritten. ``keys`` is evaluated multiple times.
        """
        self.create(table)
        if stale_files := self._files_holding(table, keys):
            retained = overlaid(
                self._scan(table, stale_files), keys.columns, withdrawn=keys
            ).sortWithinPartitions(*table.key)
            self._rewrite(
                table,
                stale_files,
                retained,
                None if df is None else df.orderBy(*table.key),
            )
        elif df is not None:
            self._rewrite(table, [], df)

    def merge(self, table: Table, df: DataFrame, deletes: DataFrame) -> None:
        """:meth:`upsert` ``df`` and delete keys that appear only in ``deletes``. Only ``df`` is shuffled as full rows.

        Incoming rows go to new files in key order. They are not compared with existing rows, so every file containing
        a matched key is rewritten. Use this for rows known to have changed. Both inputs are evaluated multiple times.
        """
        self.create(table)
        omitted_cols = [
            name
            for name in table.columns
            if name not in df.columns or name == table.surrogate
        ]
        incoming = table.conform(df, without=omitted_cols)
        key = list(table.key)
        if not self.is_empty(table):
            files = sorted(self._files(table))
            keys = union_all(
                [
                    incoming.select(*key, F.lit(True).alias("_arrives")),
                    deletes.select(key),
                ]
            )
            with materialized(
                self._located(table, files, keys, omitted_cols)
            ) as positions:
                matched = positions.dropna(subset=POSITION)
                unmatched = positions.filter(F.col(POSITION).isNull())
                if not matched.isEmpty():
                    base_dfs = [
                        self._scan(table, []),
                        matched.filter("_arrives").select(*key, *omitted_cols),
                    ]
                    # Assign surrogate keys before deleting, since a deleted row may hold the current maximum.
                    if table.surrogate:
                        base_dfs.append(
                            self._in_key_order(
                                table, unmatched.filter("_arrives").select(key)
                            )
                        )
                    self._exchange(
                        table,
                        files,
                        matched,
                        overlaid(union_all(base_dfs), key, incoming),
                    )
                    return
        if not incoming.isEmpty():
            new_rows = incoming.withColumns(
                {name: F.lit(None) for name in omitted_cols}
            )
            self._rewrite(table, [], self._in_key_order(table, new_rows))

    def turnover(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the rows this transaction removed from a table and the rows it added.

        Rows that were only copied to another file appear in both, so subtracting counts gives the net change.
        """
        before = set(self._file_list(self._before.file_lists.get(table.name, NO_FILES)))
        after = set(self._files(table))
        return self._scan(table, sorted(before - after)), self._scan(
            table, sorted(after - before)
        )

    def is_empty(self, table: Table) -> bool:
        return self._commit.file_lists[table.name] == NO_FILES

    def _stored(self, table: Table) -> DataFrame:
        return self.read(table).selectExpr("*", f"_metadata.file_name AS {ORIGIN}")

    def _clear(self, table: Table) -> None:
        self._commit.schemas[table.name] = table.ddl
        self._commit.file_lists[table.name] = NO_FILES

    def _write(self, table: Table, changes: ChangeSet) -> None:
        stale_files = self._paths_of(table, changes.origins)
        updated = None
        if changes.updates is not None:
            updated = overlaid(
                self._scan(table, stale_files),
                table.key,
                table.conform(changes.updates),
            )
        self._rewrite(table, stale_files, updated, changes.inserts)

    def _files_holding(self, table: Table, keys: DataFrame) -> list[str]:
        if self.is_empty(table):
            return []
        matches = self._stored_near(table, keys).join(keys, keys.columns, "left_semi")
        return self._paths_of(
            table, {origin for (origin,) in matches.select(ORIGIN).distinct().collect()}
        )

    def _positioned(self, existing: DataFrame, files: Mapping[int, str]) -> DataFrame:
        """Add a ``POSITION`` column that encodes each row's file index in ``files`` and its row index in that file."""
        offsets = [
            {ORIGIN: basename(path), "_start": index * POSITIONS_PER_FILE}
            for index, path in files.items()
        ]
        # Small enough to broadcast: one row per file.
        offsets = F.broadcast(
            create_local_frame(self._spark, offsets, f"{ORIGIN} string, _start bigint")
        )
        indexed = existing.withColumns(
            {
                ORIGIN: F.col("_metadata.file_name"),
                POSITION: F.col("_metadata.row_index"),
            }
        )
        return indexed.join(offsets, ORIGIN).withColumn(
            POSITION, F.col("_start") + F.col(POSITION)
        )

    def _located(
        self,
        table: Table,
        files: Sequence[str],
        keys: DataFrame,
        columns: Sequence[str],
    ) -> DataFrame:
        """Left join ``keys`` to the table, adding the ``POSITION`` and ``columns`` of each matching row."""
        key = list(table.key)
        existing = self._positioned(
            self._stored_near(table, keys), dict(enumerate(files))
        )
        # A broadcast semi join filters a large table without shuffling it, which the outer join alone cannot do.
        if fits_broadcast(keys):
            existing = existing.join(keys, key, "left_semi")
        return keys.join(existing.select(*key, *columns, POSITION), key, "left")

    def _exchange(
        self, table: Table, files: Sequence[str], deletes: DataFrame, inserts: DataFrame
    ) -> None:
        """Rewrite the affected ``files`` without the rows at each ``POSITION`` in ``deletes``, and add ``inserts``."""
        deletes = deletes.withColumn(
            "_file", F.expr(f"{POSITION} div {POSITIONS_PER_FILE}")
        )
        with materialized(build_position_masks(deletes, "_file")) as masks:

            def read_retained_rows(group: Mapping[int, str]) -> DataFrame:
                existing = self._positioned(self._scan(table, group.values()), group)
                return drop_masked_rows(
                    existing,
                    masks.filter(F.col("_file").between(min(group), max(group))),
                )

            mask_counts = dict(sorted(masks.groupBy("_file").count().collect()))
            groups = defaultdict(dict)
            for file_index, cumulative_masks in zip(
                mask_counts, accumulate(mask_counts.values())
            ):
                groups[cumulative_masks // MASKS_PER_COPY][file_index] = files[
                    file_index
                ]
            *earlier_groups, last_group = groups.values()
            for group in earlier_groups:
                self._swap_files(
                    table, group.values(), table.conform(read_retained_rows(group))
                )
            # Compaction changes row positions, so it must wait until the last group.
            self._rewrite(
                table, last_group.values(), read_retained_rows(last_group), inserts
            )

    def _paths_of(self, table: Table, origins: Collection[str]) -> list[str]:
        return [path for path in self._files(table) if basename(path) in origins]

    def _rewrite(
        self, table: Table, stale_files: Collection[str], *dfs: DataFrame | None
    ) -> None:
        """Replace ``stale_files`` with the union of ``dfs``."""
        self._merge_small_files(table, but_for=stale_files)
        self._swap_files(
            table,
            stale_files,
            union_all(table.conform(df) for df in dfs if df is not None),
        )

    def _merge_small_files(self, table: Table, but_for: Collection[str]) -> None:
        """Compact the small files left by frequent writes such as micro-batches, excluding those in ``but_for``."""
        sizes = self._files(table)
        small_files = sorted(
            {
                path for path, size in sizes.items() if size < SMALL_FILE_BYTES
            }.difference(but_for)
        )
        if len(small_files) >= MAX_SMALL_FILES:
            num_files = math.ceil(
                sum(sizes[path] for path in small_files) / MERGED_FILE_BYTES
            )
            compacted = (
                self._scan(table, small_files)
                .repartitionByRange(num_files, *table.key)
                .sortWithinPartitions(*table.key)
            )
            self._swap_files(table, small_files, compacted)

    def _swap_files(
        self, table: Table, stale_files: Collection[str], df: DataFrame
    ) -> None:
        """Write ``df`` to a new folder and create a manifest in which its files replace ``stale_files``."""
        version, stale_files = uuid4().hex, set(stale_files)
        folder = f"{table.name}/{version}"
        manifest_name = f"{table.name}-{version}.json"
        compressed_writer(df).parquet(f"{self._root}/{folder}")
        new_files = {
            f"{folder}/{name}": size
            for name, size in (self._root / folder).files().items()
        }
        entries = [
            {"file": path, "bytes": size}
            for path, size in {**self._files(table), **new_files}.items()
            if path.endswith(".parquet") and path not in stale_files
        ]
        self._root.write_json(f"{MANIFESTS_FOLDER}/{manifest_name}", entries)
        self._commit.file_lists[table.name] = manifest_name


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
