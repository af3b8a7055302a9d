"""Parquet datasets with Hive-style daily or monthly partitions, so any engine can apply partition pruning."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from threading import RLock
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.files import Folder
from starmart.functions.dates import day_of
from starmart.operators.frames import create_empty_frame, create_local_frame, union_all
from starmart.runtime import compressed_writer, get_shuffle_task_count

DAY_PARTITION = "date_partition"
MONTH_PARTITION = "month_partition"
# Placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPACTIONS_FOLDER = "_compactions"
RETIRED_FOLDER = "_retired"

# Minimum and maximum target file size when splitting a partition into multiple files.
DAILY_FILE_ROWS = (10_000, 10_000_000)
MONTHLY_FILE_BYTES = (8 * 1024**2, 512 * 1024**2)

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = RLock()


class Compaction(NamedTuple):
    """A dataset's compacted ``months`` (yyyy-MM), which are read from the monthly files at ``location``."""

    location: str
    months: list[str]


def get_compaction(spark: SparkSession, location: str) -> Compaction | None:
    record = (Folder(spark, location) / COMPACTIONS_FOLDER).latest_record()
    return record and Compaction(*record)


def overwrite_day_partitions(
    rows: DataFrame,
    ts_col: str,
    location: str,
    whole: bool = False,
    drop_undated: bool = False,
    arranged: bool = False,
) -> None:
    """Write ``rows`` partitioned by the date of ``ts_col``, overwriting only the affected partitions.

    Partitions are replaced at commit time, so an interrupted write loses no data. Rows with a null timestamp go to
    the null partition unless ``drop_undated`` is set. Set ``whole`` for a full refresh: existing partitions absent
    from ``rows`` are then archived to a folder that readers skip. Set ``arranged`` to skip the shuffle when ``rows``
    are already partitioned by day. Writing to a compacted month switches its readers back to the daily files.
    """
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, location)
    rows = (rows.dropna(subset=ts_col) if drop_undated else rows).withColumn(
        DAY_PARTITION, day_of(ts_col)
    )
    day_folder = _partition_folder_name(F.col(DAY_PARTITION))
    row_counts = dict(
        rows.groupBy(DAY_PARTITION).count().select(day_folder, "count").collect()
    )
    stale_days = (
        [day for day in _list_day_partitions(folder) if day not in row_counts]
        if whole
        else []
    )

    if compaction := get_compaction(spark, location):
        unaffected_months = sorted(
            set(compaction.months).difference(
                map(_month_of, [*row_counts, *stale_days])
            )
        )
        if unaffected_months != compaction.months:
            (folder / COMPACTIONS_FOLDER).add_record(
                compaction._replace(months=unaffected_months)
            )
    if not arranged:
        rows = _spread(
            rows,
            day_folder,
            _plan_file_counts(spark, row_counts, *DAILY_FILE_ROWS),
            F.xxhash64("*"),
        )
    writer = (
        compressed_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(DAY_PARTITION).parquet(location)

    archive_folder = folder / f"{RETIRED_FOLDER}/{uuid4().hex}"
    for day in stale_days:
        folder.move_child(f"{DAY_PARTITION}={day}", archive_folder)


def _list_day_partitions(folder: Folder) -> list[str]:
    return [
        name.partition("=")[2]
        for name in folder.folders()
        if name.startswith(f"{DAY_PARTITION}=")
    ]


def _month_of(day: str) -> str:
    return day.rsplit("-", 1)[0]


def _partition_folder_name(partition: Column) -> Column:
    return F.coalesce(partition.cast("string"), F.lit(NULL_PARTITION))


def _plan_file_counts(
    spark: SparkSession, sizes: Mapping[str, int], least: int, most: int
) -> dict[str, int]:
    """Return the file count per partition: one for small partitions, more for large ones to avoid stragglers.

    The target file size is the total size divided by the shuffle task count, clamped between ``least`` and ``most``.
    """
    target_size = min(
        max(sum(sizes.values()) / get_shuffle_task_count(spark), least), most
    )
    return {name: math.ceil(size / target_size) for name, size in sizes.items()}


def _spread(
    rows: DataFrame, folder: Column, files: Mapping[str, int], salt: Column
) -> DataFrame:
    """Repartition across the cluster, salting large partitions. ``files`` caps the writer tasks for each folder."""
    spark = rows.sparkSession
    num_tasks = max(
        get_shuffle_task_count(spark),
        sum(count for count in files.values() if count > 1),
    )
    large_partitions = [
        {"_folder": name, "_files": count} for name, count in files.items() if count > 1
    ]
    if not large_partitions:
        return rows.repartition(num_tasks, folder)
    # Small enough to broadcast: at most one row per day or month.
    file_counts_df = F.broadcast(
        create_local_frame(spark, large_partitions, "_folder string, _files int")
    )
    salted_df = rows.withColumns({"_folder": folder, "_salt": salt}).join(
        file_counts_df, "_folder", "left"
    )
    return salted_df.repartition(num_tasks, "_folder", F.pmod("_salt", "_files")).drop(
        "_folder", "_salt", "_files"
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at the shuffle task count, instead of one task per folder."""
    with _LISTING_LOCK:
        if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
            yield
            return
        spark.conf.set(LISTING_TASKS_SETTING, get_shuffle_task_count(spark))
        try:
            yield
        finally:
            spark.conf.unset(LISTING_TASKS_SETTING)


def read_dataset(spark: SparkSession, location: str, ddl: str) -> DataFrame:
    """Read a dataset, including ``date_partition``. Compacted months are read from the monthly files."""
    if compaction := get_compaction(spark, location):
        days = [
            day
            for day in _list_day_partitions(Folder(spark, location))
            if _month_of(day) not in compaction.months
        ]
        return (
            read_months(spark, compaction, ddl)
            .drop(MONTH_PARTITION)
            .union(_read_days(spark, location, ddl, days))
        )
    with few_listing_tasks(spark):
        return spark.read.schema(f"{ddl}, {DAY_PARTITION} date").parquet(location)


def read_months(spark: SparkSession, compaction: Compaction, ddl: str) -> DataFrame:
    """Read the compacted months, including ``date_partition`` and ``month_partition``."""
    ddl = f"{ddl}, {DAY_PARTITION} date, {MONTH_PARTITION} string"
    return _read_folders(
        spark,
        compaction.location,
        ddl,
        [f"{MONTH_PARTITION}={month}" for month in compaction.months],
    )


def _read_days(
    spark: SparkSession, location: str, ddl: str, days: Sequence[str]
) -> DataFrame:
    return _read_folders(
        spark,
        location,
        f"{ddl}, {DAY_PARTITION} date",
        [f"{DAY_PARTITION}={day}" for day in days],
    )


def _read_folders(
    spark: SparkSession, location: str, ddl: str, names: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(ddl)
    with few_listing_tasks(spark):
        return (reader.option("basePath", location) if names else reader).parquet(
            *[f"{location}/{n}" for n in names]
        )


def compact_by_month(
    spark: SparkSession,
    location: str,
    ddl: str,
    successor: str,
    before: date | None = None,
) -> None:
    """Compact a dataset's daily files into a few large files per month under ``successor``.

    Only uncompacted months are processed; ``before`` limits them to those that ended before that date. Readers switch
    over only after every month's row count is validated. The daily files are retained, so any day remains writable.
    """
    folder = Folder(spark, location)
    successor = str(Folder(spark, successor))
    compaction = get_compaction(spark, location) or Compaction(successor, [])
    if compaction.location != successor:
        raise ValueError(f"the months of {location} are kept in {compaction.location}")
    days = [
        day
        for day in _list_day_partitions(folder)
        if _month_of(day) not in compaction.months
    ]
    df = _read_days(
        spark,
        location,
        ddl,
        [day for day in days if not before or _month_of(day) < f"{before:%Y-%m}"],
    )
    month = F.date_format(DAY_PARTITION, "yyyy-MM")
    folder_name = _partition_folder_name(month)
    month_stats = (
        df.groupBy(
            folder_name.alias("month"), "_metadata.file_path", "_metadata.file_size"
        )
        .count()
        .groupBy("month")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
        .collect()
    )
    target_file_counts = _plan_file_counts(
        spark, {m.month: m.bytes for m in month_stats}, *MONTHLY_FILE_BYTES
    )
    num_files = {
        m.month: min(m.files, target_file_counts[m.month]) for m in month_stats
    }
    monthly_df = _spread(df, folder_name, num_files, F.xxhash64("*")).withColumn(
        MONTH_PARTITION, month
    )
    writer = compressed_writer(
        monthly_df.sortWithinPartitions(MONTH_PARTITION, DAY_PARTITION)
    ).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        MONTH_PARTITION
    ).parquet(successor)

    out_df = read_months(spark, Compaction(successor, list(num_files)), ddl).fillna(
        {MONTH_PARTITION: NULL_PARTITION}
    )
    if dict(out_df.groupBy(MONTH_PARTITION).count().collect()) != {
        m.month: m.rows for m in month_stats
    }:
        raise RuntimeError(
            f"{successor} does not hold the rows of {location}; readers were not switched"
        )
    (folder / COMPACTIONS_FOLDER).add_record(
        Compaction(successor, sorted([*compaction.months, *num_files]))
    )


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List folders that are no longer read: archived days and compacted months invalidated by later writes."""
    archive_folder = Folder(spark, location) / RETIRED_FOLDER
    folders = [f"{archive_folder}/{name}" for name in archive_folder.folders()]
    if compaction := get_compaction(spark, location):
        names = filter(is_visible, Folder(spark, compaction.location).folders())
        folders += [
            f"{compaction.location}/{n}"
            for n in names
            if n.partition("=")[2] not in compaction.months
        ]
    return folders


def has_data_files(spark: SparkSession, location: str) -> bool:
    """Check recursively whether ``location`` contains a data file, stopping at the first match."""
    folder = Folder(spark, location)
    return any(map(is_visible, folder.files())) or any(
        has_data_files(spark, f"{folder}/{name}")
        for name in folder.folders()
        if is_visible(name)
    )


def is_visible(name: str) -> bool:
    """Return whether readers treat this file or folder name as data rather than hidden metadata."""
    return not name.startswith(("_", "."))


def read_with_schema(spark: SparkSession, location: str, ddl: str) -> DataFrame:
    """Recursively read Parquet files under ``location``, such as in plain date folders, with the schema ``ddl``.

    Columns are cast to their declared types, even if the stored type varies between files. Missing columns are
    filled with null, and undeclared columns are not read.
    """
    if not has_data_files(spark, location):
        return create_empty_frame(spark, ddl)
    target_fields = {field.name.lower(): field for field in StructType.fromDDL(ddl)}
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)

    def read_and_cast(file_schema: StructType) -> DataFrame:
        df = (
            spark.read.schema(file_schema)
            .options(recursiveFileLookup=True)
            .parquet(*paths_by_schema[file_schema])
        )
        cols = {name.lower(): F.col(f"`{name}`") for name in df.columns}
        return df.select(
            [
                cols.get(n, F.lit(None)).cast(f.dataType).alias(f.name)
                for n, f in target_fields.items()
            ]
        )

    with few_listing_tasks(spark):
        for schema, paths in _group_files_by_schema(spark, [location]):
            paths_by_schema[
                StructType(
                    [field for field in schema if field.name.lower() in target_fields]
                )
            ] += paths
        return union_all(map(read_and_cast, paths_by_schema))


def _group_files_by_schema(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[StructType, list[str]]]:
    """Bisect the file list until each group's schemas can be merged. Type changes are rare, so few splits suffice."""
    try:
        schema = (
            spark.read.options(recursiveFileLookup=True, mergeSchema=True)
            .parquet(*paths)
            .schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        file_uris = (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup=True)
            .load(paths)
            .inputFiles()
        )
        files = sorted(map(unquote, file_uris))
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            yield from _group_files_by_schema(spark, half)
    else:
        yield schema, paths
