"""Spark session setup, shared scratch storage, and helpers for materialization and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SCRATCH_SETTING = "spark.checkpoint.dir"
# Thread-local property, inherited by child threads that submit Spark jobs.
BLOCK_SCRATCH_PROPERTY = "starmart.blockScratch"
CONCURRENT_JOBS = 8

# These settings only improve performance and skew handling; they never affect results.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "starmart") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of shuffle tasks to use for a large table on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_bytes_setting(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting, such as ``10m``, into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _scratch_root(spark: SparkSession) -> Folder:
    block_path = spark.sparkContext.getLocalProperty(BLOCK_SCRATCH_PROPERTY)
    return Folder(spark, block_path) if block_path else _application_root(spark)


def _application_root(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an application-scoped scratch folder that all executors can access."""
    return str(_application_root(spark).temporary_child(label))


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet compression codec, defaulting to Zstandard."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def _write_and_reload(
    folder: Folder, rows: DataFrame, compact: bool = False
) -> DataFrame:
    (compressed_writer(rows) if compact else rows.write).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage to compute them once and truncate their lineage.

    Unlike a cache, the result survives executor loss and uses no executor memory. It also gives the optimizer
    accurate size statistics.
    """
    return _write_and_reload(
        _scratch_root(rows.sparkSession).temporary_child(label), rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so they do not accumulate in long-running jobs."""
    with _scratch_root(rows.sparkSession).child_for_block("step") as folder:
        yield _write_and_reload(folder, rows, compact=True)


@contextmanager
def scratch_for_block(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized inside the ``with`` block, including by nested operator calls."""
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(BLOCK_SCRATCH_PROPERTY)
    with _scratch_root(spark).child_for_block("block") as folder:
        sc.setLocalProperty(BLOCK_SCRATCH_PROPERTY, str(folder))
        try:
            yield
        finally:
            sc.setLocalProperty(BLOCK_SCRATCH_PROPERTY, previous_path)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then delete any intermediate results it materialized."""
    folder = _scratch_root(spark).temporary_child(label)
    with scratch_for_block(spark):
        return _write_and_reload(folder, build_df())


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small tables do not leave the cluster idle.

    Jobs inherit the caller's job group and tags. All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], object]) -> Iterator[None]:
    """Run ``job`` in a background thread and wait for it on exit. Raises if the job or the block fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield
    future.result()
