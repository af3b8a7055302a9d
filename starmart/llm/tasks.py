"""Run vectorized Python inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.files import Folder
from starmart.llm.arrays import split_by_weight
from starmart.runtime import materialize, create_scratch_folder, get_shuffle_task_count

Columns = Mapping[str, Any]

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**20
ROW_BYTES = 64
BATCH_BYTES = 6 * 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PACKAGE_UPLOAD_LOCK = Lock()
_apps_with_package: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as chunks of about ``chunk_bytes`` of text. Rows are never split."""
    _prepare_session(df.sparkSession)
    schema = _arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(out, schema)
            for out in func(_split_batches(batches, chunk_bytes))
        ),
        ddl,
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(func, chunks), ddl, chunk_bytes)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _prepare_session(df.sparkSession)
    schema = _arrow_schema(ddl)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), schema), ddl
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups."""
    _prepare_session(left_df.sparkSession)
    schema = _arrow_schema(ddl)
    groups = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return groups.applyInArrow(
        lambda left, right: _to_arrow_table([func(left, right)], schema), ddl
    )


def repartition_by_group_id(df: DataFrame, group_col: str) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin. Hash partitioning would leave a third of the tasks idle."""
    return df.withColumn(group_col, df[group_col].cast("int")).repartitionById(
        get_shuffle_task_count(df.sparkSession), group_col
    )


def choose_group_count(spark: SparkSession, total_size: float, target_size: int) -> int:
    """Return a group count that keeps the average group within ``target_size`` and every core busy."""
    return max(math.ceil(total_size / target_size), get_shuffle_task_count(spark))


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space, and let Spark clean up its upstream shuffle files immediately."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it."""
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors once per application."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _PACKAGE_UPLOAD_LOCK:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if sc.applicationId not in _apps_with_package and package_dir.is_dir():
            folder = Folder(spark, create_scratch_folder(spark, "code"))
            name = f"{package_dir.name}-tasks.zip"
            folder.write_bytes(name, _zip_package(package_dir))
            sc.addPyFile(f"{folder}/{name}")
            _apps_with_package.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def _split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            batch[start:stop] for start, stop in split_by_weight(sizes, chunk_bytes)
        )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_arrow_table(outputs: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [_to_record_batch(columns, schema) for columns in outputs], schema
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    """Convert ``values`` to an Arrow array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
    if isinstance(values, np.ndarray):
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
