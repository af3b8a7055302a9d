"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_frame(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as job results, that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, f"struct<{ddl}>"))
    )


def create_empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return create_local_frame(spark, [], ddl).filter(F.lit(False))


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names, *[name for name in df.columns if name not in names])
