"""Range-partition a table into consecutive slices, so that an ordered window over it can run in parallel.

Slice assignment depends only on the row and literal bounds, so it is deterministic across task retries. The choice
of bounds affects load balancing only, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.runtime import get_shuffle_task_count

SLICE = "_slice"
# Slices are hash-partitioned across tasks; having several per task reduces skew from collisions.
SLICES_PER_TASK = 8
# Caps the data collected to the driver and the literals in the query plan, regardless of cluster size.
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 20


def slice_count(spark: SparkSession) -> int:
    return min(SLICES_PER_TASK * get_shuffle_task_count(spark), MAX_SLICES)


def sample_range_bounds(sort_keys: DataFrame, row_count: int) -> list[Row]:
    """Sample about :func:`slice_count` evenly spaced range bounds from ``sort_keys``, sorted ascending, nulls first."""
    sample_size = SAMPLES_PER_SLICE * slice_count(sort_keys.sparkSession)
    sample = sort_keys.sample(
        sample_size / max(row_count, sample_size), seed=0
    ).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    return sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]


def with_slice(
    df: DataFrame,
    order_by: Sequence[str],
    bounds: Sequence[Row],
    condition: Column | None = None,
) -> DataFrame:
    """Add ``SLICE``, the number of ``bounds`` below the row's ``order_by`` key, or 0 where ``condition`` is not met.

    Each binary search step is a separate projection, which keeps the search within Spark's code generation.
    """
    if not bounds:
        return df.withColumn(SLICE, F.lit(0))
    sort_key = (
        F.struct(*order_by)
        if condition is None
        else F.when(condition, F.struct(*order_by))
    )
    bounds_array = literal_array(
        [bound.asDict() for bound in bounds], df.select(*order_by).schema.simpleString()
    )
    df = df.withColumns({SLICE: F.lit(0), "_position": sort_key, "_cuts": bounds_array})
    for power in reversed(range(len(bounds).bit_length())):
        candidate = f"{SLICE} + {2**power}"
        df = df.withColumn(
            SLICE,
            F.expr(
                f"if(get(_cuts, {candidate} - 1) < _position, {candidate}, {SLICE})"
            ),
        )
    return df.drop("_position", "_cuts")
