"""Gap-free row numbering and global running totals without a single-partition window.

The table is range-partitioned by id into slices. Per-slice totals are collected and turned into literal offsets,
which are added to a windowed running sum within each slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.operators.slices import (
    SLICE,
    SLICES_PER_TASK,
    sample_range_bounds,
    slice_count,
    with_slice,
)

# Sorting this many rows in one task is cheap, so slices that cannot exceed this size need no balancing.
TRIVIAL_SLICE_ROWS = 50_000


def with_running_offset(
    df: DataFrame,
    order_by: str | Sequence[str],
    weight: Column,
    output_col: str,
    start: int = 0,
) -> tuple[DataFrame, int]:
    """Add ``output_col`` as ``start`` plus the sum of ``weight`` over all rows with a lower ``order_by``.

    Returns the resulting DataFrame and the total weight.

    ``order_by`` is either a unique, non-null integer id column or a list of columns that form a unique key.
    ``df`` is evaluated several times, so materialize it first if it is expensive to compute.
    """
    if isinstance(order_by, str):
        sliced_df = _slice_by_id(df, order_by)
        order_by = [order_by]
    else:
        sliced_df = with_slice(
            df, order_by, sample_range_bounds(df.select(*order_by), df.count())
        )
    totals = dict(sliced_df.groupBy(SLICE).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))),
            initial=start,
        )
    )

    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        F.get(literal_array(offsets, "bigint"), SLICE)
        + F.sum(weight).over(running_window)
        - weight
    )
    return sliced_df.withColumn(output_col, offset).drop(SLICE), sum(totals.values())


def _slice_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Assign slices using equal-width ranges for dense ids and sampled range bounds for sparse ids.

    Ids are unique, so the width of a range bounds its row count.
    """
    count, min_id, max_id = df.selectExpr(
        "count(*)", f"coalesce(min({id_col}), 0)", f"coalesce(max({id_col}), 0)"
    ).first()
    num_slices = slice_count(df.sparkSession)
    width = (max_id - min_id) // num_slices + 1
    if width <= max(TRIVIAL_SLICE_ROWS, count / num_slices * SLICES_PER_TASK):
        return df.withColumn(SLICE, F.expr(f"int(({id_col} - {min_id}L) div {width})"))
    return with_slice(df, [id_col], sample_range_bounds(df.select(id_col), count))


def assign_surrogate_keys(
    df: DataFrame, order_by: str | Sequence[str], key_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``, in ascending ``order_by`` order."""
    keyed_df, _ = with_running_offset(df, order_by, F.lit(1), key_col, start=after + 1)
    return keyed_df


def get_max_value(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no non-null values."""
    return df.agg(F.max(column)).first()[0] or 0
