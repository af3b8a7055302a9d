"""Top-N rankings, frequent items and share-of-total calculations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The frequent-items sketch has a maximum error of this factor * row count / number of tracked items.
SKETCH_ERROR_FACTOR = 3.5
# Per-partition sketches are first merged in this many groups, so that no single task receives them all.
SKETCH_MERGERS = 256
SLOTS_PER_PAGE = 4096


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_break_col: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``score_col``, with a 1-based ``position``.

    Ties are broken by ascending ``tie_break_col``. Spark applies the limit in each map task before the shuffle,
    so a large group is never sent to a single task in full.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc(score_col), tie_break_col
    )
    return df.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= limit
    )


def with_share(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add each row's ``amount_col`` as a fraction of the column total."""
    return df.withColumn(
        output_col, F.col(amount_col) / df.agg(F.sum(amount_col)).scalar()
    )


def frequent_items(
    df: DataFrame, item_col: str, share: float, error: float
) -> DataFrame:
    """Return the non-null items estimated to occur in at least ``share`` of the rows, with their count ``estimate``.

    Builds fixed-size sketches in a single pass instead of shuffling the items. The estimation error is at most
    ``error`` times the row count.
    """
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / error)
    max_candidates = math.ceil(1 / (share - error))
    return (
        df.filter(F.col(item_col).isNotNull())
        .groupBy(F.spark_partition_id() % SKETCH_MERGERS)
        .agg(
            F.count("*").alias("total"),
            F.expr(
                f"approx_top_k_accumulate(`{item_col}`, {max_items_tracked}) AS sketch"
            ),
        )
        # Spark fails to combine sketches on an empty partition, and only a grouped aggregation skips those.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .select(
            "total",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
        )
        .filter(F.col("count") >= F.col("total") * share)
        .select(F.col("item").alias(item_col), F.col("count").alias("estimate"))
    )


def first_free_slots(
    occupied_slots: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's ``limit`` lowest 0-based ``slot`` values that are not in ``occupied_slots``.

    Results include a 1-based ``position``. For a group with n occupied slots, only the first n + limit slots need
    to be searched. That range is split into pages, so no row holds more than one page of a group's slots.
    """
    group_cols = list(group_cols)
    pages = occupied_slots.groupBy(
        *group_cols, F.expr(f"slot div {SLOTS_PER_PAGE}").alias("page")
    )
    pages = pages.agg(F.collect_set("slot").alias("taken"))
    page_start = F.col("page") * SLOTS_PER_PAGE
    free_slots = F.array_except(
        F.sequence(page_start, F.least(page_start + SLOTS_PER_PAGE - 1, "last")),
        "taken",
    )
    candidates = (
        pages.groupBy(*group_cols)
        .agg((F.sum(F.size("taken")) + limit - 1).alias("last"))
        .withColumn(
            "page", F.explode(F.expr(f"sequence(0, last div {SLOTS_PER_PAGE})"))
        )
        .join(pages, [*group_cols, "page"], "left")
        .withColumn("taken", F.coalesce("taken", F.array()))
        .select(*group_cols, F.explode(F.slice(free_slots, 1, limit)).alias("slot"))
    )
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy("slot"))
    return candidates.withColumn("position", position).filter(
        F.col("position") <= limit
    )
