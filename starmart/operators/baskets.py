"""Count item co-occurrences in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.runtime import materialize, get_shuffle_task_count

TILE_SIZE = 256


def count_co_occurrences(
    items_df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the ``basket_count`` of every item pair (``low``, ``high``) that shares a basket.

    ``items_df`` must have one row per basket and item, without nulls. A basket larger than ``tile_size`` is
    hash-partitioned into tiles of about that size and each tile pair is processed separately, so no task holds a
    large basket or all of its pairs. Pair counts are aggregated map-side, before the shuffle.
    """
    basket_cols = list(basket_cols)
    tile_counts = items_df.groupBy(*basket_cols).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    large_baskets = materialize(tile_counts.filter(F.col("tiles") > 1), "large-baskets")

    def group_into_tiles(df: DataFrame) -> DataFrame:
        tile = F.pmod(F.xxhash64(item_col), F.coalesce("tiles", F.lit(1))).alias("tile")
        return df.groupBy(*basket_cols, "tiles", tile).agg(
            F.collect_list(item_col).alias("items")
        )

    within_tile_pairs = (
        group_into_tiles(items_df.join(large_baskets, basket_cols, "left"))
        .select("items", F.explode("items").alias("low"))
        .select("low", F.explode("items").alias("high"))
        .filter(F.col("low") < F.col("high"))
    )
    cross_tile_pairs = _cross_tile_pairs(
        group_into_tiles(items_df.join(large_baskets, basket_cols)), basket_cols
    )
    return (
        union_all([within_tile_pairs, cross_tile_pairs])
        .groupBy("low", "high")
        .agg(F.count("*").alias("basket_count"))
    )


def _cross_tile_pairs(tiles_df: DataFrame, basket_cols: list[str]) -> DataFrame:
    join_keys = [*basket_cols, "first_tile", "second_tile"]
    replicated_df = (
        tiles_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .withColumns(
            {
                "first_tile": F.least("tile", "partner"),
                "second_tile": F.greatest("tile", "partner"),
            }
        )
        .repartition(get_shuffle_task_count(tiles_df.sparkSession), *join_keys)
    )
    left_df = replicated_df.filter(F.col("tile") < F.col("partner")).select(
        *join_keys, "items"
    )
    right_df = replicated_df.filter(F.col("tile") > F.col("partner")).select(
        *join_keys, F.col("items").alias("others")
    )
    return (
        left_df.join(right_df, join_keys)
        .select("others", F.explode("items").alias("one"))
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
    )
