"""Filter out rows by position using bitmasks, without shuffling the remaining rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "_row_position"
WORDS_PER_MASK = 16


def _mask_index() -> Column:
    """Return the index of the bitmask that covers a row's ``POSITION``."""
    return F.expr(f"{POSITION} div {64 * WORDS_PER_MASK}")


def build_position_masks(df: DataFrame, *group_cols: str) -> DataFrame:
    """Encode the ``POSITION`` values of ``df`` as bitmasks, one bit per position. A mask must not span two groups."""
    word_index = F.expr(f"{POSITION} div 64 % {WORDS_PER_MASK}")
    bit = F.expr(f"shiftleft(1L, int({POSITION} % 64))")
    words = [
        F.bit_or(F.when(word_index == i, bit).otherwise(0))
        for i in range(WORDS_PER_MASK)
    ]
    return df.groupBy(*group_cols, _mask_index().alias("_mask")).agg(
        F.array(*words).alias("_words")
    )


def drop_masked_rows(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Drop rows whose ``POSITION`` is set in ``masks``. The masks are broadcast, so keep their number bounded."""
    joined_df = df.join(
        F.broadcast(masks.select("_mask", "_words")),
        _mask_index() == F.col("_mask"),
        "left",
    )
    bit = F.expr(
        f"bit_get(get(_words, int({POSITION} div 64 % {WORDS_PER_MASK})), int({POSITION} % 64))"
    )
    return joined_df.filter(F.coalesce(bit, F.lit(0)) == 0).select(df.columns)
