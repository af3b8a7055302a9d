"""Join a large table with potentially skewed keys to a lookup table of any size.

Adaptive query execution (AQE) alone is not enough for this. It never splits a skewed join whose other side was just
aggregated, and it detects that a joined lookup table is small only after it has shuffled the large one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import total_size_is_below
from starmart.functions.arrays import literal_array
from starmart.operators.slices import slice_count
from starmart.runtime import get_bytes_setting, materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLES_PER_SLICE = 10


class HotKeys:
    """Lazily detects hot values in the given key columns of a table, in a single pass over a sample."""

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._rows, self._keys = df, keys

    def salts(self, key_col: str) -> dict[int, int]:
        """Map the hash of each hot value to its salt count, the number of slices that its rows fill.

        A value, including null, is hot if it fills more than two slices.
        """
        return {
            row.hash: math.ceil(row.slices)
            for row in self._hot
            if self._keys[row.column] == key_col
        }

    @cached_property
    def _hot(self) -> list:
        sample_df = self._rows.select(*self._keys).sample(SAMPLE_FRACTION, seed=0)
        hashes = F.posexplode(F.array(*map(F.xxhash64, self._keys))).alias(
            "column", "hash"
        )
        counts_df = sample_df.select(hashes).groupBy("column", "hash").count()
        sample_size = counts_df.agg(F.sum("count")).scalar() / len(self._keys)
        samples_per_slice = F.greatest(
            sample_size / slice_count(sample_df.sparkSession),
            F.lit(MIN_SAMPLES_PER_SLICE),
        )
        return (
            counts_df.withColumn("slices", F.col("count") / samples_per_slice)
            .filter(F.col("slices") > 2)
            .collect()
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, broadcasting a small lookup table and otherwise salting hot keys.

    ``salt_by`` is a column that varies among the rows of one key. Hot keys are detected in a sample of ``df``,
    or of ``like`` if that is a cheaper table with a similar key distribution. The result is the same as a plain join.

    A broadcast is never forced, because a lookup table derived from small files can still be large. If ``df`` is
    large, such a table is materialized first, so that Spark plans with its actual size. If ``df`` is small, it is
    cheaper to let AQE measure it.
    """
    if not fits_broadcast(lookup_df) and _input_fits_broadcast(lookup_df):
        if _input_fits_broadcast(df) or fits_broadcast(df):
            return df.join(lookup_df, join_key, how)
        lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_key, how)
    hot_keys = (
        like
        if isinstance(like, HotKeys)
        else HotKeys(df if like is None else like, join_key)
    )
    return salted_join(df, lookup_df, join_key, salt_by, hot_keys.salts(join_key), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold.

    Spark estimates the size of a join as the product of its input sizes.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(df.sparkSession)


def _input_fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` total less than the broadcast threshold. False if there are none."""
    files = df.inputFiles()
    return bool(files) and total_size_is_below(
        df.sparkSession, files, _broadcast_threshold(df.sparkSession)
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    salt_counts: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join with each hot key salted according to ``salt_counts``, replicating its ``lookup_df`` rows per salt."""
    if not salt_counts:
        return df.join(lookup_df, join_key, how)
    # Both sides must hash the same type to agree on which keys are hot.
    key_hash = F.xxhash64(F.col(join_key).try_cast(df.schema[join_key].dataType))
    salt_count_map = F.map_from_arrays(
        literal_array(list(salt_counts), "bigint"),
        literal_array(list(salt_counts.values()), "int"),
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
        .join(replicated_df, [join_key, "_salt"], how)
        .drop("_salt")
    )
