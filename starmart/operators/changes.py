"""Deduplication, change detection and upserts of source rows into a target table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import union_all

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergePolicy:
    """How a source row updates the target row with the same key.

    ``update`` lists the columns to overwrite, even with nulls, and defaults to all source columns. ``combine`` maps
    some of them to a function of the target and source values, used instead of overwriting. If ``version`` is set,
    only a source row with a higher value in that column is applied.
    """

    update: Sequence[str] | None = None
    combine: Mapping[str, Callable[[Column, Column], Column]] = field(
        default_factory=dict
    )
    version: str | None = None


OVERWRITE = MergePolicy()
KEEP_EXISTING = MergePolicy(update=())
OVERWRITE_IF_NEWER = MergePolicy(version="change_id")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str = "change_id"
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Rows that share a version must be duplicates.

    Each task keeps only its own latest rows, so a frequently updated key is reduced before the shuffle. If all of
    a key's versions are null, its non-key columns are returned as null.
    """
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc(version_col))
    )
    value_cols = [
        F.when(F.col(version_col).isNotNull(), F.col(name)).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return (
        df.withColumn("_rank", rank)
        .filter(F.col("_rank") == 1)
        .select(*key_cols, *value_cols)
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate unversioned rows by key, keeping the row that sorts first so that reruns are deterministic."""
    value_cols = [name for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.distinct()
    return (
        df.groupBy(*key_cols)
        .agg(F.min(F.struct(*value_cols)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    on_match: MergePolicy,
) -> DataFrame:
    """Return the rows that an upsert inserts or modifies, with their final values and ``action``.

    No-op updates are excluded. ``source_df`` must have one row per key. Target columns missing from it are
    preserved on update and null on insert.
    """
    source_cols = [name for name in source_df.columns if name not in key_cols]
    update_cols = source_cols if on_match.update is None else on_match.update
    if not update_cols:
        inserts_df = source_df.join(target_df, list(key_cols), "left_anti")
        return union_all([target_df.filter(F.lit(False)), inserts_df]).withColumn(
            "action", F.lit(INSERTED)
        )

    # The semi join can filter a large target table without shuffling it; the outer join alone could not.
    matched_df = target_df.join(
        source_df.select(*key_cols), list(key_cols), "left_semi"
    ).withColumn("_found", F.lit(True))
    joined_df = source_df.alias("new").join(
        matched_df.alias("old"), list(key_cols), "left"
    )
    is_new = F.col("_found").isNull()

    old = {
        name: F.col(f"old.{name}") for name in target_df.columns if name not in key_cols
    }
    new = {name: F.col(f"new.{name}") for name in source_cols}
    updated = {
        name: on_match.combine.get(name, lambda _, value: value)(old[name], new[name])
        for name in update_cols
    }
    should_update = F.struct(*updated.values()) != F.struct(
        *[old[name] for name in update_cols]
    )
    if on_match.version:
        should_update &= F.coalesce(
            new[on_match.version] > old[on_match.version], F.lit(True)
        )

    return joined_df.filter(is_new | should_update).select(
        *key_cols,
        *[
            F.when(is_new, new.get(name))
            .otherwise(updated.get(name, old[name]))
            .alias(name)
            for name in old
        ],
        F.when(is_new, INSERTED).otherwise(UPDATED).alias("action"),
    )


def overlaid(
    target_df: DataFrame,
    key_cols: Sequence[str],
    source_df: DataFrame | None = None,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Return ``target_df`` in key order, with the ``withdrawn`` keys deleted and ``source_df`` upserted.

    Source rows are always kept, and take their missing columns from the target row. Null keys never match. A single
    shuffle both co-locates the rows of each key and orders them.
    """
    inputs = enumerate([target_df, source_df, withdrawn])
    combined_df = union_all(
        df.withColumn("_part", F.lit(index)) for index, df in inputs if df is not None
    )
    is_target = F.col("_part") == 0
    is_source = F.col("_part") == 1
    key_window = Window.partitionBy(*key_cols)
    has_null_key = F.array_contains(F.array(*map(F.isnull, key_cols)), True)
    missing_cols = (
        []
        if source_df is None
        else [name for name in target_df.columns if name not in source_df.columns]
    )
    filled_cols = {
        n: F.when(is_target | has_null_key, F.col(n)).otherwise(
            F.max(n).over(key_window)
        )
        for n in missing_cols
    }
    should_keep = is_source | (
        is_target & (has_null_key | (F.max("_part").over(key_window) == 0))
    )
    return (
        combined_df.repartitionByRange(*key_cols)
        .withColumns({**filled_cols, "_stays": should_keep})
        .filter("_stays")
        .select(target_df.columns)
    )


def with_actions(
    df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add each key's ``action`` from ``changes_df`` to ``df``, marking unmatched rows as unchanged."""
    return df.join(
        changes_df.select(*key_cols, "action"), list(key_cols), "left"
    ).fillna(UNCHANGED, "action")


def net_counts(
    key_cols: Sequence[str],
    increments: Sequence[DataFrame],
    decrements: Sequence[DataFrame] = (),
) -> DataFrame:
    """Sum ``increments`` minus ``decrements`` per key, and drop the keys whose net counts are all 0."""
    count_cols = [name for name in increments[0].columns if name not in key_cols]
    negated = [
        df.withColumns({name: -F.col(name) for name in count_cols}) for df in decrements
    ]
    totals_df = (
        union_all([*increments, *negated])
        .groupBy(*key_cols)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    return totals_df.filter(F.exists(F.array(*count_cols), lambda count: count != 0))
