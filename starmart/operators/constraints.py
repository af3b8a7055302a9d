"""Count violations of relational constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all


@dataclass(frozen=True)
class Constraints:
    """The constraints on one table.

    Each column in ``keys`` must be unique and not null. ``foreign_keys`` maps a column to its parent table, where
    the referenced column has the same name.
    """

    keys: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` that are missing from ``parent_df``, each with its ``row_count``.

    Values are aggregated before the join, so a hot key contributes only one row.
    """
    return _value_counts(df, column).join(parent_df.select(column), column, "left_anti")


def _aggregate_violations(
    df: DataFrame, table_name: str, counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Build one report row per column and rule in a single aggregation."""
    findings = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(count, F.lit(0)).alias("violations"),
        )
        for (column, rule), count in counts.items()
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def count_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Return the number of ``violations`` per table, column and rule. Nulls violate only 'not_null'."""
    reports = []
    for name, rules in constraints.items():
        df = tables[name]
        row_rules = {
            (column, "not_null"): F.count_if(F.col(column).isNull())
            for column in rules.keys
        }
        for column, max_length in rules.max_lengths.items():
            row_rules[column, "max_length"] = F.count_if(F.length(column) > max_length)
        if row_rules:
            reports.append(_aggregate_violations(df, name, row_rules))
        for column in rules.keys:
            duplicate_count = F.sum(F.col("row_count") - 1)
            reports.append(
                _aggregate_violations(
                    _value_counts(df, column),
                    name,
                    {(column, "unique"): duplicate_count},
                )
            )
        for column, parent in rules.foreign_keys.items():
            orphans_df = find_orphan_keys(df, tables[parent], column)
            reports.append(
                _aggregate_violations(
                    orphans_df, name, {(column, "foreign_key"): F.sum("row_count")}
                )
            )
    return union_all(reports)
