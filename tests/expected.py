"""Compare Spark results with DuckDB reference queries over the same Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.model import FEEDS, SOURCE_TABLES

FILE_NAMES = {name: f"src_{name}" for name in SOURCE_TABLES} | {
    name: name for name in FEEDS
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``folder``."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def fetch(folder: str, sql: str, **dfs: DataFrame) -> list[tuple]:
    """Run ``sql`` with the given DataFrames registered as views and return all rows."""
    with connect(folder) as connection:
        for name, df in dfs.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_cols = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_cols])


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    with connect(folder) as connection:
        expected = _sort_table(pa.table(connection.sql(sql)))
    actual = _sort_table(result.toArrow())
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{field.name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, result.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def exact_page_rank(
    nodes: Iterable[int], edges: Mapping[tuple[int, int], int]
) -> np.ndarray:
    """Compute PageRank scores for the sorted ``nodes`` using a dense linear solve."""
    index = {node: position for position, node in enumerate(sorted(nodes))}
    weights = np.zeros((len(index), len(index)))
    for (source, target), weight in edges.items():
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T,
        np.full(len(index), 0.15) / len(index),
    )
