"""Compute low-dimensional row embeddings of a large sparse binary matrix, using only joins and sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import draw_below
from starmart.operators.joins import lookup_join
from starmart.runtime import materialize


def spectral_embedding(
    edges: DataFrame,
    row_key: str,
    column_key: str,
    num_dims: int = 8,
    num_iterations: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Embed each ``row_key`` as a unit vector ``point``, so that rows with similar ``column_key`` values are close.

    This is the randomized subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with Randomness"
    (2011). ``edges`` must hold distinct pairs of integer ids and is read twice per iteration. Rows are normalized
    to equal length, so a high-degree row does not dominate.
    """
    dim_cols = [f"x{dim}" for dim in range(num_dims)]
    sums = [F.sum(dim).alias(dim) for dim in dim_cols]
    means = [F.avg(dim).alias(dim) for dim in dim_cols]

    def project_to_columns(row_vectors: DataFrame) -> DataFrame:
        return (
            lookup_join(edges, row_vectors, row_key, column_key)
            .groupBy(column_key)
            .agg(*sums)
        )

    def project_to_rows(
        column_vectors: DataFrame, aggregates: list[Column]
    ) -> DataFrame:
        return (
            lookup_join(edges, column_vectors, column_key, row_key)
            .groupBy(row_key)
            .agg(*aggregates)
        )

    random_signs = {
        dim: (draw_below(2, row_key, seed, dim) * 2 - 1) / F.sqrt("count")
        for dim in dim_cols
    }
    column_vectors = project_to_columns(
        edges.groupBy(row_key).count().withColumns(random_signs)
    )
    for _ in range(num_iterations - 1):
        column_vectors = project_to_columns(project_to_rows(column_vectors, means))

    row_vectors = project_to_rows(
        _orthonormalize(materialize(column_vectors, "basis"), dim_cols), sums
    )
    norm = F.sqrt(sum(F.col(dim) ** 2 for dim in dim_cols))
    # Six decimals are enough, and rounding masks floating-point differences from nondeterministic summation order.
    point = [
        F.round(F.coalesce(F.try_divide(dim, norm), F.lit(0.0)), 6) for dim in dim_cols
    ]
    return row_vectors.select(row_key, F.array(*point).alias("point"))


def _orthonormalize(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Replace the ``dim_cols`` columns with orthonormal linear combinations of them."""
    gram_entries = vectors.selectExpr(
        *[f"coalesce(sum({a} * {b}), 0)" for a in dim_cols for b in dim_cols]
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(gram_entries).reshape(len(dim_cols), -1)
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    whitening = (
        eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
    )
    exprs = [
        " + ".join(f"{dim} * {weight:.17e}" for dim, weight in zip(dim_cols, weights))
        for weights in whitening
    ]
    return vectors.withColumns(dict(zip(dim_cols, map(F.expr, exprs))))
