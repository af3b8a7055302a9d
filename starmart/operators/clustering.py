"""K-means on an array column. The result depends only on the rows and the seed, not on how they are partitioned."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.arrays import literal_array
from starmart.functions.draws import draw_below
from starmart.runtime import materialize

# Stop iterating when no center moves further than this.
CONVERGENCE_TOLERANCE = 1e-3
INIT_SAMPLE_SIZE = 10_000
# Round means to mask floating-point differences caused by nondeterministic summation order.
CENTER_DECIMALS = 10


def k_means(
    points: DataFrame,
    key_col: str,
    num_clusters: int,
    seed: int = 0,
    num_inits: int = 3,
) -> DataFrame:
    """Assign each row's ``point`` to a ``cluster``, numbered from 0 in ascending order of the centers.

    The initial centers come from the lowest-cost of ``num_inits`` runs on at most ``INIT_SAMPLE_SIZE`` rows, sampled
    by a hash of the integer ``key_col``. The centers are then refined on all rows until they converge.
    """
    points = materialize(points, "points")
    num_points = points.count()
    if not num_points:
        return points.withColumn("cluster", F.lit(0))
    sample_key = draw_below(num_points, key_col, seed, "seeding")
    sampled_rows = (
        points.filter(sample_key < INIT_SAMPLE_SIZE)
        .orderBy(sample_key, key_col)
        .limit(INIT_SAMPLE_SIZE)
        .collect()
    )
    sample = np.array([row.point for row in sampled_rows])
    rng = np.random.default_rng(seed)
    candidates = [_init_centers(sample, num_clusters, rng) for _ in range(num_inits)]
    centers, max_shift = (
        min(
            candidates,
            key=lambda candidate: _squared_distances(sample, candidate)
            .min(axis=0)
            .sum(),
        ),
        np.inf,
    )

    while max_shift > CONVERGENCE_TOLERANCE:
        means = dict(_compute_centers(_assign_clusters(points, centers)).collect())
        new_centers = np.array(
            [means.get(cluster, center) for cluster, center in enumerate(centers)]
        )
        centers, max_shift = (
            new_centers,
            np.linalg.norm(new_centers - centers, axis=1).max(),
        )
    return materialize(_assign_clusters(points, np.unique(centers, axis=0)), "clusters")


def _init_centers(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centers to the sample with k-means++ initialization. Returns fewer if it has too few distinct points."""
    centers = sample[[rng.integers(len(sample))]]
    max_shift = np.inf
    while (
        len(centers) < num_clusters
        and (sq_distances := _squared_distances(sample, centers).min(axis=0)).any()
    ):
        centers = np.vstack(
            [
                centers,
                sample[rng.choice(len(sample), p=sq_distances / sq_distances.sum())],
            ]
        )
    while max_shift > CONVERGENCE_TOLERANCE:
        labels = _squared_distances(sample, centers).argmin(axis=0)
        new_centers = centers.copy()
        for cluster in np.unique(labels):
            new_centers[cluster] = sample[labels == cluster].mean(axis=0)
        centers, max_shift = (
            new_centers,
            np.linalg.norm(new_centers - centers, axis=1).max(),
        )
    return centers


def _squared_distances(sample: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.array([((sample - center) ** 2).sum(axis=1) for center in centers])


def _squared_distance_to(center: Column) -> Column:
    squared_diffs = F.zip_with("point", center, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(points: DataFrame, centers: np.ndarray) -> DataFrame:
    candidates = F.transform(
        literal_array(centers.tolist(), "array<double>"),
        lambda center, cluster: F.struct(
            _squared_distance_to(center), cluster.alias("cluster")
        ),
    )
    return points.withColumn("cluster", F.array_min(candidates)["cluster"])


def _compute_centers(points: DataFrame) -> DataFrame:
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("point"))))
    means = points.groupBy("cluster").agg(mean.alias("mean"))
    return means.select(
        "cluster",
        F.transform("mean", lambda value: F.round(value, CENTER_DECIMALS)).alias(
            "center"
        ),
    )


def with_center_distance(points: DataFrame) -> DataFrame:
    """Add each point's Euclidean ``distance`` from the unweighted mean of its cluster."""
    distance = F.sqrt(_squared_distance_to(F.col("center")))
    # The centers are safe to broadcast because there is only one row per cluster.
    return points.join(F.broadcast(_compute_centers(points)), "cluster").select(
        *points.columns, distance.alias("distance")
    )


def fill_empty_clusters(
    points: DataFrame, key_col: str, num_clusters: int
) -> DataFrame:
    """Reseed each empty cluster with the point farthest from its center, while any cluster has distinct points."""
    used_clusters = {
        row.cluster for row in points.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(num_clusters)) - used_clusters):
        farthest = (
            with_center_distance(points)
            .filter(F.col("distance") > 1e-12)
            .orderBy(F.desc("distance"), key_col)
            .first()
        )
        if farthest is None:
            break
        cluster = F.when(
            F.col("point") == F.lit(farthest.point), empty_cluster
        ).otherwise(F.col("cluster"))
        points = points.withColumn("cluster", cluster)
    return points
