"""Deterministic k-means that iterates until cluster assignments converge.

MLlib's k-means uses a partition-dependent initialisation, stops at a tolerance and may leave clusters
empty. Here k-means++ uses hash-based sampling over all points. Multiple initialisations share each scan,
and the one with the lowest squared error is selected. Only centroids and cluster statistics reach the driver.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-12


def kmeans(
    points: DataFrame, vector_col: str, num_clusters: int, num_starts: int = 8
) -> DataFrame:
    """Add each point's ``cluster`` and its Euclidean ``distance`` to that cluster's centroid.

    ``vector_col`` names an array of doubles. There are ``num_clusters`` clusters, capped at the number of
    distinct vectors. ``points`` is scanned once per initial centroid and once per iteration.
    """
    centroids = _init_centroids(points, vector_col, num_clusters, num_starts)
    if centroids is None:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    for _ in range(_MAX_ITERATIONS):
        means, errors = _update_centroids(
            _assign_clusters(points, vector_col, centroids), vector_col, centroids.shape
        )
        # Floating-point sums vary between runs, so use a tolerance to break ties deterministically.
        best_start = np.argmax(errors <= errors.min() * (1 + 1e-9))
        if (
            np.abs(means[best_start] - centroids[best_start]).max()
            < _CONVERGENCE_TOLERANCE
        ):
            return _assign_clusters(points, vector_col, centroids[[best_start]]).drop(
                "_start"
            )
        centroids = means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} steps")


def _assign_clusters(
    points: DataFrame, vector_col: str, centroids: np.ndarray
) -> DataFrame:
    """Return one row per point and initialisation (``_start``), with the nearest ``cluster`` and its ``distance``."""
    centroids_by_start = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    closest = f"""array_min(transform(_centres, (centre, cluster) -> named_struct(
        'distance', sqrt(aggregate(zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x)),
        'cluster', cluster))) AS _closest"""
    assigned = points.select(
        "*", F.posexplode(centroids_by_start).alias("_start", "_centres")
    ).selectExpr("*", closest)
    return assigned.select(
        *points.columns, "_start", "_closest.cluster", "_closest.distance"
    )


def _init_centroids(
    points: DataFrame, vector_col: str, num_clusters: int, num_starts: int
) -> np.ndarray | None:
    """Sample k-means++ centroids for each initialisation, weighted by squared distance via exponential sort keys."""
    centroids = None
    weighted = points.selectExpr(
        vector_col,
        f"explode(sequence(0, {num_starts - 1})) AS _start",
        "1D AS distance",
    )
    for cluster in range(num_clusters):
        uniform = f"(shiftrightunsigned(xxhash64({vector_col}, _start, {cluster}), 12) + 0.5D) / {2**52}"
        sampled_point = F.expr(
            f"min(struct(-ln({uniform}) / distance / distance, {vector_col})).{vector_col}"
        )
        samples = sorted(
            weighted.where("distance > 0")
            .groupBy("_start")
            .agg(sampled_point)
            .collect()
        )
        if not samples:
            break
        new_centroids = np.array([[point] for _, point in samples])
        centroids = (
            new_centroids
            if centroids is None
            else np.concatenate([centroids, new_centroids], axis=1)
        )
        weighted = _assign_clusters(points, vector_col, centroids)
    return centroids


def _update_centroids(
    assigned: DataFrame, vector_col: str, shape: tuple[int, int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each initialisation's means and squared error, reseeding empty clusters at the farthest point."""
    cluster_stats = assigned.groupBy("_start", "cluster").agg(
        F.expr(
            f"array({', '.join(f'avg({vector_col}[{axis}])' for axis in range(shape[2]))}) AS mean"
        ),
        F.expr("sum(distance * distance) AS error"),
        F.max(F.struct("distance", vector_col)).alias("remotest"),
    )
    means = np.empty(shape)
    errors = np.zeros(shape[0])
    rows = sorted(cluster_stats.collect(), key=lambda row: row["remotest"])
    for start, *_, (_, farthest_point) in rows:
        means[start] = farthest_point
    for start, cluster, mean, error, _ in rows:
        means[start, cluster] = mean
        errors[start] += error
    return means, errors
