"""Deterministic k-means on a small number of standardised feature columns.

MLlib's k-means samples its initial centroids per partition, so repartitioning the same data can
change the clusters. Here they are initialised from a histogram, which is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The histogram has at most (2 * CELLS_PER_SIDE + 1) bins per feature; bins get wider further from zero.
CELLS_PER_UNIT, CELLS_PER_SIDE = 10, 50
STARTS, START_PASSES = 8, 40
MAX_PASSES = 100
CONVERGENCE_THRESHOLD = 0.005


def k_means(
    rows: DataFrame, features: Sequence[str], num_clusters: int, name: str
) -> DataFrame:
    """Add a cluster label to each row, numbered from 1 by ascending mean of the first feature.

    Runs Lloyd's algorithm on the full DataFrame until nearly all rows are closest to their own cluster's
    mean, and raises `RuntimeError` if it does not converge. There are fewer than `num_clusters` clusters
    only if there are fewer distinct rows. Checkpoint the input, as every iteration scans it.
    """
    bin_exprs = (f"rint(asinh({feature}) * {CELLS_PER_UNIT})" for feature in features)
    bins = (
        F.expr(f"greatest(-{CELLS_PER_SIDE}, least({CELLS_PER_SIDE}, {bin_expr}))")
        for bin_expr in bin_exprs
    )
    histogram = np.array(sorted(rows.groupBy(*bins).count().collect()), float)
    if not len(histogram):
        return rows.withColumn(name, F.lit(None).cast("int"))
    centroids = _init_centroids(
        np.sinh(histogram[:, :-1] / CELLS_PER_UNIT), histogram[:, -1], num_clusters
    )

    prev_centroids = None
    for _ in range(MAX_PASSES):
        means, extreme_points, reassigned_fraction = _run_lloyd_iteration(
            rows, features, centroids, prev_centroids
        )
        if prev_centroids is not None and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        if len(means) < num_clusters and len(extreme_points):
            prev_centroids = None
            centroids = np.vstack([means, extreme_points])[:num_clusters]
        else:
            prev_centroids = centroids if len(centroids) == len(means) else None
            centroids = means
    else:
        raise RuntimeError(f"The clusters have not settled after {MAX_PASSES} passes")

    labels = np.argsort(np.lexsort(centroids.T[::-1])) + 1
    nearest = _nearest_centroid(
        features, centroids if prev_centroids is None else prev_centroids
    )
    return rows.withColumn(name, F.element_at(F.lit(labels.tolist()), nearest))


def _squared_distances_sql(features: Sequence[str], centroids: np.ndarray) -> str:
    """Build the SQL expression for the array of squared distances to the centroids."""
    distances = (
        " + ".join(f"pow({f} - {coord!r}D, 2)" for f, coord in zip(features, centroid))
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances_sql(features, centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances})))")


def _run_lloyd_iteration(
    rows: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means, one extreme point per splittable cluster, and the fraction of rows reassigned."""
    point = F.array(*features)
    clusters = sorted(
        rows.withColumn("_cluster", _nearest_centroid(features, centroids))
        .groupBy("_cluster")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(
                F.col("_cluster")
                != _nearest_centroid(
                    features, centroids if prev_centroids is None else prev_centroids
                )
            ).alias("moved"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.nullif(F.max(point), F.min(point)).alias("outlying"),
        )
        .collect()
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
        cluster.rows for cluster in clusters
    )
    extreme_points = [
        cluster.outlying
        for cluster in sorted(clusters, key=lambda c: -c.rows)
        if cluster.outlying
    ]
    return (
        np.array([cluster.mean for cluster in clusters]),
        np.array(extreme_points),
        reassigned_fraction,
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several seeded k-means++ runs on the weighted histogram bins."""
    rng, runs = np.random.default_rng(0), []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(STARTS):
        centroids, sampling_weights = np.empty((0, points.shape[1])), weights
        while len(centroids) < min(num_clusters, len(points)):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(START_PASSES):
            membership = weights * (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            )
            membership = membership[membership.any(axis=1)]
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        runs.append((weights @ squared_distances(centroids).min(axis=1), centroids))
    return min(runs, key=lambda run: run[0])[1]
