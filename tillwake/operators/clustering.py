"""One-dimensional k-means with explicit initial centroids for reproducible results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KMeansResult:
    """The centroids used in the final assignment step, and the resulting cluster means."""

    assigned_by: list[float]
    means: list[float]


def nearest_centroid(point: Column, centroids: Sequence[float]) -> Column:
    """Return the 1-based index of the centroid nearest to ``point``. Ties go to the lower index."""
    distances = F.transform(
        F.lit(list(centroids)), lambda centroid: F.abs(point - centroid)
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_k_means(
    points: DataFrame,
    point: Column,
    initial_centroids: Sequence[float],
    max_iterations: int,
) -> KMeansResult:
    """Run Lloyd's algorithm until the assignments converge or ``max_iterations`` is reached.

    Each iteration runs one aggregation that collects a row per cluster, so ``points`` should be
    cheap to rescan. The centroid of an empty cluster is left unchanged.
    """
    centroids = list(initial_centroids)
    means = list(initial_centroids)
    previous_bounds = None
    for _ in range(max_iterations):
        centroids = list(means)
        clusters = points.groupBy(nearest_centroid(point, centroids))
        cluster_stats = clusters.agg(F.min(point), F.max(point), F.avg(point)).collect()
        for cluster_id, low, high, mean in cluster_stats:
            # Clamp so that floating-point error cannot shift the mean of identical points.
            means[cluster_id - 1] = min(max(mean, low), high)
        # In one dimension a cluster is an interval, so unchanged bounds imply unchanged membership.
        bounds = {cluster_id: (low, high) for cluster_id, low, high, _ in cluster_stats}
        if bounds == previous_bounds:
            break
        previous_bounds = bounds
    return KMeansResult(centroids, means)
