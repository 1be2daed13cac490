"""Lloyd's k-means, initialized from given cluster assignments.

Spark's built-in k-means initializes from a sample that depends on partitioning and does not accept
a custom initialization. Starting from known assignments makes the result deterministic and never
worse than the initial clustering.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

Centroids = Mapping[int, Sequence[float]]

# Floating-point sums vary slightly with summation order; rounding keeps the means deterministic.
_DECIMALS = 12


def _squared_distance(centroid: Sequence[float]) -> str:
    values = ", ".join(f"{value!r}D" for value in centroid)
    squared_diffs = f"zip_with(point, array({values}), (x, c) -> (x - c) * (x - c))"
    return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's squared ``distance`` and ``cluster`` (lowest id on ties)."""
    candidates = (
        f"struct({_squared_distance(centroid)} AS distance, {cluster} AS cluster)"
        for cluster, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _summarize_clusters(points: DataFrame, assignment: Column, width: int) -> list[Row]:
    """Collect the size, mean, reassignment count and farthest point of each assigned cluster."""
    mean_sql = ", ".join(
        f"round(avg(point[{axis}]), {_DECIMALS})" for axis in range(width)
    )
    return (
        points.withColumn("nearest", assignment)
        .groupBy(col("nearest.cluster").alias("number"))
        .agg(
            expr("count(*) AS size"),
            expr(f"array({mean_sql}) AS mean"),
            expr("count_if(cluster != nearest.cluster) AS newcomers"),
            expr("max(struct(nearest.distance, point)) AS outlier"),
        )
        .collect()
    )


def kmeans(points: DataFrame, clusters: int, width: int, tolerance: float) -> DataFrame:
    """Refine the ``cluster`` assignments of rows whose ``point`` is an array of ``width`` doubles.

    Converges when the fraction of rows closer to another centroid is at most ``tolerance``. An
    empty cluster is reseeded from the farthest point. Returns the rows with their final ``cluster``
    and squared ``distance`` to its centroid. Each iteration runs one aggregation and collects only
    one row per cluster to the driver.
    """
    initial_assignment = expr("struct(0D AS distance, cluster)")
    means = {
        row.number: row.mean
        for row in _summarize_clusters(points, initial_assignment, width)
    }
    assigned, centroids = points, means
    while centroids:
        summary = _summarize_clusters(assigned, _nearest_centroid(centroids), width)
        reassigned_ratio = sum(row.newcomers for row in summary) / sum(
            row.size for row in summary
        )
        outlier = max(row.outlier for row in summary)
        empty_clusters = sorted(set(range(clusters)) - {row.number for row in summary})
        can_reseed = empty_clusters and round(outlier.distance, _DECIMALS) > 0
        if reassigned_ratio <= tolerance and centroids == means and not can_reseed:
            break
        assigned = points.withColumn("cluster", _nearest_centroid(centroids)["cluster"])
        means = {row.number: row.mean for row in summary}
        centroids = {**means, empty_clusters[0]: outlier.point} if can_reseed else means

    distances = (
        f"if(cluster = {n}, {_squared_distance(mean)}, NULL)"
        for n, mean in means.items()
    )
    return assigned.withColumn(
        "distance", expr(f"coalesce({', '.join([*distances, '0D'])})")
    )
