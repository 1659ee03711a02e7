"""Climate regions: k-means clustering of stations by winter and summer temperature."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.readings import filter_valid_readings
from isotherm.workspace import checkpoint

WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)

Centroid = tuple[float, float]


def cluster_climate_regions(
    temperatures: DataFrame, n_clusters: int = 4, tolerance_c: float = 0.02
) -> DataFrame:
    """Assign each station with data for both seasons to the nearest of ``n_clusters`` centroids, numbered from coldest.

    Lloyd's algorithm runs until every centroid is within ``tolerance_c`` of its cluster mean. Unlike in MLlib's
    k-means, no cluster ends up empty: an empty cluster's centroid is moved to the station furthest from its assigned
    centroid. Fewer clusters are returned only if there are fewer than ``n_clusters`` distinct points.
    """
    seasonal_means = checkpoint(compute_seasonal_means(temperatures))
    centroids = _init_centroids(seasonal_means, n_clusters)
    while centroids:
        clusters = (
            _assign_to_nearest_centroid(seasonal_means, centroids)
            .groupBy("cluster_no")
            .agg(
                F.struct(F.avg("winter_c"), F.avg("summer_c")).alias("mean"),
                F.max(F.struct("gap", "winter_c", "summer_c")).alias("furthest"),
            )
            .collect()
        )
        assigned_centroids = [centroids[cluster.cluster_no] for cluster in clusters]
        max_distance, *furthest_point = max(cluster.furthest for cluster in clusters)
        if len(clusters) < n_clusters and max_distance > 0:
            centroids = sorted([*assigned_centroids, tuple(furthest_point)])
        elif any(
            math.dist(centroid, cluster.mean) > tolerance_c
            for centroid, cluster in zip(assigned_centroids, clusters)
        ):
            centroids = sorted(tuple(cluster.mean) for cluster in clusters)
        else:
            centroids = sorted(assigned_centroids)
            break
    return _assign_to_nearest_centroid(seasonal_means, centroids or [(0.0, 0.0)]).drop(
        "gap"
    )


def compute_seasonal_means(temperatures: DataFrame) -> DataFrame:
    """Return the mean ``winter_c`` and ``summer_c`` for each station with readings in both seasons."""

    def average_over_months(months: tuple[int, ...]):
        return F.avg(F.when(F.month("obs_date").isin(*months), F.col("temp_c")))

    mean_exprs = (
        average_over_months(WINTER_MONTHS).alias("winter_c"),
        average_over_months(SUMMER_MONTHS).alias("summer_c"),
    )
    return (
        filter_valid_readings(temperatures)
        .groupBy("station_id")
        .agg(*mean_exprs)
        .dropna()
    )


def _init_centroids(seasonal_means: DataFrame, n_clusters: int) -> list[Centroid]:
    """Seed centroids at evenly spaced quantiles. Winter and summer means correlate, so this starts near convergence."""
    probabilities = [(i + 0.5) / n_clusters for i in range(n_clusters)]
    return sorted(
        set(
            zip(
                *seasonal_means.approxQuantile(
                    ["winter_c", "summer_c"], probabilities, 0.001
                )
            )
        )
    )


def _assign_to_nearest_centroid(
    seasonal_means: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    candidates_sql = ", ".join(
        f"struct(hypot(winter_c - ({winter}D), summer_c - ({summer}D)) AS gap, {cluster_no} AS cluster_no, "
        f"{winter}D AS centre_winter_c, {summer}D AS centre_summer_c)"
        for cluster_no, (winter, summer) in enumerate(centroids)
    )
    return seasonal_means.withColumn(
        "nearest", F.expr(f"array_min(array({candidates_sql}))")
    ).select(*seasonal_means.columns, "nearest.*")
