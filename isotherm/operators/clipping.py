"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import lookup_join
from isotherm.workspace import checkpoint_and_reset_stats, checkpoint

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_MARGIN = 1e-6


def compute_sigma_clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    n_sigma: float = 3.0,
    max_packed_values: int = 10_000,
) -> DataFrame:
    """Return ``n_start`` (input rows) and the clipped ``n_kept`` and ``mean`` of ``value`` per non-null ``keys`` group.

    Each iteration drops values more than ``n_sigma`` population standard deviations from the mean of the remaining
    values. Groups are first aggregated into histograms. A group with up to ``max_packed_values`` distinct values is
    packed into one row and clipped in a UDF; larger groups stay distributed and need a Spark job per iteration.
    """
    if n_sigma < 1:
        raise ValueError(
            "clipping within one standard deviation could discard a whole group"
        )
    keys = list(keys)
    histogram = checkpoint(df.groupBy(*keys, "value").agg(F.count("*").alias("n")))
    large_groups = checkpoint(
        histogram.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_packed_values)
        .select(*keys)
    )
    if large_groups.isEmpty():
        return _clip_packed(histogram, keys, n_sigma)
    packed = _clip_packed(
        lookup_join(histogram, large_groups, keys, "left_anti"), keys, n_sigma
    )
    return packed.unionByName(
        _clip_distributed(
            lookup_join(histogram, large_groups, keys, "left_semi"), keys, n_sigma
        )
    )


def _clip_packed(histogram: DataFrame, keys: list[str], n_sigma: float) -> DataFrame:
    # Nested so that the UDF is pickled by value and executors do not need this package installed.
    @F.arrow_udf("n_kept bigint, mean double")
    def clip(bins: pa.Array) -> pa.Array:
        group_ids = bins.value_parent_indices().to_numpy()
        values, counts = (column.to_numpy() for column in bins.flatten().flatten())
        while True:
            group_sizes = np.bincount(group_ids, counts)
            means = np.bincount(group_ids, counts * values) / group_sizes
            deviations = np.abs(values - means[group_ids])
            thresholds = (
                n_sigma
                * np.sqrt(np.bincount(group_ids, counts * deviations**2) / group_sizes)
                + _MARGIN
            )
            is_outlier = deviations > thresholds[group_ids]
            if not is_outlier.any():
                return pa.StructArray.from_arrays(
                    [group_sizes.astype(np.int64), means], ["n_kept", "mean"]
                )
            group_ids = group_ids[~is_outlier]
            values = values[~is_outlier]
            counts = counts[~is_outlier]

    clipped = clip(F.collect_list(F.struct("value", "n"))).alias("clipped")
    return (
        histogram.groupBy(*keys)
        .agg(F.sum("n").alias("n_start"), clipped)
        .select(*keys, "n_start", "clipped.*")
    )


def _clip_distributed(
    histogram: DataFrame, keys: list[str], n_sigma: float
) -> DataFrame:
    def is_inlier(column: str) -> Column:
        return (
            F.abs(F.col(column) - F.col("mean"))
            <= n_sigma * F.sqrt("variance") + _MARGIN
        )

    active = checkpoint(histogram)
    initial_counts = active.groupBy(*keys).agg(F.sum("n").alias("n_start"))
    converged = []
    while not active.isEmpty():
        means = checkpoint(
            active.groupBy(*keys).agg(F.expr("sum(n * value) / sum(n) AS mean"))
        )
        moments = checkpoint(
            lookup_join(active, means, keys)
            .groupBy(*keys, "mean")
            .agg(
                F.sum("n").alias("n_kept"),
                F.expr("sum(n * pow(value - mean, 2)) / sum(n) AS variance"),
                F.expr("max_by(value, abs(value - mean)) AS furthest"),
            )
        )
        converged.append(
            moments.filter(is_inlier("furthest")).select(*keys, "n_kept", "mean")
        )
        unconverged = lookup_join(active, moments.filter(~is_inlier("furthest")), keys)
        active = checkpoint_and_reset_stats(
            unconverged.filter(is_inlier("value")).select(*histogram.columns)
        )
    return initial_counts.join(reduce(DataFrame.unionByName, converged), keys)
