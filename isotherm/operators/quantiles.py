"""Exact weighted quantiles without sorting any group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.joins import lookup_join
from isotherm.workspace import checkpoint

# Allows for floating-point error when the cumulative weight should exactly reach the target fraction.
_TOLERANCE = 1e-12


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    num_buckets: int = 4096,
) -> DataFrame:
    """Return the ``quantile`` per group and ``share``: the lowest ``value`` whose weighted CDF reaches that share.

    Each pass builds a histogram of the current search range and keeps the bucket in which the cumulative ``weight``
    crosses the target, until that bucket contains a single value. Temperature readings with one decimal place need
    one pass. ``df`` is scanned in every pass, so it should be cached or checkpointed.
    """
    ranges = df.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("total"),
    )
    ranges = ranges.withColumn(
        "share", F.explode(F.lit([float(probability) for probability in probabilities]))
    )
    ranges = checkpoint(
        ranges.withColumn(
            "needed", F.col("total") * (F.col("share") - _TOLERANCE)
        ).drop("total")
    )
    while not ranges.filter(F.col("low") < F.col("high")).isEmpty():
        ranges = checkpoint(_narrow_search_ranges(df, ranges, list(keys), num_buckets))
    return ranges.select(*keys, "share", F.col("low").alias("quantile"))


def _narrow_search_ranges(
    df: DataFrame, ranges: DataFrame, keys: list[str], num_buckets: int
) -> DataFrame:
    # Halve before subtracting to avoid overflow. The maximum gets its own bucket, so every pass makes progress.
    bucket = F.expr(
        f"if(value = high, -1, floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {num_buckets}))"
    )
    histogram = (
        lookup_join(df, ranges, keys)
        .filter("value BETWEEN low AND high")
        .groupBy(*keys, "share", "needed", bucket)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("weight"),
        )
    )
    window = Window.partitionBy(*keys, "share").orderBy("low")
    preceding_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        histogram.withColumn("below", preceding_weight)
        .filter("below IS NULL OR below < needed")
        .groupBy(*keys, "share")
        .agg(
            F.expr("max(low) AS low"),
            F.expr("max(high) AS high"),
            F.expr("min(needed - nvl(below, 0)) AS needed"),
        )
    )
