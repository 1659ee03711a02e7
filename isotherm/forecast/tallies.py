"""Mergeable partial aggregates that summarize any number of readings in six sums.

An aggregate holds the count ``n`` and temperature ``total`` of a group of readings, plus their weight and weighted
temperature under the sum kernel (``sum_w``, ``sum_wt``) and the product kernel (``product_w``, ``product_wt``).
Aggregates are additive, and a kernel that is constant within a group can be applied directly to its aggregate. A
forecast therefore applies one kernel, aggregates out the column that only that kernel needed, and continues with
far fewer rows. The result is exact, and the readings are scanned once for all hours and both weightings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.forecast.settings import Bandwidths, Target
from isotherm.functions.calendar import date_literal
from isotherm.operators.readings import (
    get_time_column,
    filter_valid_dates,
    filter_finite,
    filter_valid_times,
)

SUM_COLUMNS = ("n", "total", "sum_w", "sum_wt", "product_w", "product_wt")


def aggregate_readings(
    readings: DataFrame, kernels: Sequence[Column], *group_keys: str
) -> DataFrame:
    """Aggregate the readings by ``group_keys``, weighted by the initial ``kernels``."""
    kernel_cols = [f"kernel{i}" for i in range(len(kernels))]
    kernel_sum = " + ".join(kernel_cols)
    kernel_product = " * ".join(kernel_cols)
    summands = (
        "1",
        "temp_c",
        kernel_sum,
        f"({kernel_sum}) * temp_c",
        kernel_product,
        f"({kernel_product}) * temp_c",
    )
    agg_exprs = (
        F.expr(f"sum({summand}) AS {name}")
        for name, summand in zip(SUM_COLUMNS, summands)
    )
    return (
        readings.withColumns(dict(zip(kernel_cols, kernels)))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def apply_kernel(aggregates: DataFrame, kernel: Column) -> DataFrame:
    """Update the aggregates, adding ``kernel`` to each reading's sum weight and scaling its product weight by it."""
    return (
        aggregates.withColumn("kernel", kernel)
        .withColumns(
            {
                "sum_w": F.expr("sum_w + kernel * n"),
                "sum_wt": F.expr("sum_wt + kernel * total"),
                "product_w": F.expr("product_w * kernel"),
                "product_wt": F.expr("product_wt * kernel"),
            }
        )
        .drop("kernel")
    )


def merge_aggregates(aggregates: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Merge partial aggregates by ``group_keys``."""
    return aggregates.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def append_null_row(aggregates: DataFrame) -> DataFrame:
    """Append an all-null row, which does not affect any sum.

    Once exploded per target, it ensures that targets with no history still get an output row.
    """
    return aggregates.unionByName(
        aggregates.sparkSession.range(1, numPartitions=1).select(),
        allowMissingColumns=True,
    )


def forecast_columns() -> list[Column]:
    """Return ``sum_c`` and ``product_c`` for an aggregate with all three kernels applied; null if it has no weight."""
    return [
        F.try_divide("sum_wt", "sum_w").alias("sum_c"),
        F.try_divide("product_wt", "product_w").alias("product_c"),
    ]


def apply_hour_kernel(
    aggregates: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Explode each aggregate into one row per ``target_hour`` and apply the time-of-day kernel."""
    return apply_kernel(
        aggregates.select("*", target.each_hour()),
        bandwidths.clock_kernel(F.col("target_hour")),
    )


def build_station_profiles(
    temperatures: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Reduce the target's history to one season-weighted aggregate per station and time of day.

    This needs no join and produces at most 86,400 rows per station, however many readings it has.
    """
    history = filter_valid_dates(filter_finite(temperatures), target.history)
    k_date = bandwidths.season_kernel(date_literal(target.day))
    return filter_valid_times(
        aggregate_readings(history, [k_date], "station_id", get_time_column(history))
    )
