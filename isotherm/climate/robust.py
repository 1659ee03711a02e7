"""Outlier-robust statistics and sketch-based approximate aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import Period, month_of, year_of
from isotherm.operators.clipping import compute_sigma_clipped_means
from isotherm.operators.readings import (
    filter_above,
    filter_valid_dates,
    filter_with_station_id,
    filter_valid_readings,
)
from isotherm.reports.defaults import CLIMATE_PERIOD, WARM_C

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def clipped_station_means(
    temperatures: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Compute the mean per station and calendar month after iterative sigma clipping at ``deviations`` sigmas."""
    readings = filter_valid_readings(temperatures).select(
        "station_id", month_of(), F.col("temp_c").alias("value")
    )
    means = compute_sigma_clipped_means(readings, ["station_id", "month"], deviations)
    return means.withColumnsRenamed({"n_start": "n_readings", "mean": "mean_temp_c"})


def temperature_percentiles(
    temperatures: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles per station and calendar month.

    Each percentile is an observed value with a relative rank error of at most ``rank_error``. Merging bounded-size
    sketches avoids sorting each group.
    """
    percentiles = F.percentile_approx(
        "temp_c", [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    return (
        filter_valid_readings(temperatures)
        .groupBy("station_id", month_of())
        .agg(F.count("*").alias("n_readings"), percentiles.alias("levels"))
        .selectExpr(
            "* EXCEPT (levels)",
            "levels[0] AS p05_c",
            "levels[1] AS p50_c",
            "levels[2] AS p95_c",
        )
    )


def approx_warm_stations(
    temperatures: DataFrame, period: Period = CLIMATE_PERIOD, threshold: float = WARM_C
) -> DataFrame:
    """Count readings above ``threshold`` and estimate their distinct stations per month and year.

    Periods are labelled ``yyyy-MM`` or ``yyyy``. Each reading is added to one monthly HyperLogLog sketch; each yearly
    sketch is the union of its monthly sketches.
    """
    monthly_sketches = (
        filter_valid_dates(
            filter_with_station_id(filter_above(temperatures, threshold)), period
        )
        .groupBy(year_of(), month_of())
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg("station_id", _SKETCH_BITS).alias("stations"),
        )
    )
    period_labels = F.array(
        F.format_string("%04d-%02d", "year", "month"), F.format_string("%04d", "year")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(period_labels))
        .groupBy("period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        )
    )
