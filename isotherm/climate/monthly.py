"""Station-month analyses: normals, anomalies, trends, gridded means and a network-wide time series.

All analyses start from each station's monthly means, so stations are weighted equally regardless of their reporting
frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import Period
from isotherm.functions.expressions import double_array
from isotherm.network.sites import cluster_stations_into_sites
from isotherm.operators.stations import (
    filter_by_region,
    get_stations_with_valid_coordinates,
)
from isotherm.operators.summaries import monthly_means
from isotherm.reports.defaults import CLIMATE_PERIOD, MEANS_PERIOD
from isotherm.workspace import checkpoint


def climate_normals(
    temperatures: DataFrame, period: Period = MEANS_PERIOD
) -> DataFrame:
    """Compute the mean and sample standard deviation of monthly means per station and calendar month."""
    return (
        monthly_means(temperatures, period)
        .groupBy("station_id", "month")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("mean_temp_c").alias("normal_c"),
            F.stddev_samp("mean_temp_c").alias("stddev_c"),
        )
    )


def region_anomalies(
    temperatures: DataFrame, region: DataFrame, period: Period = MEANS_PERIOD
) -> DataFrame:
    """Compute the region's mean monthly anomaly, relative to each station's normal for that calendar month."""
    normal = F.avg("mean_temp_c").over(Window.partitionBy("station_id", "month"))
    return (
        monthly_means(filter_by_region(temperatures, region), period)
        .withColumn("anomaly_c", F.col("mean_temp_c") - normal)
        .groupBy("year", "month")
        .agg(F.count("*").alias("n_stations"), F.avg("anomaly_c").alias("anomaly_c"))
    )


def warming_trends(
    temperatures: DataFrame, period: Period = CLIMATE_PERIOD
) -> DataFrame:
    """Fit each station's linear trend per decade, using a shared slope and one intercept per calendar month.

    This avoids spurious warming when a station shifts from winter to summer reporting. The trend is null unless at
    least one calendar month has data in two different years.
    """
    monthly_stats = (
        monthly_means(temperatures, period)
        .groupBy("station_id", "month")
        .agg(
            F.count("*").alias("n"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_sxy("mean_temp_c", "year").alias("covariation"),
            F.regr_sxx("mean_temp_c", "year").alias("variation"),
        )
    )
    return monthly_stats.groupBy("station_id").agg(
        F.sum("n").alias("n_months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        (10 * F.try_divide(F.sum("covariation"), F.sum("variation"))).alias(
            "trend_c_per_decade"
        ),
    )


def gridded_means(temperatures: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the stations' monthly means per one-degree grid cell and month."""
    cells = get_stations_with_valid_coordinates(stations).select(
        "station_id",
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    )
    return (
        monthly_means(temperatures)
        .join(cells, "station_id")
        .groupBy("cell_lat", "cell_lon", "year", "month")
        .agg(
            F.count("*").alias("n_stations"), F.avg("mean_temp_c").alias("mean_temp_c")
        )
    )


def site_means(temperatures: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute monthly means per site, merging series whose station ID changed after a short-distance relocation."""
    return (
        monthly_means(temperatures)
        .join(
            cluster_stations_into_sites(stations).select("station_id", "site_id"),
            "station_id",
        )
        .groupBy("site_id", "year", "month")
        .agg(
            F.count("*").alias("n_stations"), F.avg("mean_temp_c").alias("mean_temp_c")
        )
    )


def network_series(
    temperatures: DataFrame, period: Period = CLIMATE_PERIOD, n_iterations: int = 10
) -> DataFrame:
    """Estimate a network-wide monthly series, correcting for bias from warm or cold stations opening and closing.

    Each monthly mean is modelled as the month's ``level_c`` plus a station offset. Offsets start at 0, and the fit
    alternates between levels and offsets. Each station's months are collected into one row and the levels into one
    array, both bounded by the number of months in ``period``, so each iteration scans the station data without
    shuffling it.
    """
    first_year = period.first.year
    entry = F.struct(
        F.expr(f"(year - {first_year}) * 12 + month - 1 AS slot"),
        F.col("mean_temp_c").alias("mean"),
    )
    means = (
        monthly_means(temperatures, period)
        .groupBy("station_id")
        .agg(F.collect_list(entry).alias("means"))
    )
    station_means = checkpoint(means.select("means"))

    series = _fit_levels(station_means, F.lit(0.0))
    for _ in range(n_iterations - 1):
        level_by_slot = dict(series.select("slot", "level_c").collect())
        levels = double_array(
            [
                level_by_slot.get(slot, 0.0)
                for slot in range(max(level_by_slot, default=0) + 1)
            ]
        )
        series = _fit_levels(station_means, _station_offset(levels))
    return series.selectExpr(
        f"int(slot DIV 12) + {first_year} AS year",
        "slot % 12 + 1 AS month",
        "n_stations",
        "plain_mean_c",
        "level_c",
    )


def _station_offset(levels: Column) -> Column:
    residual_sum = F.aggregate(
        "means",
        F.lit(0.0),
        lambda acc, entry: acc + (entry["mean"] - levels[entry["slot"]]),
    )
    return residual_sum / F.size("means")


def _fit_levels(station_means: DataFrame, offset: Column) -> DataFrame:
    return (
        station_means.withColumn("offset", offset)
        .selectExpr("offset", "inline(means)")
        .groupBy("slot")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n_stations",
                    "avg(mean) AS plain_mean_c",
                    "avg(mean - offset) AS level_c",
                ),
            )
        )
    )
