"""Forecast diagnostics: per-reading and per-station weights, and the spread of the weighted history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import (
    merge_aggregates,
    build_station_profiles,
    apply_hour_kernel,
)
from isotherm.functions.calendar import (
    time_of_day_distance_hours,
    date_literal,
    seasonal_distance_days,
)
from isotherm.operators.joins import lookup_join
from isotherm.operators.quantiles import compute_weighted_quantiles
from isotherm.operators.readings import (
    get_time_column,
    filter_valid_readings,
    filter_valid_times,
)
from isotherm.operators.stations import get_station_coordinates
from isotherm.workspace import checkpoint


def station_kernels(
    register: DataFrame,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Return each station's ``distance_km`` to the target and kernel ``k_dist``; null if coordinates are missing."""
    distances = get_station_coordinates(register).select(
        "station_id", target.distance().alias("distance_km")
    )
    return distances.withColumn(
        "k_dist", bandwidths.distance_kernel(F.col("distance_km"))
    )


def reading_weights(
    temperatures: DataFrame,
    register: DataFrame,
    hour: int = 0,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Return each historical reading with its time gaps, three kernels, and sum and product weights for ``hour``."""
    with_kernels = filter_valid_times(
        _weighted_history(temperatures, register, target, bandwidths)
    ).select(
        "station_id",
        "obs_date",
        "obs_sec",
        "temp_c",
        seasonal_distance_days(F.col("obs_date"), date_literal(target.day)).alias(
            "day_gap"
        ),
        time_of_day_distance_hours(F.col("obs_sec"), F.lit(hour)).alias("hour_gap"),
        "k_date",
        "k_dist",
        bandwidths.clock_kernel(F.lit(hour)).alias("k_time"),
    )
    return with_kernels.selectExpr(
        "*",
        "k_date + k_dist + k_time AS w_sum",
        "k_date * k_dist * k_time AS w_product",
    )


def top_stations(
    temperatures: DataFrame,
    register: DataFrame,
    top_n: int = 10,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Return the ``top_n`` stations per hour by share of the product weight, with each station's weighted mean.

    Shares are rounded to nine decimals for ranking, and ties are broken by ascending station id.
    """
    profiles = build_station_profiles(temperatures, target, bandwidths)
    profiles_with_distance = profiles.join(
        station_kernels(register, target, bandwidths).dropna(), "station_id"
    )
    station_weights = checkpoint(
        merge_aggregates(
            apply_hour_kernel(profiles_with_distance, target, bandwidths),
            "station_id",
            "target_hour",
            "k_dist",
        ).select(
            "target_hour",
            "station_id",
            (F.col("k_dist") * F.col("product_w")).alias("weight"),
            F.try_divide("product_wt", "product_w").alias("station_mean_c"),
        )
    )
    # Safe to broadcast: at most 24 rows. Spark also applies the rank limit per input partition before the shuffle.
    hour_totals = F.broadcast(
        station_weights.groupBy("target_hour").agg(F.sum("weight").alias("total"))
    )
    rank_window = Window.partitionBy("target_hour").orderBy(
        F.round("weight_share", 9).desc(), "station_id"
    )
    return (
        station_weights.join(hour_totals, "target_hour")
        .withColumn("weight_share", F.try_divide("weight", "total"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "target_hour", "rank_no", "station_id", "weight_share", "station_mean_c"
        )
    )


def uncertainty(
    temperatures: DataFrame,
    register: DataFrame,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Summarize the product-weighted history for each target hour.

    Returns the mean, standard deviation, 10th and 90th percentiles, and share of the weight below 0 °C.
    """
    history = _weighted_history(temperatures, register, target, bandwidths)
    by_time_and_temp = history.groupBy(get_time_column(history), "temp_c").agg(
        F.expr("sum(k_date * k_dist) AS weight")
    )
    distribution = checkpoint(
        filter_valid_times(by_time_and_temp)
        .select("*", target.each_hour())
        .groupBy("target_hour", F.col("temp_c").alias("value"))
        .agg(
            F.sum(
                F.col("weight") * bandwidths.clock_kernel(F.col("target_hour"))
            ).alias("weight")
        )
        .filter(F.col("weight") > 0)
    )
    # Safe to broadcast: at most 24 rows. Two-pass variance avoids the catastrophic cancellation of a sum of squares.
    means = F.broadcast(
        distribution.groupBy("target_hour").agg(
            F.expr("sum(weight * value) / sum(weight) AS mean")
        )
    )
    moments = (
        distribution.join(means, "target_hour")
        .groupBy("target_hour", F.col("mean").alias("forecast_c"))
        .agg(
            F.expr(
                "sqrt(sum(weight * pow(value - mean, 2)) / sum(weight)) AS spread_c"
            ),
            F.expr("sum(if(value < 0, weight, 0)) / sum(weight) AS frost_chance"),
        )
    )
    percentiles = (
        compute_weighted_quantiles(distribution, ["target_hour"], [0.1, 0.9])
        .groupBy("target_hour")
        .agg(F.min("quantile").alias("p10_c"), F.max("quantile").alias("p90_c"))
    )
    return (
        target.hour_table(register.sparkSession)
        .join(moments.join(percentiles, "target_hour"), "target_hour", "left")
        .select(
            "target_hour", "forecast_c", "spread_c", "p10_c", "p90_c", "frost_chance"
        )
    )


def _weighted_history(
    temperatures: DataFrame, register: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Return the historical readings with ``k_dist`` and ``k_date``. Does not validate the time of day."""
    stations = (
        station_kernels(register, target, bandwidths)
        .dropna()
        .select("station_id", "k_dist")
    )
    history = lookup_join(
        filter_valid_readings(temperatures, period=target.history),
        stations,
        ["station_id"],
    )
    return history.withColumn(
        "k_date", bandwidths.season_kernel(date_literal(target.day))
    )
