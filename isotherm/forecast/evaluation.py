"""Evaluate forecasts against observations from nearby stations, and tune the bandwidths by grid search."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast.replay import (
    daily_series,
    fold_history_dates,
    expand_to_target_dates,
)
from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import append_null_row
from isotherm.functions.calendar import (
    SECONDS_PER_HOUR,
    Period,
    time_of_day_distance_hours,
    seasonal_distance_days,
)
from isotherm.functions.kernels import gaussian
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import (
    get_time_column,
    filter_valid_readings,
    filter_valid_times,
)
from isotherm.operators.stations import get_stations_with_coordinates
from isotherm.workspace import checkpoint

NEARBY_KM = 50.0
# Default candidate bandwidths for the grid search.
DISTANCE_BANDWIDTHS_KM = (250, 500, 1000)
SEASON_BANDWIDTHS_DAYS = (10, 20, 40)
TIME_BANDWIDTHS_HOURS = (2, 4, 8)

_TARGET_TIME_COLUMNS = ["target_date", "target_hour"]
_BANDWIDTH_COLUMNS = ["h_km", "h_days", "h_hours"]

# Maps each combination of bandwidths applied so far to the suffix of its ``w...`` and ``wt...`` columns.
Variants = Mapping[tuple[float, ...], str]


def backtest(
    temperatures: DataFrame,
    register: DataFrame,
    days: Period = DEFAULT_TARGET.year,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    nearby_km: float = NEARBY_KM,
) -> DataFrame:
    """Compute the forecast bias, MAE and RMSE per ``kernel`` (sum or product) and hour.

    The test set is every reading in ``days`` taken exactly at a target hour within ``nearby_km`` of the target.
    """
    forecasts = (
        daily_series(temperatures, register, days, target, bandwidths)
        .withColumnsRenamed({"sum_c": "sum", "product_c": "product"})
        .unpivot(_TARGET_TIME_COLUMNS, ["sum", "product"], "kernel", "forecast_c")
        .dropna()
    )
    test_readings = _select_test_readings(
        temperatures, register, days, target, nearby_km
    )
    error = F.col("forecast_c") - F.col("temp_c")
    return (
        lookup_join(test_readings, checkpoint(forecasts), _TARGET_TIME_COLUMNS)
        .groupBy("kernel", "target_hour")
        .agg(
            F.count("*").alias("n_tests"),
            F.avg(error).alias("bias_c"),
            F.avg(F.abs(error)).alias("mae_c"),
            F.sqrt(F.avg(error * error)).alias("rmse_c"),
        )
    )


def search_bandwidths(
    temperatures: DataFrame,
    register: DataFrame,
    days: Period = DEFAULT_TARGET.year,
    target: Target = DEFAULT_TARGET,
    km_candidates: Sequence[float] = DISTANCE_BANDWIDTHS_KM,
    day_candidates: Sequence[float] = SEASON_BANDWIDTHS_DAYS,
    hour_candidates: Sequence[float] = TIME_BANDWIDTHS_HOURS,
    nearby_km: float = NEARBY_KM,
) -> DataFrame:
    """Compute the product kernel's ``rmse_c`` on the :func:`backtest` test set for every bandwidth combination.

    All combinations share one scan of the history. They are stored as columns rather than rows, and each kernel
    adds its columns only after the previous aggregations have reduced the row count.
    """
    distance_kernels = [
        gaussian(target.distance(), km).alias(f"k_dist{i}")
        for i, km in enumerate(km_candidates)
    ]
    stations = get_stations_with_coordinates(register).select(
        "station_id", *distance_kernels
    )
    sums = fold_history_dates(temperatures, stations, days).withColumns(
        {"w": F.lit(1.0), "wt": F.col("temp_c")}
    )

    kernels = {km: F.col(f"k_dist{i}") for i, km in enumerate(km_candidates)}
    sums, variants = _apply_kernels_to_variants(
        sums, {(): ""}, kernels, ["obs_date", get_time_column(sums)]
    )

    sums = filter_valid_times(sums).select("*", target.each_hour())
    kernels = {
        bandwidth: gaussian(
            time_of_day_distance_hours(F.col("obs_sec"), F.col("target_hour")),
            bandwidth,
        )
        for bandwidth in hour_candidates
    }
    sums, variants = _apply_kernels_to_variants(
        sums, variants, kernels, ["obs_date", "target_hour"]
    )

    kernels = {
        bandwidth: gaussian(
            seasonal_distance_days(F.col("obs_date"), F.col("target_date")), bandwidth
        )
        for bandwidth in day_candidates
    }
    sums, variants = _apply_kernels_to_variants(
        expand_to_target_dates(sums, days), variants, kernels, _TARGET_TIME_COLUMNS
    )

    return _score_variants(
        sums,
        variants,
        _select_test_readings(temperatures, register, days, target, nearby_km),
    )


def save_best_bandwidths(scores: DataFrame, path: str) -> None:
    """Write the lowest-RMSE combination to the new directory ``path``. The output is empty if nothing was scored."""
    scores.dropna(subset="rmse_c").orderBy("rmse_c", *_BANDWIDTH_COLUMNS).limit(
        1
    ).write.json(path)


def load_bandwidths(spark: SparkSession, path: str) -> Bandwidths:
    """Load the bandwidths written by :func:`save_best_bandwidths`."""
    best = (
        spark.read.schema("h_km double, h_days double, h_hours double")
        .json(path)
        .first()
    )
    if best is None:
        raise ValueError(
            f"{path} holds no bandwidths, because its search found no test readings"
        )
    return Bandwidths(*best)


def _select_test_readings(
    temperatures: DataFrame,
    register: DataFrame,
    days: Period,
    target: Target,
    nearby_km: float,
) -> DataFrame:
    nearby_stations = (
        get_stations_with_coordinates(register)
        .filter(target.distance() <= nearby_km)
        .select("station_id")
    )
    readings = lookup_join(
        filter_valid_times(filter_valid_readings(temperatures, period=days)),
        nearby_stations,
        ["station_id"],
        "left_semi",
    )
    return readings.filter(
        F.col("obs_sec").isin([hour * SECONDS_PER_HOUR for hour in target.hours])
    ).select(
        F.col("obs_date").alias("target_date"),
        (F.col("obs_sec") / SECONDS_PER_HOUR).cast("int").alias("target_hour"),
        "temp_c",
    )


def _apply_kernels_to_variants(
    sums: DataFrame,
    variants: Variants,
    kernels: Mapping[float, Column],
    group_keys: list[str],
) -> tuple[DataFrame, Variants]:
    """Apply each of ``kernels`` to each variant and sum by ``group_keys``."""
    expanded_variants, agg_exprs = {}, []
    for combination, suffix in variants.items():
        for i, bandwidth in enumerate(kernels):
            expanded_variants[(*combination, bandwidth)] = f"{suffix}_{i}"
            agg_exprs += [
                F.expr(f"sum(k{i} * {prefix}{suffix}) AS {prefix}{suffix}_{i}")
                for prefix in ("w", "wt")
            ]
    with_kernels = sums.withColumns(
        {f"k{i}": kernel for i, kernel in enumerate(kernels.values())}
    )
    return with_kernels.groupBy(*group_keys).agg(*agg_exprs), expanded_variants


def _score_variants(
    sums: DataFrame, variants: Variants, test_readings: DataFrame
) -> DataFrame:
    """Compute the RMSE of each variant.

    Test readings with the same date and hour share a forecast, so their squared error can be derived from their
    count, mean and variance.
    """
    observed_stats = test_readings.groupBy(*_TARGET_TIME_COLUMNS).agg(
        F.count("*").alias("n"),
        F.avg("temp_c").alias("mean_c"),
        F.var_pop("temp_c").alias("variance"),
    )
    joined = append_null_row(sums.join(observed_stats, _TARGET_TIME_COLUMNS))
    variant_structs = ", ".join(
        f"struct({_to_sql_literal(km)} AS h_km, {_to_sql_literal(days)} AS h_days, {_to_sql_literal(hours)} AS h_hours, "
        f"try_divide(wt{suffix}, w{suffix}) - mean_c AS bias)"
        for (km, hours, days), suffix in variants.items()
    )
    n_tests = F.sum(F.when(F.isnotnull("bias"), F.col("n")).otherwise(0))
    squared_error = F.sum(F.expr("n * (bias * bias + variance)"))
    return (
        joined.selectExpr("n", "variance", f"inline(array({variant_structs}))")
        .groupBy(*_BANDWIDTH_COLUMNS)
        .agg(
            n_tests.alias("n_tests"),
            F.sqrt(F.try_divide(squared_error, n_tests)).alias("rmse_c"),
        )
    )


def _to_sql_literal(bandwidth: float) -> str:
    """Format ``bandwidth`` as a SQL integer or double literal, matching its Python type."""
    return str(bandwidth) if isinstance(bandwidth, int) else f"{bandwidth}D"
