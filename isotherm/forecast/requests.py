"""Batch forecasts for a table of requests, each with its own location and date."""

from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import (
    forecast_columns,
    merge_aggregates,
    apply_kernel,
    apply_hour_kernel,
)
from isotherm.functions.calendar import Period, date_literal
from isotherm.functions.fields import finite_or_null, to_date
from isotherm.functions.geo import distance_km
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import (
    get_time_column,
    filter_valid_readings,
    filter_valid_times,
)
from isotherm.operators.stations import get_stations_with_coordinates

_TARGET_COLUMNS = ["target_lat", "target_lon", "target_date"]
# At four aggregate expressions per day, this stays within Spark's 100-field limit for whole-stage codegen.
_DAYS_PER_SCAN = 24


def forecast_requests(
    temperatures: DataFrame,
    register: DataFrame,
    requests: DataFrame,
    hours: tuple[int, ...] = DEFAULT_TARGET.hours,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Forecast ``sum_c`` and ``product_c`` per ``request_id`` and hour.

    Forecasts are null for requests with no coordinates, no valid date or no history.

    Each scan aggregates the readings for up to 24 requested days before the join to the requests, so additional
    locations on the same day add no per-reading cost. Duplicate requests are computed only once.
    """
    hours_target = Target(hours=hours)
    parsed_requests = requests.withColumn(
        "target_date", F.col("target_date").cast("string")
    ).select(
        "request_id",
        finite_or_null("latitude").alias("target_lat"),
        finite_or_null("longitude").alias("target_lon"),
        to_date("target_date").alias("target_date"),
    )
    targets = parsed_requests.select(*_TARGET_COLUMNS).dropna().distinct()

    profiles = _build_daily_profiles(temperatures, targets, bandwidths).join(
        get_stations_with_coordinates(register), "station_id"
    )
    km = distance_km(
        F.col("latitude"), F.col("longitude"), F.col("target_lat"), F.col("target_lon")
    )
    distance_weighted = apply_kernel(
        lookup_join(profiles, targets, ["target_date"]), bandwidths.distance_kernel(km)
    )
    hourly = merge_aggregates(
        apply_hour_kernel(
            merge_aggregates(distance_weighted, *_TARGET_COLUMNS, "obs_sec"),
            hours_target,
            bandwidths,
        ),
        *_TARGET_COLUMNS,
        "target_hour",
    )

    request_hours = parsed_requests.select("*", hours_target.each_hour())
    return request_hours.join(hourly, [*_TARGET_COLUMNS, "target_hour"], "left").select(
        "request_id", "target_hour", *forecast_columns()
    )


def _build_daily_profiles(
    temperatures: DataFrame, targets: DataFrame, bandwidths: Bandwidths
) -> DataFrame:
    """Build one season-weighted aggregate per station, time of day and requested day.

    The distinct dates are safe to collect to the driver because their number is bounded by the calendar.
    """
    days = [
        row.target_date for row in targets.select("target_date").distinct().collect()
    ] or [date.min]
    batch_profiles = (
        _aggregate_for_days(temperatures, batch, bandwidths)
        for batch in batched(sorted(days), _DAYS_PER_SCAN)
    )
    return filter_valid_times(reduce(DataFrame.unionByName, batch_profiles))


def _aggregate_for_days(
    temperatures: DataFrame, days: tuple[date, ...], bandwidths: Bandwidths
) -> DataFrame:
    """Aggregate the readings for all ``days`` in one pass, using per-day columns to avoid duplicating rows.

    Each day's kernel is null for readings on or after that day.
    """

    def build_struct_sql(day: date, kernel_col: str) -> str:
        weight_exprs = (
            f"sum({kernel_col}) AS {prefix}_w, sum({kernel_col} * temp_c) AS {prefix}_wt"
            for prefix in ("sum", "product")
        )
        total_expr = f"sum(nvl2({kernel_col}, temp_c, NULL)) AS total"
        return f"struct(DATE '{day}' AS target_date, count({kernel_col}) AS n, {total_expr}, {', '.join(weight_exprs)})"

    kernels = {
        f"kernel{i}": F.when(F.col("obs_date") < day, bandwidths.season_kernel(day))
        for i, day in enumerate(map(date_literal, days))
    }
    history = filter_valid_readings(
        temperatures, period=Period(last=days[-1])
    ).withColumns(kernels)
    group_keys = "station_id", get_time_column(temperatures)
    aggregates = history.groupBy(*group_keys).agg(
        F.expr(f"array({', '.join(map(build_struct_sql, days, kernels))}) AS tallies")
    )
    return aggregates.select(*group_keys, F.inline("tallies")).filter("n > 0")
