"""Hourly forecast for a single location and day."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.errors import RejectedInputError
from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import (
    forecast_columns,
    merge_aggregates,
    build_station_profiles,
    apply_kernel,
    apply_hour_kernel,
    append_null_row,
)
from isotherm.operators.stations import get_station_coordinates
from isotherm.workspace import checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PointForecast:
    """An hourly forecast with counts of excluded readings.

    ``hourly`` has the columns ``target_hour``, ``n_history``, ``sum_c`` and ``product_c``. The counts cover
    otherwise valid readings whose station is missing from the register or has no coordinates.
    """

    hourly: DataFrame
    n_unknown_station: int
    n_without_coordinates: int


def forecast_point(
    temperatures: DataFrame,
    register: DataFrame,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    *,
    strict: bool = False,
) -> PointForecast:
    """Forecast every hour of ``target`` from all readings on earlier days, using both sum and product kernels.

    Readings from stations missing from the register are counted and logged, or raise ``RejectedInputError`` if
    ``strict`` is set.
    """
    profiles = build_station_profiles(temperatures, target, bandwidths)
    return forecast_from_profiles(profiles, register, target, bandwidths, strict=strict)


def forecast_from_profiles(
    profiles: DataFrame,
    register: DataFrame,
    target: Target,
    bandwidths: Bandwidths,
    *,
    strict: bool = False,
) -> PointForecast:
    """Compute a forecast from season-weighted aggregates per ``station_id`` and ``obs_sec``."""
    stations = get_station_coordinates(register).select(
        "station_id", target.distance().alias("km"), F.lit(True).alias("known")
    )
    status = (
        F.when(F.isnull("known"), "unknown")
        .when(F.isnull("km"), "unplaced")
        .otherwise("used")
        .alias("status")
    )
    distance_weighted = apply_kernel(
        profiles.join(stations, "station_id", "left"),
        bandwidths.distance_kernel(F.col("km")),
    )
    by_time = checkpoint(merge_aggregates(distance_weighted, status, "obs_sec"))

    status_counts = dict(by_time.groupBy("status").sum("n").collect())
    n_unknown_station = status_counts.get("unknown", 0)
    n_without_coordinates = status_counts.get("unplaced", 0)
    if strict and n_unknown_station:
        raise RejectedInputError(
            f"{n_unknown_station} readings come from stations that are not in the register"
        )
    if n_unknown_station or n_without_coordinates:
        logger.warning(
            "left out %d readings of unknown stations and %d without coordinates",
            n_unknown_station,
            n_without_coordinates,
        )
    return PointForecast(
        hourly_forecast(by_time.filter(F.col("status") == "used"), target, bandwidths),
        n_unknown_station,
        n_without_coordinates,
    )


def hourly_forecast(
    by_time: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Compute hourly forecasts from season- and distance-weighted aggregates per ``obs_sec``.

    Returns a row for every target hour, even if there is no history.
    """
    aggregates = apply_hour_kernel(append_null_row(by_time), target, bandwidths)
    return merge_aggregates(aggregates, "target_hour").select(
        "target_hour", F.zeroifnull("n").alias("n_history"), *forecast_columns()
    )
