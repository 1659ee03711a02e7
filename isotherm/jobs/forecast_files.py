"""Generate two forecast files from raw temperature and station files."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from isotherm.errors import RejectedInputError
from isotherm.forecast.point import PointForecast, forecast_from_profiles
from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import aggregate_readings
from isotherm.functions.calendar import date_literal
from isotherm.sinks.folders import publishing
from isotherm.sinks.text import write_single_file
from isotherm.sources import files, layouts
from isotherm.workspace import checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileForecast(PointForecast):
    """Forecast result whose ``hourly`` also includes each hour's ``line_no`` in the output files."""

    n_malformed: int


def run_forecast_from_files(
    spark: SparkSession,
    temperature_files: str,
    station_files: str,
    output: str,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    *,
    strict: bool = False,
) -> FileForecast:
    """Forecast ``target`` and write ``hour;degrees`` lines to ``sum`` and ``product`` in the new directory ``output``.

    Coordinates come from the last line for each station. Malformed readings and readings from unknown stations are
    counted and logged; with ``strict`` they raise an error and nothing is written. The temperature files are read once.
    """
    with publishing(spark, output) as staging_dir:
        readings = files.read_temperatures(spark, temperature_files).withColumn(
            "malformed",
            F.expr(
                "station_id IS NULL OR obs_date IS NULL OR obs_sec IS NULL OR temp_c IS NULL"
            ),
        )
        target_date = date_literal(target.day)
        filtered_df = readings.filter(
            F.col("malformed") | (F.col("obs_date") < target_date)
        )
        profiles = checkpoint(
            aggregate_readings(
                filtered_df,
                [bandwidths.season_kernel(target_date)],
                "station_id",
                "obs_sec",
                "malformed",
            )
        )
        n_malformed = profiles.filter("malformed").agg(F.sum("n")).first()[0] or 0
        if n_malformed:
            if strict:
                raise RejectedInputError(
                    f"{n_malformed} lines of {temperature_files} are malformed"
                )
            logger.warning("left out %d malformed readings", n_malformed)

        station_register = files.read_register(
            spark, station_files, layouts.STATION_COORDINATES
        )
        forecast = forecast_from_profiles(
            profiles.filter("NOT malformed"),
            station_register,
            target,
            bandwidths,
            strict=strict,
        )
        line_no = F.array_position(
            F.lit(list(target.hours)), F.col("target_hour")
        ).cast("int")
        hourly = checkpoint(
            forecast.hourly.withColumn("line_no", line_no).orderBy("line_no")
        )
        for kernel in ("sum", "product"):
            write_single_file(
                hourly.select("target_hour", f"{kernel}_c"), f"{staging_dir}/{kernel}"
            )
    return FileForecast(
        hourly, forecast.n_unknown_station, forecast.n_without_coordinates, n_malformed
    )
