"""Locations and dates of annual temperature extremes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import Period, year_of
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.stations import get_latest_entries
from isotherm.reports.defaults import CLIMATE_PERIOD


def yearly_extremes_with_location(
    temperatures: DataFrame, stations: DataFrame, period: Period = CLIMATE_PERIOD
) -> DataFrame:
    """Return every station and date that recorded a year's highest (``kind`` max) or lowest (min) temperature.

    One scan computes the extremes and a second finds the matching readings, which avoids a sort and keeps all ties.
    Stations missing from ``stations`` are included with a null name.
    """
    readings = filter_valid_readings(temperatures, period=period).select(
        year_of(), "station_id", "obs_date", "temp_c"
    )
    extremes = (
        readings.groupBy("year")
        .agg(F.max("temp_c").alias("max"), F.min("temp_c").alias("min"))
        .unpivot("year", ["max", "min"], "kind", "temp_c")
    )
    # Safe to broadcast: there are only two rows per year.
    extreme_readings = readings.join(
        F.broadcast(extremes), ["year", "temp_c"]
    ).distinct()
    enriched = extreme_readings.join(
        get_latest_entries(stations, "station_name"), "station_id", "left"
    )
    return enriched.select(
        "year", "kind", "station_id", "obs_date", "temp_c", "station_name"
    )
