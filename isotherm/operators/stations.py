"""Query the station register and a region's station list, both of which may contain duplicate station ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.fields import finite_or_null
from isotherm.functions.geo import is_on_globe
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import filter_with_station_id


def get_latest_entries(register: DataFrame, *columns: str) -> DataFrame:
    """Return one row per station with ``columns`` from its highest ``entry_no``, even if those values are null."""
    latest_values = (F.max_by(column, "entry_no").alias(column) for column in columns)
    return filter_with_station_id(register).groupBy("station_id").agg(*latest_values)


def get_station_coordinates(register: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each station's latest ``latitude``, ``longitude`` and numeric ``extra_columns``, null if not finite."""
    columns = ("latitude", "longitude", *extra_columns)
    return get_latest_entries(register, *columns).withColumns(
        {name: finite_or_null(name) for name in columns}
    )


def get_stations_with_coordinates(
    register: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the stations whose latest entry has a finite latitude and longitude."""
    return get_station_coordinates(register, *extra_columns).dropna(
        subset=["latitude", "longitude"]
    )


def get_stations_with_valid_coordinates(register: DataFrame) -> DataFrame:
    """Return the stations whose latest coordinates are within the valid latitude and longitude ranges."""
    entries = get_latest_entries(register, "latitude", "longitude")
    return entries.filter(is_on_globe(F.col("latitude"), F.col("longitude")))


def filter_by_region(readings: DataFrame, region: DataFrame) -> DataFrame:
    """Keep readings from the stations listed in ``region``. Duplicates in ``region`` do not affect the result."""
    return lookup_join(
        readings, region.select("station_id"), ["station_id"], "left_semi"
    )
