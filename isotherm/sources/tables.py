"""Read the Parquet tables of a station network, each stored as ``<data_dir>/<name>.parquet``.

Schemas are explicit, so opening a table triggers no Spark job and a type mismatch fails instead of changing results.
"""

from pyspark.sql import DataFrame, SparkSession

_READING = (
    "station_id bigint, obs_date string, obs_time string, {} double, quality string"
)
_STATION = (
    "station_id bigint, station_name string, measurement_height double, latitude double, longitude double, "
    "readings_from string, readings_to string, elevation double"
)
_LINE = "line_id bigint, file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "temperature_readings": _READING.format("temp_c"),
    "precipitation_readings": _READING.format("precip_mm"),
    "gauge_readings": _READING.format("precip_mm"),
    "temperature_deliveries": "message_id bigint, received_at timestamp_ntz, "
    + _READING.format("temp_c"),
    "stations": "entry_no bigint, " + _STATION,
    "region_stations": _STATION,
    "forecast_requests": "request_id bigint, latitude double, longitude double, target_date string",
    "temperature_lines": _LINE,
    "precipitation_lines": _LINE,
    "station_lines": _LINE,
    "region_station_lines": _LINE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of the table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(folder)


def temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the temperature archive: one row per reading as reported, with date and time as unparsed strings."""
    return read_table(spark, data_dir, "temperature_readings")


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the precipitation archive. Values are millimetres since the station's previous reading."""
    return read_table(spark, data_dir, "precipitation_readings")


def all_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the precipitation archive and the long-term manual gauge readings."""
    return precipitation(spark, data_dir).unionByName(
        read_table(spark, data_dir, "gauge_readings")
    )


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and corrected temperatures. For a given reading, a higher ``message_id`` is newer."""
    return read_table(spark, data_dir, "temperature_deliveries")


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station register. A station's current entry is the one with the highest ``entry_no``."""
    return read_table(spark, data_dir, "stations")


def region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station list for one region."""
    return read_table(spark, data_dir, "region_stations")
