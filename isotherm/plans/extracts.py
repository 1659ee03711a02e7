"""Row-level extracts of the archive for downstream analysis in external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast.settings import DEFAULT_TARGET
from isotherm.functions import fields
from isotherm.functions.calendar import month_of, year_of
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import (
    filter_above,
    filter_valid_dates,
    filter_within_band,
    parse_date_labels,
    filter_finite,
    union_measures,
)
from isotherm.operators.stations import get_station_coordinates, filter_by_region
from isotherm.plans import sql
from isotherm.reports.defaults import CLIMATE_PERIOD, HOT_BAND_C, RANKING_PERIOD, WARM_C
from isotherm.sources import tables

_READING = ("station_id", "obs_date", "obs_time", "temp_c")
_MEASURED = (
    f"SELECT {', '.join(_READING)} FROM {sql.TEMPERATURES} WHERE temp_c IS NOT NULL"
)


def temperatures_for_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finite temperatures with user-friendly column names and without the internal quality flag."""
    return _load_finite_temperatures(spark, data_dir).toDF(
        "station", "day", "time_of_day", "celsius"
    )


TEMPERATURES_FOR_SHARING_SQL = """
SELECT station_id AS station, obs_date AS day, obs_time AS time_of_day, temp_c AS celsius
FROM temperature_readings WHERE isfinite(temp_c)
"""


def temperatures_in_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finite temperatures with Fahrenheit and kelvin columns added."""
    celsius = F.col("temp_c")
    return _load_finite_temperatures(spark, data_dir).withColumns(
        {"temp_f": celsius * 1.8 + 32, "temp_k": celsius + 273.15}
    )


TEMPERATURES_IN_ALL_UNITS_SQL = """
SELECT * EXCLUDE (quality), temp_c * 1.8 + 32 AS temp_f, temp_c + 273.15 AS temp_k
FROM temperature_readings WHERE isfinite(temp_c)
"""


def ranking_period_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures in the ranking period, strictly between 1 January 1950 and 1 January 2014."""
    return filter_valid_dates(
        _load_finite_temperatures(spark, data_dir), RANKING_PERIOD
    )


RANKING_PERIOD_TEMPERATURES_SQL = f"{_MEASURED} AND {sql.IN_RANKING_PERIOD}"


def climate_period_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures from 1950 to 2014 inclusive."""
    return filter_valid_dates(
        _load_finite_temperatures(spark, data_dir), CLIMATE_PERIOD
    )


CLIMATE_PERIOD_TEMPERATURES_SQL = f"{_MEASURED} AND year BETWEEN 1950 AND 2014"


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures observed strictly before the default forecast's target date."""
    return filter_valid_dates(
        _load_finite_temperatures(spark, data_dir), DEFAULT_TARGET.history
    )


FORECAST_HISTORY_SQL = f"{_MEASURED} AND obs_date < DATE '2013-11-05'"


def warm_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a valid date and a temperature above 10 degrees."""
    return filter_valid_dates(
        filter_above(_load_finite_temperatures(spark, data_dir), WARM_C)
    )


WARM_TEMPERATURES_SQL = f"{_MEASURED} AND obs_date IS NOT NULL AND temp_c > 10"


def hot_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a valid date and a temperature strictly between 25 and 30 degrees."""
    return filter_valid_dates(
        filter_within_band(_load_finite_temperatures(spark, data_dir), HOT_BAND_C)
    )


HOT_TEMPERATURES_SQL = (
    f"{_MEASURED} AND obs_date IS NOT NULL AND temp_c > 25 AND temp_c < 30"
)


def temperatures_hottest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort readings with valid dates by descending temperature. The tie-breakers also reduce partition skew."""
    return filter_valid_dates(_load_finite_temperatures(spark, data_dir)).orderBy(
        F.desc("temp_c"), "station_id", "obs_date", "obs_time"
    )


TEMPERATURES_HOTTEST_FIRST_SQL = f"{_MEASURED} AND obs_date IS NOT NULL"


def temperatures_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures with valid dates, adding year and month columns."""
    return filter_valid_dates(_load_finite_temperatures(spark, data_dir)).select(
        "*", year_of(), month_of()
    )


TEMPERATURES_WITH_CALENDAR_SQL = f"""
SELECT {", ".join(_READING)}, year, month FROM {sql.TEMPERATURES} WHERE temp_c IS NOT NULL AND obs_date IS NOT NULL
"""


def temperatures_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures with year, month and ``yyyy-MM`` parsed from the date string, without calendar validation."""
    return parse_date_labels(_load_finite_temperatures(spark, data_dir))


TEMPERATURES_WITH_LABELS_SQL = f"""
SELECT station_id, date_label AS obs_date, obs_time, temp_c, date_label[:4]::INT AS year,
       date_label[6:7]::INT AS month, date_label[:7] AS year_month
FROM {sql.TEMPERATURES} WHERE temp_c IS NOT NULL AND date_label IS NOT NULL
"""


def reported_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its row count and parsed date (null if malformed)."""
    counts = _count_raw_values(spark, data_dir, "obs_date", "date_text")
    return counts.withColumn("obs_date", fields.to_date("date_text"))


REPORTED_DATES_SQL = f"SELECT date_text, count(*) AS n_readings, obs_date FROM {sql.TEMPERATURES} GROUP BY ALL"


def reported_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw time string with its row count and parsed second of day (null if malformed)."""
    counts = _count_raw_values(spark, data_dir, "obs_time", "time_text")
    return counts.withColumn("obs_sec", fields.to_second_of_day("time_text"))


REPORTED_TIMES_SQL = f"""
SELECT obs_time AS time_text, count(*) AS n_readings, obs_sec FROM {sql.TEMPERATURES} GROUP BY ALL
"""


def all_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union finite temperature and precipitation values into a long-format table, keeping duplicates."""
    measurements = union_measures(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )
    return filter_finite(measurements, "value")


ALL_MEASUREMENTS_SQL = f"""
SELECT station_id, date_text AS obs_date, obs_time, value, quality, measure
FROM {sql.ALL_MEASUREMENTS} WHERE value IS NOT NULL
"""


def region_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finite precipitation readings from the region's stations."""
    return filter_by_region(
        filter_finite(tables.precipitation(spark, data_dir), "precip_mm"),
        tables.region(spark, data_dir),
    )


REGION_PRECIPITATION_SQL = (
    f"FROM precipitation_readings WHERE isfinite(precip_mm) AND {sql.IN_REGION}"
)


def mapped_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join finite precipitation readings to the latest station coordinates, dropping unregistered stations."""
    readings = filter_finite(tables.precipitation(spark, data_dir), "precip_mm")
    return lookup_join(
        readings,
        get_station_coordinates(tables.register(spark, data_dir)),
        ["station_id"],
    )


MAPPED_PRECIPITATION_SQL = f"""
FROM precipitation_readings JOIN {sql.COORDINATES} USING (station_id) WHERE isfinite(precip_mm)
"""


def _load_finite_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite(tables.temperatures(spark, data_dir)).select(*_READING)


def _count_raw_values(
    spark: SparkSession, data_dir: str, column: str, name: str
) -> DataFrame:
    grouped = tables.temperatures(spark, data_dir).groupBy(F.col(column).alias(name))
    return grouped.agg(F.count("*").alias("n_readings"))
