"""Common station-level aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.calendar import year_of
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import (
    filter_with_station_id,
    filter_finite,
    filter_valid_readings,
)
from isotherm.operators.summaries import (
    STATION_DAY_KEY,
    monthly_means,
    compute_monthly_totals,
)
from isotherm.plans import sql
from isotherm.reports import heat_and_rain
from isotherm.reports.defaults import HOT_BAND_C
from isotherm.sources import tables
from isotherm.workspace import checkpoint


def daily_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per station and day."""
    return (
        _load_valid_temperatures(spark, data_dir)
        .groupBy(*STATION_DAY_KEY)
        .agg(F.max("temp_c").alias("max_temp_c"))
    )


DAILY_HIGHS_SQL = f"SELECT station_id, obs_date, max(temp_c) AS max_temp_c FROM {sql.STATION_TEMPERATURES} GROUP BY ALL"


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature and precipitation reading for each station-day with either measure."""
    precipitation = filter_valid_readings(
        tables.precipitation(spark, data_dir), "precip_mm"
    )
    return heat_and_rain.daily_peaks(
        _load_valid_temperatures(spark, data_dir), precipitation
    )


DAILY_PEAKS_SQL = f"""
FROM ({DAILY_HIGHS_SQL})
FULL JOIN (SELECT station_id, obs_date, max(precip_mm) AS max_precip_mm FROM {sql.STATION_PRECIPITATION} GROUP BY ALL)
USING (station_id, obs_date)
"""


def yearly_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum temperature per station and year over the whole archive."""
    return (
        _load_valid_temperatures(spark, data_dir)
        .groupBy("station_id", year_of())
        .agg(F.min("temp_c").alias("min_temp_c"))
    )


YEARLY_LOWS_SQL = f"SELECT station_id, year, min(temp_c) AS min_temp_c FROM {sql.STATION_TEMPERATURES} GROUP BY ALL"


def reporting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature rows per station, including invalid rows."""
    return (
        tables.temperatures(spark, data_dir)
        .groupBy("station_id")
        .agg(F.count("*").alias("n_rows"))
    )


REPORTING_VOLUME_SQL = (
    "SELECT station_id, count(*) AS n_rows FROM temperature_readings GROUP BY ALL"
)


def value_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct temperatures per station; very low cardinality suggests a stuck or low-resolution sensor."""
    readings = filter_with_station_id(
        filter_finite(tables.temperatures(spark, data_dir))
    )
    return readings.groupBy("station_id").agg(
        F.count_distinct("temp_c").alias("n_values")
    )


VALUE_VARIETY_SQL = """
SELECT station_id, count(DISTINCT temp_c) AS n_values
FROM temperature_readings WHERE station_id IS NOT NULL AND isfinite(temp_c) GROUP BY ALL
"""


def monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and reading count per station and month over the whole archive."""
    return monthly_means(tables.temperatures(spark, data_dir))


MONTHLY_TEMPERATURES_SQL = f"FROM {sql.MONTHLY_MEANS}"


def keyed_monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means with a composite ``station,year,month`` key, for loading into a key-value store."""
    key = F.concat_ws(",", "station_id", "year", "month").alias("key")
    return monthly_means(tables.temperatures(spark, data_dir)).select(
        key, "mean_temp_c"
    )


KEYED_MONTHLY_TEMPERATURES_SQL = f"""
SELECT concat_ws(',', station_id, year, month) AS key, mean_temp_c FROM {sql.MONTHLY_MEANS}
"""


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly precipitation totals per station, in descending order of year, month and station ID."""
    totals = compute_monthly_totals(tables.precipitation(spark, data_dir))
    return totals.orderBy(F.desc("year"), F.desc("month"), F.desc("station_id"))


MONTHLY_PRECIPITATION_SQL = f"""
SELECT station_id, year, month, sum(precip_mm) AS precip_mm FROM {sql.STATION_PRECIPITATION} GROUP BY ALL
"""


def wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily precipitation total per station."""
    return heat_and_rain.record_daily_precip(tables.precipitation(spark, data_dir))


WETTEST_DAYS_SQL = f"""
SELECT station_id, max(total) AS max_daily_precip_mm
FROM (SELECT station_id, obs_date, round(sum(precip_mm), 6) AS total FROM {sql.STATION_PRECIPITATION} GROUP BY ALL)
GROUP BY ALL
"""


def temperate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose all-time maximum temperature is between 25 and 30 degrees, inclusive."""
    max_temperatures = heat_and_rain.record_temperatures(
        tables.temperatures(spark, data_dir)
    )
    return max_temperatures.filter(F.col("max_temp_c").between(*HOT_BAND_C))


TEMPERATE_STATIONS_SQL = f"""
SELECT station_id, max(temp_c) AS max_temp_c FROM {sql.TEMPERATURES} WHERE station_id IS NOT NULL
GROUP BY ALL HAVING max_temp_c BETWEEN 25 AND 30
"""


def region_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the region's station list to each station's all-time precipitation reading count and total."""
    totals = (
        filter_finite(tables.precipitation(spark, data_dir), "precip_mm")
        .groupBy("station_id")
        .agg(F.count("*").alias("n_readings"), F.sum("precip_mm").alias("precip_mm"))
    )
    region_stations = tables.region(spark, data_dir).select(
        "station_id", "station_name"
    )
    return lookup_join(region_stations, checkpoint(totals), ["station_id"])


REGION_GAUGES_SQL = """
SELECT station_id, station_name, n_readings, precip_mm FROM region_stations
JOIN (SELECT station_id, count(*) AS n_readings, sum(precip_mm) AS precip_mm
      FROM precipitation_readings WHERE isfinite(precip_mm) GROUP BY ALL) USING (station_id)
"""


def _load_valid_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(tables.temperatures(spark, data_dir))
