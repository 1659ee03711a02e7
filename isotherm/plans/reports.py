"""The standard climate reports."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans import sql
from isotherm.reports import heat_and_rain, precipitation, temperature
from isotherm.sources import tables


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum temperature per year from 1950 to 2014, sorted by maximum descending."""
    return temperature.yearly_extremes(tables.temperatures(spark, data_dir))


YEARLY_EXTREMES_SQL = f"""
SELECT year, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM {sql.TEMPERATURES} WHERE temp_c IS NOT NULL AND year BETWEEN 1950 AND 2014 GROUP BY ALL
"""


def yearly_extremes_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly maximum and minimum temperatures in long format, sorted by temperature descending."""
    return temperature.yearly_extremes_stacked(tables.temperatures(spark, data_dir))


YEARLY_EXTREMES_STACKED_SQL = f"""
SELECT date_label[:4]::INT AS year, unnest(['max', 'min']) AS kind, unnest([max(temp_c), min(temp_c)]) AS temp_c
FROM {sql.TEMPERATURES} WHERE temp_c IS NOT NULL AND date_label IS NOT NULL GROUP BY 1
"""


def station_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per year and station, in descending order."""
    return temperature.station_year_max(tables.temperatures(spark, data_dir))


STATION_YEAR_MAX_SQL = f"""
SELECT year, station_id, max(temp_c) AS max_temp_c FROM {sql.TEMPERATURES} WHERE {sql.IN_RANKING_PERIOD} GROUP BY ALL
"""


def station_year_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum temperature per year and station, in descending order."""
    return temperature.station_year_min(tables.temperatures(spark, data_dir))


STATION_YEAR_MIN_SQL = f"""
SELECT year, station_id, min(temp_c) AS min_temp_c FROM {sql.TEMPERATURES} WHERE {sql.IN_RANKING_PERIOD} GROUP BY ALL
"""


def monthly_warm_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings above 10 degrees per month from 1950 to 2014."""
    return temperature.monthly_warm_readings(tables.temperatures(spark, data_dir))


MONTHLY_WARM_READINGS_SQL = f"""
SELECT year, month, count(*) AS n_readings
FROM {sql.TEMPERATURES} WHERE temp_c > 10 AND year BETWEEN 1950 AND 2014 GROUP BY ALL
"""


def monthly_warm_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stations with a reading above 10 degrees per month from 1950 to 2014."""
    return temperature.monthly_warm_stations(tables.temperatures(spark, data_dir))


MONTHLY_WARM_STATIONS_SQL = f"""
SELECT year, month, count(DISTINCT station_id) AS n_stations
FROM {sql.STATION_TEMPERATURES} WHERE temp_c > 10 AND year BETWEEN 1950 AND 2014 GROUP BY ALL
"""


def monthly_count_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months before 2014 by the number of readings above 10 degrees."""
    return temperature.monthly_count_above(tables.temperatures(spark, data_dir))


MONTHLY_COUNT_ABOVE_SQL = f"""
SELECT year, month, count(*) AS n_readings
FROM {sql.TEMPERATURES} WHERE temp_c > 10 AND {sql.IN_RANKING_PERIOD} GROUP BY ALL
"""


def monthly_count_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings of at least 10 degrees per month from 1951 onwards."""
    return temperature.monthly_count_at_least(tables.temperatures(spark, data_dir))


MONTHLY_COUNT_AT_LEAST_SQL = f"""
SELECT date_label[:4]::INT AS year, date_label[6:7]::INT AS month, count(*) AS n_readings
FROM {sql.TEMPERATURES} WHERE temp_c >= 10 AND date_label[:4]::INT >= 1951 GROUP BY 1, 2
"""


def monthly_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months before 2014 by the number of distinct temperatures above 10 degrees."""
    return temperature.monthly_distinct_values(tables.temperatures(spark, data_dir))


MONTHLY_DISTINCT_VALUES_SQL = f"""
SELECT year, month, count(DISTINCT temp_c) AS n_values
FROM {sql.TEMPERATURES} WHERE temp_c > 10 AND {sql.IN_RANKING_PERIOD} GROUP BY ALL
"""


def station_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly mean temperatures from 1960 to 2014, sorted by mean descending."""
    return temperature.station_month_mean(tables.temperatures(spark, data_dir))


STATION_MONTH_MEAN_SQL = f"""
SELECT year, month, station_id, mean_temp_c FROM {sql.MONTHLY_MEANS} WHERE year BETWEEN 1960 AND 2014
"""


def station_month_mean_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly mean temperatures over the whole archive."""
    return temperature.station_month_mean_all(tables.temperatures(spark, data_dir))


STATION_MONTH_MEAN_ALL_SQL = f"""
SELECT station_id, date_label[:4]::INT AS year, date_label[6:7]::INT AS month, avg(temp_c) AS mean_temp_c
FROM {sql.TEMPERATURES} WHERE station_id IS NOT NULL AND temp_c IS NOT NULL AND date_label IS NOT NULL
GROUP BY 1, 2, 3
"""


def station_month_mean_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the readings above 10 degrees per month and station."""
    return temperature.station_month_mean_warm(tables.temperatures(spark, data_dir))


STATION_MONTH_MEAN_WARM_SQL = f"""
SELECT year, month, station_id, avg(temp_c) AS mean_temp_c
FROM {sql.TEMPERATURES} WHERE temp_c > 10 AND {sql.IN_RANKING_PERIOD} GROUP BY ALL
"""


def hot_or_wet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with a temperature between 25 and 30 degrees or a single reading between 100 and 200 mm."""
    return heat_and_rain.hot_or_wet_days(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )


HOT_OR_WET_DAYS_SQL = f"""
SELECT station_id, date_label AS obs_date, max_temp_c, max_precip_mm
FROM (SELECT station_id, date_label, max(temp_c) AS max_temp_c
      FROM {sql.TEMPERATURES} WHERE temp_c > 25 AND temp_c < 30 GROUP BY ALL)
FULL JOIN (SELECT station_id, date_label, max(precip_mm) AS max_precip_mm
           FROM {sql.PRECIPITATION} WHERE precip_mm > 100 AND precip_mm < 200 GROUP BY ALL)
USING (station_id, date_label)
WHERE station_id IS NOT NULL AND date_label IS NOT NULL
"""


def hot_day_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station-day's highest temperature between 25 and 30 degrees to its maximum precipitation reading."""
    return heat_and_rain.hot_day_precip(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )


def dated_hot_day_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`hot_day_precip` with their observation dates."""
    readings = tables.temperatures(spark, data_dir), tables.precipitation(
        spark, data_dir
    )
    return heat_and_rain.hot_days_with_precip(*readings)


DATED_HOT_DAY_PRECIP_SQL = f"""
SELECT station_id, obs_date, max_temp_c, max_precip_mm
FROM (SELECT station_id, obs_date, max(temp_c) AS max_temp_c
      FROM {sql.TEMPERATURES} WHERE temp_c > 25 AND temp_c < 30 GROUP BY ALL)
JOIN (SELECT station_id, obs_date, max(precip_mm) AS max_precip_mm FROM {sql.PRECIPITATION} GROUP BY ALL)
USING (station_id, obs_date)
"""
HOT_DAY_PRECIP_SQL = f"SELECT * EXCLUDE (obs_date) FROM ({DATED_HOT_DAY_PRECIP_SQL})"


def station_extremes_in_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a maximum temperature of 25 to 30 degrees and maximum daily precipitation of 100 to 200 mm."""
    readings = tables.temperatures(spark, data_dir), tables.precipitation(
        spark, data_dir
    )
    return heat_and_rain.station_extremes_in_bands(*readings)


STATION_EXTREMES_IN_BANDS_SQL = f"""
FROM (SELECT station_id, max(temp_c) AS max_temp_c FROM {sql.TEMPERATURES} GROUP BY ALL)
JOIN (SELECT station_id, max(total) AS max_daily_precip_mm
      FROM (SELECT station_id, obs_date, round(sum(precip_mm), 6) AS total
            FROM {sql.STATION_PRECIPITATION} GROUP BY ALL)
      GROUP BY ALL) USING (station_id)
WHERE max_temp_c BETWEEN 25 AND 30 AND max_daily_precip_mm BETWEEN 100 AND 200
"""


def region_monthly_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly precipitation totals across the region's stations from 1993 to 2016, latest month first."""
    return precipitation.region_monthly_precip(
        tables.precipitation(spark, data_dir), tables.region(spark, data_dir)
    )


REGION_MONTHLY_PRECIP_SQL = f"""
SELECT year, month, sum(precip_mm) / count(DISTINCT station_id) AS mean_total_precip_mm
FROM {sql.STATION_PRECIPITATION} WHERE {sql.IN_REGION} AND year BETWEEN 1993 AND 2016 GROUP BY ALL
"""


def region_station_precip_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean precipitation reading per regional station and ``yyyy-MM`` label."""
    inputs = tables.precipitation(spark, data_dir), tables.region(spark, data_dir)
    return precipitation.region_station_precip_by_label(*inputs)


REGION_STATION_PRECIP_BY_LABEL_SQL = f"""
SELECT station_id, date_label[:7] AS year_month, avg(precip_mm) AS mean_precip_mm
FROM {sql.PRECIPITATION} WHERE {sql.IN_REGION} AND precip_mm IS NOT NULL AND date_label IS NOT NULL GROUP BY ALL
"""


def region_station_month_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the region's station list to each station's mean precipitation reading per month."""
    inputs = tables.precipitation(spark, data_dir), tables.region(spark, data_dir)
    return precipitation.region_station_month_precip(*inputs)


REGION_STATION_MONTH_PRECIP_SQL = f"""
SELECT means.* FROM region_stations
JOIN (SELECT station_id, year, month, avg(precip_mm) AS mean_precip_mm FROM {sql.PRECIPITATION} GROUP BY ALL) means
USING (station_id)
"""
