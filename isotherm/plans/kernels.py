"""Intermediate distances and kernel weights of the default forecast, for manual bandwidth tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast.explain import reading_weights
from isotherm.forecast.settings import DEFAULT_BANDWIDTHS, DEFAULT_TARGET
from isotherm.forecast.tallies import aggregate_readings
from isotherm.functions.calendar import (
    SECONDS_PER_HOUR,
    time_of_day_distance_hours,
    date_literal,
    seasonal_distance_days,
)
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import filter_valid_readings, filter_valid_times
from isotherm.operators.stations import (
    get_station_coordinates,
    get_stations_with_coordinates,
)
from isotherm.plans import sql
from isotherm.sources import tables
from isotherm.sources.literal import create_small_dataframe

NOON = 12

_PAST = f"(FROM {sql.STATION_TEMPERATURES} WHERE obs_date < DATE '2013-11-05')"
_PER_TIME = f"(SELECT obs_sec, count(*) AS n_readings FROM {sql.HISTORY} GROUP BY ALL)"


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinates and distance from the forecast location."""
    return get_station_coordinates(tables.register(spark, data_dir)).withColumn(
        "distance_km", DEFAULT_TARGET.distance()
    )


STATION_DISTANCES_SQL = f"""
SELECT c.*, km AS distance_km FROM {sql.COORDINATES} c LEFT JOIN {sql.STATIONS_WITH_COORDINATES} USING (station_id)
"""


def distance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and distance kernel weight for each station with coordinates and historical data."""
    kernel = DEFAULT_BANDWIDTHS.distance_kernel(DEFAULT_TARGET.distance())
    stations = get_stations_with_coordinates(tables.register(spark, data_dir)).select(
        "station_id", kernel.alias("k_dist")
    )
    return _count_readings(_load_usable_history(spark, data_dir), "station_id").join(
        stations, "station_id"
    )


DISTANCE_WEIGHTS_SQL = f"""
SELECT station_id, count(*) AS n_readings, {sql.K_DIST} AS k_dist FROM {sql.HISTORY} GROUP BY ALL
"""


def season_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical date's reading count and seasonal distance from the target date."""
    distance_days = seasonal_distance_days(
        F.col("obs_date"), date_literal(DEFAULT_TARGET.day)
    )
    return _count_readings(
        _load_usable_history(spark, data_dir), "obs_date"
    ).withColumn("day_gap", distance_days)


SEASON_GAPS_SQL = f"""
SELECT obs_date, count(*) AS n_readings, {sql.day_gap()}::INT AS day_gap FROM {sql.HISTORY} GROUP BY ALL
"""


def season_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seasonal kernel weight to the output of :func:`season_gaps`."""
    kernel = DEFAULT_BANDWIDTHS.season_kernel(date_literal(DEFAULT_TARGET.day))
    return season_gaps(spark, data_dir).withColumn("k_date", kernel)


SEASON_WEIGHTS_SQL = f"SELECT *, {sql.K_DATE} AS k_date FROM ({SEASON_GAPS_SQL})"


def seasonal_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean temperature, weighted by the seasonal kernel for the target date."""
    kernel = DEFAULT_BANDWIDTHS.season_kernel(date_literal(DEFAULT_TARGET.day))
    aggregates = aggregate_readings(
        _load_past_readings(spark, data_dir), [kernel], "station_id"
    )
    return aggregates.select(
        "station_id", F.try_divide("product_wt", "product_w").alias("mean_temp_c")
    )


SEASONAL_STATION_MEANS_SQL = f"""
SELECT station_id, sum({sql.K_DATE} * temp_c) / sum({sql.K_DATE}) AS mean_temp_c FROM {_PAST} GROUP BY station_id
"""


def target_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical readings taken exactly at each target hour, numbering the hours in file order."""
    rows = [
        (line_no, hour, hour * SECONDS_PER_HOUR)
        for line_no, hour in enumerate(DEFAULT_TARGET.hours, 1)
    ]
    hours = create_small_dataframe(
        spark, rows, "line_no int, target_hour int, obs_sec int"
    )
    return (
        hours.join(_count_by_time_of_day(spark, data_dir), "obs_sec", "left")
        .drop("obs_sec")
        .fillna(0)
    )


TARGET_HOUR_COVERAGE_SQL = f"""
SELECT list_position([0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4], target_hour)::INT AS line_no, target_hour,
       coalesce(n_readings, 0) AS n_readings
FROM {sql.HOURS} LEFT JOIN {_PER_TIME} ON obs_sec = target_hour * 3600
"""


def times_per_target_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical reading counts by time of day, repeated for each target hour."""
    return _count_by_time_of_day(spark, data_dir).select(
        "*", DEFAULT_TARGET.each_hour()
    )


TIMES_PER_TARGET_HOUR_SQL = f"FROM {_PER_TIME}, {sql.HOURS}"


def clock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the circular time-of-day distance, in hours, to the output of :func:`times_per_target_hour`."""
    distance_hours = time_of_day_distance_hours(F.col("obs_sec"), F.col("target_hour"))
    return times_per_target_hour(spark, data_dir).withColumn("hour_gap", distance_hours)


CLOCK_GAPS_SQL = f"SELECT *, {sql.hour_gap()} AS hour_gap {TIMES_PER_TARGET_HOUR_SQL}"


def clock_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the time-of-day kernel weight to the output of :func:`clock_gaps`."""
    return clock_gaps(spark, data_dir).withColumn(
        "k_time", DEFAULT_BANDWIDTHS.clock_kernel(F.col("target_hour"))
    )


CLOCK_WEIGHTS_SQL = f"SELECT *, {sql.K_TIME} AS k_time FROM ({CLOCK_GAPS_SQL})"


def added_noon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical reading's ``weight`` in the noon forecast using the sum of the kernels."""
    return _compute_noon_weights(spark, data_dir, "w_sum")


def multiplied_noon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical reading's ``weight`` in the noon forecast using the product of the kernels."""
    return _compute_noon_weights(spark, data_dir, "w_product")


_K_NOON = sql.gaussian_kernel(sql.hour_gap(str(NOON)), 4)
ADDED_NOON_WEIGHTS_SQL = f"""
SELECT station_id, obs_date, obs_sec, temp_c, {sql.K_DATE} + {sql.K_DIST} + {_K_NOON} AS weight FROM {sql.HISTORY}
"""
MULTIPLIED_NOON_WEIGHTS_SQL = f"""
SELECT station_id, obs_date, obs_sec, temp_c, {sql.K_DATE} * {sql.K_DIST} * {_K_NOON} AS weight FROM {sql.HISTORY}
"""


def _load_past_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(
        tables.temperatures(spark, data_dir), period=DEFAULT_TARGET.history
    )


def _load_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical readings with a valid time and station coordinates, as the forecast requires."""
    stations = get_stations_with_coordinates(tables.register(spark, data_dir)).select(
        "station_id"
    )
    return lookup_join(
        filter_valid_times(_load_past_readings(spark, data_dir)),
        stations,
        ["station_id"],
        "left_semi",
    )


def _count_readings(readings: DataFrame, key: str) -> DataFrame:
    return readings.groupBy(key).agg(F.count("*").alias("n_readings"))


def _count_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_readings(_load_usable_history(spark, data_dir), "obs_sec")


def _compute_noon_weights(spark: SparkSession, data_dir: str, weight: str) -> DataFrame:
    weights = reading_weights(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir), NOON
    )
    return weights.select(
        "station_id", "obs_date", "obs_sec", "temp_c", F.col(weight).alias("weight")
    )
