"""Kernel forecasts. The default target is 58.4274 north, 14.826 east on 5 November 2013."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast import evaluation, explain, maps, replay
from isotherm.forecast.point import forecast_point
from isotherm.forecast.requests import forecast_requests
from isotherm.plans import sql
from isotherm.sources import tables
from isotherm.workspace import checkpoint, resolve_output_folder


def forecast_sum_kernel(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """The day's temperatures with the three kernels added. ``strict`` fails on readings of unknown stations."""
    hourly = forecast_point(*_load_inputs(spark, data_dir), strict=strict).hourly
    return hourly.select("target_hour", F.col("sum_c").alias("forecast_c"))


def forecast_product_kernel(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """The day's temperatures with the three kernels multiplied. ``strict`` fails on readings of unknown stations."""
    hourly = forecast_point(*_load_inputs(spark, data_dir), strict=strict).hourly
    return hourly.select("target_hour", F.col("product_c").alias("forecast_c"))


HOURLY_FORECASTS = f"""(
SELECT target_hour, count(temp_c) AS n_history, {sql.forecast_aggregates()}
FROM {sql.HOURS} LEFT JOIN {sql.HISTORY} ON true GROUP BY target_hour)"""
FORECAST_SUM_KERNEL_SQL = (
    f"SELECT target_hour, sum_c AS forecast_c FROM {HOURLY_FORECASTS}"
)
FORECAST_PRODUCT_KERNEL_SQL = (
    f"SELECT target_hour, product_c AS forecast_c FROM {HOURLY_FORECASTS}"
)


def forecast_requested_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sum- and product-kernel forecasts for the location and date of each row in ``forecast_requests``."""
    return forecast_requests(
        *_load_inputs(spark, data_dir),
        tables.read_table(spark, data_dir, "forecast_requests"),
    )


FORECAST_REQUESTED_PLACES_SQL = f"""
WITH asked AS (SELECT request_id, latitude AS lat, longitude AS lon, {sql.date("target_date")} AS day
               FROM forecast_requests WHERE isfinite(latitude) AND isfinite(longitude)),
     weighed AS (SELECT request_id, obs_sec, temp_c, {sql.gaussian_kernel(sql.day_gap("day"), 20)} AS k_date,
                        {sql.gaussian_kernel(sql.km("latitude", "longitude", "lat", "lon"), 1000)} AS k_dist
                 FROM asked JOIN {sql.USABLE_READINGS} ON obs_date < day),
     answers AS (SELECT request_id, target_hour, {sql.forecast_aggregates("k_date", "k_dist")}
                 FROM weighed, {sql.HOURS} GROUP BY request_id, target_hour)
SELECT request_id, target_hour, sum_c, product_c
FROM (FROM forecast_requests, {sql.HOURS}) LEFT JOIN answers USING (request_id, target_hour)
"""


def forecast_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the target day's temperatures on a one-degree grid from 55 to 69 north and 11 to 24 east."""
    return maps.forecast_grid(*_load_inputs(spark, data_dir))


_STATION_HOURS = f"""(
SELECT station_id, latitude, longitude, km, target_hour,
       sum({sql.K_DATE} * {sql.K_TIME}) AS w, sum({sql.K_DATE} * {sql.K_TIME} * temp_c) AS wt
FROM {sql.HISTORY}, {sql.HOURS} GROUP BY station_id, latitude, longitude, km, target_hour)"""
_K_POINT = sql.gaussian_kernel(sql.km("latitude", "longitude", "lat", "lon"), 1000)
FORECAST_GRID_MAP_SQL = f"""
SELECT lat::INT AS grid_lat, lon::INT AS grid_lon, target_hour,
       sum({_K_POINT} * wt) / sum({_K_POINT} * w) AS forecast_c
FROM (FROM range(55, 70) a(lat), range(11, 25) b(lon), {sql.HOURS}) LEFT JOIN {_STATION_HOURS} USING (target_hour)
GROUP BY lat, lon, target_hour
"""


def approx_forecast_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the target day's forecast at every station with coordinates, to within 0.05 degrees."""
    return maps.forecast_all_stations(*_load_inputs(spark, data_dir))


EXACT_FORECAST_ALL_STATIONS_SQL = f"""
SELECT id AS station_id, target_hour, sum({_K_POINT} * wt) / sum({_K_POINT} * w) AS forecast_c
FROM (FROM {sql.STATIONS_WITH_COORDINATES} places(id, lat, lon, own_km), {sql.HOURS}) LEFT JOIN {_STATION_HOURS} USING (target_hour)
GROUP BY id, target_hour
"""


def forecast_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sum- and product-kernel forecasts for every day of 2013, each using only earlier days."""
    return replay.daily_series(*_load_inputs(spark, data_dir))


FORECAST_DAILY_SERIES_SQL = f"""
WITH days AS (SELECT obs_date, target_hour AS hour, count(*) AS n, sum(temp_c) AS t,
                     sum({sql.K_DIST} + {sql.K_TIME}) AS a, sum(({sql.K_DIST} + {sql.K_TIME}) * temp_c) AS a_t,
                     sum({sql.K_DIST} * {sql.K_TIME}) AS m, sum({sql.K_DIST} * {sql.K_TIME} * temp_c) AS m_t
              FROM {sql.USABLE_READINGS}, {sql.HOURS} GROUP BY obs_date, target_hour),
     targets AS (SELECT DATE '2013-01-01' + range::INT AS target_date, target_hour FROM range(365), {sql.HOURS})
SELECT target_date, target_hour, sum(a_t + k * t) / sum(a + k * n) AS sum_c, sum(k * m_t) / sum(k * m) AS product_c
FROM (SELECT *, {sql.gaussian_kernel(sql.day_gap("target_date"), 20)} AS k
      FROM targets LEFT JOIN days ON hour = target_hour AND obs_date < target_date)
GROUP BY ALL
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error metrics per kernel and hour against 2013 readings within 50 km of the target location."""
    return evaluation.backtest(*_load_inputs(spark, data_dir))


_TESTS = f"""(
SELECT obs_date AS target_date, target_hour, temp_c AS actual
FROM {sql.USABLE_READINGS} JOIN {sql.HOURS} ON obs_sec = target_hour * 3600 WHERE year = 2013 AND km <= 50)"""
FORECAST_BACKTEST_SQL = f"""
SELECT kernel, target_hour, count(*) AS n_tests, avg(miss) AS bias_c, avg(abs(miss)) AS mae_c,
       sqrt(avg(miss * miss)) AS rmse_c
FROM (SELECT target_hour, unnest(['sum', 'product']) AS kernel, unnest([sum_c, product_c]) - actual AS miss
      FROM {_TESTS} JOIN ({FORECAST_DAILY_SERIES_SQL}) USING (target_date, target_hour))
WHERE miss IS NOT NULL GROUP BY ALL
"""


def forecast_bandwidth_search(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Grid-search 27 bandwidth combinations by product-kernel RMSE for 2013 and save the best to ``output``."""
    scores = checkpoint(evaluation.search_bandwidths(*_load_inputs(spark, data_dir)))
    evaluation.save_best_bandwidths(
        scores, resolve_output_folder(spark, output, "bandwidths")
    )
    return scores


_K_PLACE_AND_CLOCK = f"{sql.gaussian_kernel('km', 'h_km')} * {sql.gaussian_kernel(sql.hour_gap(), 'h_hours')}"
_K_SEASON = sql.gaussian_kernel(sql.day_gap("target_date"), "h_days")
FORECAST_BANDWIDTH_SEARCH_SQL = f"""
WITH kms(h_km) AS (VALUES (250), (500), (1000)),
     seasons(h_days) AS (VALUES (10), (20), (40)),
     clocks(h_hours) AS (VALUES (2), (4), (8)),
     days AS (SELECT h_km, h_hours, obs_date, target_hour,
                     sum({_K_PLACE_AND_CLOCK}) AS w, sum({_K_PLACE_AND_CLOCK} * temp_c) AS wt
              FROM {sql.USABLE_READINGS}, {sql.HOURS}, kms, clocks GROUP BY h_km, h_hours, obs_date, target_hour),
     forecasts AS (SELECT h_km, h_days, h_hours, target_date, target_hour,
                          sum({_K_SEASON} * wt) / nullif(sum({_K_SEASON} * w), 0) AS forecast
                   FROM days JOIN (SELECT DISTINCT target_date, target_hour FROM {_TESTS}) USING (target_hour), seasons
                   WHERE obs_date < target_date GROUP BY h_km, h_days, h_hours, target_date, target_hour)
SELECT h_km, h_days, h_hours, count(forecast) AS n_tests, sqrt(avg(pow(forecast - actual, 2))) AS rmse_c
FROM (FROM kms, seasons, clocks)
LEFT JOIN (FROM forecasts JOIN {_TESTS} USING (target_date, target_hour)) USING (h_km, h_days, h_hours)
GROUP BY ALL
"""


def forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly forecast with its standard deviation, 10th and 90th percentiles and frost probability."""
    return explain.uncertainty(*_load_inputs(spark, data_dir))


FORECAST_UNCERTAINTY_SQL = f"""
WITH weights AS (SELECT target_hour, temp_c, sum({sql.K_DATE} * {sql.K_DIST} * {sql.K_TIME}) AS w
                 FROM {sql.HISTORY}, {sql.HOURS} GROUP BY target_hour, temp_c),
     shares AS (SELECT target_hour, temp_c, w / sum(w) OVER hour AS share,
                       sum(w) OVER (hour ORDER BY temp_c) / sum(w) OVER hour AS up_to,
                       sum(w * temp_c) OVER hour / sum(w) OVER hour AS mean
                FROM weights WINDOW hour AS (PARTITION BY target_hour))
SELECT target_hour, any_value(mean) AS forecast_c, sqrt(sum(share * pow(temp_c - mean, 2))) AS spread_c,
       min(temp_c) FILTER (up_to >= 0.1) AS p10_c, min(temp_c) FILTER (up_to >= 0.9) AS p90_c,
       sum(share * (temp_c < 0)::INT) AS frost_chance
FROM {sql.HOURS} LEFT JOIN shares USING (target_hour) GROUP BY ALL
"""


def forecast_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by kernel weight for each hourly forecast."""
    return explain.top_stations(*_load_inputs(spark, data_dir))


FORECAST_TOP_STATIONS_SQL = f"""
SELECT target_hour,
       row_number() OVER (PARTITION BY target_hour ORDER BY round(weight_share, 9) DESC, station_id)::INT AS rank_no,
       station_id, weight_share, wt / w AS station_mean_c
FROM (SELECT *, {sql.K_DIST} * w / sum({sql.K_DIST} * w) OVER (PARTITION BY target_hour) AS weight_share
      FROM {_STATION_HOURS})
QUALIFY rank_no <= 10
"""


def station_distance_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's distance from the target location and its distance kernel weight."""
    return explain.station_kernels(tables.register(spark, data_dir))


STATION_DISTANCE_KERNEL_SQL = f"""
SELECT station_id, km AS distance_km, {sql.K_DIST} AS k_dist
FROM {sql.COORDINATES} LEFT JOIN {sql.STATIONS_WITH_COORDINATES} USING (station_id)
"""


def reading_kernel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical reading's three kernel weights, with their sum and product, for target-day midnight."""
    return explain.reading_weights(*_load_inputs(spark, data_dir))


READING_KERNEL_WEIGHTS_SQL = f"""
SELECT station_id, obs_date, obs_sec, temp_c, {sql.day_gap()}::INT AS day_gap, {sql.hour_gap("0")} AS hour_gap,
       {sql.K_DATE} AS k_date, {sql.K_DIST} AS k_dist, {sql.gaussian_kernel("hour_gap", 4)} AS k_time,
       k_date + k_dist + k_time AS w_sum, k_date * k_dist * k_time AS w_product
FROM {sql.HISTORY}
"""


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
