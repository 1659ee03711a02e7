"""Climate analyses: daily records and indices, normals and trends, robust and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.climate import daily, gridded, monthly, records, risks, robust
from isotherm.plans import network, sql
from isotherm.sources import tables


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation to one row per station and day."""
    return daily.daily_weather(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )


STATION_DAILY_WEATHER_SQL = f"""
SELECT station_id, obs_date, coalesce(n_temp, 0) AS n_temp, min_temp_c, max_temp_c, mean_temp_c,
       coalesce(n_precip, 0) AS n_precip, precip_mm
FROM (SELECT station_id, obs_date, count(*) AS n_temp, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
             avg(temp_c) AS mean_temp_c FROM {sql.STATION_TEMPERATURES} GROUP BY ALL)
FULL JOIN (SELECT station_id, obs_date, count(*) AS n_precip, sum(precip_mm) AS precip_mm
           FROM {sql.STATION_PRECIPITATION} GROUP BY ALL) USING (station_id, obs_date)
"""


def station_year_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost days, summer days, wet days and total precipitation per station and year."""
    return daily.annual_climate_indices(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )


STATION_YEAR_INDICES_SQL = f"""
SELECT station_id, year(obs_date)::INT AS year, count(*) FILTER (n_temp > 0) AS temp_days,
       count(*) FILTER (min_temp_c < 0) AS frost_days, count(*) FILTER (max_temp_c > 25) AS summer_days,
       count(*) FILTER (n_precip > 0) AS precip_days, count(*) FILTER (round(precip_mm, 6) >= 1) AS wet_days,
       sum(precip_mm) AS precip_mm
FROM ({STATION_DAILY_WEATHER_SQL}) GROUP BY ALL
"""


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves per station: at least three consecutive days with a maximum above 25 degrees."""
    return daily.warm_spells(tables.temperatures(spark, data_dir))


WARM_SPELLS_SQL = f"""
WITH days AS (SELECT station_id, obs_date, max(temp_c) AS high FROM {sql.STATION_TEMPERATURES}
              GROUP BY ALL HAVING high > 25),
     starts AS (SELECT station_id, obs_date AS first_date FROM days
                EXCEPT SELECT station_id, obs_date + 1 FROM days)
SELECT days.station_id, first_date, max(obs_date) AS last_date, count(*)::INT AS n_days, max(high) AS peak_c
FROM days ASOF JOIN starts ON days.station_id = starts.station_id AND obs_date >= first_date
GROUP BY ALL HAVING n_days >= 3
"""


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum rolling five-day precipitation total per station and year."""
    return daily.wettest_periods(tables.precipitation(spark, data_dir))


WETTEST_FIVE_DAYS_SQL = f"""
WITH days AS (SELECT station_id, year, obs_date, sum(precip_mm) AS mm FROM {sql.STATION_PRECIPITATION} GROUP BY ALL),
     stretches AS (SELECT a.station_id, a.year, a.obs_date AS end_date, round(sum(b.mm), 6) AS total_mm,
                          count(*)::INT AS n_days
                   FROM days a, range(5) lags(lag), days b
                   WHERE a.station_id = b.station_id AND b.obs_date = a.obs_date - lag::INT GROUP BY ALL)
FROM stretches QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY total_mm DESC, end_date) = 1
"""


def precipitation_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly station precipitation as snow, rain or unknown, using the latest temperature up to six hours old."""
    return daily.precipitation_by_phase(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )


PRECIPITATION_BY_PHASE_SQL = f"""
SELECT p.station_id, year,
       CASE WHEN t.moment >= p.moment - 6 * 3600 THEN if(low <= 0, 'snow', 'rain') ELSE 'unknown' END AS phase,
       count(*) AS n_readings, sum(precip_mm) AS precip_mm
FROM (FROM {sql.STATION_PRECIPITATION} WHERE precip_mm > 0 AND moment IS NOT NULL) p
ASOF LEFT JOIN (SELECT station_id, moment, min(temp_c) AS low FROM {sql.STATION_TEMPERATURES}
                WHERE moment IS NOT NULL GROUP BY ALL) t ON p.station_id = t.station_id AND p.moment >= t.moment
GROUP BY ALL
"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dry spells per station: at least ten consecutive observed days with less than 1 mm each."""
    return risks.dry_spells(tables.precipitation(spark, data_dir))


DRY_SPELLS_SQL = f"""
WITH days AS (SELECT station_id, obs_date, sum(precip_mm) AS mm FROM {sql.STATION_PRECIPITATION}
              GROUP BY ALL HAVING round(mm, 6) < 1),
     starts AS (SELECT station_id, obs_date AS first_date FROM days
                EXCEPT SELECT station_id, obs_date + 1 FROM days)
SELECT days.station_id, first_date, max(obs_date) AS last_date, count(*)::INT AS n_days, sum(mm) AS precip_mm
FROM days ASOF JOIN starts ON days.station_id = starts.station_id AND obs_date >= first_date
GROUP BY ALL HAVING n_days >= 10
"""


def station_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating degree days (base 17) and growing degree days (base 5) per station and year."""
    return risks.degree_days(tables.temperatures(spark, data_dir))


STATION_DEGREE_DAYS_SQL = f"""
SELECT station_id, year, count(*) AS n_days, sum(greatest(17 - mean, 0)) AS heating_degree_days,
       sum(greatest(mean - 5, 0)) AS growing_degree_days
FROM (SELECT station_id, year, obs_date, avg(temp_c) AS mean FROM {sql.STATION_TEMPERATURES} GROUP BY ALL)
GROUP BY ALL
"""


def precipitation_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10- and 50-year return levels of daily precipitation per station, using complete years only."""
    return risks.return_levels(tables.all_precipitation(spark, data_dir))


_ALL_PRECIPITATION = f"""(
SELECT station_id, {sql.date("obs_date")} AS day, {sql.finite("precip_mm")} AS mm
FROM (FROM precipitation_readings UNION ALL FROM gauge_readings) WHERE station_id IS NOT NULL)"""
PRECIPITATION_RETURN_LEVELS_SQL = f"""
WITH days AS (SELECT station_id, day, sum(mm) AS total FROM {_ALL_PRECIPITATION}
              WHERE day IS NOT NULL AND mm IS NOT NULL GROUP BY ALL),
     years AS (SELECT station_id, if(count(*) >= 330, max(total), NULL) AS peak FROM days
               GROUP BY station_id, year(day)),
     fits AS (SELECT station_id, count(*) AS seen, count(peak) AS used,
                     if(used >= 5, stddev_samp(peak) * sqrt(6) / pi(), NULL) AS scale,
                     avg(peak) - 0.5772156649015329 * scale AS location
              FROM years GROUP BY station_id)
SELECT station_id, coalesce(seen, 0) AS n_years_seen, coalesce(used, 0) AS n_years_used,
       location - scale * ln(-ln(0.9)) AS once_in_10_years_mm, location - scale * ln(-ln(0.98)) AS once_in_50_years_mm
FROM (SELECT DISTINCT station_id FROM {_ALL_PRECIPITATION}) LEFT JOIN fits USING (station_id)
"""


def standardised_precipitation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month standardised precipitation index (SPI) per station, from -3 (dry) to 3 (wet)."""
    return risks.precipitation_index(tables.all_precipitation(spark, data_dir))


THREE_MONTH_TOTALS_SQL = f"""
WITH covered AS (SELECT station_id, date_trunc('month', day) AS start, sum(mm) AS mm FROM {_ALL_PRECIPITATION}
                 WHERE mm >= 0 GROUP BY ALL HAVING count(DISTINCT day) >= 25)
SELECT a.station_id, year(a.start)::INT AS year, month(a.start)::INT AS month, round(a.mm + b.mm + c.mm, 6) AS total_mm,
       count(*) OVER (PARTITION BY a.station_id, month(a.start)) AS n_years
FROM covered a JOIN covered b ON a.station_id = b.station_id AND b.start = a.start - INTERVAL 1 MONTH
JOIN covered c ON a.station_id = c.station_id AND c.start = a.start - INTERVAL 2 MONTH
"""


def heavy_precipitation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent one-degree cells and days with at least 10 mm into events, with duration, extent and peak."""
    return gridded.heavy_precipitation_events(
        tables.precipitation(spark, data_dir), tables.register(spark, data_dir)
    )


_CELLS = f"(SELECT station_id, floor(latitude)::INT AS lat, floor(longitude)::INT AS lon FROM {sql.STATIONS_WITH_VALID_COORDINATES})"
HEAVY_PRECIPITATION_EVENTS_SQL = f"""
WITH RECURSIVE heavy AS (
    SELECT obs_date, lat, lon, avg(total) AS mm, row_number() OVER (ORDER BY obs_date, lat, lon) AS id
    FROM (SELECT station_id, obs_date, sum(precip_mm) AS total FROM {sql.STATION_PRECIPITATION} GROUP BY ALL)
    JOIN {_CELLS} USING (station_id) GROUP BY obs_date, lat, lon HAVING round(mm, 6) >= 10),
links AS (SELECT a.id AS one, b.id AS other FROM heavy a, range(-1, 2) steps(step), heavy b
          WHERE b.obs_date = a.obs_date + step::INT AND abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) <= 1),
reached AS (SELECT one AS id, one AS root FROM links GROUP BY one HAVING one = min(other)
            UNION SELECT other, root FROM reached JOIN links ON id = one)
SELECT arg_min(obs_date, id) AS first_date, arg_min(lat, id) AS first_lat, arg_min(lon, id) AS first_lon,
       max(obs_date) AS last_date, count(DISTINCT (lat, lon)) AS n_cells, count(*) AS n_cell_days, max(mm) AS peak_mm
FROM heavy JOIN (SELECT id, min(root) AS event FROM reached GROUP BY id) USING (id) GROUP BY event
"""


def temperature_correlation_by_distance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the spatial correlation of same-day temperature anomalies in 100 km distance bins."""
    return gridded.correlation_by_distance(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )


TEMPERATURE_CORRELATION_BY_DISTANCE_SQL = f"""
WITH days AS (SELECT station_id, obs_date, avg(temp_c) - avg(avg(temp_c)) OVER (PARTITION BY station_id, month) AS own
              FROM {sql.STATION_TEMPERATURES} GROUP BY station_id, month, obs_date),
     cells AS (SELECT obs_date, lat + 0.5 AS y, lon + 0.5 AS x, avg(own) AS v
               FROM days JOIN {_CELLS} USING (station_id) GROUP BY ALL)
SELECT (floor({sql.km("a.y", "a.x", "b.y", "b.x")} / 100) * 100)::INT AS band_km, count(*) AS n_pairs,
       avg((a.v - b.v) ^ 2 / 2) AS semivariance,
       if(sum(a.v ^ 2 + b.v ^ 2) >= 1e-9, 2 * sum(a.v * b.v) / sum(a.v ^ 2 + b.v ^ 2), NULL) AS correlation
FROM cells a JOIN cells b ON a.obs_date = b.obs_date AND (a.y, a.x) < (b.y, b.x) GROUP BY band_km
"""


def yearly_extremes_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum temperature of each year from 1950 to 2014, with station and date."""
    return records.yearly_extremes_with_location(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )


YEARLY_EXTREMES_LOCATED_SQL = f"""
SELECT DISTINCT year, kind, station_id, obs_date, temp_c, station_name
FROM (SELECT *, max(temp_c) OVER (PARTITION BY year) AS high, min(temp_c) OVER (PARTITION BY year) AS low
      FROM {sql.STATION_TEMPERATURES} WHERE year BETWEEN 1950 AND 2014)
JOIN (VALUES ('max'), ('min')) kinds(kind) ON temp_c = if(kind = 'max', high, low)
LEFT JOIN {sql.entries("station_name")} USING (station_id)
"""


def station_climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1960-2014 climate normal and interannual standard deviation per station and calendar month."""
    return monthly.climate_normals(tables.temperatures(spark, data_dir))


STATION_CLIMATE_NORMALS_SQL = f"""
SELECT station_id, month, count(*) AS n_years, avg(mean_temp_c) AS normal_c, stddev_samp(mean_temp_c) AS stddev_c
FROM {sql.MONTHLY_MEANS} WHERE year BETWEEN 1960 AND 2014 GROUP BY ALL
"""


def region_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the region's monthly temperature anomalies from 1960 to 2014."""
    return monthly.region_anomalies(
        tables.temperatures(spark, data_dir), tables.region(spark, data_dir)
    )


REGION_TEMPERATURE_ANOMALY_SQL = f"""
SELECT year, month, count(*) AS n_stations, avg(anomaly) AS anomaly_c
FROM (SELECT *, mean_temp_c - avg(mean_temp_c) OVER (PARTITION BY station_id, month) AS anomaly
      FROM {sql.MONTHLY_MEANS} WHERE year BETWEEN 1960 AND 2014 AND {sql.IN_REGION})
GROUP BY ALL
"""


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's seasonally adjusted temperature trend per decade from 1950 to 2014."""
    return monthly.warming_trends(tables.temperatures(spark, data_dir))


STATION_WARMING_TREND_SQL = f"""
SELECT station_id, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
       10 * sum(dx * dy) / nullif(sum(dx * dx), 0) AS trend_c_per_decade
FROM (SELECT *, year - avg(year) OVER same AS dx, mean_temp_c - avg(mean_temp_c) OVER same AS dy
      FROM {sql.MONTHLY_MEANS} WHERE year BETWEEN 1950 AND 2014 WINDOW same AS (PARTITION BY station_id, month))
GROUP BY ALL
"""


def gridded_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures on a one-degree grid."""
    return monthly.gridded_means(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )


GRIDDED_MONTHLY_TEMPERATURE_SQL = f"""
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, year, month, count(*) AS n_stations,
       avg(mean_temp_c) AS mean_temp_c
FROM {sql.MONTHLY_MEANS} JOIN {sql.STATIONS_WITH_VALID_COORDINATES} USING (station_id) GROUP BY ALL
"""


def site_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures per site, combining co-located stations."""
    return monthly.site_means(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )


SITE_MONTHLY_TEMPERATURE_SQL = f"""
WITH sites AS ({network.COLOCATED_STATION_GROUPS_SQL})
SELECT site_id, year, month, count(*) AS n_stations, avg(mean_temp_c) AS mean_temp_c
FROM {sql.MONTHLY_MEANS} JOIN sites USING (station_id) GROUP BY ALL
"""


def network_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide monthly series from 1950 to 2014, adjusted for stations opening and closing."""
    return monthly.network_series(tables.temperatures(spark, data_dir))


NETWORK_TEMPERATURE_SERIES_SQL = f"""
WITH RECURSIVE sweeps AS (
    SELECT 1 AS sweep, station_id, year, month, mean_temp_c AS x,
           avg(mean_temp_c) OVER (PARTITION BY year, month) AS level
    FROM {sql.MONTHLY_MEANS} WHERE year BETWEEN 1950 AND 2014
    UNION ALL
    SELECT sweep + 1, station_id, year, month, x, avg(x - own) OVER (PARTITION BY year, month)
    FROM (SELECT *, avg(x - level) OVER (PARTITION BY station_id) AS own FROM sweeps WHERE sweep < 10))
SELECT year, month, count(*) AS n_stations, avg(x) AS plain_mean_c, any_value(level) AS level_c
FROM sweeps WHERE sweep = 10 GROUP BY ALL
"""


def clipped_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per station and calendar month after iterative three-sigma clipping."""
    return robust.clipped_station_means(tables.temperatures(spark, data_dir))


CLIPPED_STATION_MEANS_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT station_id, month, list(temp_c) AS kept FROM {sql.STATION_TEMPERATURES} GROUP BY ALL
    UNION
    SELECT station_id, month, [value FOR value IN kept IF abs(value - mean) <= 3 * deviation + 0.000001]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes))
SELECT station_id, month, max(len(kept)) AS n_readings, min(len(kept)) AS n_kept,
       arg_min(list_avg(kept), len(kept)) AS mean_temp_c
FROM passes GROUP BY ALL
"""


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 5th, 50th and 95th temperature percentiles per station and calendar month."""
    return robust.temperature_percentiles(tables.temperatures(spark, data_dir))


def approx_monthly_warm_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of stations above 10 degrees per month and per year, 1950 to 2014."""
    return robust.approx_warm_stations(tables.temperatures(spark, data_dir))


EXACT_WARM_STATIONS_SQL = f"""
SELECT period, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations
FROM (SELECT station_id, unnest([date_text[:7], date_text[:4]]) AS period
      FROM {sql.STATION_TEMPERATURES} WHERE temp_c > 10 AND year BETWEEN 1950 AND 2014)
GROUP BY ALL
"""
