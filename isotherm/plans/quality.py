"""Data quality checks and cleaning for the archive."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs.publication import REJECTION_REASONS, publish_temperatures
from isotherm.plans import sql
from isotherm.quality import audit, series, spatial
from isotherm.quality.homogenise import homogenise, write_homogenised
from isotherm.sources import tables
from isotherm.workspace import resolve_output_folder


def station_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registration status and invalid, unapproved and out-of-service reading counts per measure and station."""
    readings = tables.temperatures(spark, data_dir), tables.precipitation(
        spark, data_dir
    )
    return audit.audit_stations(*readings, tables.register(spark, data_dir))


_SERVICE = sql.entries(
    "entry_no",
    f"{sql.date('readings_from[:10]')} AS opened",
    f"{sql.date('readings_to[:10]')} AS closed",
)
STATION_READING_AUDIT_SQL = f"""
SELECT measure, station_id, entry_no IS NOT NULL AS registered, count(*) AS n_rows,
       count(*) FILTER (obs_date IS NULL) AS n_bad_date, count(*) FILTER (obs_sec IS NULL) AS n_bad_time,
       count(*) FILTER (value IS NULL) AS n_no_value, count(*) FILTER (quality IS DISTINCT FROM 'G') AS n_unapproved,
       count(*) FILTER (obs_date < opened OR obs_date > closed) AS n_out_of_service
FROM {sql.ALL_MEASUREMENTS} LEFT JOIN {_SERVICE} USING (station_id) GROUP BY ALL
"""


def station_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's monthly temperature series."""
    return audit.find_missing_months(tables.temperatures(spark, data_dir))


STATION_MISSING_MONTHS_SQL = f"""
SELECT station_id, (this + INTERVAL 1 MONTH)::DATE AS first_missing, (later - INTERVAL 1 MONTH)::DATE AS last_missing,
       (date_diff('month', this, later) - 1)::INT AS n_months
FROM (SELECT station_id, make_date(year, month, 1) AS this,
             lead(make_date(year, month, 1)) OVER (PARTITION BY station_id ORDER BY year, month) AS later
      FROM {sql.MONTHLY_MEANS})
WHERE n_months > 0
"""


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings by measure, station and timestamp, and report whether their values conflict."""
    return audit.duplicate_readings(
        tables.temperatures(spark, data_dir), tables.precipitation(spark, data_dir)
    )


DUPLICATE_READINGS_SQL = f"""
SELECT measure, station_id, obs_date, obs_time, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM {sql.ALL_MEASUREMENTS} WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 8 degrees above or below both adjacent readings, each within 12 hours."""
    return series.temperature_spikes(tables.temperatures(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""
SELECT station_id, obs_date, obs_time, temp_c, lag(temp_c) OVER w AS previous_c, lead(temp_c) OVER w AS next_c
FROM (SELECT station_id, obs_date, obs_time, moment, max(temp_c) AS temp_c
      FROM {sql.STATION_TEMPERATURES} WHERE moment IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY station_id ORDER BY moment)
QUALIFY moment - lag(moment) OVER w <= 43200 AND lead(moment) OVER w - moment <= 43200
    AND (round(temp_c - previous_c, 6) > 8 AND round(temp_c - next_c, 6) > 8
         OR round(previous_c - temp_c, 6) > 8 AND round(next_c - temp_c, 6) > 8)
"""


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing temperatures that have a valid reading within 24 hours on both sides."""
    return series.fill_missing_temperatures(tables.temperatures(spark, data_dir))


FILL_MISSING_TEMPERATURES_SQL = f"""
WITH moments AS (SELECT station_id, obs_date, obs_time, moment, avg(temp_c) AS mean FROM {sql.TEMPERATURES}
                 WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
     measured AS (FROM moments WHERE mean IS NOT NULL)
SELECT g.station_id, g.obs_date, g.obs_time,
       CASE WHEN g.moment - a.moment <= 86400 AND b.moment - g.moment <= 86400
            THEN (a.mean * (b.moment - g.moment) + b.mean * (g.moment - a.moment)) / (b.moment - a.moment)
       END AS filled_c
FROM (FROM moments WHERE mean IS NULL) g
ASOF LEFT JOIN measured a ON g.station_id = a.station_id AND g.moment > a.moment
ASOF LEFT JOIN measured b ON g.station_id = b.station_id AND g.moment < b.moment
"""


def publish_checked_temperatures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish readings that pass quality control to ``output`` and return a reconciliation report per station-month."""
    output_dir = resolve_output_folder(spark, output, "checked-temperatures")
    return publish_temperatures(tables.temperatures(spark, data_dir), output_dir)


PUBLISH_CHECKED_TEMPERATURES_SQL = f"""
WITH flagged AS (SELECT *, CASE WHEN station_id IS NULL OR moment IS NULL OR temp_c IS NULL THEN 'malformed'
                                WHEN quality IS DISTINCT FROM 'G' THEN 'unapproved' END AS fault
                 FROM {sql.TEMPERATURES}),
     moments AS (SELECT station_id, obs_date, moment, count(*) AS n, min(temp_c) AS v, v < max(temp_c) AS differ
                 FROM flagged WHERE fault IS NULL GROUP BY station_id, obs_date, moment),
     series AS (SELECT station_id, obs_date, v, round(v - lag(v) OVER w, 6) AS up, round(v - lead(v) OVER w, 6) AS down,
                       moment - lag(moment) OVER w <= 43200 AND lead(moment) OVER w - moment <= 43200
                       AND (up > 8 AND down > 8 OR up < -8 AND down < -8) AS jumps
                FROM moments WHERE NOT differ WINDOW w AS (PARTITION BY station_id ORDER BY moment)),
     outcomes(station_id, obs_date, outcome, n, low, high, mean) AS (
         SELECT station_id, obs_date, fault, 1, NULL, NULL, NULL FROM flagged
         UNION ALL SELECT station_id, obs_date, if(differ, 'conflict', 'repeat'), if(differ, n, n - 1), NULL, NULL, NULL
                   FROM moments
         UNION ALL SELECT station_id, obs_date, 'spike', 1, NULL, NULL, NULL FROM series WHERE jumps
         UNION ALL SELECT station_id, obs_date, 'kept', count(*), min(v), max(v), avg(v) FROM series
                   WHERE jumps IS NOT TRUE GROUP BY station_id, obs_date)
SELECT station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
       {", ".join(f"sum(if(outcome = '{name}', n, 0))::BIGINT AS n_{name}" for name in (*REJECTION_REASONS, "kept"))},
       count(mean) AS n_days, min(low) AS min_temp_c, max(high) AS max_temp_c, avg(mean) AS mean_temp_c
FROM outcomes GROUP BY ALL
"""


def spatial_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days that deviate from neighbouring stations by more than 6 degrees or could not be checked."""
    return spatial.find_spatial_outliers(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )


def homogenise_station_series(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Adjust monthly means for level shifts and write the adjusted means and detected shifts to ``output``."""
    adjusted = homogenise(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )
    return write_homogenised(
        adjusted, resolve_output_folder(spark, output, "homogenised")
    )
