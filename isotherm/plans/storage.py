"""Plans that write files or tables to ``output``, by default a new subdirectory of the shared checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast.settings import DEFAULT_TARGET
from isotherm.functions.calendar import month_of, year_of
from isotherm.functions.fields import finite_or_null
from isotherm.jobs.archive import ReadingsArchive
from isotherm.jobs.corrections import MonthlyMeansStore, TemperatureStore
from isotherm.jobs.enrichment import attach_coordinates
from isotherm.operators.readings import (
    filter_valid_dates,
    filter_with_station_id,
    filter_finite,
)
from isotherm.plans import reports, sql
from isotherm.reports import temperature
from isotherm.reports.defaults import CLIMATE_PERIOD, WARM_C
from isotherm.sinks.folders import write_table
from isotherm.sinks.text import read_numbered_report, read_report, write_single_file
from isotherm.sources import tables
from isotherm.workspace import resolve_output_folder, shared_table


def export_report_file(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each station's yearly maxima for 1950-2014 to one sorted file and return its rows with line numbers."""
    report = temperature.station_year_max(
        filter_with_station_id(filter_finite(tables.temperatures(spark, data_dir))),
        CLIMATE_PERIOD,
    )
    output_dir = resolve_output_folder(spark, output, "station-year-maxima")
    write_single_file(report, output_dir)
    return read_numbered_report(spark, output_dir, report.schema)


EXPORT_REPORT_FILE_SQL = f"""
SELECT row_number() OVER (ORDER BY max(temp_c) DESC, year, station_id) AS line_no, year, station_id,
       max(temp_c) AS max_temp_c
FROM {sql.STATION_TEMPERATURES} WHERE year BETWEEN 1950 AND 2014 GROUP BY year, station_id
"""


def export_yearly_extremes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the yearly extremes to one file, sorted by maximum temperature descending, and return its rows."""
    report = reports.yearly_extremes(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "yearly-extremes")
    write_single_file(report, output_dir)
    return read_report(spark, output_dir, report.schema)


EXPORT_YEARLY_EXTREMES_SQL = reports.YEARLY_EXTREMES_SQL


def yearbook(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write yearly extremes, warm reading counts and peak monthly warm station counts, scanning the archive once."""
    readings = filter_valid_dates(
        filter_finite(tables.temperatures(spark, data_dir)), CLIMATE_PERIOD
    )
    monthly_stats = readings.groupBy("station_id", year_of(), month_of()).agg(
        F.min("temp_c").alias("low"),
        F.max("temp_c").alias("high"),
        F.count_if(F.col("temp_c") > WARM_C).alias("warm"),
    )
    with shared_table(monthly_stats) as station_months:
        extremes = station_months.groupBy("year").agg(
            F.min("low").alias("min_temp_c"),
            F.max("high").alias("max_temp_c"),
            F.sum("warm").alias("n_warm_readings"),
        )
        warm_station_counts = (
            filter_with_station_id(station_months)
            .filter("warm > 0")
            .groupBy("year", "month")
            .count()
        )
        max_warm_stations = warm_station_counts.groupBy("year").agg(
            F.max("count").alias("most_warm_stations")
        )
        yearly_stats = extremes.join(max_warm_stations, "year", "left")
        return write_table(
            yearly_stats.fillna(0), resolve_output_folder(spark, output, "yearbook")
        )


YEARBOOK_SQL = f"""
SELECT year, min(low) AS min_temp_c, max(high) AS max_temp_c, sum(warm)::BIGINT AS n_warm_readings,
       max(warm_stations) AS most_warm_stations
FROM (SELECT year, month, min(temp_c) AS low, max(temp_c) AS high, count(*) FILTER (temp_c > 10) AS warm,
             count(DISTINCT station_id) FILTER (temp_c > 10) AS warm_stations
      FROM {sql.TEMPERATURES} WHERE temp_c IS NOT NULL AND year BETWEEN 1950 AND 2014 GROUP BY ALL)
GROUP BY ALL
"""


def readings_with_coordinates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Enrich temperatures before 5 November 2013 with station coordinates, writing unmatched rows to ``output``."""
    history = filter_valid_dates(
        tables.temperatures(spark, data_dir), DEFAULT_TARGET.history
    )
    unmatched_dir = resolve_output_folder(spark, output, "unknown-stations")
    enriched = attach_coordinates(
        history, tables.register(spark, data_dir), unmatched_dir, strict=strict
    )
    return enriched.withColumn("temp_c", finite_or_null("temp_c")).drop("quality")


READINGS_WITH_COORDINATES_SQL = f"""
SELECT station_id, obs_date, obs_time, temp_c, latitude, longitude
FROM {sql.TEMPERATURES} JOIN {sql.COORDINATES} USING (station_id) WHERE obs_date < DATE '2013-11-05'
"""


def archive_readings_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Load readings into a typed table partitioned by measure and year, or reload one ``year``; return a summary."""
    archive = ReadingsArchive(spark, resolve_output_folder(spark, output, "archive"))
    readings = tables.temperatures(spark, data_dir), tables.precipitation(
        spark, data_dir
    )
    if year is None:
        archive.load(*readings)
    else:
        archive.reload_year(*readings, year)
    return archive.contents()


ARCHIVE_READINGS_BY_YEAR_SQL = f"""
SELECT measure, year, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, min(obs_date) AS first_date,
       max(obs_date) AS last_date, min(value) AS min_value, max(value) AS max_value
FROM {sql.ALL_MEASUREMENTS} WHERE station_id IS NOT NULL AND moment IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""


def upsert_temperature_deliveries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Create the temperature table from the archive if missing, upsert the deliveries, and return all rows."""
    store = TemperatureStore(
        spark, resolve_output_folder(spark, output, "temperatures")
    )
    if not store.readings.exists():
        store.create(tables.temperatures(spark, data_dir))
    store.merge(tables.deliveries(spark, data_dir))
    return store.read()


_MERGED = f"""(
SELECT r.*, NULL::BIGINT AS message_id FROM {sql.TEMPERATURES} r
ANTI JOIN {sql.LATEST_MESSAGES} m ON r.station_id = m.station_id AND r.moment = m.moment
UNION ALL BY NAME FROM {sql.LATEST_MESSAGES})"""
UPSERT_TEMPERATURE_DELIVERIES_SQL = f"""
SELECT station_id, date_text AS obs_date, obs_time, temp_c, quality, message_id FROM {_MERGED}
"""


def refresh_station_month_means(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Create the monthly means table if missing, apply the deliveries, and return the old and new values."""
    temperatures = tables.temperatures(spark, data_dir)
    store = MonthlyMeansStore(
        spark, resolve_output_folder(spark, output, "monthly-means")
    )
    if not store.means.exists():
        store.create(temperatures)
    return store.refresh(temperatures, tables.deliveries(spark, data_dir))


REFRESH_STATION_MONTH_MEANS_SQL = f"""
SELECT station_id, year, month, coalesce(n_readings, 0) AS old_n, mean_temp_c AS old_mean_c, new_n, new_mean_c
FROM (SELECT station_id, year, month, count(temp_c) AS new_n, avg(temp_c) AS new_mean_c
      FROM {_MERGED} GROUP BY ALL HAVING count(message_id) > 0)
LEFT JOIN {sql.MONTHLY_MEANS} USING (station_id, year, month)
"""
