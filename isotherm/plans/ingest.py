"""Ingest raw text lines stored in tables: parsing, lookups, schema inference and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.jobs.validation import validate_lines
from isotherm.operators.stations import get_latest_entries
from isotherm.plans import sql
from isotherm.sources.inference import profile_fields
from isotherm.sources.layouts import (
    PRECIPITATION,
    STATION_COORDINATES,
    STATIONS,
    Field,
    parse_lines,
)
from isotherm.sources.tables import read_table
from isotherm.workspace import resolve_output_folder


def load_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates from each station's latest raw register line, even if they are missing or malformed."""
    lines = read_table(spark, data_dir, "station_lines").withColumnRenamed(
        "line_id", "entry_no"
    )
    return get_latest_entries(
        parse_lines(lines, STATION_COORDINATES, keep=["entry_no"]),
        "latitude",
        "longitude",
    )


LOAD_STATION_COORDINATES_SQL = f"""
SELECT station_id, {sql.parse_decimal("f[4]")} AS latitude, {sql.parse_decimal("f[5]")} AS longitude
FROM (SELECT *, {sql.parse_station_id("f[1]")} AS station_id FROM {sql.split_lines("station_lines")})
WHERE station_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY station_id)
"""


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the raw precipitation and region files, with value counts per type."""
    precipitation = read_table(spark, data_dir, "precipitation_lines").filter(
        F.col("line_no") != 1
    )
    region = read_table(spark, data_dir, "region_station_lines")

    def profile_source(source: str, lines: DataFrame, n_fields: int) -> DataFrame:
        return profile_fields(lines, n_fields).select(
            F.lit(source).alias("source"), "*"
        )

    return profile_source("precipitation", precipitation, len(PRECIPITATION)).union(
        profile_source("region", region, len(STATIONS))
    )


INFER_FIELD_TYPES_SQL = f"""
WITH slots AS (SELECT 'precipitation' AS source, range::INT AS field_no FROM range(1, 6)
               UNION ALL SELECT 'region', range::INT FROM range(1, 9)),
     lines AS (SELECT 'precipitation' AS source, f FROM {sql.split_lines("precipitation_lines")} WHERE line_no <> 1
               UNION ALL SELECT 'region', f FROM {sql.split_lines("region_station_lines")}),
     kinds AS (SELECT source, field_no,
                      CASE WHEN regexp_full_match(v, '-?[0-9]{{1,18}}') THEN 'integer'
                           WHEN {sql.parse_decimal("v")} IS NOT NULL THEN 'decimal'
                           WHEN {sql.date("v")} IS NOT NULL THEN 'date'
                           WHEN replace(v, ' ', '') <> '' THEN 'text' END AS kind
               FROM (SELECT *, f[field_no] AS v FROM slots LEFT JOIN lines USING (source)))
SELECT source, field_no, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'date') AS n_date,
       count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN bool_and(kind = 'integer') THEN 'bigint' WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
            WHEN bool_and(kind = 'date') THEN 'date' ELSE 'string' END AS inferred_type
FROM kinds GROUP BY source, field_no
"""


def validate_reading_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid readings to typed tables in ``output``; quarantine invalid lines and return them with reasons."""
    lines = (
        read_table(spark, data_dir, table_name)
        for table_name in ("temperature_lines", "precipitation_lines")
    )
    return validate_lines(
        *lines, resolve_output_folder(spark, output, "validated"), strict=strict
    ).drop("line_text")


VALIDATE_READING_FILES_SQL = f"""
SELECT measure, line_id, file_name, line_no,
       CASE WHEN replace(line_text, ' ', '') = '' THEN 'blank' WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN station_id IS NULL THEN 'bad_station' WHEN obs_date IS NULL THEN 'bad_date'
            WHEN obs_sec IS NULL THEN 'bad_time' WHEN value IS NULL THEN 'bad_value' END AS reason
FROM (SELECT 'temperature' AS measure, * FROM {sql.parse_reading_lines("temperature_lines", "value")}
      UNION ALL SELECT 'precipitation', * FROM {sql.parse_reading_lines("precipitation_lines", "value")})
WHERE reason IS NOT NULL
"""


def temperature_line_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw temperature line into five unvalidated string fields for inspecting the source data."""
    field_names = (
        "station_text",
        "date_text",
        "time_text",
        "value_text",
        "quality_text",
    )
    layout = [Field(position, name) for position, name in enumerate(field_names)]
    return parse_lines(
        read_table(spark, data_dir, "temperature_lines"), layout, keep=["line_id"]
    )


TEMPERATURE_LINE_TEXTS_SQL = f"""
SELECT line_id, nullif(f[1], '') AS station_text, nullif(f[2], '') AS date_text, nullif(f[3], '') AS time_text,
       nullif(f[4], '') AS value_text, nullif(f[5], '') AS quality_text
FROM {sql.split_lines("temperature_lines")}
"""


def temperature_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's station ID and temperature as numbers, and add the station ID as a canonical string."""
    layout = [
        Field(0, "station_id", fields.to_station),
        Field(3, "temp_c", fields.to_decimal),
    ]
    parsed_lines = parse_lines(
        read_table(spark, data_dir, "temperature_lines"), layout, keep=["line_id"]
    )
    return parsed_lines.withColumn("station_label", F.col("station_id").cast("string"))


TEMPERATURE_LINE_NUMBERS_SQL = f"""
SELECT line_id, station_id, temp_c, station_id::VARCHAR AS station_label
FROM {sql.parse_reading_lines("temperature_lines", "temp_c")}
"""
