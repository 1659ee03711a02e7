"""Validate and filter readings.

Every filter here accepts both reading schemas:

* raw: ``obs_date`` and ``obs_time`` are unvalidated strings;
* typed: ``obs_date`` is a date and ``obs_sec`` is the number of seconds since midnight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from isotherm.functions import fields
from isotherm.functions.calendar import ALL_TIME, Period, date_literal, to_epoch_seconds
from isotherm.functions.expressions import with_pushdown_barrier


def filter_finite(readings: DataFrame, column: str = "temp_c") -> DataFrame:
    """Keep readings with a finite value in ``column``."""
    return readings.filter(fields.is_finite(column))


def filter_with_station_id(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``station_id``."""
    return readings.filter(F.col("station_id").isNotNull())


def filter_above(
    readings: DataFrame,
    threshold: float,
    column: str = "temp_c",
    *,
    inclusive: bool = False
) -> DataFrame:
    """Keep readings with a finite value above ``threshold``, or at or above it if ``inclusive``."""
    value = F.col(column)
    lower_bound = float(threshold)
    return filter_finite(
        readings.filter(value >= lower_bound if inclusive else value > lower_bound),
        column,
    )


def filter_within_band(
    readings: DataFrame, band: tuple[float, float], column: str = "temp_c"
) -> DataFrame:
    """Keep readings strictly between the lower and upper bounds of ``band``."""
    low, high = band
    return readings.filter((F.col(column) > float(low)) & (F.col(column) < float(high)))


def filter_valid_dates(readings: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep readings with a valid date in ``period``, with ``obs_date`` cast to a date.

    ISO dates sort lexicographically, so in either schema the bounds apply to the stored column and prune the scan.
    """
    obs_date = F.col("obs_date")
    if _has_typed_dates(readings):
        return readings.filter(
            obs_date.between(date_literal(period.first), date_literal(period.last))
        )
    candidates = readings.filter(
        fields.is_date_candidate("obs_date", period.first, period.last)
    )
    return candidates.withColumn(
        "obs_date", with_pushdown_barrier(obs_date.try_cast("date"))
    ).filter(obs_date.isNotNull())


def date_or_null(readings: DataFrame) -> Column:
    """Return ``obs_date`` as a date, or null if invalid, for jobs that keep undated readings."""
    return (
        F.col("obs_date") if _has_typed_dates(readings) else fields.to_date("obs_date")
    )


def parse_date_labels(readings: DataFrame) -> DataFrame:
    """Keep readings that match the date format and extract ``year``, ``month`` and ``year_month`` from the string.

    Only the format is validated, so a reading dated 30 February still counts towards February.
    """
    if _has_typed_dates(readings):
        readings = readings.withColumn("obs_date", F.col("obs_date").cast("string"))
    return readings.filter(fields.matches_date_format("obs_date")).withColumns(
        fields.extract_date_parts("obs_date")
    )


def filter_valid_times(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid time of day, parsing it into ``obs_sec`` if needed."""
    if get_time_column(readings) == "obs_sec":
        return readings.filter(F.col("obs_sec").isNotNull())
    return readings.filter(fields.is_time("obs_time")).withColumn(
        "obs_sec", fields.valid_time_to_seconds("obs_time")
    )


def get_time_column(readings: DataFrame) -> str:
    """Return the time column's name. Group by it before :func:`filter_valid_times` to parse only once per group."""
    return "obs_sec" if "obs_sec" in readings.columns else "obs_time"


def filter_valid_readings(
    readings: DataFrame, column: str = "temp_c", period: Period = ALL_TIME
) -> DataFrame:
    """Keep readings with a station id, a finite value and a valid date in ``period``."""
    return filter_valid_dates(
        filter_with_station_id(filter_finite(readings, column)), period
    )


def parse_timestamps(readings: DataFrame) -> DataFrame:
    """Keep readings with a station id and a valid date and time, adding ``moment`` in epoch seconds."""
    return filter_valid_times(
        filter_valid_dates(filter_with_station_id(readings))
    ).withColumn("moment", to_epoch_seconds(F.col("obs_date"), F.col("obs_sec")))


def key_error_reason() -> Column:
    """Return the first validation error in a raw reading's station, date or time, or null if all are valid."""
    return (
        F.when(F.isnull("station_id"), "bad_station")
        .when(~fields.is_date("obs_date"), "bad_date")
        .when(F.isnull("obs_time") | ~fields.is_time("obs_time"), "bad_time")
    )


def union_measures(temperatures: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Union temperature and precipitation readings in long format, with ``measure`` and ``value`` columns."""
    temp_long = temperatures.withColumnRenamed("temp_c", "value").withColumn(
        "measure", F.lit("temperature")
    )
    precip_long = precipitation.withColumnRenamed("precip_mm", "value").withColumn(
        "measure", F.lit("precipitation")
    )
    return temp_long.unionByName(precip_long)


def _has_typed_dates(readings: DataFrame) -> bool:
    return isinstance(readings.schema["obs_date"].dataType, DateType)
