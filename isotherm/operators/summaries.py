"""Daily and monthly aggregates per station, computed with a map-side combine as the first step of most analyses.

Each station is reduced to one row per day or month regardless of its reporting frequency, so downstream steps can
window or join by station without hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import ALL_TIME, Period, month_of, year_of
from isotherm.operators.readings import filter_valid_readings

STATION_DAY_KEY = ("station_id", "obs_date")


def monthly_means(temperatures: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Compute ``n_readings`` and ``mean_temp_c`` per station, year and month."""
    return (
        filter_valid_readings(temperatures, period=period)
        .groupBy("station_id", year_of(), month_of())
        .agg(F.count("*").alias("n_readings"), F.avg("temp_c").alias("mean_temp_c"))
    )


def compute_daily_totals(precipitation: DataFrame) -> DataFrame:
    """Sum ``precip_mm`` per station and day."""
    readings = filter_valid_readings(precipitation, "precip_mm")
    return readings.groupBy(*STATION_DAY_KEY).agg(F.sum("precip_mm").alias("precip_mm"))


def compute_monthly_totals(
    precipitation: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Sum ``precip_mm`` per station, year and month."""
    readings = filter_valid_readings(precipitation, "precip_mm", period)
    return readings.groupBy("station_id", year_of(), month_of()).agg(
        F.sum("precip_mm").alias("precip_mm")
    )


def find_consecutive_day_runs(
    station_days: DataFrame, min_days: int, *aggregates: Column
) -> DataFrame:
    """Group unique station-days into one row per run of at least ``min_days`` consecutive days, with ``aggregates``."""
    # Gaps and islands: the day number minus the row number is constant within a run of consecutive days.
    run_id = F.unix_date("obs_date") - F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        station_days.withColumn("run", run_id)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            *aggregates,
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def round_for_comparison(value: Column) -> Column:
    """Round a sum or difference to six decimals so that floating-point error does not affect thresholds or ties."""
    return F.round(value, 6)
