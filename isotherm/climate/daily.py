"""Station-day analyses: daily summaries, annual indices, warm spells, wettest periods and precipitation phase.

Windows operate on one row per station and day, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import SECONDS_PER_HOUR, epoch_seconds_to_date, year_of
from isotherm.operators.readings import (
    filter_above,
    parse_timestamps,
    filter_valid_dates,
    filter_with_station_id,
    filter_finite,
    filter_valid_readings,
)
from isotherm.operators.summaries import (
    STATION_DAY_KEY,
    compute_daily_totals,
    find_consecutive_day_runs,
    round_for_comparison,
)
from isotherm.operators.timeline import block_window, aggregate_in_time_blocks

# Standard thresholds for frost days, summer days and wet days.
FROST_THRESHOLD_C = 0.0
SUMMER_THRESHOLD_C = 25.0
WET_DAY_THRESHOLD_MM = 1.0


def daily_weather(temperatures: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation by station and day. A missing measure has count 0 and null aggregates."""
    temp_readings = filter_valid_readings(temperatures).select(
        *STATION_DAY_KEY, "temp_c"
    )
    precip_readings = filter_valid_readings(precipitation, "precip_mm").select(
        *STATION_DAY_KEY, "precip_mm"
    )
    return (
        temp_readings.unionByName(precip_readings, allowMissingColumns=True)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("temp_c").alias("n_temp"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            F.avg("temp_c").alias("mean_temp_c"),
            F.count("precip_mm").alias("n_precip"),
            F.sum("precip_mm").alias("precip_mm"),
        )
    )


def annual_climate_indices(
    temperatures: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Count observed, frost, summer and wet days and sum precipitation per station and year."""
    return (
        daily_weather(temperatures, precipitation)
        .groupBy("station_id", year_of())
        .agg(
            F.count("min_temp_c").alias("temp_days"),
            F.count_if(F.col("min_temp_c") < FROST_THRESHOLD_C).alias("frost_days"),
            F.count_if(F.col("max_temp_c") > SUMMER_THRESHOLD_C).alias("summer_days"),
            F.count("precip_mm").alias("precip_days"),
            F.count_if(
                round_for_comparison(F.col("precip_mm")) >= WET_DAY_THRESHOLD_MM
            ).alias("wet_days"),
            F.sum("precip_mm").alias("precip_mm"),
        )
    )


def warm_spells(
    temperatures: DataFrame, threshold: float = SUMMER_THRESHOLD_C, min_days: int = 3
) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive days with a maximum above ``threshold``."""
    warm_readings = filter_valid_dates(
        filter_with_station_id(filter_above(temperatures, threshold))
    )
    warm_days = warm_readings.groupBy(*STATION_DAY_KEY).agg(
        F.max("temp_c").alias("peak_c")
    )
    return find_consecutive_day_runs(
        warm_days, min_days, F.max("peak_c").alias("peak_c")
    )


def wettest_periods(precipitation: DataFrame, length_days: int = 5) -> DataFrame:
    """Find the highest rolling precipitation total over ``length_days`` calendar days per station and year.

    Only windows ending on a day with readings are considered. Ties are broken by earliest end date.
    """
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy("day_no")
        .rangeBetween(1 - length_days, 0)
    )
    rolling_totals = (
        compute_daily_totals(precipitation)
        .withColumn("day_no", F.unix_date("obs_date"))
        .select(
            "station_id",
            year_of(),
            F.col("obs_date").alias("end_date"),
            round_for_comparison(F.sum("precip_mm").over(rolling_window)).alias(
                "total_mm"
            ),
            F.count("*").over(rolling_window).cast("int").alias("n_days"),
        )
    )
    rank_window = Window.partitionBy("station_id", "year").orderBy(
        F.desc("total_mm"), "end_date"
    )
    return (
        rolling_totals.withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def precipitation_by_phase(
    temperatures: DataFrame, precipitation: DataFrame, max_age_hours: int = 6
) -> DataFrame:
    """Sum precipitation by station, year and phase (snow, rain or unknown), based on the last measured temperature.

    A temperature is valid for ``max_age_hours``; if several share a timestamp, the minimum is used. The inputs are
    unioned into one time series and the temperature is forward-filled to avoid a range join. Both inputs contribute
    to the number of tasks that process the series.
    """
    max_age_seconds = max_age_hours * SECONDS_PER_HOUR
    precip_readings = parse_timestamps(
        filter_above(precipitation, 0.0, "precip_mm")
    ).select("station_id", "moment", "precip_mm")
    readings = parse_timestamps(filter_finite(temperatures)).unionByName(
        precip_readings, allowMissingColumns=True
    )
    agg_exprs = (
        F.min("temp_c").alias("temp_c"),
        F.count("precip_mm").alias("n"),
        F.sum("precip_mm").alias("precip_mm"),
    )
    fill_window = block_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_temperature = F.last("temp_c", ignorenulls=True).over(fill_window)
    last_measured_at = F.max(F.when(F.isnotnull("temp_c"), F.col("moment"))).over(
        fill_window
    )
    phase = F.when(
        F.col("moment") - last_measured_at <= max_age_seconds,
        F.when(last_temperature <= FROST_THRESHOLD_C, "snow").otherwise("rain"),
    ).otherwise("unknown")
    return (
        aggregate_in_time_blocks(readings, max_age_seconds, 0, *agg_exprs)
        .withColumn("phase", phase)
        .filter("owned AND n > 0")
        .groupBy("station_id", year_of(epoch_seconds_to_date(F.col("moment"))), "phase")
        .agg(F.sum("n").alias("n_readings"), F.sum("precip_mm").alias("precip_mm"))
    )
