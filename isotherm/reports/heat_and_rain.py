"""Reports that screen temperature and precipitation together.

Both sides shrink to one row per key before they meet, so a busy station or a much-repeated day cannot skew a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.fields import finite_or_null
from isotherm.operators.readings import (
    filter_valid_dates,
    filter_with_station_id,
    filter_within_band,
    parse_date_labels,
    filter_finite,
)
from isotherm.operators.summaries import (
    STATION_DAY_KEY,
    compute_daily_totals,
    round_for_comparison,
)
from isotherm.reports.defaults import HOT_BAND_C, WET_BAND_MM


def hot_or_wet_days(
    temperatures: DataFrame,
    precipitation: DataFrame,
    hot_band: tuple[float, float] = HOT_BAND_C,
    wet_band: tuple[float, float] = WET_BAND_MM,
) -> DataFrame:
    """Station-days with a single reading strictly inside either band, and the largest such reading of each kind."""
    hot = parse_date_labels(
        filter_with_station_id(filter_within_band(temperatures, hot_band))
    )
    wet = parse_date_labels(
        filter_with_station_id(filter_within_band(precipitation, wet_band, "precip_mm"))
    )
    return daily_peaks(hot, wet)


def daily_peaks(temperatures: DataFrame, precipitation: DataFrame) -> DataFrame:
    """The largest reading of each kind per station and day, null for a kind that the day lacks.

    One aggregate over the union gives what a full outer join would, without the join.
    """
    readings = temperatures.select(*STATION_DAY_KEY, "temp_c").unionByName(
        precipitation.select(*STATION_DAY_KEY, "precip_mm"), allowMissingColumns=True
    )
    return readings.groupBy(*STATION_DAY_KEY).agg(
        F.max("temp_c").alias("max_temp_c"), F.max("precip_mm").alias("max_precip_mm")
    )


def hot_days_with_precip(
    temperatures: DataFrame,
    precipitation: DataFrame,
    hot_band: tuple[float, float] = HOT_BAND_C,
) -> DataFrame:
    """Station-days with a temperature strictly inside the band and any precipitation row: the largest of each."""

    def largest_per_day(readings: DataFrame, value: str) -> DataFrame:
        return (
            filter_valid_dates(filter_with_station_id(readings))
            .groupBy(*STATION_DAY_KEY)
            .agg(F.max(finite_or_null(value)).alias(f"max_{value}"))
        )

    hot = largest_per_day(filter_within_band(temperatures, hot_band), "temp_c")
    gauged = largest_per_day(precipitation, "precip_mm")
    # The aggregates are partitioned alike, so merging moves nothing. Well-compressed files would invite a broadcast.
    return hot.join(gauged.hint("merge"), list(STATION_DAY_KEY))


def hot_day_precip(
    temperatures: DataFrame,
    precipitation: DataFrame,
    hot_band: tuple[float, float] = HOT_BAND_C,
) -> DataFrame:
    """:func:`hot_days_with_precip` without the date; equal rows of different days all stay."""
    return hot_days_with_precip(temperatures, precipitation, hot_band).drop("obs_date")


def record_temperatures(temperatures: DataFrame) -> DataFrame:
    """Each station's highest temperature ever, dated or not."""
    return (
        filter_with_station_id(filter_finite(temperatures))
        .groupBy("station_id")
        .agg(F.max("temp_c").alias("max_temp_c"))
    )


def record_daily_precip(precipitation: DataFrame) -> DataFrame:
    """The total of each station's wettest day."""
    wettest = round_for_comparison(F.max("precip_mm")).alias("max_daily_precip_mm")
    return compute_daily_totals(precipitation).groupBy("station_id").agg(wettest)


def station_extremes_in_bands(
    temperatures: DataFrame,
    precipitation: DataFrame,
    hot_band: tuple[float, float] = HOT_BAND_C,
    wet_band: tuple[float, float] = WET_BAND_MM,
) -> DataFrame:
    """Stations whose record temperature and wettest day both lie in their bands, ends included; highest id first."""
    hot = record_temperatures(temperatures).filter(
        F.col("max_temp_c").between(*hot_band)
    )
    wet = record_daily_precip(precipitation).filter(
        F.col("max_daily_precip_mm").between(*wet_band)
    )
    return hot.join(wet, "station_id").orderBy(F.desc("station_id"))
