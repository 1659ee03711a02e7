"""Temperature reports: yearly extremes, counts of warm readings and monthly means.

Each report is a single scan with map-side aggregation. Readings are not deduplicated and quality flags are ignored.
Sorted reports break ties by their keys, so the output order is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import Period, month_of, year_of
from isotherm.functions.fields import finite_or_null
from isotherm.operators.readings import (
    filter_above,
    filter_valid_dates,
    filter_with_station_id,
    parse_date_labels,
    filter_finite,
)
from isotherm.operators.summaries import monthly_means
from isotherm.reports.defaults import (
    CLIMATE_PERIOD,
    FIRST_COUNTED_YEAR,
    MEANS_PERIOD,
    RANKING_PERIOD,
    WARM_C,
)


def yearly_extremes(
    temperatures: DataFrame, period: Period = CLIMATE_PERIOD
) -> DataFrame:
    """Return the minimum and maximum temperature per year, sorted by maximum descending."""
    return (
        filter_valid_dates(filter_finite(temperatures), period)
        .groupBy(year_of())
        .agg(F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"))
        .orderBy(F.desc("max_temp_c"), "year")
    )


def yearly_extremes_stacked(temperatures: DataFrame) -> DataFrame:
    """Return the temperature extremes per year label, unpivoted into rows of ``kind`` max and min, warmest first."""
    return (
        parse_date_labels(filter_finite(temperatures))
        .groupBy("year")
        .agg(F.max("temp_c").alias("max"), F.min("temp_c").alias("min"))
        .unpivot("year", ["max", "min"], "kind", "temp_c")
        .orderBy(F.desc("temp_c"), "year", "kind")
    )


def station_year_max(
    temperatures: DataFrame, period: Period = RANKING_PERIOD
) -> DataFrame:
    """Return the maximum temperature per year and station, descending. Groups with no value are null and sort last."""
    return _rank_station_years(
        temperatures, period, F.max(finite_or_null("temp_c")), "max_temp_c"
    )


def station_year_min(
    temperatures: DataFrame, period: Period = RANKING_PERIOD
) -> DataFrame:
    """Return the minimum temperature per year and station, descending. Groups with no value are null and sort last."""
    return _rank_station_years(
        temperatures, period, F.min(finite_or_null("temp_c")), "min_temp_c"
    )


def _rank_station_years(
    temperatures: DataFrame, period: Period, agg_expr: Column, output_col: str
) -> DataFrame:
    # min and max return whichever of 0.0 and -0.0 comes first. Adding 0 normalises both to 0.0 for consistent output.
    return (
        filter_valid_dates(temperatures, period)
        .groupBy(year_of(), "station_id")
        .agg((agg_expr + 0.0).alias(output_col))
        .orderBy(F.desc_nulls_last(output_col), "year", "station_id")
    )


def monthly_warm_readings(
    temperatures: DataFrame, period: Period = CLIMATE_PERIOD, threshold: float = WARM_C
) -> DataFrame:
    """Count the readings above ``threshold`` per month, omitting months with none."""
    warm_readings = filter_valid_dates(filter_above(temperatures, threshold), period)
    return warm_readings.groupBy(year_of(), month_of()).agg(
        F.count("*").alias("n_readings")
    )


def monthly_count_above(
    temperatures: DataFrame, period: Period = RANKING_PERIOD, threshold: float = WARM_C
) -> DataFrame:
    """Rank months by their number of readings above ``threshold``."""
    return monthly_warm_readings(temperatures, period, threshold).orderBy(
        F.desc("n_readings"), "year", "month"
    )


def monthly_count_at_least(
    temperatures: DataFrame,
    first_year: int = FIRST_COUNTED_YEAR,
    threshold: float = WARM_C,
) -> DataFrame:
    """Count the readings at or above ``threshold`` per year and month label, starting from ``first_year``."""
    return (
        parse_date_labels(filter_above(temperatures, threshold, inclusive=True))
        .filter(F.col("obs_date") >= f"{first_year:04d}")
        .groupBy("year", "month")
        .agg(F.count("*").alias("n_readings"))
    )


def monthly_warm_stations(
    temperatures: DataFrame, period: Period = CLIMATE_PERIOD, threshold: float = WARM_C
) -> DataFrame:
    """Return the exact count of distinct stations with a reading above ``threshold`` per month."""
    warm_readings = filter_valid_dates(
        filter_with_station_id(filter_above(temperatures, threshold)), period
    )
    return warm_readings.groupBy(year_of(), month_of()).agg(
        F.count_distinct("station_id").alias("n_stations")
    )


def monthly_distinct_values(
    temperatures: DataFrame, period: Period = RANKING_PERIOD, threshold: float = WARM_C
) -> DataFrame:
    """Rank months by the number of distinct values above ``threshold`` across all stations."""
    return (
        filter_valid_dates(filter_above(temperatures, threshold), period)
        .groupBy(year_of(), month_of())
        .agg(F.count_distinct("temp_c").alias("n_values"))
        .orderBy(F.desc("n_values"), "year", "month")
    )


def station_month_mean(
    temperatures: DataFrame, period: Period = MEANS_PERIOD
) -> DataFrame:
    """Return the mean temperature per station and reported month, warmest first."""
    return (
        monthly_means(temperatures, period)
        .select("year", "month", "station_id", "mean_temp_c")
        .orderBy(F.desc("mean_temp_c"), "year", "month", "station_id")
    )


def station_month_mean_all(temperatures: DataFrame) -> DataFrame:
    """Return each station's mean temperature per year and month label, over the whole archive."""
    readings = parse_date_labels(filter_with_station_id(filter_finite(temperatures)))
    return readings.groupBy("station_id", "year", "month").agg(
        F.avg("temp_c").alias("mean_temp_c")
    )


def station_month_mean_warm(
    temperatures: DataFrame, period: Period = RANKING_PERIOD, threshold: float = WARM_C
) -> DataFrame:
    """Average the readings above ``threshold`` per month and station. Null station IDs form their own group."""
    warm_readings = filter_valid_dates(filter_above(temperatures, threshold), period)
    return warm_readings.groupBy(year_of(), month_of(), "station_id").agg(
        F.avg("temp_c").alias("mean_temp_c")
    )
