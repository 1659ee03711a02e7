"""Climate reports updated incrementally from streams of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.calendar import month_of, year_of
from isotherm.operators.readings import (
    filter_above,
    filter_valid_dates,
    filter_within_band,
    filter_finite,
    filter_valid_readings,
)
from isotherm.operators.stations import filter_by_region
from isotherm.operators.summaries import STATION_DAY_KEY, compute_monthly_totals
from isotherm.reports.defaults import HOT_BAND_C, WARM_C
from isotherm.reports.heat_and_rain import daily_peaks
from isotherm.reports.precipitation import mean_of_station_totals
from isotherm.streaming.base import StreamJob

_MONTH_KEY = ("year", "month")


class YearlyExtremes(StreamJob):
    """Maintain the minimum and maximum temperature and the reading count per year."""

    SCHEMA = "year int, min_temp_c double, max_temp_c double, n_readings bigint"
    KEYS = ("year",)

    def start(self, temperatures: DataFrame) -> StreamingQuery:
        by_year = filter_valid_dates(filter_finite(temperatures)).groupBy(year_of())
        extremes = by_year.agg(
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            F.count("*").alias("n_readings"),
        )
        return self._run_upserts(extremes)


class MonthlyWarmCounts(StreamJob):
    """Maintain the monthly count of readings above a threshold and their exact distinct station count."""

    SCHEMA = "year int, month int, n_readings bigint, n_stations bigint"
    KEYS = _MONTH_KEY

    def start(
        self, temperatures: DataFrame, threshold: float = WARM_C
    ) -> StreamingQuery:
        warm_readings = filter_valid_dates(filter_above(temperatures, threshold))
        station_counts = warm_readings.groupBy(year_of(), month_of(), "station_id").agg(
            F.count("*").alias("n")
        )

        def aggregate_by_month(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*_MONTH_KEY).agg(
                F.sum("n").alias("n_readings"),
                F.count("station_id").alias("n_stations"),
            )

        return self._run_rollup(station_counts, "station_id", aggregate_by_month)


class RegionMonthlyPrecip(StreamJob):
    """Maintain a region's monthly count of reporting stations and the mean of their precipitation totals."""

    SCHEMA = "year int, month int, n_stations bigint, mean_total_precip_mm double"
    KEYS = _MONTH_KEY

    def start(self, precipitation: DataFrame, region: DataFrame) -> StreamingQuery:
        return self._run_rollup(
            compute_monthly_totals(filter_by_region(precipitation, region)),
            "station_id",
            mean_of_station_totals,
        )


class HotDayPrecip(StreamJob):
    """Maintain the max temperature strictly inside a band and the max precipitation for station-days that have both.

    A stream-stream join would keep every reading in state indefinitely. Merging both streams into one aggregation
    stores two values per station-day, and either side may arrive arbitrarily late.
    """

    SCHEMA = "station_id bigint, obs_date date, max_temp_c double, max_precip_mm double"
    KEYS = STATION_DAY_KEY

    def start(
        self,
        temperatures: DataFrame,
        precipitation: DataFrame,
        hot_band: tuple[float, float] = HOT_BAND_C,
    ) -> StreamingQuery:
        hot_readings = filter_valid_readings(filter_within_band(temperatures, hot_band))
        return self._run_upserts(
            daily_peaks(
                hot_readings, filter_valid_readings(precipitation, "precip_mm")
            ).dropna()
        )
