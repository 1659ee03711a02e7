"""Forecast target and kernel bandwidth settings."""

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.calendar import (
    Period,
    time_of_day_distance_hours,
    seasonal_distance_days,
)
from isotherm.functions.geo import distance_km
from isotherm.functions.kernels import gaussian


@dataclass(frozen=True)
class Target:
    """The location, day and hours to forecast. ``hours`` is in the order used in forecast files."""

    latitude: float = 58.4274
    longitude: float = 14.826
    day: date = date(2013, 11, 5)
    hours: tuple[int, ...] = (0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4)

    def __post_init__(self):
        if (
            not self.hours
            or len(set(self.hours)) < len(self.hours)
            or not set(self.hours) <= set(range(24))
        ):
            raise ValueError(
                f"hours must be distinct whole hours from 0 to 23: {self.hours}"
            )

    @property
    def history(self) -> Period:
        """The period available as forecast input: all days before the target day."""
        return Period.before(self.day)

    @property
    def year(self) -> Period:
        return Period.years(self.day.year, self.day.year)

    def distance(self) -> Column:
        """Return the distance in kilometres from a row's ``latitude`` and ``longitude`` to the target location."""
        return distance_km(
            F.col("latitude"),
            F.col("longitude"),
            F.lit(self.latitude),
            F.lit(self.longitude),
        )

    def each_hour(self) -> Column:
        """Return a column that explodes each row into one row per ``target_hour`` (at most 24)."""
        return F.explode(F.lit(list(self.hours))).alias("target_hour")

    def hour_table(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(self.each_hour())


@dataclass(frozen=True)
class Bandwidths:
    """The spatial, seasonal and time-of-day distances at which each kernel decays to 1/e."""

    km: float = 1000
    days: float = 20
    hours: float = 4

    def __post_init__(self):
        if not all(bandwidth > 0 for bandwidth in astuple(self)):
            raise ValueError(f"bandwidths must be positive: {self}")

    def distance_kernel(self, km: Column) -> Column:
        return gaussian(km, self.km)

    def season_kernel(self, target_day: Column) -> Column:
        """Return the Gaussian weight for the seasonal distance between ``obs_date`` and ``target_day``."""
        return gaussian(
            seasonal_distance_days(F.col("obs_date"), target_day), self.days
        )

    def clock_kernel(self, target_hour: Column) -> Column:
        """Return the Gaussian weight for the time-of-day distance between ``obs_sec`` and ``target_hour``."""
        return gaussian(
            time_of_day_distance_hours(F.col("obs_sec"), target_hour), self.hours
        )


DEFAULT_TARGET = Target()
DEFAULT_BANDWIDTHS = Bandwidths()
