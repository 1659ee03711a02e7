"""Date ranges, epoch conversions, and cyclic seasonal and time-of-day distances."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def years(cls, first_year: int, last_year: int) -> Self:
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @classmethod
    def strictly_between(cls, after: date, before: date) -> Self:
        return cls(after + timedelta(days=1), before - timedelta(days=1))

    @classmethod
    def before(cls, day: date) -> Self:
        return cls(last=day - timedelta(days=1))


ALL_TIME = Period()


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone and correct in any century."""
    return F.lit(day.isoformat()).cast("date")


def year_of(day: Column | str = "obs_date") -> Column:
    return F.year(day).alias("year")


def month_of(day: Column | str = "obs_date") -> Column:
    return F.month(day).alias("month")


def to_epoch_seconds(day: Column, second_of_day: Column) -> Column:
    """Return seconds since 1970-01-01 in naive station time, with no time zone or daylight saving adjustment."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def epoch_seconds_to_date_and_time(epoch_seconds: Column) -> list[Column]:
    """Convert a :func:`to_epoch_seconds` value to ``obs_date`` and an ``HH:mm:ss`` string ``obs_time``."""
    second_of_day = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    time_string = F.format_string(
        "%02d:%02d:%02d",
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return [
        epoch_seconds_to_date(epoch_seconds).alias("obs_date"),
        time_string.alias("obs_time"),
    ]


def seasonal_distance_days(day: Column, target_day: Column) -> Column:
    """Return the distance in days on a 365-day cycle, from 0 to 182.

    Leap days are not skipped, so older dates drift by one day every four years.
    """
    elapsed = F.pmod(F.datediff(target_day, day), F.lit(DAYS_PER_YEAR))
    return F.least(elapsed, DAYS_PER_YEAR - elapsed)


def time_of_day_distance_hours(second_of_day: Column, target_hour: Column) -> Column:
    """Return the distance in fractional hours on a 24-hour cycle, from 0 to 12."""
    elapsed = F.pmod(
        target_hour * SECONDS_PER_HOUR - second_of_day, F.lit(SECONDS_PER_DAY)
    )
    return F.least(elapsed, SECONDS_PER_DAY - elapsed) / SECONDS_PER_HOUR
