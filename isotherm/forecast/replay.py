"""Walk-forward forecasts for one location over a date range, each using only readings from earlier days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import (
    forecast_columns,
    merge_aggregates,
    aggregate_readings,
    apply_kernel,
    apply_hour_kernel,
)
from isotherm.functions.calendar import DAYS_PER_YEAR, Period, date_literal
from isotherm.operators.joins import lookup_join
from isotherm.operators.partitioning import repartition_across_cores
from isotherm.operators.readings import (
    get_time_column,
    filter_valid_readings,
    filter_valid_times,
)
from isotherm.operators.stations import get_stations_with_coordinates


def daily_series(
    temperatures: DataFrame,
    register: DataFrame,
    days: Period = DEFAULT_TARGET.year,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Forecast ``sum_c`` and ``product_c`` for the target location and hours on each ``target_date`` in ``days``."""
    stations = get_stations_with_coordinates(register).select(
        "station_id", bandwidths.distance_kernel(target.distance()).alias("k_dist")
    )
    history = fold_history_dates(temperatures, stations, days)
    by_time = filter_valid_times(
        aggregate_readings(
            history, [F.col("k_dist")], "obs_date", get_time_column(history)
        )
    )
    by_hour = merge_aggregates(
        apply_hour_kernel(by_time, target, bandwidths), "obs_date", "target_hour"
    )
    weighted = apply_kernel(
        expand_to_target_dates(by_hour, days),
        bandwidths.season_kernel(F.col("target_date")),
    )

    target_dates = F.explode(
        F.sequence(date_literal(days.first), date_literal(days.last))
    )
    date_hour_spine = target.hour_table(register.sparkSession).withColumn(
        "target_date", target_dates
    )
    series = merge_aggregates(
        weighted.unionByName(date_hour_spine, allowMissingColumns=True),
        "target_date",
        "target_hour",
    )
    return series.select("target_date", "target_hour", *forecast_columns())


def fold_history_dates(
    temperatures: DataFrame, stations: DataFrame, days: Period
) -> DataFrame:
    """Join the readings before ``days.last`` to ``stations``, shifting dates before ``days`` into a single year.

    A reading from before ``days`` precedes every target date, so only its position in the 365-day cycle matters.
    Shifting it forward by whole cycles bounds the number of distinct dates, however far back the archive goes.
    """
    history = filter_valid_readings(temperatures, period=Period.before(days.last))
    age_days = F.datediff(date_literal(days.first), "obs_date")
    shift_years = F.greatest(F.floor((age_days - 1) / DAYS_PER_YEAR), F.lit(0)).cast(
        "int"
    )
    shifted_history = history.withColumn(
        "obs_date", F.date_add("obs_date", shift_years * DAYS_PER_YEAR)
    )
    return lookup_join(shifted_history, stations, ["station_id"])


def expand_to_target_dates(daily_aggregates: DataFrame, days: Period) -> DataFrame:
    """Explode each daily aggregate of :func:`fold_history_dates` into one row per later ``target_date`` in ``days``."""
    first_epoch_day = F.greatest(
        F.unix_date("obs_date") + 1, F.unix_date(date_literal(days.first))
    )
    exploded = repartition_across_cores(daily_aggregates, "obs_date").withColumn(
        "target_date",
        F.explode(F.sequence(first_epoch_day, F.unix_date(date_literal(days.last)))),
    )
    return exploded.withColumn("target_date", F.date_from_unix_date("target_date"))
