"""Spike detection and gap filling for temperature time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import SECONDS_PER_HOUR, epoch_seconds_to_date_and_time
from isotherm.functions.fields import finite_or_null
from isotherm.operators.readings import parse_timestamps, filter_finite
from isotherm.operators.summaries import round_for_comparison
from isotherm.operators.timeline import (
    block_window,
    aggregate_in_time_blocks,
    next_known,
    previous_known,
)


def temperature_spikes(
    temperatures: DataFrame, jump_c: float = 8.0, reach_hours: int = 12
) -> DataFrame:
    """Return readings more than ``jump_c`` above, or below, both the station's previous and next reading.

    Both adjacent readings must be within ``reach_hours``. Duplicate timestamps use their maximum value.
    """
    max_gap_seconds = reach_hours * SECONDS_PER_HOUR
    series = aggregate_in_time_blocks(
        parse_timestamps(filter_finite(temperatures)),
        max_gap_seconds,
        max_gap_seconds,
        F.max("temp_c").alias("temp_c"),
    )
    window = block_window()
    timestamp = F.col("moment")
    with_adjacent = series.withColumns(
        {
            "previous_c": F.lag("temp_c").over(window),
            "next_c": F.lead("temp_c").over(window),
            "since": timestamp - F.lag("moment").over(window),
            "until": F.lead("moment").over(window) - timestamp,
        }
    )
    is_comparable = (
        F.col("owned")
        & (F.col("since") <= max_gap_seconds)
        & (F.col("until") <= max_gap_seconds)
    )
    spikes = with_adjacent.filter(is_comparable & is_spike(jump_c))
    return spikes.select(
        "station_id",
        *epoch_seconds_to_date_and_time(F.col("moment")),
        "temp_c",
        "previous_c",
        "next_c",
    )


def is_spike(jump_c: float) -> Column:
    """Return whether ``temp_c`` is more than ``jump_c`` above, or below, both ``previous_c`` and ``next_c``."""
    jump = F.expr(
        "greatest(temp_c - greatest(previous_c, next_c), least(previous_c, next_c) - temp_c)"
    )
    # The cheap floating-point check short-circuits the much more expensive decimal arithmetic for nearly all rows.
    return (
        F.isnotnull("previous_c")
        & F.isnotnull("next_c")
        & (jump > jump_c - 1)
        & (round_for_comparison(jump) > jump_c)
    )


def fill_missing_temperatures(
    temperatures: DataFrame, reach_hours: int = 24
) -> DataFrame:
    """Linearly interpolate ``filled_c`` from the adjacent measurements for each timestamp reported without a value.

    The result is null unless both measurements are within ``reach_hours``. Duplicate timestamps use their mean.
    """
    max_gap_seconds = reach_hours * SECONDS_PER_HOUR
    readings = parse_timestamps(
        temperatures.withColumn("temp_c", finite_or_null("temp_c"))
    )
    series = aggregate_in_time_blocks(
        readings, max_gap_seconds, max_gap_seconds, F.avg("temp_c").alias("temp_c")
    )

    series = series.withColumn(
        "measured_at", F.when(F.isnotnull("temp_c"), F.col("moment"))
    )
    adjacent_cols = {
        "previous_at": previous_known("measured_at"),
        "previous_c": previous_known("temp_c"),
        "next_at": next_known("measured_at"),
        "next_c": next_known("temp_c"),
    }
    interpolated = F.expr(
        f"if(moment - previous_at <= {max_gap_seconds} AND next_at - moment <= {max_gap_seconds},"
        " previous_c + (next_c - previous_c) * (moment - previous_at) / (next_at - previous_at), NULL)"
    )
    gaps = series.withColumns(adjacent_cols).filter("owned AND temp_c IS NULL")
    return gaps.select(
        "station_id",
        *epoch_seconds_to_date_and_time(F.col("moment")),
        interpolated.alias("filled_c"),
    )
