"""Remove level shifts caused by relocations and instrument changes from a station's temperature series.

A persistent step change in the difference between a station and its neighbours is treated as a level shift. A change
shared with the neighbours is a climate signal and is preserved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.segments import ShiftTest, segment_series
from isotherm.operators.summaries import monthly_means
from isotherm.quality.spatial import Neighbourhood, compute_daily_departures
from isotherm.sinks.folders import write_table
from isotherm.workspace import checkpoint

_STATION_MONTH_KEY = ["station_id", "position"]


def homogenise(
    temperatures: DataFrame,
    stations: DataFrame,
    neighbourhood: Neighbourhood = Neighbourhood(),
    shift_test: ShiftTest = ShiftTest(),
    passes: int = 2,
) -> DataFrame:
    """Return monthly station means with ``n_compared_days``, ``segment_no``, ``adjustment_c`` and ``adjusted_c``.

    Earlier segments are adjusted to the level of the latest, so new readings continue the adjusted series. A station
    with no compared days is left unadjusted, which does not imply that its values are correct. Each pass after the
    first corrects the neighbours using the previous pass's levels, so that a shift at one station is not attributed
    to nearby stations.
    """
    departures = compute_daily_departures(temperatures, stations)
    departures = departures.withColumn(
        "position", F.expr("year(obs_date) * 12 + month(obs_date)")
    )

    def compute_monthly_excess(
        daily_departures: DataFrame, known_bias: Column
    ) -> DataFrame:
        grouped = (
            neighbourhood.compare(daily_departures, known_bias)
            .filter("excess_c IS NOT NULL")
            .groupBy(*_STATION_MONTH_KEY)
        )
        return checkpoint(
            grouped.agg(
                F.avg("excess_c").alias("value"), F.count("*").alias("n_compared_days")
            )
        )

    monthly_excess = compute_monthly_excess(departures, F.lit(0.0))
    segments = segment_series(monthly_excess, "station_id", shift_test)
    for _ in range(passes - 1):
        with_levels = departures.join(
            segments.select(*_STATION_MONTH_KEY, "level"), _STATION_MONTH_KEY, "left"
        )
        segments = segment_series(
            compute_monthly_excess(with_levels, F.zeroifnull("level")),
            "station_id",
            shift_test,
        )
    return _apply_adjustments(
        monthly_means(temperatures),
        segments.join(monthly_excess.drop("value"), _STATION_MONTH_KEY),
    )


def extract_level_shifts(series: DataFrame) -> DataFrame:
    """Return the first month after each shift and its size ``shift_c``, given the output of :func:`homogenise`."""
    station_window = Window.partitionBy("station_id").orderBy("year", "month")
    with_shifts = series.withColumns(
        {
            "is_new": F.col("segment_no") > F.lag("segment_no").over(station_window),
            "shift_c": F.lag("adjustment_c").over(station_window)
            - F.col("adjustment_c"),
        }
    )
    return with_shifts.filter("is_new").select("station_id", "year", "month", "shift_c")


def write_homogenised(series: DataFrame, path: str) -> DataFrame:
    """Write the tables ``series`` and ``shifts`` into the new folder ``path``, and return the stored series."""
    stored = write_table(series, f"{path}/series")
    write_table(extract_level_shifts(stored), f"{path}/shifts")
    return stored


def _apply_adjustments(means: DataFrame, segments: DataFrame) -> DataFrame:
    """Adjust monthly means by segment. Months with no comparison use the preceding segment, or else the first."""
    running_window = Window.partitionBy("station_id").orderBy("position")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = F.coalesce(
        F.last("level", True).over(running_window),
        F.first("level", True).over(full_window),
    )
    return (
        means.withColumn("position", F.expr("year * 12 + month"))
        .join(segments, _STATION_MONTH_KEY, "left")
        .select(
            *means.columns,
            F.zeroifnull("n_compared_days").alias("n_compared_days"),
            F.greatest(
                F.count_if(F.expr("position = start")).over(running_window), F.lit(1)
            )
            .cast("int")
            .alias("segment_no"),
            F.zeroifnull(F.last("level", True).over(full_window) - level).alias(
                "adjustment_c"
            ),
        )
        .withColumn("adjusted_c", F.col("mean_temp_c") + F.col("adjustment_c"))
    )
