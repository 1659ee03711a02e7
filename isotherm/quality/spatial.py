"""Spatial consistency checks that compare each station-day with nearby stations on the same day.

Weather affects neighbouring stations alike, whereas a fault affects only one. Readings are first converted to
departures from the fitted climatology, so that stations with different elevations or reporting hours are comparable.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import ALL_TIME
from isotherm.models.learned import TemperatureModel
from isotherm.models.least_squares import add_time_of_day_features
from isotherm.operators.joins import lookup_join
from isotherm.operators.partitioning import repartition_across_cores
from isotherm.operators.readings import filter_valid_readings, filter_valid_times
from isotherm.operators.stations import get_stations_with_valid_coordinates
from isotherm.operators.summaries import STATION_DAY_KEY
from isotherm.workspace import checkpoint

_CELL_DAY_KEY = ["cell_row", "cell_col", "obs_date"]
_NEIGHBOUR_STATS_TYPE = (
    "struct<cell_degrees: double, total: double, n_neighbours: bigint>"
)


def compute_daily_departures(temperatures: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station-day's ``mean_temp_c``, ``departure`` from the climatology, and coordinates, if known."""
    model = TemperatureModel.train(temperatures, stations, ALL_TIME)
    daily_means = (
        add_time_of_day_features(
            filter_valid_times(filter_valid_readings(temperatures))
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.avg("temp_c").alias("mean_temp_c"),
            *(F.avg(feature).alias(feature) for feature in ("clock_sin", "clock_cos"))
        )
    )
    departure = F.expr("mean_temp_c - predicted_c AS departure")
    daily_departures = model.predict(daily_means, stations, how="left").select(
        *STATION_DAY_KEY, "mean_temp_c", departure
    )
    return checkpoint(
        lookup_join(
            daily_departures,
            get_stations_with_valid_coordinates(stations),
            ["station_id"],
            "left",
        )
    )


@dataclass(frozen=True)
class Neighbourhood:
    """A station's grid cell of size ``cell_degrees`` and the eight adjacent cells.

    If fewer than ``wanted_neighbours`` other stations reported there on a day, the cell size is doubled for that
    location and day only, up to ``widenings`` times. Neighbour selection therefore depends only on local coverage.
    Station-days that still have fewer than ``min_neighbours`` are not compared.
    """

    cell_degrees: float = 1.0
    widenings: int = 2
    wanted_neighbours: int = 8
    min_neighbours: int = 2

    def compare(
        self, departures: DataFrame, known_bias: Column | float = 0.0
    ) -> DataFrame:
        """Add the ``cell_degrees`` used, ``n_neighbours``, and ``excess_c``, the departure minus the neighbours' mean.

        All input rows are preserved. ``excess_c`` is null if the station has no coordinates or too few neighbours.

        ``known_bias`` is a station's known warm bias, which is subtracted before the station is used as a neighbour.
        To avoid a pairwise self-join, each station subtracts its own contribution from the neighbourhood sum.
        """
        station_days = departures.withColumns(
            {
                "cell_row": F.floor(F.col("latitude") / self.cell_degrees),
                "cell_col": F.floor(
                    F.pmod(F.col("longitude") + 180, F.lit(360)) / self.cell_degrees
                ),
                "corrected": F.col("departure") - known_bias,
            }
        )
        by_cell_day = station_days.filter("cell_row IS NOT NULL").groupBy(
            *_CELL_DAY_KEY
        )
        cell_totals = by_cell_day.agg(
            F.sum("corrected").alias("total"), F.count("*").alias("n")
        )
        # The grid size bounds the number of cells per day, so one shuffle by date can be reused at every grid level.
        initial_stats = repartition_across_cores(cell_totals, "obs_date").withColumn(
            "around", F.lit(None).cast(_NEIGHBOUR_STATS_TYPE)
        )
        neighbour_stats = reduce(
            self._look_around, range(self.widenings + 1), initial_stats
        ).select(*_CELL_DAY_KEY, "around.*")

        joined = station_days.join(neighbour_stats, _CELL_DAY_KEY, "left")
        diff_from_neighbours = F.expr(
            "departure - try_divide(total - corrected, n_neighbours)"
        )
        excess = F.when(
            F.col("n_neighbours") >= self.min_neighbours, diff_from_neighbours
        ).alias("excess_c")
        return joined.fillna(0, "n_neighbours").select(
            *departures.columns, "cell_degrees", "n_neighbours", excess
        )

    def _look_around(self, cells: DataFrame, grid_level: int) -> DataFrame:
        """Set ``around`` to the sums over the 3x3 cells at ``grid_level``, unless it already has enough neighbours.

        Each cell is replicated to the grid rows above and below, then summed with a sliding window along each row.
        """
        degrees = self.cell_degrees * 2**grid_level
        last_col = max(math.ceil(360 / degrees), 3) - 1
        grid_row = F.shiftright("cell_row", grid_level)
        grid_col = F.shiftright("cell_col", grid_level)
        # Wrap around so that cells on either side of the date line are neighbours.
        wrapped_col = F.when(grid_col == 0, last_col + 1).when(grid_col == last_col, -1)
        target_cols = F.when(wrapped_col.isNull(), F.array(grid_col)).otherwise(
            F.array(grid_col, wrapped_col)
        )
        replicated = cells.withColumn(
            "row", F.explode(F.array(grid_row - 1, grid_row, grid_row + 1))
        ).withColumn("col", F.explode(target_cols))

        neighbour_window = (
            Window.partitionBy("obs_date", "row").orderBy("col").rangeBetween(-1, 1)
        )
        level_stats = F.struct(
            F.lit(float(degrees)).alias("cell_degrees"),
            F.sum("total").over(neighbour_window).alias("total"),
            (F.sum("n").over(neighbour_window) - 1).alias("n_neighbours"),
        )
        has_enough_neighbours = F.col("around.n_neighbours") >= max(
            self.wanted_neighbours, self.min_neighbours
        )
        updated = replicated.withColumn(
            "around",
            F.when(has_enough_neighbours, F.col("around")).otherwise(level_stats),
        )
        return updated.filter(
            (F.col("row") == grid_row) & (F.col("col") == grid_col)
        ).select(*cells.columns)


def find_spatial_outliers(
    temperatures: DataFrame,
    stations: DataFrame,
    limit_c: float = 6.0,
    neighbourhood: Neighbourhood = Neighbourhood(min_neighbours=3),
) -> DataFrame:
    """Return the station-days that fail the spatial check or cannot be checked, each with a ``status``.

    An ``outlier`` has a departure more than ``limit_c`` above or below its neighbours' mean. This detects errors that
    affect a whole day, which a check against the station's own adjacent readings would miss. An ``unchecked``
    station-day has no coordinates or too few neighbours.
    """
    compared = neighbourhood.compare(compute_daily_departures(temperatures, stations))
    status = (
        F.when(F.isnull("excess_c"), "unchecked")
        .when(F.abs("excess_c") > limit_c, "outlier")
        .alias("status")
    )
    station_days = compared.select(
        *STATION_DAY_KEY,
        status,
        "mean_temp_c",
        "cell_degrees",
        "n_neighbours",
        "excess_c"
    )
    return station_days.filter("status IS NOT NULL")
