"""Single-day product-kernel forecasts for many locations: a map grid, or every station in the register."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import build_station_profiles, append_null_row
from isotherm.functions.geo import EARTH_RADIUS_KM, distance_km
from isotherm.operators.joins import lookup_join
from isotherm.operators.partitioning import repartition_across_cores
from isotherm.operators.stations import get_stations_with_coordinates
from isotherm.workspace import checkpoint

GRID_LATITUDES = range(55, 70)
GRID_LONGITUDES = range(11, 25)

_POINT = ["point_lat", "point_lon"]
_CELL = ["cell_row", "cell_col"]
# Probe points divide each side of a cell into thirds, to detect both symmetric and asymmetric curvature.
_PROBE_STEPS = 3
_POINTS_PER_PASS = 50_000
_SMALLEST_CELL_DEGREES = 1e-6


def forecast_grid(
    temperatures: DataFrame,
    register: DataFrame,
    latitudes: Sequence[float] = GRID_LATITUDES,
    longitudes: Sequence[float] = GRID_LONGITUDES,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Compute the exact forecast for the day and hours of ``target`` at every ``grid_lat`` and ``grid_lon``."""
    source_point_pairs = (
        _build_weighted_sources(
            temperatures, get_stations_with_coordinates(register), target, bandwidths
        )
        .withColumn("point_lat", F.explode(F.lit(list(latitudes))))
        .withColumn("point_lon", F.explode(F.lit(list(longitudes))))
    )
    return _aggregate_point_forecasts(source_point_pairs, target, bandwidths).toDF(
        "grid_lat", "grid_lon", "target_hour", "forecast_c"
    )


def forecast_all_stations(
    temperatures: DataFrame,
    register: DataFrame,
    target: Target = DEFAULT_TARGET,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    tolerance_c: float = 0.05,
) -> DataFrame:
    """Forecast the day and hours of ``target`` at every station with coordinates, to within ``tolerance_c``.

    Weighting every pair of stations is quadratic. Because the forecast is spatially smooth, it is instead computed
    exactly at 16 probe points per occupied grid cell and bilinearly interpolated from the corners to each station.
    A cell whose interpolation error exceeds half the tolerance at any probe is split into four and probed again.
    The number of probes depends on the area covered, not on the number of stations. Raises ``ValueError`` if the
    tolerance is still not met at the minimum cell size.
    """
    stations = checkpoint(get_stations_with_coordinates(register))
    sources = checkpoint(
        _build_weighted_sources(temperatures, stations, target, bandwidths)
    )
    cell_degrees = 2.0 ** math.floor(
        math.log2(math.degrees(min(bandwidths.km / EARTH_RADIUS_KM, 1) / 4))
    )
    forecasts, error_threshold = [], tolerance_c / 2
    while True:
        pending_stations = _assign_grid_cells(stations, cell_degrees)
        cell_fits = _probe_cells(
            pending_stations.select(*_CELL).distinct(),
            cell_degrees,
            sources,
            target,
            bandwidths,
        )
        converged_stations = lookup_join(
            pending_stations,
            cell_fits.filter(F.col("misfit") <= error_threshold),
            _CELL,
        )
        forecasts.append(
            converged_stations.select(
                "station_id", "target_hour", _interpolate_bilinear().alias("forecast_c")
            )
        )

        cells_to_refine = cell_fits.filter(F.col("misfit") > error_threshold).select(
            *_CELL
        )
        if cells_to_refine.isEmpty():
            return reduce(DataFrame.unionByName, forecasts)
        if cell_degrees <= _SMALLEST_CELL_DEGREES:
            raise ValueError(
                f"the forecast varies too sharply over the map to interpolate it within {tolerance_c}"
            )
        stations = checkpoint(
            lookup_join(pending_stations, cells_to_refine, _CELL, "left_semi")
        )
        cell_degrees /= 2


def _build_weighted_sources(
    temperatures: DataFrame, stations: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Aggregate the history to one row per location, with weight ``w<hour>`` and weighted temperature ``wt<hour>``.

    The hours are columns rather than rows so that each distance is computed once for all of them.
    """
    profiles = build_station_profiles(temperatures, target, bandwidths).join(
        stations, "station_id"
    )
    kernels = {
        f"k{hour}": bandwidths.clock_kernel(F.lit(hour)) for hour in target.hours
    }
    agg_exprs = (
        F.expr(f"sum(k{hour} * product_{measure}) AS {measure}{hour}")
        for hour in target.hours
        for measure in ("w", "wt")
    )
    sources = (
        profiles.withColumns(kernels).groupBy("latitude", "longitude").agg(*agg_exprs)
    )
    return repartition_across_cores(append_null_row(sources), "latitude", "longitude")


def _aggregate_point_forecasts(
    source_point_pairs: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Aggregate (source, point) pairs into a distance-weighted ``forecast_c`` per point and hour."""
    km = distance_km(
        F.col("latitude"), F.col("longitude"), F.col("point_lat"), F.col("point_lon")
    )
    weighted_means = (
        F.expr(f"try_divide(sum(k * wt{hour}), sum(k * w{hour})) AS c{hour}")
        for hour in target.hours
    )
    stack_args = ", ".join(f"{hour}, c{hour}" for hour in target.hours)
    return (
        source_point_pairs.withColumn("k", bandwidths.distance_kernel(km))
        .groupBy(*_POINT)
        .agg(*weighted_means)
        .selectExpr(
            *_POINT,
            f"stack({len(target.hours)}, {stack_args}) AS (target_hour, forecast_c)",
        )
    )


def _forecast_points(
    points: DataFrame, sources: DataFrame, target: Target, bandwidths: Bandwidths
) -> DataFrame:
    """Compute exact forecasts at distinct ``points``, pairing them with the sources in batches to bound array size."""
    n_batches = max(math.ceil(points.count() / _POINTS_PER_PASS), 1)
    forecasts = []
    for batch_index in range(n_batches):
        batch = points.filter(
            F.pmod(F.xxhash64(*_POINT), F.lit(n_batches)) == batch_index
        )
        with_points = sources.withColumn(
            "points", batch.agg(F.collect_list(F.struct(*_POINT))).scalar()
        )
        forecasts.append(
            _aggregate_point_forecasts(
                with_points.select(*sources.columns, F.inline("points")),
                target,
                bandwidths,
            )
        )
    return reduce(DataFrame.unionByName, forecasts)


def _assign_grid_cells(stations: DataFrame, cell_degrees: float) -> DataFrame:
    """Add each station's grid cell and its fractional offsets within the cell, ``up`` and ``across`` (0 to 1)."""
    row, column = (
        F.pmod(name, F.lit(360.0)) / cell_degrees for name in ("latitude", "longitude")
    )
    return stations.withColumns(
        {
            "cell_row": F.floor(row),
            "cell_col": F.floor(column),
            "up": row % 1,
            "across": column % 1,
        }
    )


def _probe_cells(
    cells: DataFrame,
    cell_degrees: float,
    sources: DataFrame,
    target: Target,
    bandwidths: Bandwidths,
) -> DataFrame:
    """Compute the four corner forecasts per cell and hour.

    ``misfit`` is the cell's maximum interpolation error over all probe points and hours.
    """
    offsets = F.lit([step / _PROBE_STEPS for step in range(_PROBE_STEPS + 1)])
    probes = checkpoint(
        cells.withColumn("up", F.explode(offsets))
        .withColumn("across", F.explode(offsets))
        .withColumn("point_lat", (F.col("cell_row") + F.col("up")) * cell_degrees)
        .withColumn("point_lon", (F.col("cell_col") + F.col("across")) * cell_degrees)
    )
    probe_forecasts = probes.join(
        _forecast_points(
            probes.select(*_POINT).distinct(), sources, target, bandwidths
        ),
        _POINT,
    )

    cell_hour_window = Window.partitionBy(*_CELL, "target_hour")
    corners = {
        f"corner_{up}{across}": F.expr(
            f"max(if(up = {up} AND across = {across}, forecast_c, NULL))"
        ).over(cell_hour_window)
        for up in (0, 1)
        for across in (0, 1)
    }
    abs_error = F.nanvl(
        F.zeroifnull(F.abs(F.col("forecast_c") - _interpolate_bilinear())), F.lit(0.0)
    )
    with_corners = probe_forecasts.repartition(*_CELL).withColumns(corners)
    scored = with_corners.withColumn(
        "misfit", F.max(abs_error).over(Window.partitionBy(*_CELL))
    )
    return checkpoint(
        scored.filter("up = 0 AND across = 0").select(
            *_CELL, "target_hour", *corners, "misfit"
        )
    )


def _interpolate_bilinear() -> Column:
    return F.expr(
        "(1 - up) * ((1 - across) * corner_00 + across * corner_01)"
        " + up * ((1 - across) * corner_10 + across * corner_11)"
    )
