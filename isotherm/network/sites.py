"""Group stations into sites by single-linkage clustering with a distance threshold."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_on_globe,
    position_km,
)
from isotherm.operators.components import connected_components
from isotherm.operators.joins import lookup_join
from isotherm.operators.stations import get_latest_entries
from isotherm.workspace import checkpoint

_AXES = ("x", "y", "z")
_CELL_KEY = ["cell_x", "cell_y", "cell_z"]
# Boxes with more points than this are subdivided instead of compared exhaustively.
_MAX_POINTS_PER_BOX = 8
# Nearby cells are joined on blocks with this many cells per edge.
_CELLS_PER_BLOCK_EDGE = 8


def cluster_stations_into_sites(register: DataFrame, link_km: float = 0.2) -> DataFrame:
    """Return each station's ``site_id`` (the lowest station id in its site) and the site's ``n_stations``.

    Stations at most ``link_km`` apart are linked; a station without valid coordinates forms its own site. Grid cells
    are small enough that all stations in a cell are linked without comparison. Only links between nearby cells
    need to be computed, and their number per cell is bounded regardless of station density.
    """
    edge_km = (
        0.999
        * 2
        * EARTH_RADIUS_KM
        * math.sin(link_km / EARTH_RADIUS_KM / 2)
        / math.sqrt(3)
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    grid_coordinates = {
        axis: F.when(is_on_globe(latitude, longitude), coordinate_km / edge_km)
        for axis, coordinate_km in position_km(latitude, longitude).items()
    }
    stations = checkpoint(
        get_latest_entries(register, "latitude", "longitude")
        .withColumns(grid_coordinates)
        .withColumns({f"cell_{axis}": F.floor(axis) for axis in _AXES})
    )
    geolocated = stations.filter(F.isnotnull("x"))
    cells = checkpoint(
        geolocated.groupBy(*_CELL_KEY).agg(
            F.min("station_id").alias("node"), F.count("*").alias("n")
        )
    )

    labels = connected_components(
        _find_linked_cells(geolocated, cells, edge_km, link_km)
    )
    labelled = checkpoint(
        cells.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    sites = labelled.groupBy("label").agg(
        F.min("node").alias("site_id"), F.sum("n").alias("n_stations")
    )
    members = lookup_join(
        lookup_join(geolocated, labelled.select(*_CELL_KEY, "label"), _CELL_KEY),
        sites,
        ["label"],
    )
    singletons = stations.filter(F.isnull("x")).selectExpr(
        "station_id", "station_id AS site_id", "1L AS n_stations"
    )
    return members.select(*singletons.columns).unionByName(singletons)


def _find_linked_cells(
    stations: DataFrame, cells: DataFrame, edge_km: float, link_km: float
) -> DataFrame:
    """Return the linked cell pairs as edges between nodes ``a`` and ``b``.

    Each pair of boxes is compared on a sample of points, and is resolved if the samples contain a link or cover both
    boxes completely. Otherwise both boxes are split into octants, and the pairs still in range are compared again.
    """
    points = stations.select("latitude", "longitude", *_AXES).distinct()
    pairs = _pair_nearby_cells(
        _group_into_boxes(points, 1).join(
            cells.select(F.array(*_CELL_KEY).alias("box"), "node"), "box"
        )
    )
    links, scale = [], 1
    while True:
        candidate_pairs = pairs.filter(_min_box_distance() * edge_km / scale <= link_km)
        flags = _has_link(link_km).alias("linked"), _exceeds_box_capacity().alias(
            "crowded"
        )
        compared = checkpoint(
            candidate_pairs.select("a", "b", "box_a", "box_b", *flags)
        )
        links.append(compared.filter("linked").select("a", "b"))
        unresolved = compared.filter("crowded AND NOT linked")
        if scale > 1:
            unresolved = unresolved.join(links[-1], ["a", "b"], "left_anti")
        # Below a nanometre, positions are indistinguishable in floating point.
        if edge_km / scale < 1e-12 or unresolved.isEmpty():
            return reduce(DataFrame.unionByName, links)

        scale *= 2
        octants = _group_into_boxes(points, scale).selectExpr(
            "transform(box, it -> shiftright(it, 1))", "box", "spots"
        )
        pairs = (
            unresolved.select(
                "a",
                "b",
                F.col("box_a").alias("whole_a"),
                F.col("box_b").alias("whole_b"),
            )
            .join(octants.toDF("whole_a", "box_a", "spots_a"), "whole_a")
            .join(octants.toDF("whole_b", "box_b", "spots_b"), "whole_b")
        )


def _group_into_boxes(points: DataFrame, scale: int) -> DataFrame:
    """Group points into boxes, ``scale`` per cell edge, sampling just enough points to detect an over-capacity box."""
    row_number = F.row_number().over(
        Window.partitionBy("box").orderBy(F.xxhash64("latitude", "longitude"))
    )
    return (
        points.withColumn(
            "box", F.array(*(F.floor(F.col(axis) * scale) for axis in _AXES))
        )
        .withColumn("place", row_number)
        .filter(F.col("place") <= _MAX_POINTS_PER_BOX + 1)
        .groupBy("box")
        .agg(F.collect_list(F.struct("latitude", "longitude")).alias("spots"))
    )


def _pair_nearby_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with the cells of every block within two cells of it, the maximum span of a link."""
    left = cells.selectExpr("node AS a", "box AS box_a", "spots AS spots_a")
    right = cells.selectExpr("node AS b", "box AS box_b", "spots AS spots_b")
    for index, axis in enumerate(_AXES):
        first, last = (
            F.floor((F.col("box_a")[index] + offset) / _CELLS_PER_BLOCK_EDGE)
            for offset in (-2, 2)
        )
        left = left.withColumn(axis, F.explode(F.sequence(first, last)))
        right = right.withColumn(
            axis, F.floor(F.col("box_b")[index] / _CELLS_PER_BLOCK_EDGE)
        )
    return left.join(right, list(_AXES)).filter("a < b")


def _min_box_distance() -> Column:
    """Return the minimum distance between the two boxes, in units of box edge length."""
    return F.sqrt(
        F.expr(
            " + ".join(
                f"pow(greatest(abs(box_a[{n}] - box_b[{n}]) - 1, 0), 2)"
                for n in range(3)
            )
        )
    )


def _has_link(link_km: float) -> Column:
    def is_linked(left: Column, right: Column) -> Column:
        return (
            distance_km(
                left["latitude"],
                left["longitude"],
                right["latitude"],
                right["longitude"],
            )
            <= link_km
        )

    return F.exists(
        "spots_a",
        lambda left: F.exists("spots_b", lambda right: is_linked(left, right)),
    )


def _exceeds_box_capacity() -> Column:
    return F.greatest(F.size("spots_a"), F.size("spots_b")) > _MAX_POINTS_PER_BOX
