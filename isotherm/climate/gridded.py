"""Daily analyses on a one-degree grid: heavy precipitation events and spatial correlation of temperature anomalies.

The number of cell-days is bounded by the grid size and date range, regardless of the number of stations.
"""

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import EARTH_RADIUS_KM
from isotherm.operators.components import connected_components
from isotherm.operators.partitioning import repartition_across_cores
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.stations import get_stations_with_valid_coordinates
from isotherm.operators.summaries import (
    STATION_DAY_KEY,
    compute_daily_totals,
    round_for_comparison,
)
from isotherm.workspace import checkpoint

# A cell-day's node ID is (day * size + latitude) * size + longitude. The size is padded to prevent wraparound.
_TILE_SIZE = 512
_DAYS_PER_TASK = 64


def heavy_precipitation_events(
    precipitation: DataFrame, stations: DataFrame, threshold_mm: float = 10.0
) -> DataFrame:
    """Find storms as connected components of cell-days with at least ``threshold_mm`` of precipitation.

    Cell-days are connected if they are adjacent in space and time, including diagonally. A cell-day's precipitation is
    the mean of its stations' totals. Each event is identified by the south-western cell of its first day.
    """
    cell_means = _daily_cell_means(
        compute_daily_totals(precipitation), stations, "precip_mm"
    )
    node_id = (
        F.unix_date("obs_date").cast("bigint") * _TILE_SIZE + F.col("lat")
    ) * _TILE_SIZE + F.col("lon")
    nodes = checkpoint(
        cell_means.filter(
            round_for_comparison(F.col("precip_mm")) >= threshold_mm
        ).withColumn("node", node_id)
    )

    offsets = [
        (d_day * _TILE_SIZE + d_lat) * _TILE_SIZE + d_lon
        for d_day, d_lat, d_lon in product((-1, 0, 1), repeat=3)
    ]
    neighbour_ids = F.array(
        *(F.col("node") + offset for offset in offsets if offset > 0)
    )
    candidate_edges = nodes.select(
        F.col("node").alias("a"), F.explode(neighbour_ids).alias("b")
    )
    components = connected_components(
        candidate_edges.join(nodes.selectExpr("node AS b"), "b", "left_semi")
    )
    first_node_columns = {
        "first_date": "obs_date",
        "first_lat": "lat",
        "first_lon": "lon",
    }
    return (
        nodes.join(components, "node", "left")
        .groupBy(F.coalesce("label", "node").alias("event"))
        .agg(
            *(
                F.min_by(column, "node").alias(name)
                for name, column in first_node_columns.items()
            ),
            F.max("obs_date").alias("last_date"),
            F.count_distinct("lat", "lon").alias("n_cells"),
            F.count("*").alias("n_cell_days"),
            F.max("precip_mm").alias("peak_mm"),
        )
        .drop("event")
    )


def correlation_by_distance(
    temperatures: DataFrame,
    stations: DataFrame,
    band_km: int = 100,
    tile_cells: int = 1024,
) -> DataFrame:
    """Compute the ``semivariance`` and ``correlation`` of same-day anomalies between cell pairs per distance band.

    A station-day's anomaly is its mean minus the station's average daily mean for that calendar month. Pairs are
    never materialised as rows: each task aggregates a batch of days using matrix multiplication, in tiles of up to
    ``tile_cells`` cells.
    """
    radius_km = EARTH_RADIUS_KM
    n_bands = int(np.pi * EARTH_RADIUS_KM // band_km) + 1

    # Nested so that it is pickled by value and executors do not need this package installed.
    def aggregate_cell_pairs(cell_days: pa.Table) -> pa.Table:
        cells, cell_idx = np.unique(
            np.column_stack([cell_days["lat"], cell_days["lon"]]),
            axis=0,
            return_inverse=True,
        )
        days, day_idx = np.unique(cell_days["day_no"], return_inverse=True)
        values, present = np.zeros((2, len(days), len(cells)))
        values[day_idx, cell_idx], present[day_idx, cell_idx] = cell_days["anomaly"], 1
        lat, lon = np.radians(cells + 0.5).T

        sums = np.zeros((3, n_bands))
        tiles = np.array_split(np.arange(len(cells)), -(-len(cells) // tile_cells))
        for a, b in combinations_with_replacement(tiles, 2):
            lon_term = (
                np.outer(np.cos(lat[a]), np.cos(lat[b]))
                * np.sin((lon[a, None] - lon[b]) / 2) ** 2
            )
            half_chord = np.sqrt(
                np.minimum(np.sin((lat[a, None] - lat[b]) / 2) ** 2 + lon_term, 1)
            )
            bands, pair_mask = (
                2 * radius_km * np.arcsin(half_chord) // band_km
            ).astype(int), a[:, None] < b
            squares = (values[:, a] ** 2).T @ present[:, b] + present[:, a].T @ values[
                :, b
            ] ** 2
            pair_stats = (
                present[:, a].T @ present[:, b],
                values[:, a].T @ values[:, b],
                squares,
            )
            sums += [
                np.bincount(bands[pair_mask], matrix[pair_mask], n_bands)
                for matrix in pair_stats
            ]
        return pa.table(
            [np.arange(n_bands) * band_km, *sums], ["band", "n", "products", "squares"]
        ).filter(sums[0] > 0)

    daily_means = (
        filter_valid_readings(temperatures)
        .groupBy(*STATION_DAY_KEY)
        .agg(F.avg("temp_c").alias("mean"))
    )
    baseline = F.avg("mean").over(Window.partitionBy("station_id", F.month("obs_date")))
    cell_anomalies = _daily_cell_means(
        daily_means.withColumn("anomaly", F.col("mean") - baseline), stations, "anomaly"
    )
    with_day_no = cell_anomalies.withColumn("day_no", F.unix_date("obs_date")).drop(
        "obs_date"
    )
    day_batches = repartition_across_cores(
        with_day_no.withColumn("weeks", F.floor(F.col("day_no") / _DAYS_PER_TASK)),
        "weeks",
    ).groupBy("weeks")
    return (
        day_batches.applyInArrow(
            aggregate_cell_pairs,
            "band bigint, n double, products double, squares double",
        )
        .groupBy(F.col("band").cast("int").alias("band_km"))
        .agg(
            F.expr("sum(bigint(n)) AS n_pairs"),
            F.expr(
                "greatest(sum(squares) / 2 - sum(products), 0) / sum(n) AS semivariance"
            ),
            F.expr(
                "if(sum(squares) >= 1e-9, 2 * sum(products) / sum(squares), NULL) AS correlation"
            ),
        )
    )


def _daily_cell_means(
    station_days: DataFrame, stations: DataFrame, value_col: str
) -> DataFrame:
    """Average ``value_col`` across stations per grid cell (``lat``, ``lon``) and day."""
    cells = get_stations_with_valid_coordinates(stations).selectExpr(
        "station_id", "int(floor(latitude)) AS lat", "int(floor(longitude)) AS lon"
    )
    return (
        station_days.join(cells, "station_id")
        .groupBy("obs_date", "lat", "lon")
        .agg(F.avg(value_col).alias(value_col))
    )
