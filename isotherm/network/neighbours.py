"""Exact k-nearest-neighbour search by great-circle distance, with no distance limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import EARTH_RADIUS_KM, distance_km, position_km
from isotherm.operators.joins import lookup_join
from isotherm.operators.stations import get_stations_with_valid_coordinates
from isotherm.operators.summaries import round_for_comparison
from isotherm.workspace import checkpoint_and_reset_stats, checkpoint

_LOCATION_KEY = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CELL_KEY = ["edge_km", "cell_x", "cell_y", "cell_z"]
# Distances equal to the millimetre are ties, so the search radius is padded to include them.
_TIE_TOLERANCE_KM = 2e-6
# A location whose neighbours are this close can have an unbounded number of ties.
_DENSE_THRESHOLD_KM = 2e-6
# Floating-point precision limit of the Cartesian positions.
_PRECISION_KM = 1e-11


def nearest_stations(register: DataFrame, k: int = 3) -> DataFrame:
    """Return each station's ``k`` nearest other stations, breaking ties (to the millimetre) by lowest id.

    Co-located stations share one search. Each location first gets a radius guaranteed to contain enough neighbours,
    then searches the few surrounding cells of a grid sized to that radius. Dense areas use fine grids and sparse
    areas coarse ones, so the number of candidate pairs grows linearly with the register however stations cluster.
    """
    k_with_self = k + 1
    stations = checkpoint(get_stations_with_valid_coordinates(register))
    # Among co-located stations, only the k + 1 lowest ids can be selected as neighbours.
    candidates = _top_n_per_group(
        stations, k_with_self, _LOCATION_KEY, "station_id"
    ).drop("place")
    candidates = checkpoint(
        candidates.withColumns(position_km(F.col("latitude"), F.col("longitude")))
    )
    neighbours = candidates.toDF(*(f"other_{name}" for name in candidates.columns))

    queries = checkpoint(_compute_search_radii(candidates, k))
    nearest = _find_nearest_within_radius(
        queries.filter("NOT crowded"), neighbours, k_with_self
    )
    if not queries.filter("crowded").isEmpty():
        nearest = nearest.unionByName(
            _find_nearest_in_dense_areas(
                queries.filter("crowded"), neighbours, k_with_self
            )
        )

    pairs = lookup_join(stations, checkpoint(nearest), _LOCATION_KEY).filter(
        "neighbour_id <> station_id"
    )
    ranked = _top_n_per_group(pairs, k, ["station_id"], "place")
    return ranked.select(
        "station_id", F.col("place").alias("rank_no"), "neighbour_id", "distance_km"
    )


def _compute_search_radii(candidates: DataFrame, k: int) -> DataFrame:
    """Compute a chord ``radius`` per location that contains ``k`` more stations, flagging dense ones as ``crowded``.

    Any ``k`` other locations give an upper bound. Using adjacent locations on a Z-order curve keeps it tight.
    """
    locations = (
        candidates.groupBy(*_LOCATION_KEY, *_AXES)
        .agg(F.count("*").alias("n"))
        .withColumn("curve", _z_order())
    )
    partitioned = locations.repartitionByRange("curve", *_LOCATION_KEY).withColumn(
        "stretch", F.spark_partition_id()
    )
    window = Window.partitionBy("stretch").orderBy("curve", *_LOCATION_KEY)
    nearby = F.array(
        *(
            F.lead(F.struct(*_AXES), offset).over(window)
            for offset in range(-k, k + 1)
            if offset
        )
    )
    distances = F.array_sort(
        F.transform(
            "nearby", lambda point: _chord_distance_km(*(point[axis] for axis in _AXES))
        )
    )
    return (
        partitioned.withColumn("nearby", nearby)
        .withColumn("reach", F.coalesce(distances[k - 1], F.lit(2 * EARTH_RADIUS_KM)))
        .withColumn(
            "radius",
            F.when(F.col("n") > k, 0.0).otherwise(F.col("reach")) + _TIE_TOLERANCE_KM,
        )
        .select(
            *_LOCATION_KEY,
            *_AXES,
            "radius",
            (F.col("reach") < _DENSE_THRESHOLD_KM).alias("crowded"),
        )
    )


def _find_nearest_within_radius(
    queries: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest stations within each location's radius, including those at the location itself."""
    queries = queries.withColumn("edge_km", F.expr("pow(2, ceil(log2(2 * radius)))"))
    # Cell sizes are powers of two from millimetres to the size of the Earth, so there are fewer than 40 grids.
    cell_sizes = queries.agg(F.collect_set("edge_km")).scalar()
    neighbours_per_grid = neighbours.withColumn("edge_km", cell_sizes).withColumn(
        "edge_km", F.explode("edge_km")
    )
    pairs = lookup_join(
        _assign_grid_cells(neighbours_per_grid),
        _explode_cells_in_radius(queries),
        _CELL_KEY,
    )
    is_within_radius = _chord_distance_km(
        *(F.col(f"other_{axis}") for axis in _AXES)
    ) <= F.col("radius")
    return _keep_nearest(_compute_distances(pairs.filter(is_within_radius)), k)


def _find_nearest_in_dense_areas(
    queries: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest stations by branch and bound, for locations with a potentially unbounded number of ties.

    Each location is compared only with the lowest ids in each cell. The rest have higher ids and are no nearer than
    the cell itself, so a cell is subdivided and searched again only if that lower bound beats the current k-th result.
    """
    edge_km = 2 * (_DENSE_THRESHOLD_KM + _TIE_TOLERANCE_KM)
    frontier = _explode_cells_in_radius(queries.withColumn("edge_km", F.lit(edge_km)))
    nearest = None
    while edge_km > _PRECISION_KM and not frontier.isEmpty():
        neighbours = _assign_grid_cells(
            neighbours.withColumn("edge_km", F.lit(edge_km))
        )
        neighbours = checkpoint(
            lookup_join(
                neighbours,
                frontier.select(*_CELL_KEY).distinct(),
                _CELL_KEY,
                "left_semi",
            )
        )
        pairs = lookup_join(
            frontier,
            _top_n_per_group(neighbours, k + 1, _CELL_KEY, "other_station_id"),
            _CELL_KEY,
        )
        distances = (
            _compute_distances(pairs)
            if nearest is None
            else _compute_distances(pairs).unionByName(nearest.drop("place")).distinct()
        )
        nearest = checkpoint(_keep_nearest(distances, k))

        sort_key = F.struct(
            round_for_comparison(F.col("distance_km")).alias("km"),
            F.col("neighbour_id").alias("id"),
        )
        upper_bounds = nearest.filter(F.col("place") == k).select(
            *_LOCATION_KEY, sort_key.alias("to_beat")
        )
        lower_bound = F.struct(
            round_for_comparison(_distance_to_cell_km() - _PRECISION_KM).alias("km"),
            F.col("other_station_id").alias("id"),
        )
        overflow_cells = pairs.filter(F.col("place") > k).join(
            upper_bounds, _LOCATION_KEY, "left"
        )
        unresolved = overflow_cells.filter(
            F.isnull("to_beat") | (lower_bound < F.col("to_beat"))
        )
        frontier = _subdivide_cells(
            checkpoint_and_reset_stats(
                unresolved.select(*_LOCATION_KEY, *_AXES, *_CELL_KEY)
            )
        )
        edge_km = edge_km / 2
    return nearest


def _top_n_per_group(
    df: DataFrame, n: int, keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _compute_distances(pairs: DataFrame) -> DataFrame:
    distance = distance_km(
        *map(F.col, (*_LOCATION_KEY, "other_latitude", "other_longitude"))
    )
    return pairs.select(
        *_LOCATION_KEY,
        F.col("other_station_id").alias("neighbour_id"),
        distance.alias("distance_km"),
    )


def _keep_nearest(distances: DataFrame, k: int) -> DataFrame:
    return _top_n_per_group(
        distances,
        k,
        _LOCATION_KEY,
        round_for_comparison(F.col("distance_km")),
        "neighbour_id",
    )


def _assign_grid_cells(neighbours: DataFrame) -> DataFrame:
    return neighbours.withColumns(
        {f"cell_{axis}": F.expr(f"floor(other_{axis} / edge_km)") for axis in _AXES}
    )


def _explode_cells_in_radius(queries: DataFrame) -> DataFrame:
    for axis in _AXES:
        cell_range = f"sequence(floor(({axis} - radius) / edge_km), floor(({axis} + radius) / edge_km))"
        queries = queries.withColumn(f"cell_{axis}", F.explode(F.expr(cell_range)))
    return queries


def _subdivide_cells(cells: DataFrame) -> DataFrame:
    for axis in _AXES:
        cells = cells.withColumn(
            f"cell_{axis}",
            F.expr(f"explode(array(2 * cell_{axis}, 2 * cell_{axis} + 1))"),
        )
    return cells.withColumn("edge_km", F.col("edge_km") / 2)


def _distance_to_cell_km() -> Column:
    nearest_point = (
        f"greatest(cell_{axis} * edge_km, least({axis}, (cell_{axis} + 1) * edge_km))"
        for axis in _AXES
    )
    return _chord_distance_km(*map(F.expr, nearest_point))


def _chord_distance_km(x: Column, y: Column, z: Column) -> Column:
    """Return the chord distance from the row's position, a cheaper monotonic proxy for great-circle distance."""
    return F.sqrt(
        F.pow(F.col("x") - x, 2) + F.pow(F.col("y") - y, 2) + F.pow(F.col("z") - z, 2)
    )


def _z_order() -> Column:
    """Build a Z-order key, interleaving 30 bits per coordinate per word. Parsing binary as base 4 spreads the bits."""

    def interleave_bits(fractional_bits: int) -> Column:
        bit_strings = (
            F.bin(F.floor((F.col(name) + 180) * 2**fractional_bits) % 2**30)
            for name in _LOCATION_KEY
        )
        latitude_bits, longitude_bits = (
            F.conv(bit_string, 4, 10).cast("bigint") for bit_string in bit_strings
        )
        return latitude_bits * 2 + longitude_bits

    return F.struct(interleave_bits(21).alias("high"), interleave_bits(51).alias("low"))
