"""Nearest-neighbour search and site clustering over the station register."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.network import neighbours, sites
from isotherm.plans import sql
from isotherm.sources import tables

_DISTANCES = f"""(
SELECT a.station_id, b.station_id AS neighbour_id,
       {sql.km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
FROM {sql.STATIONS_WITH_VALID_COORDINATES} a JOIN {sql.STATIONS_WITH_VALID_COORDINATES} b ON a.station_id <> b.station_id)"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours."""
    return neighbours.nearest_stations(tables.register(spark, data_dir))


NEAREST_STATIONS_SQL = f"""
SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id)::INT AS rank_no,
       neighbour_id, distance_km
FROM {_DISTANCES} QUALIFY rank_no <= 3
"""


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs into sites using connected components, linking stations at most 200 metres apart."""
    return sites.cluster_stations_into_sites(tables.register(spark, data_dir))


COLOCATED_STATION_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_DISTANCES} WHERE distance_km <= 0.2),
     reached AS (SELECT station_id, station_id AS other FROM {sql.COORDINATES}
                 UNION SELECT r.station_id, neighbour_id FROM reached r JOIN links ON other = links.station_id)
SELECT station_id, min(other) AS site_id, count(*) AS n_stations FROM reached GROUP BY ALL
"""
