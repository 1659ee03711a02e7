"""Test nearest neighbours and site clustering against brute-force SQL, using synthetic spatial grid edge cases."""

import math
import random

import pytest

from isotherm.network.neighbours import nearest_stations
from isotherm.network.sites import cluster_stations_into_sites
from isotherm.plans import network
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_register,
    make_register_rows,
    write_network,
)

KM = 1 / 111.125


def generate_random_coordinates(chance, count, latitude, longitude, km):
    return [
        (latitude + chance.uniform(0, km * KM), longitude + chance.uniform(0, km * KM))
        for _ in range(count)
    ]


def whole_globe(chance):
    coords = [
        (math.degrees(math.asin(chance.uniform(-1, 1))), chance.uniform(-180, 180))
        for _ in range(300)
    ]
    near_poles = [
        (sign * (90 - chance.uniform(0, KM)), chance.uniform(-180, 180))
        for sign in (1, -1) * 30
    ]
    on_date_line = [
        (chance.uniform(0, 3 * KM), sign * (180 - chance.uniform(0, 0.2 * KM)))
        for sign in (1, -1) * 15
    ]
    return (
        coords
        + near_poles
        + on_date_line
        + [(90.0, float(longitude)) for longitude in range(-180, 181, 60)]
    )


def crowds(chance):
    duplicates = [(58.0, 15.0)] * 300 + [(58.001, 15.0)] * 2 + [(58.002, 15.0)] * 3
    near_duplicates = generate_random_coordinates(
        chance, 120, 59.0, 15.0, 1e-7
    ) + generate_random_coordinates(chance, 60, 59.1, 15.0, 2e-6)
    return (
        duplicates
        + near_duplicates
        + generate_random_coordinates(chance, 300, 60.0, 15.0, 0.01)
        + generate_random_coordinates(chance, 100, 55, 11, 900)
    )


def lattice(_):
    return [
        (row * 0.001953125, column * 0.001708984375)
        for row in range(-8, 8)
        for column in range(-8, 8)
    ]


def chains(chance):
    steps_km = [0.2001 if step % 97 == 0 else 0.1999 for step in range(400)]
    return [
        (57 + sum(steps_km[:count]) * KM, 14.0) for count in range(400)
    ] + generate_random_coordinates(chance, 500, 0.0, 0.0, 4.0)


def crowds_just_in_and_out_of_reach(chance):
    coords = []
    for index, gap_km in enumerate([0.17, 0.19, 0.197, 0.199, 0.2, 0.205]):
        coords += generate_random_coordinates(chance, 120, 0.0, float(index), 0.08)
        coords += generate_random_coordinates(
            chance, 120, (0.08 + gap_km) * KM, float(index), 0.08
        )
    return coords


def antipodes(_):
    return [(10.0, 20.0), (-10.0, -160.0)]


def alone(_):
    return [(10.0, 20.0), (None, 20.0)]


@pytest.fixture(
    params=[
        whole_globe,
        crowds,
        lattice,
        chains,
        crowds_just_in_and_out_of_reach,
        antipodes,
        alone,
    ]
)
def geography_dir(request, tmp_path):
    rng = random.Random(11)
    coords = request.param(rng)
    station_ids = rng.sample(range(10**12, 10**12 + 10**6), len(coords))
    return write_network(
        tmp_path,
        stations=make_register_rows(
            (station, *coord) for station, coord in zip(station_ids, coords)
        ),
    )


def test_nearest_stations_match_brute_force_search(spark, geography_dir):
    assert_matches_sql(
        network.nearest_stations(spark, geography_dir),
        network.NEAREST_STATIONS_SQL,
        geography_dir,
    )


def test_site_clusters_match_brute_force_search(spark, geography_dir):
    sites_df = network.colocated_station_groups(spark, geography_dir)
    assert_matches_sql(sites_df, network.COLOCATED_STATION_GROUPS_SQL, geography_dir)


def test_nearest_stations_break_ties_by_lowest_id_at_millimetre_boundaries(
    spark, tmp_path
):
    station_coords = [
        (station, 58.5 + station * 1e-8 * KM, 15.0) for station in range(600)
    ]
    data_dir = write_network(tmp_path, stations=make_register_rows(station_coords))
    assert_matches_sql(
        network.nearest_stations(spark, data_dir),
        network.NEAREST_STATIONS_SQL,
        data_dir,
    )


def test_neighbour_count_and_link_distance_are_configurable(spark):
    stations = make_register(
        spark, [(1, 0.0, 0.0), (2, 4 * KM, 0.0), (3, 10 * KM, 0.0)]
    )
    assert_same_rows(
        nearest_stations(stations, 1),
        [(1, 1, 2, 4.0), (2, 1, 1, 4.0), (3, 1, 2, 6.0)],
        tolerance=1e-3,
    )
    assert_same_rows(
        cluster_stations_into_sites(stations, link_km=5),
        [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    )
