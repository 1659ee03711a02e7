"""Spatial checks detect the faults injected into a synthetic network without flagging network-wide weather."""

import math
import random
from datetime import date, timedelta

import pytest

from isotherm.plans import quality, stations
from isotherm.quality.spatial import Neighbourhood
from isotherm.sources import tables
from isotherm.sources.literal import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    make_register_rows,
    write_network,
)

# Start date and size of each thermometer level shift, by station.
LEVEL_SHIFTS = {
    1: {date(2003, 4, 1): 2.0},
    2: {date(2001, 9, 1): -1.5, date(2004, 2, 1): 3.0},
    30: {date(2003, 1, 1): 2.0},
}
LONER, UNREGISTERED = 30, 31
# Temperature offset of each single-day outlier, by station and date.
OUTLIER_OFFSETS = {(5, date(2004, 5, 17)): 12.0, (6, date(2005, 1, 3)): -11.0}


@pytest.fixture(
    scope="module",
    params=["close together", "spread out, and a dense cluster far away"],
)
def planted_dir(request, tmp_path_factory):
    rng = random.Random(41)
    locations = [
        (station, 58 + rng.random(), 14 + rng.random()) for station in range(1, 13)
    ] + [(LONER, 68.0, 23.0)]
    if "cluster" in request.param:
        locations[:12] = [
            (station, 57 + 0.9 * (station % 3), 13 + 0.9 * (station % 4))
            for station in range(1, 13)
        ]
        locations += [(station, 68 + station / 1000, 5.0) for station in range(13, 25)]
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(6 * 365)]
    # All stations share the same weather, including a real step increase in temperature in 2002.
    weather = {day: rng.gauss(0, 3) + 2 * (day.year >= 2002) for day in days}
    readings = []
    for station, *_ in locations:
        station_bias = rng.uniform(-2, 2)
        first_day = date(2002, 7, 1) if station > 9 and station != LONER else days[0]
        for day in (
            day
            for day in days
            if day >= first_day
            and (rng.random() < 0.8 or (station, day) in OUTLIER_OFFSETS)
        ):
            shift = sum(
                size
                for start, size in LEVEL_SHIFTS.get(station, {}).items()
                if day >= start
            )
            seasonality = -10 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
            value = (
                6
                + seasonality
                + weather[day]
                + station_bias
                + shift
                + rng.gauss(0, 0.8)
            )
            value += OUTLIER_OFFSETS.get((station, day), 0)
            readings.append(
                (station, day.isoformat(), "12:00:00", round(value, 1), "G")
            )
    readings.append((UNREGISTERED, "2004-01-01", "12:00:00", 0.0, "G"))
    folder = tmp_path_factory.mktemp("planted")
    return write_network(
        folder, temperature_readings=readings, stations=make_register_rows(locations)
    )


@pytest.fixture(scope="module")
def homogenised(spark, planted_dir):
    quality.homogenise_station_series(spark, planted_dir, output=f"{planted_dir}/out")
    return {
        name: spark.read.parquet(f"{planted_dir}/out/{name}")
        for name in ("series", "shifts")
    }


def test_flags_only_injected_outliers_and_reports_unchecked_days(spark, planted_dir):
    days = quality.spatial_outlier_days(spark, planted_dir).collect()
    outliers = [
        (day.station_id, day.obs_date, day.excess_c)
        for day in days
        if day.status == "outlier"
    ]
    assert_same_rows(
        outliers,
        [(*key, offset) for key, offset in OUTLIER_OFFSETS.items()],
        tolerance=3,
    )

    unchecked = [day for day in days if day.status == "unchecked"]
    assert all(day.n_neighbours < 3 and day.excess_c is None for day in unchecked)
    isolated_df = tables.temperatures(spark, planted_dir).filter(
        f"station_id IN ({LONER}, {UNREGISTERED})"
    )
    assert (
        sum(day.station_id in (LONER, UNREGISTERED) for day in unchecked)
        == isolated_df.count()
    )


def test_search_widens_only_for_stations_with_too_few_neighbours(spark):
    expected_by_location = {
        (0.5, 0.5): (1.0, 2, -1.5),
        (1.5, 1.5): (1.0, 2, 0.0),
        (0.5, 1.5): (1.0, 2, 1.5),
        (3.5, 3.5): (2.0, 3, 2.0),
        (7.5, 0.5): (4.0, 4, 2.5),
        (50.5, 179.5): (1.0, 2, -1.5),
        (50.5, 180.0): (1.0, 2, 0.0),
        (50.5, -179.5): (1.0, 2, 1.5),
        (-50.0, 0.0): (4.0, 0, None),
    }
    rows = [
        (date(2000, 1, 1), *location, float(index))
        for index, location in enumerate(expected_by_location)
    ]
    departures = create_small_dataframe(
        spark,
        rows,
        "obs_date date, latitude double, longitude double, departure double",
    )
    compared_df = (
        Neighbourhood(wanted_neighbours=2)
        .compare(departures)
        .drop("obs_date", "departure")
    )
    assert (
        get_physical_plan(compared_df).count("Window [") == 3
    ), "each width is summed once"
    assert_same_rows(
        compared_df,
        [(*location, *expected) for location, expected in expected_by_location.items()],
    )


def test_detects_only_injected_shifts_at_stations_with_neighbours(homogenised):
    expected = [
        (station, start.year, start.month, size)
        for station, shifts in LEVEL_SHIFTS.items()
        for start, size in shifts.items()
        if station != LONER
    ]
    assert_same_rows(homogenised["shifts"], expected, tolerance=0.2)


def test_earlier_segments_are_adjusted_to_latest_level(homogenised):
    for row in homogenised["series"].collect():
        shifts = {} if row.station_id == LONER else LEVEL_SHIFTS.get(row.station_id, {})
        later_shifts = [
            size
            for start, size in shifts.items()
            if start > date(row.year, row.month, 1)
        ]
        assert (row.n_compared_days == 0) == (row.station_id in (LONER, UNREGISTERED))
        assert row.segment_no == 1 + len(shifts) - len(later_shifts)
        assert row.adjusted_c - row.mean_temp_c == pytest.approx(
            sum(later_shifts), abs=0.2 if later_shifts else 0
        )


@pytest.mark.parametrize("network", ["sample_dir", "awkward_dir", "empty_dir"])
def test_homogenisation_preserves_all_monthly_means(spark, request, network):
    data_dir = request.getfixturevalue(network)
    series = quality.homogenise_station_series(spark, data_dir)
    assert series.filter("adjusted_c IS NULL OR isnan(adjusted_c)").isEmpty()
    unadjusted_df = series.drop(
        "n_compared_days", "segment_no", "adjustment_c", "adjusted_c"
    )
    assert_matches_sql(unadjusted_df, stations.MONTHLY_TEMPERATURES_SQL, data_dir)
