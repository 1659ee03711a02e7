"""Test kernel forecasts against a brute-force reference, and check the approximate forecast's error bounds."""

import math
import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from isotherm.errors import RejectedInputError
from isotherm.forecast import evaluation, maps
from isotherm.forecast.point import forecast_point
from isotherm.forecast.replay import daily_series
from isotherm.forecast.requests import forecast_requests
from isotherm.forecast.settings import Bandwidths, Target
from isotherm.functions.calendar import Period
from isotherm.plans import forecasts
from isotherm.sources import tables
from tests.networks import EXPECTED_FORECASTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_register,
    make_register_rows,
    table,
    write_network,
)

STATION_LOCATIONS = {1: (59.0, 18.0), 2: (63.0, 12.5), 3: (55.5, 13.0)}
TARGET = Target(61.0, 16.0, date(2012, 3, 1), (23, 1, 12))
BANDWIDTHS = Bandwidths(300, 7.5, 2)


def make_random_readings(stations, readings_per_station, get_mean):
    rng = random.Random(21)
    return [
        (
            station,
            (date(2008, 1, 1) + timedelta(rng.randrange(1700))).isoformat(),
            f"{rng.randrange(24):02d}:{rng.choice([0, 20]):02d}:00",
            get_mean(station) + rng.gauss(0, 5),
            "G",
        )
        for station in stations
        for _ in range(readings_per_station)
    ]


READINGS = make_random_readings(STATION_LOCATIONS, 300, lambda station: 4.0 * station)


def reference_forecast(target: Target, hour: int) -> tuple[float, float]:
    sum_pairs, product_pairs = [], []
    for station, day, time, value, _ in READINGS:
        elapsed_days = (target.day - date.fromisoformat(day)).days
        if elapsed_days > 0:
            lat, lon, target_lat, target_lon = map(
                math.radians,
                (*STATION_LOCATIONS[station], target.latitude, target.longitude),
            )
            cosine = math.sin(lat) * math.sin(target_lat) + math.cos(lat) * math.cos(
                target_lat
            ) * math.cos(lon - target_lon)
            km = 6367 * math.acos(cosine)
            days, hours = math.remainder(elapsed_days, 365), math.remainder(
                int(time[:2]) + int(time[3:5]) / 60 - hour, 24
            )
            kernels = [
                math.exp(-(distance**2))
                for distance in (
                    km / BANDWIDTHS.km,
                    days / BANDWIDTHS.days,
                    hours / BANDWIDTHS.hours,
                )
            ]
            sum_pairs.append((sum(kernels), value))
            product_pairs.append((math.prod(kernels), value))
    return tuple(
        sum(w * value for w, value in pairs) / sum(w for w, _ in pairs)
        for pairs in (sum_pairs, product_pairs)
    )


@pytest.fixture
def inputs(spark):
    stations_df = make_register(
        spark, [(station, *location) for station, location in STATION_LOCATIONS.items()]
    )
    return table(spark, "temperature_readings", READINGS), stations_df


def test_forecast_matches_hand_computed_values(spark, hand_dir):
    hourly_df = forecast_point(
        tables.temperatures(spark, hand_dir), tables.register(spark, hand_dir)
    ).hourly
    assert_same_rows(
        hourly_df,
        [(hour, 9, *predictions) for hour, predictions in EXPECTED_FORECASTS.items()],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_point_forecast_with_custom_settings(inputs, partitions):
    readings_df, stations_df = inputs
    hourly_df = forecast_point(
        readings_df.repartition(partitions), stations_df, TARGET, BANDWIDTHS
    ).hourly.drop("n_history")
    assert_same_rows(
        hourly_df, [(hour, *reference_forecast(TARGET, hour)) for hour in TARGET.hours]
    )


def test_replay_over_more_than_a_year_with_a_leap_day(inputs):
    series_df = daily_series(
        *inputs, Period(date(2011, 2, 1), date(2012, 4, 1)), TARGET, BANDWIDTHS
    )
    days = [date(2011, 2, 1), date(2011, 2, 2), date(2012, 2, 29), date(2012, 4, 1)]
    expected = [
        (day, hour, *reference_forecast(replace(TARGET, day=day), hour))
        for day in days
        for hour in TARGET.hours
    ]
    assert_same_rows(
        series_df.filter(F.col("target_date").isin([day.isoformat() for day in days])),
        expected,
    )


@pytest.mark.parametrize("n_requests", [1, 70])
def test_forecast_matches_reference_for_each_request(spark, inputs, n_requests):
    targets = [
        Target(56 + n / 10, 20 - n / 10, date(2009, 1, 1) + timedelta(17 * (n % 60)))
        for n in range(n_requests)
    ]
    rows = [
        (n, target.latitude, target.longitude, target.day.isoformat())
        for n, target in enumerate(targets)
    ]
    forecast_df = forecast_requests(
        *inputs, table(spark, "forecast_requests", rows), TARGET.hours, BANDWIDTHS
    )
    expected = [
        (n, hour, *reference_forecast(target, hour))
        for n, target in enumerate(targets)
        for hour in TARGET.hours
    ]
    assert_same_rows(forecast_df, expected)


def test_grid_forecast_supports_fractional_degrees(inputs):
    grid_df = maps.forecast_grid(*inputs, [60.25, 60.5], [15.5], TARGET, BANDWIDTHS)
    points = [
        replace(TARGET, latitude=latitude, longitude=15.5) for latitude in (60.25, 60.5)
    ]
    assert_same_rows(
        grid_df,
        [
            (p.latitude, 15.5, hour, reference_forecast(p, hour)[1])
            for p in points
            for hour in TARGET.hours
        ],
    )


def test_reports_readings_without_location_and_strict_mode_rejects_unknown_stations(
    spark, caplog
):
    rows = [
        (station, "2013-01-01", "06:00:00", 1.0, "G")
        for station in (1, 2, 2, 2, 9, None)
    ]
    readings_df = table(
        spark, "temperature_readings", [*rows, (8, "2013-11-05", "06:00:00", 1.0, "G")]
    )
    stations_df = make_register(spark, [(1, 58.0, 15.0), (2, None, 15.0)])
    forecast = forecast_point(readings_df, stations_df)
    assert (forecast.n_unknown_station, forecast.n_without_coordinates) == (2, 3)
    assert "2 readings of unknown stations" in caplog.text
    with pytest.raises(RejectedInputError, match="2 readings"):
        forecast_point(readings_df, stations_df, strict=True)
    assert (
        forecast_point(
            readings_df.filter("station_id < 9"), stations_df, strict=True
        ).hourly.count()
        == 11
    )


def test_product_forecast_is_null_when_weights_underflow(inputs):
    hourly_rows = forecast_point(*inputs, TARGET, Bandwidths(km=1)).hourly.collect()
    assert all(row.product_c is None and row.sum_c is not None for row in hourly_rows)


@pytest.mark.parametrize(
    "settings", [{"hours": ()}, {"hours": (1, 1)}, {"hours": (24,)}]
)
def test_target_rejects_invalid_hours(settings):
    with pytest.raises(ValueError, match="hours"):
        Target(**settings)


def test_search_saves_best_bandwidths_and_backtest_reproduces_rmse(
    spark, sample_dir, tmp_path
):
    scores = forecasts.forecast_bandwidth_search(
        spark, sample_dir, output=str(tmp_path / "best")
    ).collect()
    best = min(scores, key=lambda row: row.rmse_c)
    saved_bandwidths = evaluation.load_bandwidths(spark, str(tmp_path / "best"))
    assert saved_bandwidths == Bandwidths(best.h_km, best.h_days, best.h_hours)

    input_dfs = tables.temperatures(spark, sample_dir), tables.register(
        spark, sample_dir
    )
    hourly_df = evaluation.backtest(*input_dfs, bandwidths=saved_bandwidths)
    overall_rmse_df = hourly_df.filter("kernel = 'product'").agg(
        F.expr("sqrt(sum(n_tests * rmse_c * rmse_c) / sum(n_tests))")
    )
    assert overall_rmse_df.first()[0] == pytest.approx(best.rmse_c)


def test_search_without_test_data_saves_no_bandwidths(spark, empty_dir, tmp_path):
    forecasts.forecast_bandwidth_search(spark, empty_dir, output=str(tmp_path / "best"))
    with pytest.raises(ValueError, match="no bandwidths"):
        evaluation.load_bandwidths(spark, str(tmp_path / "best"))


@pytest.fixture
def divided_world_dir(tmp_path):
    """Write distant cold and hot stations, plus stations without readings in the steep gradient between them."""
    rng = random.Random(22)
    locations = [
        (1, 0.0, -59.0),
        (2, 0.0, 61.0),
        (3, 0.0, 121.0),
        (4, 89.9, 0.0),
        (5, 1e6, -1e6),
    ]
    locations += [(100 + n, rng.uniform(-3, 3), rng.uniform(-1, 3)) for n in range(150)]
    locations += [
        (300 + n, rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(100)
    ]
    readings = [
        (station, "2012-11-05", "12:00:00", value, "G")
        for station, value in ((1, -40.0), (2, 40.0))
    ]
    return write_network(
        tmp_path, stations=make_register_rows(locations), temperature_readings=readings
    )


@pytest.mark.parametrize(
    "network", ["larger_sample_dir", "awkward_dir", "divided_world_dir", "empty_dir"]
)
def test_forecast_all_stations_is_within_tolerance(spark, request, network):
    data_dir = request.getfixturevalue(network)
    approx_df = forecasts.approx_forecast_all_stations(spark, data_dir)
    assert_matches_sql(
        approx_df, forecasts.EXACT_FORECAST_ALL_STATIONS_SQL, data_dir, tolerance=0.05
    )


def test_forecast_all_stations_evaluates_points_in_multiple_passes(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(maps, "_POINTS_PER_PASS", 40)
    approx_df = forecasts.approx_forecast_all_stations(spark, sample_dir)
    assert_matches_sql(
        approx_df, forecasts.EXACT_FORECAST_ALL_STATIONS_SQL, sample_dir, tolerance=0.05
    )


def test_forecast_all_stations_is_null_without_history(spark, inputs):
    forecast_df = maps.forecast_all_stations(
        table(spark, "temperature_readings", []), inputs[1], TARGET
    )
    assert_same_rows(
        forecast_df,
        [
            (station, hour, None)
            for station in STATION_LOCATIONS
            for hour in TARGET.hours
        ],
    )


def test_forecast_all_stations_raises_when_tolerance_cannot_be_met(inputs, monkeypatch):
    monkeypatch.setattr(maps, "_SMALLEST_CELL_DEGREES", 90.0)
    with pytest.raises(ValueError, match="too sharply"):
        maps.forecast_all_stations(*inputs, TARGET, tolerance_c=1e-12)
