"""Test fitted models against reference fits and held-out readings. Generated readings are synthetic."""

import math
from datetime import date

import numpy as np
import pytest

from isotherm.functions.calendar import Period
from isotherm.models.learned import TemperatureModel
from isotherm.models.regions import cluster_climate_regions
from isotherm.plans import models, sql
from isotherm.sources import tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_register_rows,
    run_sql,
    table,
    write_network,
)

DESIGN_SQL = f"""
SELECT temp_c, 1.0::DOUBLE AS intercept, latitude - 58.4274 AS latitude, longitude - 14.826 AS longitude,
       (year - 2013) / 10 AS decade, sin(season) AS season_sin, cos(season) AS season_cos,
       sin(clock) AS clock_sin, cos(clock) AS clock_cos
FROM (SELECT *, 2 * pi() * dayofyear(obs_date) / 365 AS season, 2 * pi() * obs_sec / 86400 AS clock FROM {sql.HISTORY})
"""


def fit_library_and_numpy(spark, data_dir):
    """Return the design matrix, the library's coefficients and NumPy's least-squares coefficients."""
    design = run_sql(DESIGN_SQL, data_dir).to_pandas()
    target = design.pop("temp_c")
    rows_by_term = {
        row.term: row
        for row in models.fit_seasonal_regression(spark, data_dir).collect()
    }
    assert {(term, row.n_train) for term, row in rows_by_term.items()} == {
        (term, len(design)) for term in design
    }
    library_coefs = np.array([rows_by_term[term].coefficient for term in design])
    return (
        design.to_numpy(),
        library_coefs,
        np.linalg.lstsq(design, target, rcond=1e-9)[0],
    )


@pytest.mark.parametrize("network", ["larger_sample_dir", "awkward_dir"])
def test_regression_matches_numpy_least_squares(spark, request, network):
    _, library_coefs, numpy_coefs = fit_library_and_numpy(
        spark, request.getfixturevalue(network)
    )
    assert library_coefs == pytest.approx(numpy_coefs, rel=1e-8, abs=1e-9)


def test_regression_predictions_match_numpy_with_collinear_terms(spark, tmp_path):
    days = [f"2001-{month:02d}-15" for month in range(1, 13)]
    base_temps = {"00:00:00": 2.0, "12:00:00": 4.0}
    readings = [
        (1, day, time, n % 7 + value, "G")
        for n, day in enumerate(days)
        for time, value in base_temps.items()
    ]
    data_dir = write_network(
        tmp_path,
        temperature_readings=readings,
        stations=make_register_rows([(1, 60.0, 15.0)]),
    )
    design, library_coefs, numpy_coefs = fit_library_and_numpy(spark, data_dir)
    assert design @ library_coefs == pytest.approx(design @ numpy_coefs, abs=1e-8)


def test_regression_without_readings_has_null_coefficients(spark, empty_dir):
    coefficient_rows = models.fit_seasonal_regression(spark, empty_dir).collect()
    assert [(row.coefficient, row.n_train) for row in coefficient_rows] == [
        (None, 0)
    ] * 8


@pytest.mark.parametrize(
    "network", ["sample_dir", "awkward_dir", "hand_dir", "empty_dir"]
)
def test_learned_forecast_predicts_every_held_out_timestamp(spark, request, network):
    data_dir = request.getfixturevalue(network)
    result = models.learned_temperature_forecast(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_c"), models.HELD_OUT_READINGS_SQL, data_dir
    )
    assert np.isfinite(result.toArrow()["predicted_c"].to_numpy()).all()


def test_learned_forecast_beats_monthly_mean_baseline_on_held_out_readings(
    spark, larger_sample_dir
):
    result = (
        models.learned_temperature_forecast(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
    )
    model_error, baseline_error = (
        np.linalg.norm(result[col] - result.actual_c)
        for col in ("predicted_c", "baseline_c")
    )
    assert len(result) >= 10_000
    assert model_error < 0.9 * baseline_error


def test_saved_model_round_trips_without_data_leakage(spark, sample_dir, tmp_path):
    readings_df = tables.temperatures(spark, sample_dir)
    register = tables.register(spark, sample_dir)
    train_period = Period.before(date(2000, 1, 1))
    test_period = Period(first=date(2000, 1, 1))
    TemperatureModel.train(readings_df, register, train_period).save(
        str(tmp_path / "model")
    )
    loaded_model = TemperatureModel.load(spark, str(tmp_path / "model"))
    reference_model = TemperatureModel.train(
        readings_df.where("obs_date < '2000'"), register, train_period
    )
    assert_same_rows(
        loaded_model.evaluate(readings_df, register, test_period),
        reference_model.evaluate(readings_df, register, test_period),
    )


def test_model_without_training_data_returns_null_predictions(spark, tmp_path):
    readings = [(1, "2014-01-01", "06:00:00", 3.0, "G")]
    data_dir = write_network(
        tmp_path,
        temperature_readings=readings,
        stations=make_register_rows([(1, 60.0, 15.0)]),
    )
    result = models.learned_temperature_forecast(spark, data_dir)
    assert_same_rows(result, [(1, date(2014, 1, 1), "06:00:00", 3.0, None, None)])


def assert_clusters_converged(rows):
    points = np.array([(row.winter_c, row.summer_c) for row in rows])
    cluster_ids = np.array([row.cluster_no for row in rows])
    centroids = sorted(
        {(row.cluster_no, row.centre_winter_c, row.centre_summer_c) for row in rows}
    )
    assert [centroid[0] for centroid in centroids] == list(
        range(min(4, len(set(map(tuple, points)))))
    )
    for cluster_id, *centroid in centroids:
        members = points[cluster_ids == cluster_id]
        assert math.dist(centroid, members.mean(axis=0)) <= 0.05
        for point in members:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, other[1:]) for other in centroids) + 1e-9
            )


@pytest.mark.parametrize(
    "network", ["larger_sample_dir", "awkward_dir", "hand_dir", "empty_dir"]
)
def test_climate_clustering_converges(spark, request, network):
    data_dir = request.getfixturevalue(network)
    regions_df = models.cluster_station_climates(spark, data_dir)
    assert_matches_sql(
        regions_df.select("station_id", "winter_c", "summer_c"),
        models.STATION_CLIMATES_SQL,
        data_dir,
    )
    assert_clusters_converged(regions_df.collect())


@pytest.mark.parametrize(
    "climates",
    [
        [(0.1, 15.1)] * 9,
        [(0.1, 15.1)] * 60 + [(0.1, 15.1000001), (-20.0, 5.0)],
        [(0.0, 15.0)] * 60 + [(0.001 * n, 15.0) for n in range(1, 6)],
        [(-float(n), float(n)) for n in range(30)],
    ],
    ids=[
        "all alike",
        "three distinct",
        "nearly alike",
        "cold winters with hot summers",
    ],
)
def test_climate_clustering_produces_no_empty_clusters(spark, climates):
    rows = [
        (station, day, "12:00:00", value, "G")
        for station, climate in enumerate(climates)
        for day, value in zip(("2000-01-15", "2000-07-15"), climate)
    ]
    assert_clusters_converged(
        cluster_climate_regions(table(spark, "temperature_readings", rows)).collect()
    )
