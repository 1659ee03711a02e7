"""Test that analyses return the same results for the raw schema and the typed schema written by the loaders."""

import pytest

from isotherm.climate import daily, monthly, robust
from isotherm.forecast import explain, replay
from isotherm.forecast.point import forecast_point
from isotherm.functions import fields
from isotherm.models.seasonal import seasonal_regression
from isotherm.quality import audit, series
from isotherm.reports import heat_and_rain, precipitation, temperature
from isotherm.sources import tables
from tests.support import assert_same_rows, collect_rows

T = "temperature_readings"
P = "precipitation_readings"
REGISTER = "stations"
REGION = "region_stations"


def hourly_forecast(temperatures, register):
    return forecast_point(temperatures, register).hourly


JOB_INPUTS = {
    temperature.station_year_min: [T],
    heat_and_rain.station_extremes_in_bands: [T, P],
    precipitation.region_station_month_precip: [P, REGION],
    daily.precipitation_by_phase: [T, P],
    monthly.warming_trends: [T],
    robust.clipped_station_means: [T],
    audit.duplicate_readings: [T, P],
    series.temperature_spikes: [T],
    series.fill_missing_temperatures: [T],
    hourly_forecast: [T, REGISTER],
    replay.daily_series: [T, REGISTER],
    explain.uncertainty: [T, REGISTER],
    seasonal_regression: [T, REGISTER],
}


def typed(table):
    if "obs_time" not in table.columns:
        return table
    parsed_columns = {
        "obs_date": fields.to_date("obs_date"),
        "obs_sec": fields.to_second_of_day("obs_time"),
    }
    return table.withColumns(parsed_columns).drop("obs_time")


@pytest.mark.parametrize("analysis", JOB_INPUTS, ids=lambda analysis: analysis.__name__)
def test_raw_and_typed_schemas_produce_same_results(spark, awkward_dir, analysis):
    raw_dfs = [
        tables.read_table(spark, awkward_dir, name) for name in JOB_INPUTS[analysis]
    ]
    expected = collect_rows(analysis(*raw_dfs))
    assert expected
    assert_same_rows(analysis(*map(typed, raw_dfs)), expected)
