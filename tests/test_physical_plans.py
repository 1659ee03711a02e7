"""Test the physical plan properties that affect performance on a large archive."""

from collections import defaultdict

import pytest

from isotherm.forecast.settings import DEFAULT_BANDWIDTHS, DEFAULT_TARGET
from isotherm.forecast.tallies import build_station_profiles
from isotherm.plans.catalog import PLANS
from isotherm.sources import tables
from tests.support import get_physical_plan

SINGLE_SCAN_JOBS = [
    "approx_monthly_warm_stations",
    "fill_missing_temperatures",
    "forecast_daily_series",
    "forecast_grid_map",
    "forecast_requested_places",
    "hot_or_wet_days",
    "precipitation_by_phase",
    "station_reading_audit",
    "station_warming_trend",
    "temperature_spikes",
    "yearly_extremes_stacked",
]
READ_ONCE_JOBS = [
    "clipped_station_means",
    "duplicate_readings",
    "fill_missing_temperatures",
    "precipitation_by_phase",
    "yearbook",
]


def find_temperature_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "temperature_readings" in line
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_returned_plan_has_one_temperature_scan_and_no_python_udfs_or_nested_loops(
    spark, sample_dir, name
):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert len(find_temperature_scans(plan)) == 1
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "InPandas", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("broadcasts", [True, False])
@pytest.mark.parametrize("name", READ_ONCE_JOBS)
def test_plan_reads_each_row_once_across_all_spark_jobs(
    spark, request, monkeypatch, sample_dir, name, broadcasts
):
    original_read_table = tables.read_table
    rows_read = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def spy_read_table(session, data_dir, table_name):
        df = original_read_table(session, data_dir, table_name)
        accumulator = rows_read[table_name]

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(tables, "read_table", spy_read_table)
    PLANS[name](spark, sample_dir).write.format("noop").mode("append").save()
    assert rows_read
    for table_name, accumulator in rows_read.items():
        assert (
            accumulator.value
            == original_read_table(spark, sample_dir, table_name).count()
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    (scan,) = find_temperature_scans(
        get_physical_plan(PLANS["monthly_warm_readings"](spark, sample_dir))
    )
    assert "GreaterThanOrEqual(obs_date,1950-01-01)" in scan
    assert "LessThanOrEqual(obs_date,2014-12-31)" in scan
    assert "GreaterThan(temp_c,10.0)" in scan
    assert "ReadSchema: struct<obs_date:string,temp_c:double>" in scan


def test_forecast_aggregates_history_before_any_join(spark, sample_dir):
    plan = get_physical_plan(
        build_station_profiles(
            tables.temperatures(spark, sample_dir), DEFAULT_TARGET, DEFAULT_BANDWIDTHS
        )
    )
    assert "Join" not in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 1
    assert "LessThanOrEqual(obs_date,2013-11-04)" in plan


@pytest.mark.parametrize(
    "name",
    ["temperature_spikes", "fill_missing_temperatures", "precipitation_by_phase"],
)
def test_windows_over_readings_are_partitioned_by_time_block(spark, sample_dir, name):
    windows = [
        line
        for line in get_physical_plan(PLANS[name](spark, sample_dir)).splitlines()
        if "Window [" in line
    ]
    assert windows
    assert all("block#" in window for window in windows)
