"""Reports match hand-computed results on a small network and keep their guaranteed sort order."""

import pytest

from isotherm.functions.calendar import Period
from isotherm.plans.catalog import PLANS
from isotherm.reports import heat_and_rain, precipitation, temperature
from isotherm.sources import tables
from tests.networks import EXPECTED_REPORTS
from tests.support import assert_same_rows, collect_rows

DESCENDING_SORT_COLUMNS = {
    "yearly_extremes": ["max_temp_c"],
    "yearly_extremes_stacked": ["temp_c"],
    "station_year_max": ["max_temp_c"],
    "station_year_min": ["min_temp_c"],
    "monthly_count_above": ["n_readings"],
    "monthly_distinct_values": ["n_values"],
    "station_month_mean": ["mean_temp_c"],
    "station_extremes_in_bands": ["station_id"],
    "region_monthly_precip": ["year", "month"],
    "monthly_precipitation": ["year", "month", "station_id"],
    "temperatures_hottest_first": ["temp_c"],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_hand_computed_rows(spark, hand_dir, name):
    assert_same_rows(PLANS[name](spark, hand_dir), EXPECTED_REPORTS[name])


@pytest.mark.parametrize("name", DESCENDING_SORT_COLUMNS)
def test_report_is_sorted_with_nulls_last(spark, larger_sample_dir, name):
    keys = collect_rows(
        PLANS[name](spark, larger_sample_dir)
        .toArrow()
        .select(DESCENDING_SORT_COLUMNS[name])
    )
    assert len(set(keys)) > 1
    assert keys == sorted(
        keys,
        key=lambda row: [(value is not None, value or 0) for value in row],
        reverse=True,
    )


def test_periods_thresholds_and_bands_are_configurable(spark, hand_dir):
    temp_df = tables.temperatures(spark, hand_dir)
    precip_df = tables.precipitation(spark, hand_dir)
    assert_same_rows(
        temperature.yearly_extremes(temp_df, Period.years(2015, 2020)),
        [(2015, -8.0, -8.0)],
    )
    assert_same_rows(
        temperature.monthly_warm_readings(temp_df, threshold=26), [(2013, 7, 2)]
    )
    assert_same_rows(
        heat_and_rain.station_extremes_in_bands(temp_df, precip_df, (31, 40), (0, 150)),
        [(2, 31.0, 150.0)],
    )


def test_duplicate_region_stations_only_affect_per_station_report(spark, hand_dir):
    precip_df = tables.precipitation(spark, hand_dir)
    region_df = tables.region(spark, hand_dir)
    duplicated_df = region_df.union(region_df)
    assert_same_rows(
        precipitation.region_monthly_precip(precip_df, duplicated_df),
        EXPECTED_REPORTS["region_monthly_precip"],
    )
    per_station_df = precipitation.region_station_month_precip(precip_df, duplicated_df)
    assert_same_rows(
        per_station_df, EXPECTED_REPORTS["region_station_month_precip"] * 2
    )
