"""Every plan with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from isotherm.plans.catalog import PLANS, get_reference_sql
from tests.support import assert_matches_sql

PLANS_WITH_STATEMENTS = [
    name for name, plan in PLANS.items() if get_reference_sql(plan)
]
PLANS_WITH_LOOKUPS = [
    "colocated_station_groups",
    "forecast_backtest",
    "forecast_requested_places",
    "nearest_stations",
    "readings_with_coordinates",
    "refresh_station_month_means",
    "region_monthly_precip",
    "region_station_month_precip",
    "station_reading_audit",
    "upsert_temperature_deliveries",
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Return a completed comparison future per selected plan. They run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_with_sql(plan):
        assert_matches_sql(plan(spark, data_dir), get_reference_sql(plan), data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, PLANS[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", PLANS_WITH_STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", PLANS_WITH_LOOKUPS)
def test_plan_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, name
):
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), get_reference_sql(PLANS[name]), awkward_dir
    )


def test_only_approximations_and_models_lack_reference_sql():
    assert PLANS.keys() - PLANS_WITH_STATEMENTS == {
        "approx_forecast_all_stations",
        "approx_monthly_warm_stations",
        "approx_temperature_percentiles",
        "cluster_station_climates",
        "fit_seasonal_regression",
        "homogenise_station_series",
        "learned_temperature_forecast",
        "spatial_outlier_days",
        "standardised_precipitation_index",
    }
