"""Test that sketch-based aggregations stay within their error bounds. The generated readings are synthetic."""

import random
from bisect import bisect_left, bisect_right

import pytest

from isotherm.plans import climate, sql
from tests.support import collect_rows, run_sql, write_network


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with enough stations per month and values per station to force the sketches to approximate."""
    rng = random.Random(31)
    high_cardinality_rows = [
        (rng.getrandbits(62), f"2000-0{rng.choice([6, 7])}-01", "12:00:00", 15.0, "G")
        for _ in range(30_000)
    ]
    single_station_rows = [
        (1, "2001-07-01", "12:00:00", rng.expovariate(0.1), "G") for _ in range(120_000)
    ]
    return write_network(
        tmp_path_factory.mktemp("crowded"),
        temperature_readings=high_cardinality_rows + single_station_rows,
    )


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_station_counts_are_within_five_percent_or_two_stations(spark, data_dir):
    exact = sorted(collect_rows(run_sql(climate.EXACT_WARM_STATIONS_SQL, data_dir)))
    estimated = sorted(
        collect_rows(climate.approx_monthly_warm_stations(spark, data_dir))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, exact):
        assert estimated_count >= 1
        assert abs(estimated_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    query = f"SELECT station_id, month, list(temp_c ORDER BY temp_c) FROM {sql.STATION_TEMPERATURES} GROUP BY ALL"
    groups = {
        (station, month): values
        for station, month, values in collect_rows(run_sql(query, data_dir))
    }
    estimated = collect_rows(climate.approx_temperature_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(groups)
    for station, month, count, *percentiles in estimated:
        values = groups[station, month]
        assert count == len(values)
        assert percentiles == sorted(percentiles)
        for probability, percentile in zip((0.05, 0.5, 0.95), percentiles):
            lower_rank = bisect_left(values, percentile)
            upper_rank = bisect_right(values, percentile)
            assert lower_rank < upper_rank
            assert lower_rank / count <= probability + 0.01
            assert upper_rank / count >= probability - 0.01
