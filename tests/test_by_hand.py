"""Test plans against hand-computed results, covering each boundary. All readings, valid or not, are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from isotherm.climate.gridded import correlation_by_distance
from isotherm.operators.timeline import BLOCK_SECONDS
from isotherm.plans.catalog import PLANS
from isotherm.sources import tables
from tests.support import assert_same_rows, make_register_rows, write_network

# A midnight on the boundary between two of the time blocks used for windows over readings.
BLOCK_BOUNDARY = datetime(1970, 1, 1) + timedelta(seconds=400 * BLOCK_SECONDS)
SECOND_IN_HOURS = 1 / 3600
TARGET_LOCATION = 58.4274, 14.826
HOURS = (0, *range(4, 24, 2))


def make_reading_at(station, offset_hours, value, quality="G"):
    """Build a reading timestamped ``offset_hours`` after ``BLOCK_BOUNDARY``."""
    return (
        station,
        *str(BLOCK_BOUNDARY + timedelta(seconds=round(offset_hours * 3600))).split(),
        value,
        quality,
    )


def make_daily_readings(station, start_day, *daily_values):
    """Build readings on consecutive days. None skips a day, and a list produces multiple readings for that day."""
    start_date = date.fromisoformat(start_day)
    return [
        (station, str(start_date + timedelta(offset)), "12:00:00", value, "G")
        for offset, entry in enumerate(daily_values)
        for value in (entry if isinstance(entry, list) else [entry])
        if entry is not None
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_result(
        plan_name, expected, temps=(), precip=(), locations=(), **other_tables
    ):
        input_tables = {
            "temperature_readings": temps,
            "precipitation_readings": precip,
            "stations": make_register_rows(locations),
        }
        assert_same_rows(
            PLANS[plan_name](
                spark, write_network(tmp_path, **input_tables | other_tables)
            ),
            expected,
        )

    return assert_plan_result


def test_temperature_spikes(check):
    temps = [
        make_reading_at(1, -12, 0),
        make_reading_at(1, 0, 1),
        make_reading_at(1, 0, 8.1),
        make_reading_at(1, 12, 0),
    ]
    temps += [
        make_reading_at(2, -12 - SECOND_IN_HOURS, 0),
        make_reading_at(2, 0, 20),
        make_reading_at(2, 1, 0),
    ]
    temps += [
        make_reading_at(3, 1, 8.1),
        make_reading_at(3, 2, 16.1),
        make_reading_at(3, 3, 0),
    ]
    temps += [
        make_reading_at(4, -1, 0),
        make_reading_at(4, 1, -9),
        make_reading_at(4, 2, 1),
        make_reading_at(4, 3, 10),
        make_reading_at(4, 4, 30),
    ]
    expected = [
        (1, BLOCK_BOUNDARY.date(), "00:00:00", 8.1, 0.0, 0.0),
        (4, BLOCK_BOUNDARY.date(), "01:00:00", -9.0, 0.0, 1.0),
    ]
    check("temperature_spikes", expected, temps)


def test_fill_missing_temperatures(check):
    temps = [
        make_reading_at(1, -24, -1),
        make_reading_at(1, -24, 1),
        make_reading_at(1, 0, None),
        make_reading_at(1, 1, math.nan),
        make_reading_at(1, 24, 48),
        make_reading_at(1, 24, None),
    ]
    temps += [
        make_reading_at(2, -1, 0),
        make_reading_at(2, 0, None),
        make_reading_at(2, 2, None),
        make_reading_at(2, 3, 8),
        make_reading_at(2, 4, None),
    ]
    filled = [
        (1, "00", 24.0),
        (1, "01", None),
        (2, "00", 2.0),
        (2, "02", 6.0),
        (2, "04", None),
    ]
    check(
        "fill_missing_temperatures",
        [
            (s, BLOCK_BOUNDARY.date(), f"{hour}:00:00", value)
            for s, hour, value in filled
        ],
        temps,
    )


def test_precipitation_by_phase(check):
    temps = [
        make_reading_at(1, -3, 0),
        make_reading_at(1, -3, 5),
        make_reading_at(1, 10, 0.1),
        (2, "1999-12-31", "23:00:00", -1, "G"),
    ]
    precip = [
        make_reading_at(1, 3, 1),
        make_reading_at(1, 3, 1),
        make_reading_at(1, 3 + SECOND_IN_HOURS, 4),
        make_reading_at(1, 10 - SECOND_IN_HOURS, 8),
        make_reading_at(1, 10, 16),
        make_reading_at(1, 11, 0),
    ]
    precip += [(2, "2000-01-01", "01:00:00", 32, "G")]
    expected = [
        (1, BLOCK_BOUNDARY.year, "snow", 2, 2.0),
        (1, BLOCK_BOUNDARY.year, "unknown", 2, 12.0),
        (1, BLOCK_BOUNDARY.year, "rain", 1, 16.0),
    ]
    check(
        "precipitation_by_phase", [*expected, (2, 2000, "snow", 1, 32.0)], temps, precip
    )


def test_duplicate_readings(check):
    temps = [
        make_reading_at(1, 0, 0.0),
        make_reading_at(1, 0, -0.0),
        make_reading_at(1, 0, None),
        make_reading_at(1, SECOND_IN_HOURS, 0.0),
        make_reading_at(2, 0, 1),
        make_reading_at(2, 0, 3),
        make_reading_at(3, 0, 1),
    ]
    precip = [
        make_reading_at(3, 0, 1),
        make_reading_at(4, 0, None),
        make_reading_at(4, 0, math.inf),
        make_reading_at(None, 0, 1),
        make_reading_at(None, 0, 1),
    ]
    observed_at = BLOCK_BOUNDARY.date(), "00:00:00"
    expected = [
        ("temperature", 1, *observed_at, 3, 1, 0.0, 0.0),
        ("temperature", 2, *observed_at, 2, 2, 1.0, 3.0),
    ]
    check(
        "duplicate_readings",
        [*expected, ("precipitation", 4, *observed_at, 2, 0, None, None)],
        temps,
        precip,
    )


def test_station_reading_audit(check):
    station_fields = 1, None, 2.0, *TARGET_LOCATION
    stations = [
        (1, *station_fields, "1900-01-01", "2100-01-01", 0.0),
        (2, *station_fields, "2000-01-01 18:00:00", "2000-01-02", 0.0),
    ]
    temps = [
        *make_daily_readings(1, "1999-12-31", 1, 1, 1, 1),
        (1, "2000-02-30", "24:00:00", math.nan, "g"),
    ]
    expected = [
        ("temperature", 1, True, 5, 1, 1, 1, 1, 2),
        ("precipitation", None, False, 1, 1, 1, 1, 1, 0),
    ]
    check("station_reading_audit", expected, temps, [(None,) * 5], stations=stations)


def test_station_missing_months(check):
    temps = (
        make_daily_readings(1, "1999-10-31", 1, 1)
        + make_daily_readings(1, "2000-01-15", math.nan)
        + make_daily_readings(1, "2000-02-29", 1)
        + make_daily_readings(1, "2000-04-01", 1)
    )
    expected = [
        (1, date(1999, 12, 1), date(2000, 1, 1), 2),
        (1, date(2000, 3, 1), date(2000, 3, 1), 1),
    ]
    check(
        "station_missing_months",
        expected,
        temps + make_daily_readings(2, "2005-01-01", 1),
    )


def test_warm_spells(check):
    temps = make_daily_readings(
        1, "1999-12-30", 25.1, [0, 30], 26, 25, 26, 26, None, 26
    )
    check("warm_spells", [(1, date(1999, 12, 30), date(2000, 1, 1), 3, 30.0)], temps)


def test_dry_spells(check):
    precip = make_daily_readings(
        1, "1999-12-27", 0.9, *[0] * 9, [0.1] * 10, *[0] * 9, None, 0
    )
    check(
        "dry_spells",
        [(1, date(1999, 12, 27), date(2000, 1, 5), 10, 0.9)],
        precip=precip,
    )


def test_wettest_five_days(check):
    precip = make_daily_readings(
        1, "1999-12-28", 5, None, None, 1, 2, 3
    ) + make_daily_readings(2, "2000-06-01", 0.3, *[None] * 5, 0.1, 0.2)
    expected = [
        (1, 1999, date(1999, 12, 31), 6.0, 2),
        (1, 2000, date(2000, 1, 1), 8.0, 3),
    ]
    check(
        "wettest_five_days",
        [*expected, (2, 2000, date(2000, 6, 1), 0.3, 1)],
        precip=precip,
    )


def test_station_year_indices(check):
    temps = make_daily_readings(1, "1999-12-29", 0, 25, [-0.1, 25.1])
    precip = make_daily_readings(1, "2000-01-01", [0.1] * 10, 0.9, 0)
    check(
        "station_year_indices",
        [(1, 1999, 3, 1, 1, 0, 0, None), (1, 2000, 0, 0, 0, 3, 1, 1.9)],
        temps,
        precip,
    )


def test_station_degree_days(check):
    temps = make_daily_readings(1, "1999-12-29", 17, 5, [0, 20], -3, 20)
    check(
        "station_degree_days",
        [(1, 1999, 3, 19.0, 17.0), (1, 2000, 2, 20.0, 15.0)],
        temps,
    )


def test_precipitation_return_levels(check):
    def make_yearly_readings(station, *annual_maxima, days=330):
        dry_days = [0] * (days - 1)
        return [
            row
            for year, peak in enumerate(annual_maxima, 2000)
            for row in make_daily_readings(station, f"{year}-01-01", peak, *dry_days)
        ]

    # The annual maxima have a mean of 30 and a standard deviation of 10. The Gumbel frequency factors, in standard
    # deviations above the mean, are 1.3046 for a 10-year return period and 2.5923 for a 50-year one.
    return_levels = pytest.approx(43.046, abs=1e-3), pytest.approx(55.923, abs=1e-3)
    precip = (
        make_yearly_readings(1, 20, 20, 30, 40, 40)
        + make_daily_readings(1, "2010-01-01", 0.0)
        + make_yearly_readings(2, 1, 2, 3, 4)
        + [(4, None, None, 1.0, "G")]
    )
    expected = [
        (1, 6, 5, *return_levels),
        (2, 4, 4, None, None),
        (3, 5, 0, None, None),
        (4, 0, 0, None, None),
    ]
    check(
        "precipitation_return_levels",
        expected,
        precip=precip,
        gauge_readings=make_yearly_readings(3, 1, 2, 3, 4, 5, days=329),
    )


def test_station_climate_normals(check):
    temps = (
        make_daily_readings(1, "1959-12-31", 99, [0, 0, 3])
        + make_daily_readings(1, "2014-01-01", 5)
        + make_daily_readings(1, "2014-12-31", 7, 99)
    )
    check(
        "station_climate_normals",
        [(1, 1, 2, 3.0, math.sqrt(8)), (1, 12, 1, 7.0, None)],
        temps,
    )


def test_region_temperature_anomaly(check):
    temps = (
        make_daily_readings(1, "1959-12-31", 99, [0, 2])
        + make_daily_readings(1, "2014-01-01", 5)
        + make_daily_readings(2, "2014-01-01", 50)
        + make_daily_readings(3, "2014-01-01", 9)
    )
    region = [
        row[1:]
        for row in make_register_rows(
            (station, *TARGET_LOCATION) for station in (1, 1, 2)
        )
    ]
    check(
        "region_temperature_anomaly",
        [(1960, 1, 1, -2.0), (2014, 1, 2, 1.0)],
        temps,
        region_stations=region,
    )


def test_station_warming_trend(check):
    temps = (
        make_daily_readings(1, "1949-12-31", 99, 0)
        + make_daily_readings(1, "1970-01-01", 1)
        + make_daily_readings(1, "2014-07-01", 20)
        + make_daily_readings(2, "2014-12-31", 1, 99)
    )
    check(
        "station_warming_trend",
        [(1, 3, 1950, 2014, 0.5), (2, 1, 2014, 2014, None)],
        temps,
    )


def test_gridded_monthly_temperature(check):
    locations = [
        (1, 0.0, 0.0),
        (1, 58.0, -0.1),
        (2, 58.999, -1.0),
        (3, 90.0, 180.0),
        (4, 90.1, 0.0),
    ]
    temps = (
        make_daily_readings(1, "2000-01-01", 0, 0, 3)
        + make_daily_readings(2, "2000-01-31", 5)
        + make_daily_readings(3, "2000-01-01", 7)
        + make_daily_readings(4, "2000-01-01", 9)
    )
    check(
        "gridded_monthly_temperature",
        [(58, -1, 2000, 1, 2, 3.0), (90, 180, 2000, 1, 1, 7.0)],
        temps,
        locations=locations,
    )


def test_site_monthly_temperature(check):
    # Consecutive stations are 199, 199 and 201 metres apart.
    locations = [
        (3, 58.0, 15.0),
        (1, 58.00179, 15.0),
        (2, 58.00358, 15.0),
        (4, 58.00539, 15.0),
    ]
    temps = (
        make_daily_readings(2, "2000-01-01", 0, 0, 3)
        + make_daily_readings(3, "2000-01-31", 5, 6)
        + make_daily_readings(4, "2000-01-01", 9)
    )
    expected = [(1, 2000, 1, 2, 3.0), (1, 2000, 2, 1, 6.0), (4, 2000, 1, 1, 9.0)]
    check("site_monthly_temperature", expected, temps, locations=locations)


def test_network_temperature_series(check):
    # A station 8 degrees warmer opens in February. Each iteration divides the spurious 4-degree step by four.
    temps = (
        make_daily_readings(1, "1949-12-31", 99)
        + make_daily_readings(1, "1950-01-31", 0, 0)
        + make_daily_readings(2, "1950-02-01", 8)
    )
    residual_step = 4 / 4**9
    expected = [
        (1950, 1, 1, 0.0, (8 - 2 * residual_step) / 3),
        (1950, 2, 2, 4.0, (8 + residual_step) / 3),
    ]
    check("network_temperature_series", expected, temps)


def test_yearly_extremes_located(check):
    stations = [
        (entry_no, 1, name, 2.0, *TARGET_LOCATION, None, None, 0.0)
        for entry_no, name in enumerate(["Old", " New "])
    ]
    temps = (
        make_daily_readings(1, "1949-12-31", 99, [9, 9], 1)
        + make_daily_readings(2, "1950-06-01", 9)
        + make_daily_readings(2, "2014-12-31", 3, 99)
    )
    expected = [
        (1950, "max", 1, date(1950, 1, 1), 9.0, " New "),
        (1950, "max", 2, date(1950, 6, 1), 9.0, None),
        (1950, "min", 1, date(1950, 1, 2), 1.0, " New "),
        *((2014, kind, 2, date(2014, 12, 31), 3.0, None) for kind in ("max", "min")),
    ]
    check("yearly_extremes_located", expected, temps, stations=stations)


def test_forecast_top_stations(check):
    temps = [
        row
        for station in range(1, 13)
        for row in make_daily_readings(station, "2013-11-04", station, 99)
    ]
    temps += make_daily_readings(12, "2013-11-04", 0)
    ranking = [
        (12, 2 / 13, 6.0),
        *((station, 1 / 13, float(station)) for station in range(1, 10)),
    ]
    expected = [
        (hour, rank, *entry) for hour in HOURS for rank, entry in enumerate(ranking, 1)
    ]
    check(
        "forecast_top_stations",
        expected,
        temps,
        locations=[(station, *TARGET_LOCATION) for station in range(1, 13)],
    )


def test_forecast_uncertainty(check):
    # With 16 equal weights, the cumulative weight reaches 10% at the 2nd sorted value and 90% at the 15th.
    temps = make_daily_readings(1, "2013-11-04", [-7, -3, 0, 2, *[1] * 10, 5, 9], 99)
    expected = [(hour, 1.0, math.sqrt(162 / 16), -3.0, 5.0, 2 / 16) for hour in HOURS]
    check("forecast_uncertainty", expected, temps, locations=[(1, *TARGET_LOCATION)])


def test_heavy_precipitation_events(check):
    locations = [
        (1, 0.5, 0.5),
        (2, 0.1, 0.9),
        (3, -0.5, 1.0),
        (4, 0.5, 179.5),
        (5, 0.5, -180.0),
    ]
    precip = (
        make_daily_readings(1, "1999-12-31", [0.1] * 50, None, None, 12)
        + make_daily_readings(2, "1999-12-31", 15)
        + make_daily_readings(3, "2000-01-01", 30, 9.9)
    )
    expected = [
        (date(1999, 12, 31), 0, 0, date(2000, 1, 1), 2, 2, 30.0),
        (date(2000, 1, 3), 0, 0, date(2000, 1, 3), 1, 1, 12.0),
        (date(2000, 1, 1), 0, 179, date(2000, 2, 9), 1, 40, 11.0),
        (date(2000, 1, 1), 0, -180, date(2000, 1, 1), 1, 1, 13.0),
    ]
    precip += make_daily_readings(4, "2000-01-01", *[11] * 40) + make_daily_readings(
        5, "2000-01-01", 13
    )
    check("heavy_precipitation_events", expected, precip=precip, locations=locations)


def test_temperature_correlation_by_distance(spark, check, tmp_path):
    # Cells 111, 222 and 333 km apart, with anomalies of (-1, 1), (-2, 2) and (1, -1).
    locations = [(1, 0.0, 0.0), (2, 1.9, 0.9), (3, 3.5, 0.5)]
    temps = (
        make_daily_readings(1, "2000-01-01", 0, [1, 3])
        + make_daily_readings(2, "2000-01-01", 10, 14)
        + make_daily_readings(3, "2000-01-01", 7, 5)
    )
    expected = [(100, 2, 0.5, 0.8), (200, 2, 4.5, -0.8), (300, 2, 2.0, -1.0)]
    check("temperature_correlation_by_distance", expected, temps, locations=locations)
    input_dfs = tables.temperatures(spark, str(tmp_path)), tables.register(
        spark, str(tmp_path)
    )
    assert_same_rows(correlation_by_distance(*input_dfs, tile_cells=2), expected)


def test_published_tables_account_for_every_row(spark, tmp_path):
    rejected_by_reason = {
        "malformed": [
            make_reading_at(1, 1, None, "Y"),
            (1, "2000-02-30", "06:00:00", 1.0, "G"),
        ],
        "unapproved": [make_reading_at(1, 12, 50.0, "g")],
        "conflict": [
            make_reading_at(1, 2, 9.0),
            make_reading_at(1, 2, 9.0),
            make_reading_at(1, 2, 9.5),
        ],
        "repeat": [make_reading_at(1, 0, 9.0)],
        "spike": [make_reading_at(1, 0, 9.0)],
    }
    quarantined_rows = [
        (*row, reason) for reason, rows in rejected_by_reason.items() for row in rows
    ]
    valid_rows = [
        make_reading_at(1, -12, 0.0),
        make_reading_at(1, 12, 0.0),
        make_reading_at(1, 13, 8.0),
        make_reading_at(1, 14, -2.0),
    ]
    data_dir = write_network(
        tmp_path,
        temperature_readings=valid_rows + [row[:-1] for row in quarantined_rows],
    )
    monthly_df = PLANS["publish_checked_temperatures"](
        spark, data_dir, output=f"{tmp_path}/out"
    )

    null_date_row = 1, None, None, 1, 0, 0, 0, 0, 0, 0, None, None, None
    assert_same_rows(
        monthly_df,
        [
            (
                1,
                BLOCK_BOUNDARY.year,
                BLOCK_BOUNDARY.month,
                1,
                1,
                3,
                1,
                1,
                4,
                2,
                -2.0,
                8.0,
                1.0,
            ),
            null_date_row,
        ],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), quarantined_rows)
    expected_daily = [
        (1, BLOCK_BOUNDARY.date() - timedelta(1), 1, 0.0, 0.0, 0.0),
        (1, BLOCK_BOUNDARY.date(), 3, -2.0, 8.0, 2.0),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/daily"), expected_daily)
    expected_readings = [
        (1, date.fromisoformat(day), int(time[:2]) * 3600, value, "G")
        for _, day, time, value, _ in valid_rows
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/readings"), expected_readings)
