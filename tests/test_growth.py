"""Test how partition size and shuffle volume scale with the archive. Readings are synthetic."""

import math
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from isotherm.operators import joins
from isotherm.plans.catalog import PLANS
from tests.support import assert_same_rows, get_physical_plan, settings, write_network


def readings(num_stations: int) -> list[tuple]:
    timestamps = [
        str(datetime(2000, 1, 1) + timedelta(hours=6 * step)).split()
        for step in range(400)
    ]
    return [
        (station, *timestamp, station + step / 997, "G")
        for station in range(num_stations)
        for step, timestamp in enumerate(timestamps)
    ]


@pytest.fixture
def block_tasks(spark, tmp_path):
    """Return a function that gets a plan's time-block partition counts at 1x and 4x input size."""

    def get_partition_count(name, num_stations):
        rows = readings(num_stations)
        data_dir = write_network(
            tmp_path / str(num_stations),
            temperature_readings=rows,
            precipitation_readings=rows,
        )
        with settings(spark, {"spark.isotherm.storedBytesPerTask": 4096}):
            plan = get_physical_plan(PLANS[name](spark, data_dir))
        (num_partitions,) = re.findall(r"block#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
        return int(num_partitions)

    return lambda name: (get_partition_count(name, 10), get_partition_count(name, 40))


@pytest.mark.parametrize("name", ["fill_missing_temperatures", "temperature_spikes"])
def test_temperature_partition_count_scales_with_input(block_tasks, name):
    small_input_tasks, large_input_tasks = block_tasks(name)
    assert large_input_tasks >= 3 * small_input_tasks


@pytest.mark.parametrize("name", ["fill_missing_temperatures", "temperature_spikes"])
def test_preceding_and_following_windows_share_one_shuffle_and_sort(
    spark, awkward_dir, name
):
    plan = get_physical_plan(PLANS[name](spark, awkward_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_precipitation_phase_partition_count_scales_with_input(block_tasks):
    small_input_tasks, large_input_tasks = block_tasks("precipitation_by_phase")
    assert large_input_tasks >= 3 * small_input_tasks


def test_duplicate_detection_shuffles_once_without_map_side_aggregation(
    spark, awkward_dir
):
    after_shuffle, before_shuffle = get_physical_plan(
        PLANS["duplicate_readings"](spark, awkward_dir)
    ).split("Exchange")
    assert "collect_set" in after_shuffle
    assert "Aggregate" not in before_shuffle


def test_duplicate_detection_does_not_shuffle_measure_name_or_block(spark, awkward_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        node = (
            PLANS["duplicate_readings"](spark, awkward_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert list(node.schema().fieldNames()) == [
        "is_temperature",
        "value",
        "moment",
        "station_id",
    ]


def test_duplicate_detection_groups_by_measure_and_timestamp_at_extreme_dates(
    spark, tmp_path
):
    timestamps = [
        (day, time)
        for day in ("0001-01-01", "1969-12-31", "9999-12-31")
        for time in ("00:00:00", "23:59:59")
    ]
    valid_keys = [
        (station, *timestamp)
        for station in (-(2**63), 2**63 - 1)
        for timestamp in timestamps
    ]
    # Synthetic invalid keys.
    invalid_keys = [
        (None, *timestamps[0]),
        (1, None, "06:00:00"),
        (1, "2000-01-01", None),
        (1, "2000-02-30", ""),
        (None,) * 3,
    ]
    temperature_rows = [
        (*key, value, "G")
        for key in valid_keys + invalid_keys
        for value in (1.5, 1.5, 2.5)
    ]
    precipitation_rows = [
        (*key, value, None)
        for key in valid_keys + invalid_keys
        for value in (None, math.nan)
    ]
    data_dir = write_network(
        tmp_path,
        temperature_readings=temperature_rows,
        precipitation_readings=precipitation_rows,
    )
    stats_by_measure = {
        "temperature": (3, 2, 1.5, 2.5),
        "precipitation": (2, 0, None, None),
    }
    expected = [
        (measure, station, date.fromisoformat(day), time, *stats)
        for station, day, time in valid_keys
        for measure, stats in stats_by_measure.items()
    ]
    assert_same_rows(PLANS["duplicate_readings"](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["refresh_station_month_means", "upsert_temperature_deliveries"]
)
def test_correction_join_shuffles_only_affected_days(
    spark, tmp_path, no_broadcasts, monkeypatch, name
):
    original_join = joins._salted_join
    shuffled_row_counts = []

    def spy_join(facts_df, *args):
        shuffled_row_counts.append(facts_df.count())
        return original_join(facts_df, *args)

    monkeypatch.setattr(joins, "_salted_join", spy_join)
    messages = [
        (station, datetime(2018, 7, 1), station, "2000-01-10", "06:00:00", 9.0, "G")
        for station in range(5)
    ]
    PLANS[name](
        spark,
        write_network(
            tmp_path, temperature_readings=readings(5), temperature_deliveries=messages
        ),
    )
    assert shuffled_row_counts == [5 * 4]


@pytest.mark.parametrize("year", [None, 2013])
def test_archive_write_does_not_sort_rows(
    spark, awkward_dir, tmp_path, monkeypatch, year
):
    original_write = DataFrameWriter.parquet
    written_dfs = {}

    def spy_write(writer, path):
        written_dfs[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    PLANS["archive_readings_by_year"](
        spark, awkward_dir, output=str(tmp_path), year=year
    )
    path = f"{tmp_path}/readings/version=1"
    archive_df = written_dfs[path]
    session = written_dfs[path].sparkSession
    explain_sql = "EXPLAIN INSERT INTO {table} SELECT * FROM {rows}"
    (plan,) = session.sql(
        explain_sql, table=session.read.parquet(path), rows=archive_df
    ).first()
    assert "WriteFiles" in plan and "REBALANCE_PARTITIONS_BY_COL" in plan
    assert "Sort [" not in plan


def test_publish_shuffles_projected_readings_once_then_only_monthly_aggregates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    PLANS["publish_checked_temperatures"](spark, awkward_dir, output=f"{tmp_path}/out")
    (block_exchange, block_input), (_, monthly_input) = re.findall(
        r"(Exchange .*)\n(.*)", "".join(plans)
    )
    assert (
        "block#" in block_exchange
        and "moment#" in block_input
        and "obs_time#" not in block_input
    )
    assert "partial_avg(mean_temp_c" in monthly_input


def test_each_published_table_scans_only_its_subset_of_validated_rows(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    rows_read = {}

    def spy_write(writer, path):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        scans = execution.executedPlan().collectLeaves()
        counts = (
            scans.apply(index).metrics().apply("numOutputRows").value()
            for index in range(scans.size())
        )
        rows_read[Path(path).name] = sum(counts)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    valid_rows = readings(2)
    num_days = 200
    num_duplicates = 7
    data_dir = write_network(
        tmp_path, temperature_readings=valid_rows + valid_rows[:num_duplicates]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        PLANS["publish_checked_temperatures"](spark, data_dir, output=f"{tmp_path}/out")
    assert [rows_read[name] for name in ("readings", "daily", "monthly")] == [
        len(valid_rows),
        num_days,
        num_days + num_duplicates,
    ]
    assert sum(rows_read.values()) < 4 * len(valid_rows)


def test_publish_accounts_for_days_and_months_without_valid_readings(spark, tmp_path):
    # Synthetic invalid rows. The last one is the earliest reading of a day that also has a valid reading.
    quarantine_rows = [
        *[(None, None, None, None, None, "malformed")] * 2,
        (None, "2000-01-01", "06:00:00", 1.0, "G", "malformed"),
        (1, "2000-2-01", "06:00:00", 1.0, "G", "malformed"),
        (1, "2000-02-01", "24:00:00", 1.0, "G", "malformed"),
        (1, "2000-02-01", "06:00:00", math.nan, "G", "malformed"),
        (1, "2000-02-01", "06:00:00", 1.0, None, "unapproved"),
        *[
            (1, day, "06:00:00", value, "G", "conflict")
            for day in ("2000-03-01", "2000-04-01")
            for value in (1.0, 2.0)
        ],
    ]
    rows = [
        *(row[:-1] for row in quarantine_rows),
        (1, "2000-04-01", "07:00:00", 3.0, "G"),
    ]
    data_dir = write_network(tmp_path, temperature_readings=rows)
    monthly_df = PLANS["publish_checked_temperatures"](
        spark, data_dir, output=f"{tmp_path}/out"
    )

    fully_rejected_months = [
        (None, None, None, 2, 0, 0),
        (None, 2000, 1, 1, 0, 0),
        (1, None, None, 1, 0, 0),
        (1, 2000, 2, 2, 1, 0),
        (1, 2000, 3, 0, 0, 2),
    ]
    expected = [
        (*month, 0, 0, 0, 0, None, None, None) for month in fully_rejected_months
    ]
    assert_same_rows(
        monthly_df, [*expected, (1, 2000, 4, 0, 0, 2, 0, 0, 1, 1, 3.0, 3.0, 3.0)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), quarantine_rows)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/daily"),
        [(1, date(2000, 4, 1), 1, 3.0, 3.0, 3.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/readings"),
        [(1, date(2000, 4, 1), 7 * 3600, 3.0, "G")],
    )


def test_quarantine_preserves_date_and_time_strings_at_extreme_dates(spark, tmp_path):
    timestamps = [
        ("0001-01-01", "00:00:01"),
        ("1582-10-10", "09:05:00"),
        ("1969-12-31", "23:59:59"),
    ]
    rows = [
        (1, *timestamp, 1.5, "G")
        for timestamp in [*timestamps, ("9999-12-31", "23:59:59")]
    ]
    data_dir = write_network(tmp_path, temperature_readings=rows * 2)
    PLANS["publish_checked_temperatures"](spark, data_dir, output=f"{tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [(*row, "repeat") for row in rows],
    )
