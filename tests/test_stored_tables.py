"""Loads, reloads and corrections of stored tables are idempotent, order-independent and safe to interrupt."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from isotherm.filesystem import FileSystem
from isotherm.jobs.archive import ReadingsArchive
from isotherm.jobs.corrections import MonthlyMeansStore, TemperatureStore
from isotherm.operators.summaries import monthly_means
from isotherm.plans import storage
from isotherm.sinks.writers import OPEN_FILES_SETTING
from isotherm.sources import tables
from tests import networks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    snapshot_files,
    table,
    write_network,
)


@pytest.fixture
def reported(spark, awkward_dir):
    return tables.temperatures(spark, awkward_dir), tables.precipitation(
        spark, awkward_dir
    )


@pytest.fixture
def batches(spark):
    """Split the deliveries randomly into three batches, so that corrections often arrive before the originals."""
    rows = networks.make_edge_case_network()["temperature_deliveries"]
    random.Random(51).shuffle(rows)
    return [
        table(spark, "temperature_deliveries", rows[start::3]) for start in range(3)
    ]


def test_archive_load_is_idempotent_and_accounts_for_every_row(
    spark, reported, tmp_path
):
    archive = ReadingsArchive(spark, str(tmp_path))
    archive.load(*reported)
    stored = collect_rows(archive.readings.read())
    rejected = collect_rows(archive.quarantine.read())
    assert len(stored) + len(rejected) == sum(readings.count() for readings in reported)
    assert (tmp_path / "readings/version=1/measure=temperature/year=2013").is_dir()
    archive.load(*reported)
    assert_same_rows(archive.readings.read(), stored)
    assert_same_rows(archive.quarantine.read(), rejected)


def test_archive_keeps_all_rows_when_year_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    years = [1, 9999, *range(1900, 2000)] * 2
    # Synthetic invalid rows.
    rejected = [
        (None, None, None, None, None, "bad_station"),
        (1, "", "06:00:00", 1.0, "G", "bad_date"),
        (1, "1950-01-01", None, 1.0, "G", "bad_time"),
        (1, "1950-01-01", "06:00:00", None, "G", "bad_value"),
    ]
    rows = [(1, f"{year:04d}-01-01", "00:00:01", 1.5, None) for year in years] + [
        row[:-1] for row in rejected
    ]
    archive = ReadingsArchive(spark, str(tmp_path))
    archive.load(
        table(spark, "temperature_readings", rows),
        table(spark, "precipitation_readings", []),
    )
    expected = [
        (1, date(year, 1, 1), 1, 1.5, None, "temperature", year) for year in years
    ]
    assert_same_rows(archive.readings.read(), expected)
    assert_same_rows(
        archive.quarantine.read(), [(*row, "temperature") for row in rejected]
    )
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_reload_year_replaces_only_that_year(spark, reported, tmp_path):
    temp_df, precip_df = reported
    archive = ReadingsArchive(spark, str(tmp_path / "reloaded"))
    archive.load(temp_df, precip_df)
    updated_temp_df = temp_df.withColumn("temp_c", F.col("temp_c") + 1)
    archive.reload_year(updated_temp_df, precip_df.limit(0), 2013)
    assert [
        path.name for path in tmp_path.glob("reloaded/readings/version=2/*/year=*")
    ] == ["year=2013"]

    is_2013 = F.coalesce(F.col("obs_date").startswith("2013-"), F.lit(False))
    expected = ReadingsArchive(spark, str(tmp_path / "expected"))
    expected.load(
        temp_df.filter(~is_2013).union(updated_temp_df.filter(is_2013)),
        precip_df.filter(~is_2013),
    )
    assert_same_rows(archive.readings.read(), expected.readings.read())
    assert_same_rows(archive.quarantine.read(), expected.quarantine.read())


@pytest.mark.parametrize("fold_rows", [5, 1_000_000])
def test_delivery_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, reported, batches, tmp_path, fold_rows
):
    store = TemperatureStore(spark, str(tmp_path), fold_share=0.0, fold_rows=fold_rows)
    store.create(reported[0])
    for batch in batches:
        store.merge(batch)
    assert_matches_sql(
        store.read(), storage.UPSERT_TEMPERATURE_DELIVERIES_SQL, awkward_dir
    )

    assert (tmp_path / "readings/version=2").exists() == (fold_rows == 5)
    files_before = snapshot_files(tmp_path / "readings") | snapshot_files(
        tmp_path / "corrections"
    )
    rejected = collect_rows(store.quarantine.read())
    storage.upsert_temperature_deliveries(spark, awkward_dir, output=str(tmp_path))
    assert (
        snapshot_files(tmp_path / "readings") | snapshot_files(tmp_path / "corrections")
        == files_before
    )
    assert_same_rows(store.quarantine.read(), rejected)
    assert 0 < len(rejected) == len({row[0] for row in rejected})
    with pytest.raises(FileExistsError):
        store.create(reported[0])


@pytest.mark.parametrize(
    "stopped_table",
    ["corrections/version=1", "readings/version=2", "corrections/version=2"],
)
def test_merge_interrupted_at_any_commit_can_be_retried(
    spark, awkward_dir, reported, tmp_path, monkeypatch, stopped_table
):
    store = TemperatureStore(spark, str(tmp_path), fold_share=0.0, fold_rows=5)
    store.create(reported[0])
    rows_before = collect_rows(store.read())
    original_write_text = FileSystem.write_text

    def fail_before_commit(fs, path, text):
        if stopped_table in path:
            raise InterruptedError
        original_write_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", fail_before_commit)
        store.merge(tables.deliveries(spark, awkward_dir))
    rows_after_failure = collect_rows(store.read())
    store.merge(tables.deliveries(spark, awkward_dir))
    assert_matches_sql(
        store.read(), storage.UPSERT_TEMPERATURE_DELIVERIES_SQL, awkward_dir
    )
    assert_same_rows(
        rows_after_failure,
        rows_before if stopped_table == "corrections/version=1" else store.read(),
    )


def test_corrections_across_all_years_do_not_rewrite_archive_rows(spark, tmp_path):
    years = range(1990, 2000)
    archive = [
        (1, f"{year}-01-{day}", "06:00:00", 0.0, "G")
        for year in years
        for day in range(10, 30)
    ]
    corrections = [
        (year, datetime(2018, 7, 1), 1, f"{year}-01-10", "06:00:00", 9.0, "G")
        for year in years
    ]
    store = TemperatureStore(spark, str(tmp_path), fold_rows=1)
    store.create(table(spark, "temperature_readings", archive))
    files_before = snapshot_files(tmp_path)

    store.merge(table(spark, "temperature_deliveries", corrections))
    new_files = [
        path
        for path in snapshot_files(tmp_path).keys() - files_before.keys()
        if path.endswith(".parquet")
    ]
    assert spark.read.parquet(*new_files).count() == len(years)
    assert dict(store.read().groupBy("temp_c").count().collect()) == {0.0: 190, 9.0: 10}


def test_later_refreshes_keep_earlier_corrections(spark, tmp_path):
    archive = [
        (1, "2000-01-01", "06:00:00", 0.0, "G"),
        (1, "2000-01-02", "06:00:00", 0.0, "G"),
    ]
    first = (1, datetime(2018, 7, 1), 1, "2000-01-01", "06:00:00", 10.0, "G")
    second = (2, datetime(2018, 7, 2), 1, "2000-01-02", "06:00:00", 20.0, "G")
    output = str(tmp_path / "means")
    for run, (delivery, expected_mean) in enumerate(
        [(first, 5.0), (first, 5.0), (second, 15.0)]
    ):
        data_dir = write_network(
            tmp_path / str(run),
            temperature_readings=archive,
            temperature_deliveries=[delivery],
        )
        changes = storage.refresh_station_month_means(spark, data_dir, output=output)
        assert_same_rows(changes, [(1, 2000, 1, 2, 0.0, 2, expected_mean)])
        assert_same_rows(
            MonthlyMeansStore(spark, output).read(), [(1, 2000, 1, 2, expected_mean)]
        )


def test_incremental_refresh_matches_full_recompute(
    spark, awkward_dir, reported, batches, tmp_path
):
    store = TemperatureStore(spark, str(tmp_path / "store"))
    means = MonthlyMeansStore(spark, str(tmp_path / "means"))
    store.create(reported[0])
    means.create(reported[0])
    for batch in batches:
        means.refresh(store.read(), batch)
        store.merge(batch)
    assert_same_rows(means.read(), monthly_means(store.read()))

    files_before = snapshot_files(tmp_path / "means")
    storage.refresh_station_month_means(
        spark, awkward_dir, output=str(tmp_path / "means")
    )
    means.refresh(store.read(), batches[0])
    assert snapshot_files(tmp_path / "means") == files_before
