"""Test the batch entry points end to end, from input files to output files. Malformed lines are synthetic."""

import random
from datetime import date

import pytest

from isotherm.errors import RejectedInputError
from isotherm.forecast.settings import Target
from isotherm.jobs.climate_questions import ClimateReportConfig, run_climate_reports
from isotherm.jobs.forecast_files import run_forecast_from_files
from isotherm.jobs.report_batches import (
    RawInputPaths,
    run_positional_reports,
    run_typed_reports,
)
from isotherm.plans import ingest, storage
from isotherm.plans.catalog import PLANS, get_reference_sql
from isotherm.sources import tables
from isotherm.sources.files import read_numbered_lines
from tests import networks
from tests.networks import EXPECTED_REPORTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    snapshot_files,
    write_files,
    write_network,
)

HEADER = "station;day;time;amount;flag"


@pytest.fixture
def raw(tmp_path):
    return RawInputPaths(
        write_files(
            tmp_path / "t",
            a=networks.SAMPLE_TEMPERATURES,
            b=["", "1;yesterday;06:00:00;5;G"],
        ),
        write_files(tmp_path / "p", a=[HEADER, *networks.SAMPLE_PRECIPITATION]),
        write_files(tmp_path / "r", a=[*networks.SAMPLE_REGION, "S3;Norra"]),
    )


def read_output_lines(output_dir):
    return [
        line
        for file in list_data_files(output_dir)
        for line in file.read_text().splitlines()
    ]


def assert_matches_expected_report(output_dir, name, *, ordered=False):
    """Assert that the text files in the directory match the hand-computed report."""

    def parse_field(text):
        for numeric_type in (int, float):
            try:
                return numeric_type(text)
            except ValueError:
                continue
        return text or None

    assert_same_rows(
        [map(parse_field, line.split(";")) for line in read_output_lines(output_dir)],
        EXPECTED_REPORTS[name],
        ordered=ordered,
    )


def test_positional_batch_writes_expected_reports(spark, raw, tmp_path):
    batch = run_positional_reports(spark, raw, str(tmp_path / "out"))
    assert batch.skipped_lines == {"temperatures": 2, "precipitation": 1, "region": 1}
    reports = {
        "extremes": ("yearly_extremes_stacked", 78.9),
        "warm_counts": ("monthly_count_at_least", 7.0),
        "station_means": ("station_month_mean_all", 100.45),
        "hot_or_wet": ("hot_or_wet_days", 349.0),
        "region_precip": ("region_station_precip_by_label", 195.0),
    }
    expected = [
        (subdir, len(EXPECTED_REPORTS[name]), total)
        for subdir, (name, total) in reports.items()
    ]
    assert_same_rows(batch.summary, expected)
    for subdir, (name, _) in reports.items():
        assert len(list_data_files(tmp_path / "out" / subdir)) == 1
        assert_matches_expected_report(tmp_path / "out" / subdir, name)
    extremes = [
        float(line.split(";")[-1])
        for line in read_output_lines(tmp_path / "out/extremes")
    ]
    assert extremes == sorted(extremes, reverse=True)


def test_line_without_valid_station_id_counts_only_in_network_wide_reports(
    spark, raw, tmp_path
):
    readings_path = write_files(tmp_path / "nameless", a=["S1;2013-02-30;noon;26"])
    batch = run_positional_reports(
        spark,
        RawInputPaths(readings_path, readings_path, raw.region),
        str(tmp_path / "out"),
    )
    assert batch.lines_without_station == {"temperatures": 1, "precipitation": 1}
    assert_same_rows(
        batch.summary.filter("n_rows > 0"),
        [("extremes", 2, 52.0), ("warm_counts", 1, 1.0)],
    )


def test_typed_batch_writes_expected_reports(spark, raw, tmp_path):
    summary = run_typed_reports(spark, raw, str(tmp_path / "out")).collect()
    assert len(summary) == len(list_data_files(tmp_path / "out")) == 7
    for name, n_rows in summary:
        assert n_rows == len(EXPECTED_REPORTS[name])
        assert len(list_data_files(tmp_path / "out" / name)) == 1
        assert_matches_expected_report(
            tmp_path / "out" / name, name, ordered=name.startswith("station_year")
        )


@pytest.mark.parametrize("run", [run_positional_reports, run_typed_reports])
def test_batches_fail_if_output_directory_exists(spark, raw, tmp_path, run):
    snapshot = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError):
        run(spark, raw, str(tmp_path))
    assert snapshot_files(tmp_path) == snapshot


def test_forecast_files_list_hours_in_order(spark, tmp_path):
    readings_path = write_files(
        tmp_path / "t",
        a=networks.SAMPLE_TEMPERATURES,
        b=["", "1;2;3", "9;2001-01-01;06:00:00;5"],
    )
    stations_path = write_files(
        tmp_path / "s", a=["1;Old site;2;0;0", *networks.SAMPLE_STATIONS]
    )
    forecast = run_forecast_from_files(
        spark, readings_path, stations_path, str(tmp_path / "out")
    )
    assert (forecast.n_malformed, forecast.n_unknown_station) == (1, 1)
    for kernel_index, kernel in enumerate(("sum", "product")):
        actual = [
            line.split(";") for line in read_output_lines(tmp_path / "out" / kernel)
        ]
        expected = [
            (hour, predictions[kernel_index])
            for hour, predictions in networks.EXPECTED_FORECASTS.items()
        ]
        assert_same_rows(
            [(int(hour), float(value)) for hour, value in actual],
            expected,
            tolerance=1e-6,
            ordered=True,
        )
    with pytest.raises(FileExistsError):
        run_forecast_from_files(
            spark, readings_path, stations_path, str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("1;2;3", "malformed"), ("9;2001-01-01;06:00:00;5", "register")],
)
def test_strict_forecast_rejects_invalid_input_without_writing_output(
    spark, tmp_path, line, complaint
):
    readings_path = write_files(tmp_path / "t", a=[*networks.SAMPLE_TEMPERATURES, line])
    stations_path = write_files(tmp_path / "s", a=networks.SAMPLE_STATIONS)
    with pytest.raises(RejectedInputError, match=complaint):
        run_forecast_from_files(
            spark, readings_path, stations_path, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_forecast_files_list_requested_hours_without_history(spark, raw, tmp_path):
    target = Target(day=date(1900, 1, 1), hours=(12, 6))
    run_forecast_from_files(
        spark, raw.temperatures, raw.region, str(tmp_path / "out"), target
    )
    assert read_output_lines(tmp_path / "out/sum") == ["12;", "6;"]


def test_climate_reports_resume_after_interruption_without_rewriting_completed_reports(
    spark, hand_dir, tmp_path
):
    def interrupt_on_third_report(name, report_df):
        assert_same_rows(report_df, EXPECTED_REPORTS[name])
        if name == "monthly_warm_stations":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_climate_reports(
            spark, hand_dir, str(tmp_path), before_publishing=interrupt_on_third_report
        )
    assert [subdir.name for subdir in list_data_files(tmp_path)] == [
        "monthly_warm_readings",
        "yearly_extremes",
    ]
    # Simulate the staging files left behind by a killed run.
    write_files(tmp_path / "_work-killed/staged", half=["1950;1"])
    snapshot = snapshot_files(tmp_path)

    with pytest.raises(ValueError, match="other settings"):
        run_climate_reports(
            spark, hand_dir, str(tmp_path), ClimateReportConfig(warm_c=20)
        )
    summary = run_climate_reports(spark, hand_dir, str(tmp_path)).collect()
    assert snapshot.items() <= snapshot_files(tmp_path).items()
    assert len(summary) == 6
    for name, run_no, n_rows in summary:
        assert run_no == (
            1 if name in ("yearly_extremes", "monthly_warm_readings") else 2
        )
        assert n_rows == len(EXPECTED_REPORTS[name])
        assert_matches_expected_report(
            tmp_path / name, name, ordered=not name.startswith("monthly")
        )


def test_climate_reports_from_shared_aggregate_match_standalone_reports(
    spark, awkward_dir
):
    station_months_df = ClimateReportConfig().station_months(
        tables.temperatures(spark, awkward_dir)
    )
    other_inputs = tables.precipitation(spark, awkward_dir), tables.region(
        spark, awkward_dir
    )
    for name, report_df in (
        ClimateReportConfig().reports(station_months_df, *other_inputs).items()
    ):
        assert_matches_sql(report_df, get_reference_sql(PLANS[name]), awkward_dir)


def test_validation_accepts_or_rejects_every_line_once(spark, awkward_dir, tmp_path):
    ingest.validate_reading_files(spark, awkward_dir, output=str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert quarantine_df.select("reason").distinct().count() == 6
    for measure in ("temperature", "precipitation"):
        lines_df = tables.read_table(spark, awkward_dir, f"{measure}_lines")
        valid_df = spark.read.parquet(str(tmp_path / "out" / measure))
        assert valid_df.count() == valid_df.drop("quality").dropna().distinct().count()
        rejected_df = quarantine_df.filter(quarantine_df.measure == measure).select(
            *lines_df.columns
        )
        assert_same_rows(rejected_df, lines_df.join(valid_df, "line_id", "left_anti"))


def test_readings_from_unknown_stations_are_quarantined(
    spark, awkward_dir, hand_dir, tmp_path
):
    with pytest.raises(RejectedInputError):
        storage.readings_with_coordinates(
            spark, awkward_dir, output=str(tmp_path / "unknown"), strict=True
        )
    assert {
        row.station_id
        for row in spark.read.parquet(str(tmp_path / "unknown")).collect()
    } == {6, None}
    assert storage.readings_with_coordinates(spark, hand_dir, strict=True).count() == 9


def test_exported_file_is_independent_of_input_order(spark, tmp_path):
    readings = networks.make_edge_case_network()["temperature_readings"]
    readings += [(50, "1980-01-01", "00:00:00", zero, "G") for zero in (-0.0, 0.0)]
    contents = set()
    for index, rows in enumerate(
        [readings, readings[::-1], random.Random(1).sample(readings, len(readings))]
    ):
        data_dir = write_network(tmp_path / f"in{index}", temperature_readings=rows)
        storage.export_report_file(
            spark, data_dir, output=str(tmp_path / f"out{index}")
        )
        (file,) = list_data_files(tmp_path / f"out{index}")
        contents.add(file.read_bytes())
    assert len(contents) == 1
