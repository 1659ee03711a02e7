"""Test that the CLI forwards its options and maps errors to exit codes."""

import pytest

from isotherm.cli import main
from isotherm.plans.catalog import PLANS
from tests import networks
from tests.support import list_data_files, write_files, write_rows


@pytest.fixture
def run(spark, tmp_path, hand_dir, capsys):
    """Provide a CLI runner that expands the ``{tmp}`` and ``{data}`` paths and returns the exit code and output."""
    write_files(
        tmp_path,
        t=networks.SAMPLE_TEMPERATURES,
        p=networks.SAMPLE_PRECIPITATION,
        s=networks.SAMPLE_STATIONS,
    )

    def run_command(command):
        exit_code = main(command.format(tmp=tmp_path, data=hand_dir).split())
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_plans_command_lists_all_plans(run):
    exit_code, output = run("plans")
    assert exit_code == 0
    assert [line.split()[0] for line in output.splitlines()] == list(PLANS)


def test_run_writes_result_and_fails_if_output_exists(run, tmp_path):
    command = "run yearly_extremes --data {data} --text {tmp}/out"
    assert run(command)[0] == 0
    assert (
        tmp_path / "out/report.csv"
    ).read_text() == "2013;-3.1;31.0\n1950;12.0;12.0\n2014;10.5;10.5\n"
    exit_code, output = run(command)
    assert exit_code == 1
    assert "already exists" in output


def test_missing_table_error_includes_path(run):
    exit_code, output = run("run yearly_extremes --data {tmp}/nowhere")
    assert exit_code == 1
    assert "nowhere/temperature_readings.parquet" in output


@pytest.mark.parametrize(
    "line",
    [
        "run yearly_extremes --data {data} --strict",
        "forecast --temperatures {tmp}/t.csv --stations {tmp}/s.csv --output {tmp}/out --bandwidths 0 1 1",
        "stream hot-day-precip --landing {tmp} --output {tmp}/out",
        "stream forecast-refresh --landing {tmp} --output {tmp}/out",
    ],
)
def test_invalid_options_are_usage_errors(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


@pytest.mark.parametrize(
    ("command", "n_reports"),
    [("positional-reports", 5), ("typed-reports --no-header", 7)],
)
def test_report_batches(run, tmp_path, command, n_reports):
    run(
        command
        + " --temperatures {tmp}/t.csv --precipitation {tmp}/p.csv --region {tmp}/s.csv --output {tmp}/out"
    )
    assert len(list_data_files(tmp_path / "out")) == n_reports


def test_validation(run):
    command = "validate --temperatures {tmp}/t.csv --precipitation {tmp}/s.csv --output {tmp}/out"
    exit_code, output = run(command)
    assert exit_code == 0
    assert "|precipitation|bad_date|    3|" in output
    assert run(command + "-strict --strict")[0] == 1


def test_archive_loads_single_year(run, tmp_path):
    run(
        "run archive_readings_by_year --data {data} --output {tmp}/archive --year 1992 --text {tmp}/out"
    )
    assert (
        tmp_path / "out/report.csv"
    ).read_text() == "precipitation;1992;1;1;1992-12-31;1992-12-31;5.0;5.0\n"


def test_forecast(run, tmp_path):
    run(
        "forecast --temperatures {tmp}/t.csv --stations {tmp}/s.csv --output {tmp}/out --day 1950-01-01 --hours 12"
    )
    hour, temp_c = (tmp_path / "out/product/report.csv").read_text().split(";")
    assert (int(hour), float(temp_c)) == pytest.approx((12, 11.0))


def test_questions(run, tmp_path):
    run(
        "questions --data {data} --output {tmp}/out --climate-years 2013 2013 --warm 26"
    )
    assert [
        file.read_text()
        for file in list_data_files(tmp_path / "out/monthly_warm_readings")
    ] == ["2013;7;2\n"]


def test_stream_catch_up_processes_existing_files(run, tmp_path):
    write_rows(
        tmp_path / "in/a.parquet",
        "precipitation_readings",
        networks.make_sample_network()["precipitation_readings"],
    )
    _, output = run(
        "stream region-monthly-precip --landing {tmp}/in --data {data} --output {tmp}/out --catch-up"
    )
    assert "135.0" in output


@pytest.mark.parametrize(("flags", "anything_kept"), [("G Y", True), ("X", False)])
def test_publish_filters_by_quality_flags(spark, run, tmp_path, flags, anything_kept):
    assert run("publish --data {data} --output {tmp}/out --flags " + flags)[0] == 0
    assert [path.name for path in list_data_files(tmp_path / "out")] == [
        "daily",
        "monthly",
        "quarantine",
        "readings",
    ]
    assert spark.read.parquet(f"{tmp_path}/out/readings").isEmpty() != anything_kept
