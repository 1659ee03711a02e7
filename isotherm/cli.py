"""Run the plans, batch jobs and streams from a shell or through ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from isotherm.errors import RejectedInputError
from isotherm.forecast.evaluation import load_bandwidths
from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.functions.calendar import Period
from isotherm.jobs.climate_questions import ClimateReportConfig, run_climate_reports
from isotherm.jobs.forecast_files import run_forecast_from_files
from isotherm.jobs.publication import QualityControlConfig, publish_temperatures
from isotherm.jobs.report_batches import (
    RawInputPaths,
    run_positional_reports,
    run_typed_reports,
)
from isotherm.jobs.validation import validate_lines
from isotherm.plans.catalog import PLANS
from isotherm.session import get_or_create_session
from isotherm.sinks.folders import raise_if_exists, write_table
from isotherm.sinks.text import write_single_file
from isotherm.sources import tables
from isotherm.sources.files import read_numbered_lines, stream_lines
from isotherm.streaming import feed, reports
from isotherm.streaming.base import CATCH_UP_AND_STOP, CONTINUALLY
from isotherm.streaming.forecast import ForecastRefresh
from isotherm.streaming.loader import TemperatureLoader

# Maps each stream name to (job class, streaming source tables, static tables).
_STREAMING_JOBS = {
    "load-temperatures": (TemperatureLoader, ["temperature_lines"], []),
    "yearly-extremes": (reports.YearlyExtremes, ["temperature_readings"], []),
    "monthly-warm-counts": (reports.MonthlyWarmCounts, ["temperature_readings"], []),
    "region-monthly-precip": (
        reports.RegionMonthlyPrecip,
        ["precipitation_readings"],
        ["region_stations"],
    ),
    "hot-day-precip": (
        reports.HotDayPrecip,
        ["temperature_readings", "precipitation_readings"],
        [],
    ),
    "daily-temperature": (feed.DailyTemperature, ["temperature_deliveries"], []),
    "station-silences": (feed.StationSilences, ["temperature_deliveries"], []),
    "forecast-refresh": (ForecastRefresh, ["temperature_readings"], ["stations"]),
}


class _UsageError(Exception):
    pass


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    try:
        options.action(
            get_or_create_session(f"isotherm {options.command}", options.cores), options
        )
    except _UsageError as error:
        parser.error(str(error))
    except (AnalysisException, FileExistsError, RejectedInputError) as error:
        print(f"isotherm: {error}", file=sys.stderr)
        return 1
    return 0


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = PLANS[options.plan]
    plan_kwargs = {
        name: getattr(options, name)
        for name in ("output", "strict", "year")
        if name in options
    }
    for name in plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        raise _UsageError(f"{options.plan} does not take --{name}")
    if options.parquet or options.text:
        raise_if_exists(spark, options.parquet or options.text)
    result = plan(spark, options.data, **plan_kwargs)
    if options.parquet:
        write_table(result, options.parquet)
    elif options.text:
        write_single_file(result, options.text)
    else:
        result.show(options.show, truncate=False)


def _run_positional_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = RawInputPaths(options.temperatures, options.precipitation, options.region)
    run_positional_reports(spark, inputs, options.output).summary.show(truncate=False)


def _run_typed_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = RawInputPaths(options.temperatures, options.precipitation, options.region)
    run_typed_reports(
        spark, inputs, options.output, precipitation_header=options.header
    ).show(truncate=False)


def _run_validation(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = (
        read_numbered_lines(spark, path)
        for path in (options.temperatures, options.precipitation)
    )
    quarantine = validate_lines(*lines, options.output, strict=options.strict)
    quarantine.groupBy("measure", "reason").count().orderBy("measure", "reason").show()


def _run_publication(spark: SparkSession, options: argparse.Namespace) -> None:
    config = QualityControlConfig(tuple(options.flags), options.jump, options.reach)
    publish_temperatures(
        tables.temperatures(spark, options.data), options.output, config
    ).show()


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    try:
        target = Target(
            options.latitude, options.longitude, options.day, tuple(options.hours)
        )
        bandwidths = (
            load_bandwidths(spark, options.tuned)
            if options.tuned
            else Bandwidths(*options.bandwidths)
        )
    except ValueError as error:
        raise _UsageError(error) from error
    paths = options.temperatures, options.stations, options.output
    run_forecast_from_files(
        spark, *paths, target, bandwidths, strict=options.strict
    ).hourly.show(24)


def _run_questions(spark: SparkSession, options: argparse.Namespace) -> None:
    periods = (
        Period.years(*years)
        for years in (options.climate_years, options.means_years, options.region_years)
    )
    config = ClimateReportConfig(
        *periods, options.warm, tuple(options.hot_band), tuple(options.wet_band)
    )
    run_climate_reports(spark, options.data, options.output, config).show(
        truncate=False
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, source_tables, static_tables = _STREAMING_JOBS[options.stream]
    if len(options.landing) != len(source_tables):
        raise _UsageError(
            f"{options.stream} needs a landing folder for each of: {', '.join(source_tables)}"
        )
    if static_tables and not options.data:
        raise _UsageError(
            f"{options.stream} needs --data, for: {', '.join(static_tables)}"
        )
    streams = [
        (
            stream_lines(spark, path)
            if job_class is TemperatureLoader
            else tables.stream_table(spark, path, name)
        )
        for path, name in zip(options.landing, source_tables)
    ]
    job = job_class(
        spark, options.output, CATCH_UP_AND_STOP if options.catch_up else CONTINUALLY
    )
    job.start(
        *streams,
        *(tables.read_table(spark, options.data, name) for name in static_tables),
    ).awaitTermination()
    job.result().show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isotherm", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured master",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="list the plans")

    def add_command(
        name: str, handler, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    run = add_command(
        "run",
        _run_plan,
        "run a plan on a folder of tables, and show or store its result",
        "data",
    )
    run.add_argument("plan", choices=PLANS, metavar="PLAN")
    plan_group = run.add_argument_group(
        "for the plans that take them", argument_default=argparse.SUPPRESS
    )
    plan_group.add_argument(
        "--output",
        metavar="PATH",
        help="where the plan keeps the tables, files or model it writes",
    )
    plan_group.add_argument(
        "--strict",
        action="store_true",
        help="fail on input that the plan would set aside",
    )
    plan_group.add_argument("--year", type=int, help="reload only this year")
    sink_group = run.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="print this many rows (default: 30)",
    )
    sink_group.add_argument(
        "--parquet",
        metavar="PATH",
        help="store the result as Parquet in this new folder",
    )
    sink_group.add_argument(
        "--text",
        metavar="PATH",
        help="store the result as one text file in this new folder",
    )

    report_args = ("temperatures", "precipitation", "region", "output")
    add_command(
        "positional-reports",
        _run_positional_reports,
        "write five reports from raw files read by position",
        *report_args,
    )
    typed = add_command(
        "typed-reports",
        _run_typed_reports,
        "write seven reports from raw files read with types",
        *report_args,
    )
    typed.add_argument(
        "--no-header",
        dest="header",
        action="store_false",
        help="precipitation files have no header",
    )

    summary = (
        "store the good lines of raw files as typed tables, and quarantine the rest"
    )
    validate = add_command(
        "validate", _run_validation, summary, "temperatures", "precipitation", "output"
    )
    validate.add_argument(
        "--strict",
        action="store_true",
        help="store no readings if any line is rejected",
    )

    summary = "publish the temperatures that pass quality control, with daily and monthly tables"
    publish = add_command("publish", _run_publication, summary, "data", "output")
    defaults = QualityControlConfig()
    publish.add_argument(
        "--flags",
        nargs="+",
        default=defaults.accepted_flags,
        help="the accepted quality flags",
    )
    publish.add_argument(
        "--jump",
        type=float,
        default=defaults.jump_c,
        metavar="DEGREES",
        help="a spike jumps further",
    )
    publish.add_argument(
        "--reach",
        type=int,
        default=defaults.reach_hours,
        metavar="HOURS",
        help="neighbours lie within",
    )

    forecast = add_command(
        "forecast",
        _run_forecast,
        "forecast from raw files",
        "temperatures",
        "stations",
        "output",
    )
    forecast.add_argument("--latitude", type=float, default=DEFAULT_TARGET.latitude)
    forecast.add_argument("--longitude", type=float, default=DEFAULT_TARGET.longitude)
    forecast.add_argument("--day", type=date.fromisoformat, default=DEFAULT_TARGET.day)
    forecast.add_argument("--hours", type=int, nargs="+", default=DEFAULT_TARGET.hours)
    forecast.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed readings and unknown stations",
    )
    bandwidth_group = forecast.add_mutually_exclusive_group()
    defaults = astuple(DEFAULT_BANDWIDTHS)
    bandwidth_group.add_argument(
        "--bandwidths",
        type=float,
        nargs=3,
        default=defaults,
        metavar=("KM", "DAYS", "HOURS"),
    )
    bandwidth_group.add_argument(
        "--tuned",
        metavar="PATH",
        help="use the bandwidths that forecast_bandwidth_search saved",
    )

    questions = add_command(
        "questions",
        _run_questions,
        "write or resume the six climate reports",
        "data",
        "output",
    )
    defaults = ClimateReportConfig()
    range_kwargs = {"nargs": 2, "metavar": ("FROM", "TO")}
    for name in ("climate", "means", "region"):
        period = getattr(defaults, f"{name}_period")
        questions.add_argument(
            f"--{name}-years",
            type=int,
            default=(period.first.year, period.last.year),
            **range_kwargs,
        )
    questions.add_argument(
        "--warm", type=float, default=defaults.warm_c, metavar="DEGREES"
    )
    questions.add_argument(
        "--hot-band", type=float, default=defaults.hot_band_c, **range_kwargs
    )
    questions.add_argument(
        "--wet-band", type=float, default=defaults.wet_band_mm, **range_kwargs
    )

    stream = add_command(
        "stream",
        _run_stream,
        "keep a result current as files land; rerun to resume",
        "output",
    )
    stream.add_argument("stream", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--landing",
        nargs="+",
        required=True,
        metavar="PATH",
        help="one folder per input stream",
    )
    stream.add_argument(
        "--data",
        metavar="PATH",
        help="the folder of tables, for the register or the region",
    )
    stream.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once everything that has landed is processed",
    )
    return parser
