"""Generate reports from raw station files. Each report is one text file in a subdirectory named after it."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs.parallel import run_together
from isotherm.reports import heat_and_rain, precipitation, temperature
from isotherm.sinks.folders import publishing, raise_if_exists
from isotherm.sinks.text import read_report, write_single_file
from isotherm.sources import files, layouts
from isotherm.workspace import shared_table

logger = logging.getLogger(__name__)

_KEY_COLUMNS = {"station_id", "obs_date", "year", "month", "year_month", "kind"}


@dataclass(frozen=True)
class RawInputPaths:
    """Paths to the three inputs. Each can be a file, a directory or a glob."""

    temperatures: str
    precipitation: str
    region: str


@dataclass(frozen=True)
class PositionalBatchResult:
    """Batch metrics. ``summary`` holds each ``report``'s ``n_rows`` and a control ``total`` of its measures.

    For each input, ``skipped_lines`` counts unusable lines and ``lines_without_station`` counts lines that only
    network-wide reports can use.
    """

    summary: DataFrame
    skipped_lines: dict[str, int]
    lines_without_station: dict[str, int]


def run_positional_reports(
    spark: SparkSession, inputs: RawInputPaths, output: str
) -> PositionalBatchResult:
    """Parse fields by position and write five reports to the new directory ``output``.

    Dates are treated as strings and only need to match the date format. Lines without such a date or without a
    numeric value are skipped and counted, which also removes headers.
    """
    raise_if_exists(spark, output)
    temperature_df, temperature_metrics = _read_valid_readings(
        spark, inputs.temperatures, "temp_c"
    )
    precip_df, precip_metrics = _read_valid_readings(
        spark, inputs.precipitation, "precip_mm"
    )
    region = layouts.parse_lines(
        files.read_lines(spark, inputs.region), layouts.STATION_IDS
    )
    with shared_table(temperature_df) as temperature_df, shared_table(
        precip_df
    ) as precip_df:
        reports = {
            "extremes": temperature.yearly_extremes_stacked(temperature_df),
            "warm_counts": temperature.monthly_count_at_least(temperature_df),
            "station_means": temperature.station_month_mean_all(temperature_df),
            "hot_or_wet": heat_and_rain.hot_or_wet_days(temperature_df, precip_df),
            "region_precip": precipitation.region_station_precip_by_label(
                precip_df, region
            ),
        }
        published_reports = _write_reports_atomically(spark, reports, output)
    counts = {
        "temperatures": temperature_metrics.get,
        "precipitation": precip_metrics.get,
    }
    skipped, no_station = (
        {name: counts[name][metric] for name in counts}
        for metric in ("skipped", "no_station")
    )
    skipped["region"] = region.filter(F.isnull("station_id")).count()
    if any([*skipped.values(), *no_station.values()]):
        logger.warning(
            "skipped lines: %s; further lines without a station: %s",
            skipped,
            no_station,
        )
    return PositionalBatchResult(
        summarise_reports(published_reports), skipped, no_station
    )


def run_typed_reports(
    spark: SparkSession,
    inputs: RawInputPaths,
    output: str,
    *,
    precipitation_header: bool = True,
) -> DataFrame:
    """Write seven reports from typed readings to the new directory ``output``, and return ``n_rows`` per ``report``.

    Malformed fields become null, and each report does its own null handling. The temperature and precipitation files
    are parsed once.
    """
    raise_if_exists(spark, output)
    unused_columns = ("obs_sec", "quality")
    temperature_df = files.read_temperatures(spark, inputs.temperatures).drop(
        *unused_columns
    )
    precip_df = files.read_precipitation(
        spark, inputs.precipitation, header=precipitation_header
    ).drop(*unused_columns)
    region = files.read_station_list(spark, inputs.region)
    with shared_table(temperature_df) as temperature_df, shared_table(
        precip_df
    ) as precip_df:
        reports = {
            "station_year_max": temperature.station_year_max(temperature_df),
            "station_year_min": temperature.station_year_min(temperature_df),
            "monthly_count_above": temperature.monthly_count_above(temperature_df),
            "monthly_distinct_values": temperature.monthly_distinct_values(
                temperature_df
            ),
            "station_month_mean_warm": temperature.station_month_mean_warm(
                temperature_df
            ),
            "hot_day_precip": heat_and_rain.hot_day_precip(temperature_df, precip_df),
            "region_station_month_precip": precipitation.region_station_month_precip(
                precip_df, region
            ),
        }
        return summarise_reports(
            _write_reports_atomically(spark, reports, output)
        ).drop("total")


def summarise_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and the ``total`` of all non-key columns for each ``report``."""

    def summarise_report(name: str, report: DataFrame) -> DataFrame:
        sums = (
            F.zeroifnull(F.sum(column))
            for column in report.columns
            if column not in _KEY_COLUMNS
        )
        return report.agg(F.lit(name), F.count("*"), sum(sums, F.lit(0.0))).toDF(
            "report", "n_rows", "total"
        )

    return reduce(
        DataFrame.unionByName,
        (summarise_report(name, report) for name, report in reports.items()),
    )


def _read_valid_readings(
    spark: SparkSession, path: str, value_column: str
) -> tuple[DataFrame, Observation]:
    """Read lines that have a date label and a value, counting skipped lines in the same pass."""
    readings = layouts.parse_lines(
        files.read_lines(spark, path), layouts.labelled_reading_layout(value_column)
    )
    is_valid = F.isnotnull("obs_date") & F.isnotnull(value_column)
    metrics = Observation()
    skipped = F.count_if(~is_valid)
    no_station = F.count_if(is_valid & F.isnull("station_id"))
    return (
        readings.observe(
            metrics, skipped.alias("skipped"), no_station.alias("no_station")
        ).filter(is_valid),
        metrics,
    )


def _write_reports_atomically(
    spark: SparkSession, reports: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently, publish them atomically, and return DataFrames that read the output files."""
    with publishing(spark, output) as staging_dir:
        run_together(
            spark,
            (
                partial(write_single_file, reports[name], f"{staging_dir}/{name}")
                for name in reports
            ),
        )
    return {
        name: read_report(spark, f"{output}/{name}", report.schema)
        for name, report in reports.items()
    }
