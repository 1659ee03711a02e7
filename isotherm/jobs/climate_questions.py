"""Generate the six standard climate reports in a resumable batch job."""

import json
import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.filesystem import FileSystem
from isotherm.functions.calendar import Period, date_literal, month_of, year_of
from isotherm.functions.expressions import with_pushdown_barrier
from isotherm.jobs.report_batches import summarise_reports
from isotherm.operators.readings import (
    date_or_null,
    filter_with_station_id,
    filter_finite,
)
from isotherm.reports import defaults, heat_and_rain, precipitation
from isotherm.sinks.folders import publishing
from isotherm.sinks.text import read_report, write_part_files
from isotherm.sources import tables
from isotherm.workspace import shared_table

logger = logging.getLogger(__name__)

_RUNS_DIR = "_runs"
_RUN_MARKER_FILE = "_WRITTEN_BY_RUN"
_LAST_TEMPERATURE_REPORT = "station_extremes_in_bands"


@dataclass(frozen=True)
class ClimateReportConfig:
    climate_period: Period = defaults.CLIMATE_PERIOD
    means_period: Period = defaults.MEANS_PERIOD
    region_period: Period = defaults.REGION_PERIOD
    warm_c: float = defaults.WARM_C
    hot_band_c: tuple[float, float] = defaults.HOT_BAND_C
    wet_band_mm: tuple[float, float] = defaults.WET_BAND_MM

    def station_months(self, temperatures: DataFrame) -> DataFrame:
        """Compute the station-month aggregates for all reports in one scan. Null stations and months are kept."""

        def in_period(period: Period) -> Column:
            return F.col("obs_date").between(
                date_literal(period.first), date_literal(period.last)
            )

        readings = filter_finite(temperatures).withColumn(
            "obs_date", with_pushdown_barrier(date_or_null(temperatures))
        )
        period_flags = in_period(self.climate_period).alias("for_climate"), in_period(
            self.means_period
        ).alias("for_means")
        return readings.groupBy("station_id", year_of(), month_of(), *period_flags).agg(
            F.min("temp_c").alias("low"),
            F.max("temp_c").alias("high"),
            F.avg("temp_c").alias("mean_temp_c"),
            F.count_if(F.col("temp_c") > self.warm_c).alias("n_warm"),
        )

    def reports(
        self, station_months: DataFrame, precip_df: DataFrame, region: DataFrame
    ) -> dict[str, DataFrame]:
        """Build the reports in write order. Each matches the report of the same name in :mod:`isotherm.reports`."""
        climate_df = station_months.filter("for_climate")
        month_keys = ["year", "month"]
        yearly_df = climate_df.groupBy("year").agg(
            F.min("low").alias("min_temp_c"), F.max("high").alias("max_temp_c")
        )
        warm_df = climate_df.filter("n_warm > 0")
        means_df = (
            filter_with_station_id(station_months)
            .filter("for_means")
            .select(*month_keys, "station_id", "mean_temp_c")
        )
        max_temp_df = station_months.withColumnRenamed("high", "temp_c")
        bands = (self.hot_band_c, self.wet_band_mm)
        return {
            "yearly_extremes": yearly_df.orderBy(F.desc("max_temp_c"), "year"),
            "monthly_warm_readings": warm_df.groupBy(*month_keys).agg(
                F.sum("n_warm").alias("n_readings")
            ),
            "monthly_warm_stations": filter_with_station_id(warm_df)
            .groupBy(*month_keys)
            .agg(F.count("*").alias("n_stations")),
            "station_month_mean": means_df.orderBy(
                F.desc("mean_temp_c"), *month_keys, "station_id"
            ),
            _LAST_TEMPERATURE_REPORT: heat_and_rain.station_extremes_in_bands(
                max_temp_df, precip_df, *bands
            ),
            "region_monthly_precip": precipitation.region_monthly_precip(
                precip_df, region, self.region_period
            ),
        }


def run_climate_reports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    config: ClimateReportConfig = ClimateReportConfig(),
    before_publishing: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Write the reports missing from ``output``, and return ``run_no`` and ``n_rows`` for every ``report``.

    Each report directory is published atomically, so a rerun skips exactly the completed reports. Resuming with a
    different config or input path raises, since the reports would be inconsistent. The ``before_publishing`` hook
    receives each report's name and staged rows, and can raise to abort the run.
    """
    fs = FileSystem(spark, output)
    run_no = _register_run(fs, output, {"data_dir": data_dir, **asdict(config)})
    precip_df = tables.precipitation(spark, data_dir)
    region = tables.region(spark, data_dir)
    maybe_materialise = (
        nullcontext
        if fs.exists(f"{output}/{_LAST_TEMPERATURE_REPORT}")
        else shared_table
    )
    published_reports, run_no_by_report = {}, {}
    with maybe_materialise(
        config.station_months(tables.temperatures(spark, data_dir))
    ) as station_months:
        for name, report in config.reports(station_months, precip_df, region).items():
            report_dir = f"{output}/{name}"
            if fs.exists(f"{report_dir}/{_RUN_MARKER_FILE}"):
                logger.info("keeping the finished report %s", name)
            else:
                with publishing(spark, report_dir) as staging_dir:
                    write_part_files(report, staging_dir)
                    if before_publishing:
                        before_publishing(
                            name, read_report(spark, staging_dir, report.schema)
                        )
                    fs.write_text(f"{staging_dir}/{_RUN_MARKER_FILE}", str(run_no))
            published_reports[name] = read_report(spark, report_dir, report.schema)
            run_no_by_report[name] = int(
                fs.read_text(f"{report_dir}/{_RUN_MARKER_FILE}")
            )

    run_no_map = F.create_map(
        *map(F.lit, chain.from_iterable(run_no_by_report.items()))
    )
    return summarise_reports(published_reports).select(
        "report", run_no_map[F.col("report")].alias("run_no"), "n_rows"
    )


def _register_run(fs: FileSystem, output: str, settings: dict) -> int:
    """Record a run's settings and return its 1-based run number."""
    settings_json = json.dumps(settings, default=str)
    previous_runs = fs.names(f"{output}/{_RUNS_DIR}", "run-")
    if previous_runs and json.loads(
        fs.read_text(f"{output}/{_RUNS_DIR}/{previous_runs[0]}")
    ) != json.loads(settings_json):
        raise ValueError(
            f"{output} was started with other settings; give this batch a new folder"
        )
    run_no = len(previous_runs) + 1
    fs.write_text(f"{output}/{_RUNS_DIR}/run-{run_no}.json", settings_json)
    return run_no
