"""Archive temperature and precipitation readings in one typed table, partitioned by measure and year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.jobs.parallel import run_together
from isotherm.operators.readings import (
    filter_valid_dates,
    filter_with_station_id,
    key_error_reason,
    filter_finite,
    union_measures,
    filter_valid_times,
)
from isotherm.sinks.tables import PartitionedTable

MEASURES = ("temperature", "precipitation")


class ReadingsArchive:
    """The ``readings`` and ``quarantine`` tables under ``path``. Every loaded row is written to exactly one of them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.readings = PartitionedTable(
            spark,
            f"{path}/readings",
            "station_id bigint, obs_date date, obs_sec int, value double, quality string, measure string, year int",
            ["measure", "year"],
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{path}/quarantine",
            "station_id bigint, obs_date string, obs_time string, value double, quality string, reason string, "
            "measure string",
            ["measure"],
        )

    def load(self, temperatures: DataFrame, precipitation: DataFrame) -> None:
        """Overwrite the entire archive with the given readings as reported."""
        raw_readings = union_measures(temperatures, precipitation)
        write_valid = partial(
            self.readings.replace_all, _get_valid_readings(raw_readings)
        )
        run_together(
            self._spark,
            [
                write_valid,
                partial(
                    self.quarantine.replace_all, _get_rejected_readings(raw_readings)
                ),
            ],
        )

    def reload_year(
        self, temperatures: DataFrame, precipitation: DataFrame, year: int
    ) -> None:
        """Overwrite the data for ``year`` with the given readings from that year. Other years are unchanged."""
        in_year = F.col("obs_date").startswith(f"{year:04d}-")
        raw_readings = union_measures(temperatures, precipitation).filter(in_year)
        self.readings.replace_partitions(
            _get_valid_readings(raw_readings), [(measure, year) for measure in MEASURES]
        )
        other_year_rejects = self.quarantine.read().filter(
            F.isnull("obs_date") | ~in_year
        )
        self.quarantine.replace_all(
            other_year_rejects.unionByName(_get_rejected_readings(raw_readings))
        )

    def contents(self) -> DataFrame:
        """Return row counts, station counts, and date and value ranges per measure and year."""
        return (
            self.readings.read()
            .groupBy("measure", "year")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("station_id").alias("n_stations"),
                F.min("obs_date").alias("first_date"),
                F.max("obs_date").alias("last_date"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )


def _get_valid_readings(raw_readings: DataFrame) -> DataFrame:
    return filter_valid_times(
        filter_valid_dates(filter_with_station_id(filter_finite(raw_readings, "value")))
    ).withColumn("year", F.year("obs_date"))


def _get_rejected_readings(raw_readings: DataFrame) -> DataFrame:
    reason = F.coalesce(
        key_error_reason(), F.when(fields.finite_or_null("value").isNull(), "bad_value")
    )
    return raw_readings.withColumn("reason", reason).filter(F.isnotnull("reason"))
