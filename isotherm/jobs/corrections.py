"""Incrementally update stored temperatures and monthly means from deliveries of new and corrected readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.functions.calendar import month_of, year_of
from isotherm.operators.deliveries import (
    MESSAGE_SCHEMA,
    READING_KEY,
    upsert_messages,
    get_latest_messages,
    filter_unapplied_messages,
)
from isotherm.operators.joins import fits_broadcast, lookup_join
from isotherm.operators.readings import (
    key_error_reason,
    parse_date_labels,
    filter_valid_readings,
)
from isotherm.operators.summaries import STATION_DAY_KEY, monthly_means
from isotherm.sinks.tables import KeyedTable, PartitionedTable
from isotherm.sources.tables import SCHEMAS
from isotherm.workspace import checkpoint

_STATION_MONTH_KEYS = ["station_id", "year", "month"]
# Smaller differences between means are floating-point error caused by summation order.
_MEAN_TOLERANCE_C = 1e-10


class Corrections(KeyedTable):
    """Table holding the latest delivered message for each reading."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGE_SCHEMA, READING_KEY)

    def add(self, messages: DataFrame) -> None:
        """Upsert the ``messages`` that are newer than the stored ones, skipping the write if there are none.

        Expects only the latest message for each reading.
        """
        new_messages = checkpoint(filter_unapplied_messages(messages, self.read()))
        if not new_messages.isEmpty():
            self.upsert(new_messages)


class TemperatureStore:
    """Raw temperature archive under ``path``, partitioned by year, with a ``quarantine`` for rejected messages.

    Deliveries are stored separately as ``corrections`` (merge-on-read), so a merge writes about as much data as was
    delivered. A year is compacted only once its corrections reach both ``fold_rows`` and ``fold_share`` times its
    reading count. Readings without a valid date are stored under year 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_share: float = 0.2,
        fold_rows: int = 1_000_000,
    ):
        schema = f"{SCHEMAS['temperature_readings']}, message_id bigint, year int"
        self.readings = PartitionedTable(spark, f"{path}/readings", schema, ["year"])
        self.corrections = Corrections(spark, f"{path}/corrections")
        quarantine_schema = f"{SCHEMAS['temperature_deliveries']}, reason string"
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", quarantine_schema, ["message_id"]
        )
        self._fold_share = fold_share
        self._fold_rows = fold_rows

    def create(self, temperatures: DataFrame) -> None:
        """Run the initial load of the archive."""
        if self.readings.exists():
            raise FileExistsError(
                "the store exists, and creating it again would undo the merged deliveries"
            )
        columns = {
            "temp_c": fields.finite_or_null("temp_c"),
            "message_id": F.lit(None).cast("bigint"),
        }
        self.readings.replace_all(_with_year(temperatures.withColumns(columns)))

    def merge(self, deliveries: DataFrame) -> None:
        """Apply ``deliveries`` as a single batch.

        The merge is idempotent: applied messages are ignored, so an interrupted or completed merge is safe to rerun.
        """
        self.quarantine.upsert(
            deliveries.withColumn("reason", key_error_reason())
            .dropna(subset="reason")
            .distinct()
        )
        self.corrections.add(
            filter_unapplied_messages(
                get_latest_messages(deliveries), self.readings.read()
            )
        )
        self._fold(self._crowded_years())

    def read(self) -> DataFrame:
        """Return all readings with corrections applied. ``message_id`` is null for rows no delivery has upserted."""
        return upsert_messages(
            self.readings.read().drop("year"), self.corrections.read()
        )

    def _crowded_years(self) -> list[int]:
        corrections_per_year = (
            _with_year(self.corrections.read()).groupBy("year").count()
        )
        correction_counts = dict(
            corrections_per_year.filter(F.col("count") >= self._fold_rows).collect()
        )
        reading_counts = dict(
            self.readings.read()
            .filter(F.col("year").isin(*correction_counts))
            .groupBy("year")
            .count()
            .collect()
        )
        return [
            year
            for year, n in correction_counts.items()
            if n >= self._fold_share * reading_counts.get(year, 0)
        ]

    def _fold(self, years: list[int]) -> None:
        """Compact the corrections for ``years`` into the readings table.

        If interrupted between the two writes, the corrections are applied twice, which is harmless.
        """
        if not years:
            return
        corrections = _with_year(self.corrections.read())
        should_compact = F.col("year").isin(years)
        compacted_df = upsert_messages(
            self.readings.read().filter(should_compact),
            corrections.filter(should_compact),
        )
        self.readings.replace_partitions(compacted_df, [(year,) for year in years])
        self.corrections.replace_all(corrections.filter(~should_compact))


class MonthlyMeansStore:
    """Stores ``n_readings`` and ``mean_temp_c`` per station and month under ``path``, with the applied corrections."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "station_id bigint, year int, month int, n_readings bigint, mean_temp_c double"
        self.means = KeyedTable(spark, path, schema, _STATION_MONTH_KEYS)
        self.corrections = Corrections(spark, f"{path}/corrections")

    def create(self, temperatures: DataFrame) -> None:
        self.means.replace_all(monthly_means(temperatures))

    def refresh(self, temperatures: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Recompute the station-months affected by ``deliveries``, upsert changes, and return old and new aggregates.

        Old aggregates come from ``temperatures``. New aggregates have these deliveries and all earlier ones applied.
        """
        messages = checkpoint(get_latest_messages(deliveries))
        self.corrections.add(messages)
        affected_keys = checkpoint(
            parse_date_labels(messages)
            .select(*_STATION_MONTH_KEYS, "year_month")
            .distinct()
        )
        # Filtering to the affected months only saves work if it does not shuffle the archive.
        if fits_broadcast(affected_keys):
            with_year_month = temperatures.withColumn(
                "year_month", F.substring("obs_date", 1, 7)
            )
            temperatures = with_year_month.join(
                F.broadcast(affected_keys), ["station_id", "year_month"], "left_semi"
            )
        monthly_stats = _old_and_new_means(
            temperatures,
            filter_unapplied_messages(self.corrections.read(), temperatures),
        )
        affected_stats = affected_keys.drop("year_month").join(
            monthly_stats, _STATION_MONTH_KEYS, "left"
        )
        changes = checkpoint(affected_stats.fillna(0, ["old_n", "new_n"]))

        comparison_df = changes.join(self.means.read(), _STATION_MONTH_KEYS, "left")
        stale_df = comparison_df.filter(
            f"new_n <> zeroifnull(n_readings) OR abs(new_mean_c - mean_temp_c) > {_MEAN_TOLERANCE_C}"
        )
        if not stale_df.isEmpty():
            self.means.upsert(
                stale_df.selectExpr(
                    *_STATION_MONTH_KEYS,
                    "new_n AS n_readings",
                    "new_mean_c AS mean_temp_c",
                )
            )
        return changes

    def read(self) -> DataFrame:
        """Return the current means, excluding months whose values have all been retracted."""
        return self.means.read().filter(F.col("n_readings") > 0)


def _old_and_new_means(temperatures: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the count and mean per station-month before and after applying ``messages``.

    Readings from days without messages are aggregated without being shuffled for the join.
    """
    replaced_keys = messages.select(*READING_KEY, F.lit(False).alias("in_new"))
    values_df = temperatures.select(*READING_KEY, "temp_c")
    archived_df = lookup_join(
        values_df, replaced_keys, READING_KEY, "left", sieve_by=STATION_DAY_KEY
    )
    updates_df = messages.select(*READING_KEY, "temp_c", F.lit(False).alias("in_old"))
    readings = filter_valid_readings(
        archived_df.unionByName(updates_df, allowMissingColumns=True).fillna(True)
    )
    agg_exprs = (
        F.expr(f"{agg_func}(temp_c) FILTER (WHERE in_{version}) AS {version}_{suffix}")
        for version in ("old", "new")
        for agg_func, suffix in (("count", "n"), ("avg", "mean_c"))
    )
    return readings.groupBy("station_id", year_of(), month_of()).agg(*agg_exprs)


def _with_year(readings: DataFrame) -> DataFrame:
    return readings.withColumn("year", F.zeroifnull(F.year(fields.to_date("obs_date"))))
