"""Streaming jobs for the delivery feed, which contains late messages, duplicates and corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.calendar import SECONDS_PER_HOUR, year_of
from isotherm.operators.deliveries import READING_KEY, get_latest_messages
from isotherm.operators.readings import filter_valid_dates, filter_with_station_id
from isotherm.operators.summaries import STATION_DAY_KEY
from isotherm.streaming.base import StreamJob, pruning_filter
from isotherm.workspace import shared_table


class DailyTemperature(StreamJob):
    """Maintain the temperature count, min, max and mean per station and day, using each reading's latest value.

    A minimum cannot be retracted, so a corrected day is recomputed from the latest message for each reading. The
    query is stateless. Messages are appended to the ``messages`` table, partitioned by year and sorted by date, and
    each micro-batch reads back only the affected days. Storing a duplicate message does not change the result.
    """

    SCHEMA = "station_id bigint, obs_date date, n_readings bigint, min_temp_c double, max_temp_c double, mean_temp_c double"
    KEYS = ("obs_date", "station_id")

    def start(self, deliveries: DataFrame) -> StreamingQuery:
        return self._run(deliveries, "append", self._summarise_touched_days)

    def _summarise_touched_days(self, deliveries: DataFrame) -> None:
        messages_path = f"{self._folder}/messages"
        with shared_table(
            filter_valid_dates(get_latest_messages(deliveries))
            .drop("quality")
            .select("*", year_of())
        ) as batch:
            sorted_batch = batch.hint("rebalance", "year").sortWithinPartitions(
                "year", "obs_date"
            )
            sorted_batch.write.mode("append").partitionBy("year").parquet(messages_path)

            stored_messages = self._spark.read.schema(batch.schema).parquet(
                messages_path
            )
            pruned_messages = stored_messages.filter(
                pruning_filter(batch, "year") & pruning_filter(batch, "obs_date")
            )
            affected_messages = pruned_messages.join(
                batch.select(*STATION_DAY_KEY).distinct(),
                list(STATION_DAY_KEY),
                "left_semi",
            )
            latest_readings = affected_messages.groupBy(*READING_KEY).agg(
                F.max_by("temp_c", "message_id").alias("temp_c")
            )
            daily_stats = latest_readings.groupBy(*STATION_DAY_KEY).agg(
                F.count("temp_c").alias("n_readings"),
                F.min("temp_c").alias("min_temp_c"),
                F.max("temp_c").alias("max_temp_c"),
                F.avg("temp_c").alias("mean_temp_c"),
            )
            self.table.upsert(daily_stats)


class StationSilences(StreamJob):
    """Detect gaps during which no messages were received from a station.

    A gap of a day or more cannot fall within one calendar day, so the state holds only each station's first and last
    receipt time per day. A late message extends or adds such an interval, which can split a gap.
    """

    SCHEMA = (
        "station_id bigint, day date, first_at timestamp_ntz, last_at timestamp_ntz"
    )
    KEYS = ("station_id", "day")

    def start(self, deliveries: DataFrame) -> StreamingQuery:
        by_station_day = filter_with_station_id(deliveries).groupBy(
            "station_id", F.col("received_at").cast("date").alias("day")
        )
        intervals = by_station_day.agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        return self._run_upserts(intervals)

    def result(self, min_hours: float = 36) -> DataFrame:
        """Return completed gaps longer than ``min_hours``, with ``silent_from``, ``silent_to`` and ``silent_hours``."""
        if min_hours < 24:
            raise ValueError("silences shorter than a day are not tracked")
        previous_last_at = F.lag("last_at").over(
            Window.partitionBy("station_id").orderBy("day")
        )
        gap_seconds = (
            (F.col("silent_to") - F.col("silent_from"))
            .cast("decimal(20, 6)")
            .cast("double")
        )
        return (
            self.table.read()
            .select(
                "station_id",
                previous_last_at.alias("silent_from"),
                F.col("first_at").alias("silent_to"),
            )
            .withColumn("silent_hours", gap_seconds / SECONDS_PER_HOUR)
            .filter(F.col("silent_hours") > min_hours)
        )
