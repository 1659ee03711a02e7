"""Run quality control on the temperature archive, publish valid readings and quarantine all rejected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds_to_date_and_time,
    epoch_seconds_to_date,
    to_epoch_seconds,
    month_of,
    year_of,
)
from isotherm.functions.expressions import with_pushdown_barrier
from isotherm.jobs.parallel import run_together
from isotherm.operators.summaries import STATION_DAY_KEY
from isotherm.operators.timeline import (
    split_into_time_blocks,
    next_known,
    previous_known,
)
from isotherm.quality.audit import APPROVED_FLAG
from isotherm.quality.series import is_spike
from isotherm.sinks.folders import publishing
from isotherm.workspace import shared_table

REJECTION_REASONS = ("malformed", "unapproved", "conflict", "repeat", "spike")

_OUTCOME_KEPT = "kept"
_OUTCOME_DAILY_SUMMARY = "day"
_DAILY_AGGREGATIONS = {
    "n_kept": F.count,
    "min_temp_c": F.min,
    "max_temp_c": F.max,
    "mean_temp_c": F.avg,
}


@dataclass(frozen=True)
class QualityControlConfig:
    """Accepted quality flags and spike detection thresholds.

    A spike is more than ``jump_c`` above both neighbours or below both, with both neighbours within ``reach_hours``.
    """

    accepted_flags: Sequence[str] = (APPROVED_FLAG,)
    jump_c: float = 8.0
    reach_hours: int = 12


def publish_temperatures(
    temperatures: DataFrame,
    output: str,
    config: QualityControlConfig = QualityControlConfig(),
) -> DataFrame:
    """Atomically publish four tables to the new directory ``output`` and return the monthly summary.

    * ``readings``: accepted readings with typed columns.
    * ``quarantine``: raw rejected rows, each with the first applicable reason in :data:`REJECTION_REASONS`.
    * ``daily``: minimum, maximum and mean accepted temperature per station and day.
    * ``monthly``: rejection counts by reason and accepted-reading statistics per station and month, null keys included.
    """
    spark = temperatures.sparkSession
    validated_df = _validate_rows(temperatures, config)
    outcome = F.col("outcome")
    series_df = _append_daily_summaries(
        _flag_time_series_issues(validated_df.filter(outcome == _OUTCOME_KEPT), config)
    )
    # Partition by outcome so that each output table scans only the rows it needs.
    with publishing(spark, output) as staging_dir, shared_table(
        series_df, partition_by="outcome"
    ) as classified_df:
        combined_df = validated_df.unionByName(
            _restore_raw_fields(classified_df), allowMissingColumns=True
        )
        tables = {
            "readings": classified_df.filter(outcome == _OUTCOME_KEPT).select(
                *STATION_DAY_KEY, "obs_sec", "temp_c", "quality"
            ),
            "quarantine": combined_df.filter(
                outcome.isin(*REJECTION_REASONS)
            ).selectExpr(
                "station_id",
                "date_text AS obs_date",
                "obs_time",
                "temp_c",
                "quality",
                "outcome AS reason",
            ),
            "daily": classified_df.filter(outcome == _OUTCOME_DAILY_SUMMARY).select(
                *STATION_DAY_KEY, *_DAILY_AGGREGATIONS
            ),
        }
        run_together(
            spark,
            (
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ),
        )

        def read_staged_table(name: str) -> DataFrame:
            return spark.read.schema(tables[name].schema).parquet(
                f"{staging_dir}/{name}"
            )

        monthly_df = _build_monthly_summary(
            read_staged_table("quarantine"), read_staged_table("daily")
        )
        monthly_df.write.parquet(f"{staging_dir}/monthly")
    return spark.read.schema(monthly_df.schema).parquet(f"{output}/monthly")


def _validate_rows(temperatures: DataFrame, config: QualityControlConfig) -> DataFrame:
    """Parse dates and times and set ``outcome`` from row-level checks, without dropping any rows."""
    parsed_df = (
        temperatures.withColumn("date_text", F.col("obs_date"))
        .withColumn("obs_date", with_pushdown_barrier(fields.to_date("date_text")))
        .withColumn(
            "obs_sec", with_pushdown_barrier(fields.to_second_of_day("obs_time"))
        )
    )
    has_valid_key = F.expr(
        "station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_sec IS NOT NULL"
    )
    flag_outcome = F.when(
        F.col("quality").isin(*config.accepted_flags), _OUTCOME_KEPT
    ).otherwise("unapproved")
    return parsed_df.withColumn(
        "outcome",
        F.when(has_valid_key & fields.is_finite("temp_c"), flag_outcome).otherwise(
            "malformed"
        ),
    )


def _flag_time_series_issues(
    readings: DataFrame, config: QualityControlConfig
) -> DataFrame:
    """Flag conflicts, duplicates and spikes using a single shuffle into time blocks.

    Date and time are encoded as epoch seconds in the ``moment`` column.
    """
    max_gap_seconds = config.reach_hours * SECONDS_PER_HOUR
    timestamped_df = readings.withColumn(
        "moment", to_epoch_seconds(F.col("obs_date"), F.col("obs_sec"))
    )
    blocks = split_into_time_blocks(
        timestamped_df.select("station_id", "moment", "temp_c", "quality"),
        max_gap_seconds,
        max_gap_seconds,
    )

    timestamp_window = Window.partitionBy("station_id", "block", "moment").orderBy(
        "quality"
    )
    full_timestamp_window = timestamp_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_outcome = (
        F.when(
            F.min("temp_c").over(full_timestamp_window)
            < F.max("temp_c").over(full_timestamp_window),
            "conflict",
        )
        .when(F.row_number().over(timestamp_window) > 1, "repeat")
        .otherwise(_OUTCOME_KEPT)
    )
    # Null out rejected rows so that neighbour lookups skip them.
    is_accepted = F.col("outcome") == _OUTCOME_KEPT
    accepted_columns = {
        "remaining_at": F.when(is_accepted, F.col("moment")),
        "remaining_c": F.when(is_accepted, F.col("temp_c")),
    }

    def get_neighbour_temp(find_non_null: Callable[[str], Column]) -> Column:
        return F.when(
            F.abs(find_non_null("remaining_at") - F.col("moment")) <= max_gap_seconds,
            find_non_null("remaining_c"),
        )

    flagged_df = blocks.withColumn("outcome", dedup_outcome).withColumns(
        accepted_columns
    )
    with_neighbours = flagged_df.withColumns(
        {
            "previous_c": get_neighbour_temp(previous_known),
            "next_c": get_neighbour_temp(next_known),
        }
    )
    outcome = F.when(is_accepted & is_spike(config.jump_c), "spike").otherwise(
        F.col("outcome")
    )
    return with_neighbours.filter("owned").select(
        *blocks.drop("owned").columns, outcome.alias("outcome")
    )


def _append_daily_summaries(blocks: DataFrame) -> DataFrame:
    """Append a summary row for each station-day with accepted readings.

    A day never spans two blocks, so no additional shuffle is needed.
    """
    dated_df = blocks.withColumn("obs_date", epoch_seconds_to_date(F.col("moment")))
    day_window = Window.partitionBy("station_id", "block", "obs_date").orderBy("moment")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    accepted_temp_c = F.when(F.col("outcome") == _OUTCOME_KEPT, F.col("temp_c"))
    agg_exprs = {
        name: agg_func(accepted_temp_c).over(full_day_window)
        for name, agg_func in _DAILY_AGGREGATIONS.items()
    }
    with_daily_stats = dated_df.withColumns(
        {"place": F.row_number().over(day_window), **agg_exprs}
    )

    should_emit_summary = (F.col("place") == 1) & (F.col("n_kept") > 0)
    outcomes = F.when(
        should_emit_summary, F.array("outcome", F.lit(_OUTCOME_DAILY_SUMMARY))
    ).otherwise(F.array("outcome"))
    is_summary = F.col("outcome") == _OUTCOME_DAILY_SUMMARY
    return with_daily_stats.withColumn("outcome", F.explode(outcomes)).select(
        *STATION_DAY_KEY,
        F.when(~is_summary, F.pmod("moment", F.lit(SECONDS_PER_DAY)).cast("int")).alias(
            "obs_sec"
        ),
        *(
            F.when(~is_summary, F.col(name)).alias(name)
            for name in ("temp_c", "quality")
        ),
        *(F.when(is_summary, F.col(name)).alias(name) for name in agg_exprs),
        "outcome",
    )


def _restore_raw_fields(readings: DataFrame) -> DataFrame:
    """Rebuild the raw date and time strings. This is lossless because each valid value has only one representation."""
    obs_date, obs_time = epoch_seconds_to_date_and_time(
        to_epoch_seconds(F.col("obs_date"), F.col("obs_sec"))
    )
    return readings.withColumns(
        {"date_text": obs_date.cast("string"), "obs_time": obs_time}
    )


def _build_monthly_summary(quarantine_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    rejected_df = quarantine_df.withColumn("obs_date", fields.to_date("obs_date"))
    combined_df = rejected_df.unionByName(daily_df, allowMissingColumns=True)
    return combined_df.groupBy("station_id", year_of(), month_of()).agg(
        *(
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in REJECTION_REASONS
        ),
        F.coalesce(F.sum("n_kept"), F.lit(0)).alias("n_kept"),
        F.count("mean_temp_c").alias("n_days"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.avg("mean_temp_c").alias("mean_temp_c"),
    )
