"""Upsert a feed of new and corrected temperatures into the raw readings.

Readings are keyed by station, date and time. The message with the highest id takes precedence, regardless of arrival
time and even if its value is null, so the result does not depend on delivery order or batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import key_error_reason
from isotherm.operators.summaries import STATION_DAY_KEY

READING_KEY = ["station_id", "obs_date", "obs_time"]
MESSAGE_SCHEMA = "station_id bigint, obs_date string, obs_time string, temp_c double, quality string, message_id bigint"


def get_latest_messages(deliveries: DataFrame) -> DataFrame:
    """Return the latest message for each valid reading key, with non-finite ``temp_c`` set to null."""
    return (
        deliveries.filter(key_error_reason().isNull())
        .groupBy(*READING_KEY)
        .agg(
            F.max_by(fields.finite_or_null("temp_c"), "message_id").alias("temp_c"),
            F.max_by("quality", "message_id").alias("quality"),
            F.max("message_id").alias("message_id"),
        )
    )


def filter_unapplied_messages(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Filter the latest ``messages`` to those newer than any already applied to the same key in ``readings``."""
    if "message_id" not in readings.columns:
        return messages
    applied = readings.filter(F.isnotnull("message_id")).select(
        *READING_KEY, F.col("message_id").alias("applied_id")
    )
    joined = messages.join(applied, READING_KEY, "left")
    return joined.filter("applied_id IS NULL OR applied_id < message_id").drop(
        "applied_id"
    )


def upsert_messages(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert each message, replacing all rows with the same key. Rows with null or invalid keys are preserved."""
    unchanged = lookup_join(
        readings,
        messages.select(*READING_KEY),
        READING_KEY,
        "left_anti",
        sieve_by=STATION_DAY_KEY,
    )
    return unchanged.unionByName(messages, allowMissingColumns=True)
