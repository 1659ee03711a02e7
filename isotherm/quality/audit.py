"""Data quality audits for invalid, missing and duplicate readings in the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.functions.calendar import epoch_seconds_to_date_and_time
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import (
    parse_timestamps,
    union_measures,
    filter_valid_readings,
)
from isotherm.operators.stations import get_latest_entries
from isotherm.operators.timeline import split_into_time_blocks

APPROVED_FLAG = "G"


def audit_stations(
    temperatures: DataFrame, precipitation: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count the raw readings that fail each quality check, per measure and station. The counts may overlap.

    A reading is out of service if its date is outside the service period of the station's latest register entry.
    A period bound that does not start with a valid date is ignored.
    """
    bound_cols = ("readings_from", "readings_to")
    for col_name in bound_cols:
        stations = stations.withColumn(
            col_name, F.substring(col_name, 1, 10)
        ).withColumn(col_name, fields.to_date(col_name))
    service_periods = get_latest_entries(stations, *bound_cols).withColumn(
        "listed", F.lit(True)
    )
    readings = union_measures(temperatures, precipitation).withColumn(
        "obs_date", fields.to_date("obs_date")
    )
    obs_date, n_rows = F.col("obs_date"), F.count("*")
    return (
        lookup_join(readings, service_periods, ["station_id"], "left")
        .groupBy("measure", "station_id", F.isnotnull("listed").alias("registered"))
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - F.count(obs_date)).alias("n_bad_date"),
            (n_rows - F.count_if(fields.is_time("obs_time"))).alias("n_bad_time"),
            (n_rows - F.count_if(fields.is_finite("value"))).alias("n_no_value"),
            (n_rows - F.count_if(F.col("quality") == APPROVED_FLAG)).alias(
                "n_unapproved"
            ),
            F.count_if(
                (obs_date < F.col("readings_from")) | (obs_date > F.col("readings_to"))
            ).alias("n_out_of_service"),
        )
    )


def find_missing_months(temperatures: DataFrame) -> DataFrame:
    """Return each gap of consecutive months without a temperature between a station's first and last reported month."""
    reported_months = filter_valid_readings(temperatures).select(
        "station_id", F.trunc("obs_date", "month").alias("month")
    )
    previous_month = F.lag("month").over(
        Window.partitionBy("station_id").orderBy("month")
    )
    return (
        reported_months.distinct()
        .withColumn("previous", previous_month)
        .select(
            "station_id",
            F.add_months("previous", 1).alias("first_missing"),
            F.add_months("month", -1).alias("last_missing"),
            F.expr(
                "(year(month) - year(previous)) * 12 + month(month) - month(previous) - 1"
            ).alias("n_months"),
        )
        .filter(F.col("n_months") > 0)
    )


def duplicate_readings(temperatures: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return the timestamps a station reported more than once. ``n_values`` above 1 indicates conflicting values.

    Nearly every timestamp is unique, so map-side aggregation would only widen the shuffled rows. Instead, a narrow
    projection is counted within time blocks, and values are collected only for the duplicate groups, which are small.
    """
    readings = parse_timestamps(union_measures(temperatures, precipitation))
    is_temperature = (F.col("measure") == "temperature").alias("is_temperature")
    # Shuffle data compresses best when the columns that change with every reading are adjacent.
    projected = readings.select(is_temperature, "value", "moment", "station_id")
    # Sorting is fastest with a high-cardinality leading key.
    duplicate_key = "moment", "station_id", "block", "is_temperature"
    counted = split_into_time_blocks(projected, 0, 0).withColumn(
        "n", F.count("*").over(Window.partitionBy(*duplicate_key))
    )
    aggregations = {
        "n_rows": F.count("*"),
        # Adding 0 normalises -0.0 to 0.0.
        "n_values": F.size(F.collect_set(F.col("value") + 0.0)).cast("bigint"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    measure = (
        F.when(F.col("is_temperature"), "temperature")
        .otherwise("precipitation")
        .alias("measure")
    )
    return (
        counted.filter(F.col("n") > 1)
        .withColumn("value", fields.finite_or_null("value"))
        .groupBy(*duplicate_key)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            measure,
            "station_id",
            *epoch_seconds_to_date_and_time(F.col("moment")),
            *aggregations
        )
    )
