"""Precipitation reports for the stations of one region. The region filter is applied before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import Period, month_of, year_of
from isotherm.functions.fields import finite_or_null
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import date_or_null, parse_date_labels, filter_finite
from isotherm.operators.stations import filter_by_region
from isotherm.operators.summaries import compute_monthly_totals
from isotherm.reports.defaults import REGION_PERIOD


def region_monthly_precip(
    precipitation: DataFrame, region: DataFrame, period: Period = REGION_PERIOD
) -> DataFrame:
    """Return monthly precipitation totals averaged over the region's reporting stations, latest month first."""
    totals = compute_monthly_totals(filter_by_region(precipitation, region), period)
    return (
        mean_of_station_totals(totals)
        .drop("n_stations")
        .orderBy(F.desc("year"), F.desc("month"))
    )


def mean_of_station_totals(totals: DataFrame) -> DataFrame:
    """Return the station count and mean total per month, given one total per station and month."""
    return totals.groupBy("year", "month").agg(
        F.count("*").alias("n_stations"),
        F.avg("precip_mm").alias("mean_total_precip_mm"),
    )


def region_station_precip_by_label(
    precipitation: DataFrame, region: DataFrame
) -> DataFrame:
    """Return the mean reading of each station in the region per ``yyyy-MM`` label, over all years."""
    readings = parse_date_labels(
        filter_finite(filter_by_region(precipitation, region), "precip_mm")
    )
    return readings.groupBy("station_id", "year_month").agg(
        F.avg("precip_mm").alias("mean_precip_mm")
    )


def region_station_month_precip(
    precipitation: DataFrame, region: DataFrame
) -> DataFrame:
    """Return the station's mean reading per month for every entry in ``region``.

    Readings without a valid date are grouped under a null year and month. A station listed twice gets duplicate output
    rows. These are exploded after the aggregation, so duplicates in ``region`` never cause join fan-out.
    """
    listing_counts = region.groupBy("station_id").agg(F.count("*").alias("n_listed"))
    obs_date = date_or_null(precipitation)
    return (
        lookup_join(precipitation, listing_counts, ["station_id"])
        .groupBy("station_id", year_of(obs_date), month_of(obs_date), "n_listed")
        .agg(F.avg(finite_or_null("precip_mm")).alias("mean_precip_mm"))
        .withColumn("listing", F.explode(F.sequence(F.lit(1), "n_listed")))
        .drop("n_listed", "listing")
    )
