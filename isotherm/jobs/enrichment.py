"""Enrich readings with station coordinates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.errors import RejectedInputError
from isotherm.operators.joins import lookup_join
from isotherm.operators.stations import get_station_coordinates
from isotherm.sinks.folders import write_table

logger = logging.getLogger(__name__)


def attach_coordinates(
    readings: DataFrame,
    station_register: DataFrame,
    unmatched_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return readings from registered stations with their current ``latitude`` and ``longitude`` (null if not finite).

    Unmatched readings are written to the new directory ``unmatched_path``. With ``strict``, they also raise an error.
    """
    joined_df = lookup_join(
        readings,
        get_station_coordinates(station_register).withColumn("known", F.lit(True)),
        ["station_id"],
        "left",
    )
    n_unmatched = write_table(
        joined_df.filter(F.isnull("known")).select(*readings.columns), unmatched_path
    ).count()
    if n_unmatched:
        message = f"{n_unmatched} readings come from stations that are not in the register; see {unmatched_path}"
        if strict:
            raise RejectedInputError(message)
        logger.warning(message)
    return joined_df.filter("known").drop("known")
