"""Window operations over station time series that avoid loading a station's entire series into one partition."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.calendar import SECONDS_PER_DAY
from isotherm.operators.partitioning import repartition_by_size

BLOCK_SECONDS = 32 * SECONDS_PER_DAY


def split_into_time_blocks(
    df: DataFrame, lookback_seconds: int, lookahead_seconds: int
) -> DataFrame:
    """Partition rows into overlapping time blocks by ``station_id`` and ``moment`` (epoch seconds).

    Rows up to ``lookback_seconds`` before and ``lookahead_seconds`` after a block are replicated into it, so
    :func:`block_window` covers that range for every row the block owns. Filter on ``owned`` after applying the
    window to drop the replicas. This limits skew by splitting each station into about twelve blocks per year, and
    lets parallelism scale with the size of the archive.
    """
    epoch_seconds = F.col("moment")
    if lookback_seconds == lookahead_seconds == 0:
        # With no overlap, the block ID can be derived from the timestamp, so keep it out of the shuffle.
        return _add_owned_flag(
            repartition_by_size(df, "station_id", _block_id(epoch_seconds)).withColumn(
                "block", _block_id(epoch_seconds)
            )
        )
    blocks = df.withColumn(
        "block",
        F.explode(
            F.sequence(
                _block_id(epoch_seconds - lookahead_seconds),
                _block_id(epoch_seconds + lookback_seconds),
            )
        ),
    )
    return _add_owned_flag(repartition_by_size(blocks, "station_id", "block"))


def aggregate_in_time_blocks(
    readings: DataFrame,
    lookback_seconds: int,
    lookahead_seconds: int,
    *aggregates: Column,
) -> DataFrame:
    """Apply :func:`split_into_time_blocks` and aggregate per timestamp. Later windows reuse the same shuffle."""
    blocks = split_into_time_blocks(readings, lookback_seconds, lookahead_seconds)
    return _add_owned_flag(
        blocks.groupBy("station_id", "block", "moment").agg(*aggregates)
    )


def block_window(*, reverse: bool = False) -> WindowSpec:
    """Return a window partitioned by station and time block, ordered by timestamp (descending if ``reverse``)."""
    return Window.partitionBy("station_id", "block").orderBy(
        F.desc("moment") if reverse else F.asc("moment")
    )


def previous_known(column: str) -> Column:
    """Return the previous non-null value of ``column`` within the block."""
    return F.expr(f"lag(`{column}`) IGNORE NULLS").over(block_window())


def next_known(column: str) -> Column:
    """Return the block's next non-null value. Avoids a second sort and, unlike an unbounded frame, runs in O(n)."""
    return F.expr(f"lead(`{column}`) IGNORE NULLS").over(block_window())


def _block_id(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / BLOCK_SECONDS)


def _add_owned_flag(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("owned", F.col("block") == _block_id(F.col("moment")))
