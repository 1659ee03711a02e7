"""Write partitioned output without buffering all rows in memory."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open Parquet writer uses 1-2 MB of memory, in addition to its buffer of compressed rows.
_MAX_OPEN_FILES = 64


def partitioned_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return ``df.write.partitionBy(*partition_cols)``, with tasks streaming rows to one open file per partition.

    By default, a task first sorts all its uncompressed rows by partition. With concurrent writers, it sorts only the
    rows remaining after it reaches the open file limit. The setting is session-scoped, so the write uses a cloned
    session.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        OPEN_FILES_SETTING, spark.conf.get(OPEN_FILES_SETTING, str(_MAX_OPEN_FILES))
    )
    cloned_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session._jsparkSession, df._jdf.logicalPlan()
    )
    return DataFrame(cloned_jdf, cloned_session).write.partitionBy(*partition_cols)
