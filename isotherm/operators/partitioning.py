"""Control parallelism where the optimizer cannot estimate the downstream workload."""

from math import ceil

from pyspark.sql import Column, DataFrame

BYTES_PER_TASK_SETTING = "spark.isotherm.storedBytesPerTask"

# About 1.4 million readings in Parquet, which take a few hundred megabytes once they are grouped and sorted.
_BYTES_PER_TASK = 4 * 1024 * 1024
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before a step with high row fan-out.

    Adaptive query execution sizes partitions by their input and would run such a step in a single task.
    """
    spark = df.sparkSession
    # Under dynamic allocation, only a few cores may have been allocated so far.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def repartition_by_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a large DataFrame by ``keys``, scaling the partition count with source size to bound task size.

    Adaptive query execution never exceeds the session's shuffle partition count, and coalesces by compressed size,
    which for readings is a small fraction of their in-memory size. Sources of unknown size fall back to that count.
    """
    spark = df.sparkSession
    source_bytes = _estimate_source_bytes(df)
    if source_bytes is None:
        return repartition_across_cores(df, *keys)
    bytes_per_task = int(spark.conf.get(BYTES_PER_TASK_SETTING, str(_BYTES_PER_TASK)))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, ceil(source_bytes / bytes_per_task)),
        *keys
    )


def _estimate_source_bytes(df: DataFrame) -> int | None:
    """Return the total source size from Spark's file listing statistics, or None if unknown. No rows are read."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    # A checkpoint or a cache inherits its plan's size estimate, which is far too large after a join.
    if any(source.nodeName() != "LogicalRelation" for source in sources):
        return None
    total_bytes = sum(int(str(source.stats().sizeInBytes())) for source in sources)
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None
