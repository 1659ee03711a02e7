"""Spark session setup for the command line and single-machine runs.

The library works with any session; these settings only tune performance and resource usage.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    # Recording the Python call site of every column expression slows down plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch of reports or an iterative job generates more classes than the default codegen cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Lets Spark clean up an iterative job's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Some streams retain state per station and day indefinitely, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lets a file of a few megabytes be split across all cores.
    "spark.sql.files.openCostInBytes": "256k",
}


def get_or_create_session(
    app_name: str = "isotherm",
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in local mode with ``cores`` threads, or on the ``spark-submit`` master if omitted."""
    builder = SparkSession.builder.appName(app_name).config(map=_COMMON_CONFIG)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=_LOCAL_CONFIG)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
