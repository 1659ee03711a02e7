"""Create small DataFrames from local values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job summary.

    Arrow data is embedded in the query plan, so Spark knows its size and starts no Python workers to read it.
    """
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, map(list, columns)))), struct
    )
