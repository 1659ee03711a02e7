"""Publish output folders atomically."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isotherm.filesystem import FileSystem


def raise_if_exists(spark: SparkSession, folder: str) -> None:
    if FileSystem(spark, folder).exists(folder):
        raise FileExistsError(f"{folder} already exists")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``folder``, and rename it to ``folder`` if the block succeeds.

    Like Spark's default committer, this relies on a file system that renames folders atomically.
    """
    raise_if_exists(spark, folder)
    fs = FileSystem(spark, folder)
    with fs.temporary_folder(fs.parent(folder)) as temp_dir:
        yield f"{temp_dir}/staged"
        fs.rename(f"{temp_dir}/staged", folder)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Atomically write ``rows`` as Parquet to the new ``folder``, and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    with publishing(spark, folder) as staging_dir:
        rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(folder)
