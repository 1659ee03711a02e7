"""Store intermediate results in the shared ``spark.checkpoint.dir`` folder so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from isotherm.filesystem import FileSystem
from isotherm.sinks.writers import partitioned_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="isotherm-"))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if given; otherwise generate and log a unique path under the checkpoint folder."""
    if not folder:
        folder = generate_unique_path(spark, prefix)
        logger.info("writing %s to %s", prefix, folder)
    return folder


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` and truncate its lineage, so that the result is neither recomputed nor lost."""
    get_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def checkpoint_and_reset_stats(table: DataFrame) -> DataFrame:
    """Materialise ``table`` like :func:`checkpoint` and reset its size statistics, for use in iterative self-joins.

    A checkpoint keeps the optimizer's size estimate, and a join multiplies estimates. The number of digits would
    double in every iteration until planning stalls. A Parquet round trip resets the estimate to the actual size.
    """
    folder = generate_unique_path(table.sparkSession, "pass")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def shared_table(
    table: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialise a large intermediate table as Parquet for reuse across jobs, and delete it on exit.

    Unlike a cache, the copy survives executor loss, and each job reads only the columns it needs. A job that filters
    on ``partition_by``, a low-cardinality column, also benefits from partition pruning.
    """
    spark = table.sparkSession
    checkpoint_folder = get_checkpoint_folder(spark)
    writer = partitioned_writer(table, partition_by) if partition_by else table.write
    with FileSystem(spark, checkpoint_folder).temporary_folder(
        checkpoint_folder
    ) as folder:
        writer.parquet(f"{folder}/rows")
        yield spark.read.schema(table.schema).parquet(f"{folder}/rows")
