"""Read raw UTF-8 station files. ``path`` is a file, a folder or a glob; large files are read in parallel splits.

Spark's CSV reader is not used for these: it trims numbers, honours quotes, and treats the first non-blank line as
the header, whereas a station file's header is always its first line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.operators.joins import lookup_join
from isotherm.sources import layouts
from isotherm.sources.layouts import Layout, parse_lines, drop_blank_lines
from isotherm.workspace import checkpoint

# For files up to the default split size, all lines go through the window that drops the header.
_SMALL_FILE_BYTES = 128 * 1024 * 1024


def read_temperatures(
    spark: SparkSession, path: str, *, header: bool = False
) -> DataFrame:
    """Read typed temperature readings, one per non-blank line."""
    return read_records(spark, path, layouts.TEMPERATURES, header=header)


def read_precipitation(
    spark: SparkSession, path: str, *, header: bool = True
) -> DataFrame:
    """Read typed precipitation readings. Pass ``header=False`` for files without a header line."""
    return read_records(spark, path, layouts.PRECIPITATION, header=header)


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read all eight fields of every listed station, including duplicates."""
    return read_records(spark, path, layouts.STATIONS)


def read_register(
    spark: SparkSession, path: str, layout: Layout = layouts.STATIONS
) -> DataFrame:
    """Read a station list with an ``entry_no`` that sorts by file path and then by line, so later lines are newer."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        sort_key.alias("entry_no"), F.col("value").alias("line_text")
    )
    return parse_lines(drop_blank_lines(lines), layout, keep=["entry_no"])


def read_records(
    spark: SparkSession, path: str, layout: Layout, *, header: bool = False
) -> DataFrame:
    return parse_lines(drop_blank_lines(read_lines(spark, path, header=header)), layout)


def read_lines(spark: SparkSession, path: str, *, header: bool = False) -> DataFrame:
    """Read lines into ``line_text``. With ``header``, drop each file's first line regardless of its content.

    Only a file's first split can contain its header, so the other splits of a large file are never shuffled. They are
    read by a second scan, which skips the small files.
    """
    lines = spark.read.text(path).selectExpr("value AS line_text", "_metadata.*")
    if not header:
        return lines.select("line_text")
    is_later_split = (F.col("file_size") > _SMALL_FILE_BYTES) & (
        F.col("file_block_start") > 0
    )
    leading_lines = lines.filter(~is_later_split).withColumn(
        "id", F.monotonically_increasing_id()
    )
    line_no = F.row_number().over(
        Window.partitionBy("file_path").orderBy("file_block_start", "id")
    )
    after_header = leading_lines.withColumn("line_no", line_no).filter("line_no > 1")
    return after_header.select("line_text").union(
        lines.filter(is_later_split).select("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``file_name`` (the full path), ``line_no`` (1-based within the file) and ``line_text``.

    Lines are numbered within each split and then offset by the line count of the preceding splits, so no file has
    to be processed by a single task.
    """
    lines = checkpoint(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("n"), F.max("id").alias("last_id"))
        .select(
            "file_name", "split", (cumulative_count - F.col("last_id")).alias("shift")
        )
    )
    lines_with_offsets = lookup_join(lines, offsets, ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "id + shift AS line_no", "line_text"
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_batch: int | None = None,
    *,
    full_paths: bool = False,
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from existing and newly arriving files in ``folder``."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    metadata_field = "file_path" if full_paths else "file_name"
    return reader.text(folder).selectExpr(
        f"_metadata.{metadata_field} AS file_name", "value AS line_text"
    )
