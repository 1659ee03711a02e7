"""Read and write reports as headerless, semicolon-separated text."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.filesystem import FileSystem
from isotherm.sinks.folders import publishing
from isotherm.sources.files import read_numbered_lines
from isotherm.sources.layouts import SEPARATOR

REPORT_FILE = "report.csv"


def write_part_files(report: DataFrame, folder: str) -> None:
    """Write one file per partition. Reading the files in name order preserves the report's row order."""
    report.write.csv(
        folder,
        sep=SEPARATOR,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_single_file(report: DataFrame, folder: str) -> None:
    """Atomically write ``report`` as a single file in the new ``folder``, preserving row order.

    Unlike ``coalesce(1)``, this keeps sorting and formatting parallel: tasks write part files, which are then
    concatenated byte for byte.
    """
    fs = FileSystem(report.sparkSession, folder)
    with publishing(report.sparkSession, folder) as staging_dir, fs.temporary_folder(
        staging_dir
    ) as temp_dir:
        write_part_files(report, f"{temp_dir}/parts")
        part_names = sorted(
            fs.names(f"{temp_dir}/parts", "part-"), key=_part_file_sort_key
        )
        fs.concatenate(
            [f"{temp_dir}/parts/{name}" for name in part_names],
            f"{staging_dir}/{REPORT_FILE}",
        )


def read_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a report with the given schema, failing on malformed lines."""
    return spark.read.csv(folder, schema=schema, sep=SEPARATOR, mode="FAILFAST")


def read_numbered_report(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a single-file report together with each row's ``line_no``."""
    parsed_row = F.from_csv(
        "line_text", schema.toDDL(), {"sep": SEPARATOR, "mode": "FAILFAST"}
    )
    return (
        read_numbered_lines(spark, folder)
        .select("line_no", parsed_row.alias("row"))
        .select("line_no", "row.*")
    )


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Return the partition number and per-partition file number as integers, as either can exceed its zero padding."""
    return tuple(map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.csv", name).groups()))
