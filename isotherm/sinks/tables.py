"""Versioned Parquet tables that support atomic updates without a table format.

Spark's overwrite modes delete before they rename, so a job that fails in between loses data. Here every update
is written to a new ``version=N`` folder, which becomes visible only once its commit marker exists. A failed update
leaves the table unchanged, concurrent readers are unaffected, and nothing is deleted: ``obsolete_folders`` lists
what a retention job can remove. Each table supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.filesystem import FileSystem
from isotherm.sinks.writers import partitioned_writer
from isotherm.sources.literal import create_small_dataframe

_VERSION_PREFIX = "version="
_COMMIT_MARKER = "_COMMITTED"


class _Version(NamedTuple):
    number: int
    is_whole_table: bool
    partitions: Sequence[str] = ()


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._files = FileSystem(spark, path)
        self._last_written = 0

    def exists(self) -> bool:
        return bool(self._versions())

    def obsolete_folders(self) -> list[str]:
        """Return the folders of fully superseded versions and of uncommitted writes older than the latest commit."""
        active_numbers = {version.number for version in self._versions()}
        latest_number = max(active_numbers, default=0)
        return [
            self._folder(number)
            for number in self._numbers()
            if number < latest_number and number not in active_numbers
        ]

    def _versions(self) -> list[_Version]:
        """Return the committed versions, newest first, back to and including the latest full snapshot."""
        versions = []
        for number in range(self._newest_number(), 0, -1):
            marker_path = f"{self._folder(number)}/{_COMMIT_MARKER}"
            if self._files.exists(marker_path):
                versions.append(
                    _Version(number, **json.loads(self._files.read_text(marker_path)))
                )
                if versions[-1].is_whole_table:
                    break
        return versions

    def _commit(self, writer: DataFrameWriter, **metadata) -> int:
        number = self._last_written = self._newest_number() + 1
        writer.parquet(self._folder(number))
        self._files.write_text(
            f"{self._folder(number)}/{_COMMIT_MARKER}", json.dumps(metadata)
        )
        return number

    def _read(self, *version_numbers: int) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = f"{self._schema}, version bigint"
        if not version_numbers:
            return create_small_dataframe(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._folder, version_numbers))
        )

    def _newest_number(self) -> int:
        """Return the highest version number, probing forward from this writer's last version when possible.

        Listing every version would get progressively slower in a streaming job.
        """
        number = self._last_written
        if not self._files.exists(self._folder(number)):
            return max(self._numbers(), default=0)
        while self._files.exists(self._folder(number + 1)):
            number += 1
        return number

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self._files.names(self._path, _VERSION_PREFIX)
        )

    def _folder(self, number: int) -> str:
        return f"{self._path}/{_VERSION_PREFIX}{number}"


class PartitionedTable(_VersionedTable):
    """A table that supports partition-level overwrites. Partition values must not be null."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Return the current rows. Replaced partitions are pruned, not scanned."""
        version_dfs, replaced_partitions = [], []
        for version in self._versions():
            version_dfs.append(
                self._read(version.number).filter(
                    ~self._partition().isin(replaced_partitions)
                )
            )
            replaced_partitions += version.partitions
        return reduce(DataFrame.unionByName, version_dfs or [self._read()]).select(
            *self._columns
        )

    def replace_all(self, df: DataFrame) -> None:
        self._commit(self._writer(self.balanced(df)), is_whole_table=True)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Sequence], *, balance: bool = True
    ) -> None:
        """Overwrite only the listed partitions with their rows in ``df``. A listed partition with no rows is emptied.

        Rows read from this table are already grouped by partition; pass ``balance=False`` to skip the shuffle.
        """
        partition_keys = ["/".join(map(str, values)) for values in partitions]
        updates = df.filter(self._partition().isin(partition_keys))
        self._commit(
            self._writer(self.balanced(updates) if balance else updates),
            is_whole_table=False,
            partitions=partition_keys,
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that a small partition becomes one file and a large one is split across many tasks."""
        return df.select(*self._columns).hint("rebalance", *self._partition_by)

    def _partition(self) -> Column:
        return F.concat_ws("/", *self._partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return partitioned_writer(df.select(*self._columns), *self._partition_by)

    def _versions(self) -> list[_Version]:
        active_versions, replaced_partitions = [], set()
        for version in super()._versions():
            if version.is_whole_table or not replaced_partitions.issuperset(
                version.partitions
            ):
                active_versions.append(version)
                replaced_partitions.update(version.partitions)
        return active_versions


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Upserts write only their own rows; reads take the latest per key.

    Once more than ``max_upserts`` have accumulated, they are compacted into a new full snapshot. The snapshot is
    sorted by key, so a filter on the first key column skips most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_upserts: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._max_upserts = max_upserts

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching``, which has a subset of the key columns."""
        version_numbers = [version.number for version in self._versions()]
        df = self._read(*version_numbers)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(version_numbers) > 1:
            latest_values = (
                F.max_by(name, "version").alias(name)
                for name in self._columns
                if name not in self._keys
            )
            df = df.groupBy(*self._keys).agg(*latest_values)
        return df.select(*self._columns)

    def replace_all(self, df: DataFrame) -> None:
        self._commit(df.select(*self._columns).write, is_whole_table=True)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or update the rows of ``df``, which must have unique keys, and return them as stored."""
        number = self._commit(df.select(*self._columns).write, is_whole_table=False)
        if (
            sum(not version.is_whole_table for version in self._versions())
            > self._max_upserts
        ):
            self.replace_all(self.read().orderBy(*self._keys))
        return self._read(number).select(*self._columns)
