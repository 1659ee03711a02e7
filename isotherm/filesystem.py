"""File and directory utilities for Hadoop-compatible file systems."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def parent(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).getParent().toString()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted names in ``directory`` that start with ``prefix``, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker file atomically. An existing file is never overwritten."""
        temp_path = f"{self.parent(path)}/_draft-{uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` in order into the new file ``target``.

        The parts must be in the same temporary directory and may be moved or deleted. File systems with native concat
        support (HDFS) move no data; others fall back to copying through a fixed-size buffer.
        """
        if len(parts) == 1:
            self.rename(parts[0], target)
            return
        sources = [
            part
            for part in map(self._path, parts)
            if self._fs.getFileStatus(part).getLen() > 0
        ]
        merged_path = self._path(f"{self.parent(parts[0])}/_joined")
        if sources and self._fs.hasPathCapability(
            merged_path, "fs.capability.paths.concat"
        ):
            self._splice(sources, merged_path)
        else:
            self._copy(sources, merged_path)
        self.rename(merged_path.toString(), target)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory under ``parent`` and delete it on exit.

        The name starts with an underscore, so Spark skips it when reading ``parent``.
        """
        temp_dir = f"{parent}/_work-{uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def _splice(self, sources: list, target) -> None:
        # Start with an empty target: concat appends to it on some file systems and overwrites it on others.
        self._fs.create(target, False).close()
        java_paths = self._gateway.new_array(self._path, len(sources))
        java_paths[:] = sources
        self._fs.concat(target, java_paths)

    def _copy(self, sources: list, target) -> None:
        with closing(self._fs.create(target, False)) as output_stream:
            for source in sources:
                with closing(self._fs.open(source)) as input_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
