"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Directories written and published by this run. Nothing else is ever deleted.
_published: set[str] = set()


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._at(name))

    def has_any(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``."""
        return bool(self._files.globStatus(self._at(pattern)))

    def is_ours(self, name: str) -> bool:
        """Return whether this run published the entry and has not deleted it."""
        return self / name in _published

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._at("")) if self.has("") else []
        return [entry.getPath().getName() for entry in entries]

    def values_of(self, key: str, under: str = ".") -> list[str]:
        """List the values of ``key=value`` partitions, here or ``under`` a glob pattern."""
        entries = self._files.globStatus(self._at(f"{under}/{key}=*")) or []
        return [entry.getPath().getName().partition("=")[2] for entry in entries]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, atomically if the file system allows. ``new_name`` must not exist."""
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def publish(self, staging_dir: str, name: str) -> None:
        """Rename a staging directory to its final name and record it as written by this run."""
        self.rename(staging_dir, name)
        _published.add(self / name)

    def discard(self, name: str) -> None:
        """Delete a directory only if this run published it or its direct parent."""
        path = self / name
        if path in _published or path.rpartition("/")[0] in _published:
            self._files.delete(self._at(name), True)
            _published.discard(path)

    @contextmanager
    def holding(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[None]:
        """Write ``rows`` as Parquet to a new directory that is deleted when the context exits."""
        rows.write.parquet(self / name, partitionBy=list(partition_by))
        _published.add(self / name)
        try:
            yield
        finally:
            self.discard(name)

    def remember(self, name: str, text: str) -> str:
        """Read a small text file, first creating it with ``text`` if it does not exist."""
        if not self.has(name):
            staging_file = f"_staged-{uuid.uuid4().hex}"
            self.write_text(staging_file, text)
            self.rename(staging_file, name)
        return self.read_text(name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(self / name)
