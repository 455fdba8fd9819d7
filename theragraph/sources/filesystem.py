"""Lightweight metadata operations on any Spark-accessible file system (HDFS, object stores, local)."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self._hadoop.exists(self._path(folder)):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob, or None if nothing matches."""
        matches = self._hadoop.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including the scheme that non-Hadoop libraries require."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, folder: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(folder))

    def folder_for_application(self, parent: str) -> str:
        """Create a temporary directory under `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def folder_for_block(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under `parent` that is deleted when the context exits."""
        folder, cleanup = self.removable_folder(parent)
        try:
            yield folder
        finally:
            cleanup()

    def removable_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a temporary directory under `parent` and return its path and a callback that deletes it."""
        folder = self._new_folder(parent)
        return folder, lambda: self._hadoop.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        if self._hadoop.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_line(self, path: str) -> str:
        """Read a single-line file written by `publish_line`."""
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readLine()
        finally:
            stream.close()

    def publish_line(self, folder: str, name: str, line: str) -> None:
        """Atomically create a file containing one ASCII line."""
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(line.encode("ascii") + b"\n")
        finally:
            stream.close()
        self.move(temp_path, f"{folder}/{name}")

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/theragraph-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder
