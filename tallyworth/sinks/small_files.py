"""Read and write small text files on the file system that stores Spark's tables."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SmallFileStore:
    """A wrapper around the Hadoop FileSystem API for the files in one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI so that non-Spark clients resolve the same directory."""
        return (
            self._system.makeQualified(self._new_path(self.folder))
            .toUri()
            .toASCIIString()
        )

    def names(self, pattern: str) -> list[str]:
        """List the names matching a glob pattern, or [] if the directory does not exist."""
        return [_name(status) for status in self._matching(pattern)]

    def last_name(self, pattern: str, max_name: str | None = None) -> str | None:
        """Return the last matching name in sort order, optionally at or before `max_name`."""
        statuses = self._matching(pattern)
        end = (
            len(statuses)
            if max_name is None
            else bisect_right(statuses, max_name, key=_name)
        )
        return _name(statuses[end - 1]) if end else None

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory called `name` exists."""
        return self._system.exists(self._path(name))

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self) -> int:
        """Return the directory's total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._new_path(self.folder)).getLength()

    def rewrite(self, name: str, text: str) -> None:
        """Overwrite a file in place. Not atomic: concurrent readers may see a partial write."""
        with closing(self._system.create(self._path(name), True)) as stream:
            stream.write(text.encode())

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another writer has published {target_path.toString()}."
            )

    def _matching(self, pattern: str) -> Sequence[JavaObject]:
        """Return the matching FileStatus objects, which Hadoop sorts by name."""
        return self._system.globStatus(self._path(pattern)) or ()

    def _path(self, name: str) -> JavaObject:
        return self._new_path(self.folder, name)


def _name(status: JavaObject) -> str:
    return status.getPath().getName()
