"""File system utilities for operations other than reading and writing tables.

They use the Hadoop FileSystem API, so a path may be any URI that Spark can read.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path: Any = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, sorted by name."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent directories, failing if the file exists."""
        self._hadoop.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        """Move a file, failing if the target exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory recursively. Use only on a directory the caller has just created."""
        self._hadoop.delete(self._path(path), True)

    def remove_empty_folder(self, path: str) -> None:
        """Delete a directory, failing if it is not empty."""
        self._hadoop.delete(self._path(path), False)
