"""Minimal wrapper around the Hadoop FileSystem API, for any file system Spark is configured to use."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

# Files and directories created by this process. Only these paths are ever deleted.
_OWN_PATHS: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are paths relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create_temporary(self, name: str) -> str:
        """Create a directory that is deleted on application exit and return its path. It must not already exist."""
        path = self.claim(name)
        self._system.mkdirs(self._child(name))
        self._system.deleteOnExit(self._child(name))
        return path

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [_name_of(match, pattern) for match in self._matches(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return {
            _name_of(match, pattern): match.getLen() for match in self._matches(pattern)
        }

    def find_last(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file atomically. Return False if the target already exists."""
        target = self._child(name)
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            return False
        _OWN_PATHS.add(target.toString())
        return True

    def claim(self, name: str) -> str:
        """Register a directory as owned by this process and return its path. It must not exist yet."""
        path = self._child(name)
        if self._system.exists(path):
            raise FileExistsError(path.toString())
        _OWN_PATHS.add(path.toString())
        return path.toString()

    def remove_if_own(self, name: str) -> None:
        """Delete a path only if this process registered it through `claim` or `publish_text`."""
        if self._child(name).toString() in _OWN_PATHS:
            self._system.delete(self._child(name), True)

    def finish_moves(self, moves: Sequence[tuple[str, str]]) -> None:
        """Rename files in order, skipping renames that a previous call already completed."""
        if not moves or not self._system.exists(self._child(moves[-1][0])):
            return
        for target_dir in {target.rpartition("/")[0] for _, target in moves}:
            self._system.mkdirs(self._child(target_dir))
        for source, target in (
            (self._child(source), self._child(target)) for source, target in moves
        ):
            if (
                self._system.exists(source)
                and not self._system.rename(source, target)
                and self._system.exists(source)
            ):
                raise OSError(
                    f"Could not rename {source.toString()} to {target.toString()}"
                )

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []


def _name_of(match, pattern: str) -> str:
    return "/".join(match.getPath().toString().split("/")[-1 - pattern.count("/") :])
