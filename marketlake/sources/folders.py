"""Manage small control files on the Hadoop file system that stores the tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def last_name(self) -> str | None:
        """Return the last of `names()`, if any. Sorts in the JVM for speed on large directories."""
        if not self._files.exists(self._root):
            return None
        iterators = getattr(
            self._jvm, "org.apache.hadoop.util.functional.RemoteIterators"
        )
        entries = iterators.toList(self._files.listStatusIterator(self._root))
        entries.sort()
        names = (entry.getPath().getName() for entry in reversed(entries))
        return next(
            (name for name in names if not name.startswith(_HIDDEN_PREFIXES)), None
        )

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically via a temp file rename. Raise `FileExistsError` if it exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def touch(self, name: str) -> None:
        """Set a file's modification time to now."""
        self._files.setTimes(self._child(name), int(time.time() * 1000), -1)

    def age_seconds(self, name: str) -> float:
        """Return the seconds elapsed since a file was last modified."""
        status = self._files.getFileStatus(self._child(name))
        return time.time() - status.getModificationTime() / 1000

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
