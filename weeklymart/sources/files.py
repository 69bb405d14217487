"""Lightweight file operations through the Hadoop FileSystem API, using Spark's credentials."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from weeklymart.sources.bucket import Entry

# The most recent folder paths generated by this run. Only these folders and their contents may be deleted.
_OWN_FOLDERS: deque[str] = deque(maxlen=100_000)


class FileSystemClient:
    """Client for the file system that contains `location`. `root` is that location as a fully qualified URI."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(path).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def walk(self, prefix: str = "") -> Iterator[Entry]:
        """Recursively yield every file under `prefix` (relative to the root), listing one folder at a time."""
        pending_folders = (
            [prefix.rstrip("/")] if self.exists(f"{self.root}/{prefix}") else []
        )
        while pending_folders:
            folder = pending_folders.pop()
            for status in self._system.listStatus(self._path(f"{self.root}/{folder}")):
                key = f"{folder}/{status.getPath().getName()}".removeprefix("/")
                if status.isDirectory():
                    pending_folders.append(key)
                else:
                    yield key, status.getLen(), 1000 * status.getModificationTime()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the number of files under a folder and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def move_folder(self, source: str, target: str) -> None:
        """Move a flat folder. Retrying completes a partial move on an object store."""
        if not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            self.rename(source, target)
            return
        for name in set(self.names(source)) - set(self.names(target)):
            self.rename(f"{source}/{name}", f"{target}/{name}")

    def new_folder(self, prefix: str) -> str:
        """Register and return a unique folder path under the root, named with `prefix`, without creating it."""
        _OWN_FOLDERS.append(folder := f"{self.root}/{prefix}{uuid4().hex}")
        return folder

    def is_own(self, folder: str) -> bool:
        """Return whether `folder` is at or under a path generated by `new_folder` in this run."""
        parts = folder.split("/")
        return ".." not in parts and any(
            "/".join(parts[:depth]) in _OWN_FOLDERS for depth in range(len(parts) + 1)
        )

    def remove_own(self, folder: str) -> None:
        if not self.is_own(folder):
            raise PermissionError(f"{folder} was not made by this run")
        self._system.delete(self._path(folder), True)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder under the root and delete it on exit."""
        self.make_folder(folder := self.new_folder(f"{prefix}-"))
        try:
            yield folder
        finally:
            self.remove_own(folder)

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
