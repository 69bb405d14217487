"""Executor-side file access for operations that Spark's readers and writers do not support.

This covers writing files with specific names, and reading files that are too numerous to index in one process or whose
formats or names Spark cannot read. Access goes through PyArrow, with credentials from the executors' environment.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from io import BufferedReader
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from pyarrow import ArrowException, NativeFile, fs
from pyspark import cloudpickle

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CONCURRENT_REQUESTS = 16
SCHEMES = ("file", "s3", "s3a", "gs", "abfs", "abfss", "hdfs")
# Size value that marks a listing entry as a folder.
FOLDER_SENTINEL = -1

# (key, size in bytes, modification time in microseconds since the Unix epoch)
Entry = tuple[str, int, int]
Entries = list[Entry]


class Bucket:
    """Client for the files under `root`, a fully qualified URI. Keys are paths relative to `root`."""

    def __init__(self, root: str) -> None:
        scheme, _, path = root.partition(":")
        if scheme == "file":
            self.system = fs.LocalFileSystem()
            self.base = path
        else:
            self.system, self.base = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
            )

    @classmethod
    def reaches(cls, root: str) -> bool:
        """Return whether PyArrow supports the file system and can access `root`."""
        if root.partition(":")[0] not in SCHEMES:
            return False
        try:
            bucket = cls(root)
            bucket.system.get_file_info(bucket.base)
        except (OSError, ArrowException):
            return False
        return True

    def each(
        self, request_fn: Callable[..., Any], *iterables: Iterable[Any]
    ) -> list[Any]:
        """Map `request_fn` over `iterables`, running the requests concurrently on remote file systems."""
        if self.system.type_name == "local":
            return list(map(request_fn, *iterables))
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(request_fn, *iterables))

    def entries(self, folder: str, recursive: bool = False) -> Entries:
        """List a folder's entries, or return an empty list if it does not exist."""
        selector = fs.FileSelector(
            f"{self.base}/{folder}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        return [
            (
                info.path[len(self.base) + 1 :],
                info.size if info.is_file else FOLDER_SENTINEL,
                (info.mtime_ns or 0) // 1000,
            )
            for info in self.system.get_file_info(selector)
        ]

    def files(self, folder: str) -> Entries:
        """List all files under a folder recursively."""
        return [
            entry
            for entry in self.entries(folder, recursive=True)
            if entry[1] != FOLDER_SENTINEL
        ]

    def branches(self, folder: str) -> Entries:
        """List a folder's entries, descending as long as the only entry is a subfolder."""
        entries = self.entries(folder)
        while len(entries) == 1 and entries[0][1] == FOLDER_SENTINEL:
            entries = self.entries(entries[0][0])
        return entries

    def open(self, key: str) -> BufferedReader:
        return BufferedReader(self.system.open_input_file(self._path(key)))

    def read(self, key: str) -> bytes:
        with self.system.open_input_file(self._path(key)) as file:
            return file.read()

    @contextmanager
    def create(self, key: str) -> Iterator[NativeFile]:
        """Yield an output stream for a file that is published atomically on exit."""
        path = self._path(key)
        folder = path.rpartition("/")[0]
        has_atomic_uploads = self.system.type_name in ("s3", "gcs")
        write_path = path if has_atomic_uploads else f"{folder}/.{uuid4().hex}.draft"
        if not has_atomic_uploads:
            self.system.create_dir(folder)
        with self.system.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if not has_atomic_uploads:
            self.system.move(write_path, path)

    def write(self, key: str, body: bytes) -> None:
        with self.create(key) as stream:
            stream.write(body)

    def rename(self, key: str, new_key: str) -> None:
        self.system.move(self._path(key), self._path(new_key))

    def _path(self, key: str) -> str:
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"object key {key!r} is not a plain path below the root")
        return f"{self.base}/{key}"
