"""Direct filesystem access from Python tasks.

Spark resolves paths using the Hadoop configuration: a path without a scheme refers to the default
filesystem, and a mount table may redirect it. Tasks use Arrow, which ignores that configuration, so
each path is resolved once, as Spark would resolve it, and the result is passed to the tasks.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from earshot.folders import Folder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
# The other schemes are object stores, where writes are atomic and need no parent directory.
_SCHEMES_WITH_DIRECTORIES = ("file", "hdfs")
_URI_PATTERN = re.compile(
    r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):(?=/)(?://([^/]*))?)?(.*)", re.DOTALL
)
# Latency dominates small-file I/O on shared storage, so each task issues requests concurrently.
MAX_CONCURRENT_REQUESTS = 16
# Larger files are not prefetched, which bounds memory use per task.
READ_AHEAD_BYTES = 2 << 20


class UnreachableFolderError(ValueError):
    """Raised when Python tasks cannot access a directory, even though Spark might be able to."""


@dataclass(frozen=True)
class Location:
    """A fully qualified directory URI that resolves identically on every node. File names are relative to it."""

    scheme: str
    authority: str
    path: str

    def __post_init__(self) -> None:
        if self.scheme not in _ARROW_SCHEMES:
            raise UnreachableFolderError(
                f"tasks cannot open {self}; use a folder on one of {', '.join(_ARROW_SCHEMES)}"
            )

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve ``path`` using the session's Hadoop configuration. The path does not have to exist."""
        return cls.parse(Folder(spark, path).resolved())

    @classmethod
    def parse(cls, uri: str) -> Location:
        """Parse a URI without a Spark session. A URI with no scheme is treated as a local path."""
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
        return cls(
            scheme.lower() or "file",
            authority,
            (path if scheme else os.path.abspath(path)).rstrip("/"),
        )

    def __str__(self) -> str:
        return f"{self.scheme}://{self.authority}{self.path}"

    def __reduce__(self) -> tuple:
        # Don't pickle the cached connection: each process connects with its own credentials.
        return Location, (self.scheme, self.authority, self.path)

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.scheme == "file":
            return fs.LocalFileSystem(), self.path
        return fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES[self.scheme]}://{self.authority}{quote(self.path)}"
        )

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """List a subdirectory's direct children as ``(name, is_dir)`` pairs. Local listings are streamed."""
        filesystem, base = self._connection
        if self.scheme == "file":
            return (
                (entry.name, entry.is_dir()) for entry in os.scandir(f"{base}/{folder}")
            )
        return (
            (f.base_name, not f.is_file)
            for f in filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}"))
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, base = self._connection
        return filesystem.open_input_file(f"{base}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    def read_all(self, names: Iterable[str]) -> Iterator[bytes]:
        """Yield the contents of each file in input order, prefetching small files concurrently."""

        def read_if_small(name: str) -> tuple[str, bytes | None]:
            with self.open(name) as file:
                return name, file.read() if file.size() <= READ_AHEAD_BYTES else None

        for name, content in self._overlapped(read_if_small, zip(names)):
            yield self.read(name) if content is None else content

    def write(self, name: str, content: bytes | memoryview) -> None:
        """Atomically create or overwrite a file. Readers never see a partial write, even if task attempts race."""
        filesystem, base = self._connection
        target_path = staging_path = f"{base}/{name}"
        if self.scheme in _SCHEMES_WITH_DIRECTORIES:
            parent_dir = target_path.rpartition("/")[0]
            filesystem.create_dir(parent_dir)
            staging_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            stream.write(content)
        if staging_path != target_path:
            filesystem.move(staging_path, target_path)

    def write_all(self, files: Iterable[tuple[str, bytes | memoryview]]) -> None:
        """Write ``(name, content)`` pairs concurrently and block until all complete. Names must be unique."""
        deque(self._overlapped(self.write, files), maxlen=0)

    def _overlapped(self, func: Callable, arg_tuples: Iterable[tuple]) -> Iterator[Any]:
        """Call ``func`` on each argument tuple with bounded concurrency, yielding results in input order."""
        # Initialize the cached connection first, or each thread might create its own.
        _, futures = self._connection, deque()
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            for args in arg_tuples:
                futures.append(pool.submit(func, *args))
                if len(futures) == MAX_CONCURRENT_REQUESTS:
                    yield futures.popleft().result()
            while futures:
                yield futures.popleft().result()
