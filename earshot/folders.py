"""File system utilities that use the same Hadoop file system as Spark does for a given path."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop.Path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def require_only(self, *patterns: str) -> None:
        """Guard an overwrite by raising unless every entry matches a glob pattern or is a Spark marker file."""
        if not self.exists():
            return
        glob_filter = self._hadoop.GlobFilter(
            "{" + ",".join([*patterns, "_SUCCESS", "_temporary", ".*.crc"]) + "}"
        )
        if len(self._files.listStatus(self._path, glob_filter)) < len(
            self._files.listStatus(self._path)
        ):
            raise FileExistsError(
                f"{self._path.toString()} holds something other than this job's earlier output"
            )

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for the path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _publish(self, name: str, write: Callable[[str], None]) -> None:
        staging_path = self._hadoop.Path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop.Path(self._path, name)
        write(staging_path.toString())
        if self._files.exists(target_path) or not self._files.rename(
            staging_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""

        def write(path: str) -> None:
            stream = self._files.create(self._hadoop.Path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self._publish(name, write)

    def publish_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Create a new subfolder by calling ``write(path)`` on a hidden staging path and then renaming it."""
        self._publish(name, write)

    def create(self) -> str:
        """Create the folder if it is missing, and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Return the fully qualified URI on the underlying file system, resolving any mount table."""
        existing = self._files.makeQualified(self._path)
        missing = []
        while not self._files.exists(existing) and existing.getParent() is not None:
            existing, missing = existing.getParent(), [existing.getName(), *missing]
        return "/".join(
            [
                self._files.resolvePath(existing).toString().removesuffix("/"),
                *missing,
                "",
            ]
        )

    def discard(self) -> None:
        """Recursively delete a scratch folder created by this application."""
        self._files.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
