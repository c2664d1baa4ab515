"""Atomic updates to a partitioned Parquet table.

Plain Parquet cannot be overwritten while it is being read, and a failed write would leave a partial
table. An update therefore writes the changed partitions to a new folder, then commits a small
JSON manifest listing the current folders of every partition. Until the manifest appears, readers
see the previous version. Concurrent writers are not supported.

Batches that affect few partitions are merged. Batches spread across many partitions are appended instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.folders import Folder
from earshot.workspace import cached

Period = Literal["day", "week", "month"]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Partition expression for append-only tables that are always read in full.
SINGLE_PARTITION = "'all'"
_FOLDERS_PER_COMPACTION = 8


def partition_by_hash(buckets: int, *columns: str) -> str:
    """Return an expression that hashes rows into ``buckets`` partitions, for tables with scattered updates."""
    return f"pmod(xxhash64({', '.join(columns)}), {buckets})"


def partition_by_period(period: Period, timestamp_col: str) -> str:
    """Return an expression that partitions rows by period, for tables whose updates mostly affect recent dates."""
    date_expr = f"cast({timestamp_col} as date)"
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that upserts incoming rows, replacing all stored rows with matching keys."""
    return lambda stored, incoming: stored.join(
        incoming, list(keys), "left_anti"
    ).unionByName(incoming)


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge_sums(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
        return stored.unionByName(incoming).groupBy(*keys).agg(*sums)

    return merge_sums


def add_distinct(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming rows by taking their deduplicated union."""
    return stored.unionByName(incoming).distinct()


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _needs_compaction(segments: list[dict[str, Any]]) -> bool:
    return (
        len(segments) >= _FOLDERS_PER_COMPACTION
        and segments[-_FOLDERS_PER_COMPACTION]["folds"] <= segments[-1]["folds"]
    )


class VersionedTable:
    """A Parquet table whose partitions are replaced atomically.

    ``layout`` is the SQL partition expression. It is fixed when the table is created.
    Each file is sorted by the ``sorted_by`` columns, so filters on them can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: str,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._first_layout = layout
        self._sorted_by = sorted_by
        self._schema = StructType.fromDDL(schema)
        self._versions = Folder(spark, f"{path}/versions")
        self._number = max(
            (int(name.removesuffix(".json")) for name in self._versions.names()),
            default=0,
        )

    def _current(self) -> dict[str, Any]:
        while self._versions.holds(_version_filename(self._number + 1)):
            self._number += 1
        if not self._number:
            return {"number": 0, "layout": self._first_layout, "parts": {}, "notes": {}}
        return json.loads(self._versions.read_text(_version_filename(self._number)))

    def _part(self) -> Column:
        return F.expr(self._current()["layout"]).cast("string")

    def _inside(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self._spark, f"{self._path}/{folder}").names()
        ]

    def note(self, name: str) -> Any:
        """Return a metadata value committed with the data, or None if it is not set."""
        return self._current()["notes"].get(name)

    def parts(self) -> set[str]:
        return set(self._current()["parts"])

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. The partition expression bounds the result size."""
        return {part for (part,) in rows.select(self._part()).distinct().collect()}

    def _read(self, segments: Iterable[dict[str, Any]]) -> DataFrame:
        paths = [f"{self._path}/{segment['folder']}" for segment in segments]
        table = self._spark.read.schema(self._schema).parquet(*paths)
        return table if paths else table.limit(0)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally restricted to the given partitions."""
        stored = self._current()["parts"]
        return self._read(
            segment
            for part in stored
            if parts is None or part in parts
            for segment in stored[part]
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows for the next version and return a mapping from each written partition to its new folder."""
        folder = f"data/{self._current()['number'] + 1:010d}-{uuid.uuid4().hex[:8]}"
        with_partition = rows.to(self._schema).withColumn("part", self._part())
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        rebalanced = with_partition.hint("rebalance", "part").sortWithinPartitions(
            "part", *self._sorted_by
        )
        rebalanced.write.partitionBy("part").parquet(f"{self._path}/{folder}")
        return {
            subfolder.rpartition("=")[2]: subfolder
            for subfolder in self._inside(folder)
        }

    def _publish(self, manifest: dict[str, Any], notes: dict[str, Any]) -> None:
        manifest.update(number=manifest["number"] + 1, notes=manifest["notes"] | notes)
        self._versions.publish_text(
            _version_filename(manifest["number"]), json.dumps(manifest)
        )

    def replace(
        self, parts: Collection[str], rows: DataFrame, **notes: Any
    ) -> set[str]:
        """Overwrite ``parts`` and any other partitions present in ``rows``, and return the changed partitions."""
        manifest = self._current()
        written = {
            part: [{"folder": folder, "folds": 0}]
            for part, folder in self._write(rows).items()
        }
        manifest["parts"] = {
            part: segments
            for part, segments in manifest["parts"].items()
            if part not in parts
        } | written
        self._publish(manifest, notes)
        return {*parts, *written}

    def append(
        self,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Append ``rows`` without reading or rewriting existing data, except during compaction.

        Once a partition has eight segments (folders) at the same compaction level, they are compacted into one,
        using ``compact_fn`` to combine rows if given. A row is rewritten once per eightfold increase in batch count.
        """
        manifest = self._current()
        parts = manifest["parts"]
        for part, folder in self._write(rows).items():
            parts.setdefault(part, []).append({"folder": folder, "folds": 0})
        self._publish(manifest, notes)
        while to_compact := {
            part: segments[-_FOLDERS_PER_COMPACTION:]
            for part, segments in parts.items()
            if _needs_compaction(segments)
        }:
            segment_rows = self._read(
                segment for segments in to_compact.values() for segment in segments
            )
            for part, folder in self._write(
                compact_fn(segment_rows) if compact_fn else segment_rows
            ).items():
                parts[part].append(
                    {"folder": folder, "folds": to_compact[part][-1]["folds"] + 1}
                )
            parts |= {
                part: [segment for segment in parts[part] if segment not in segments]
                for part, segments in to_compact.items()
            }
            self._publish(manifest, {})

    def merge(
        self,
        incoming: DataFrame,
        merge_fn: MergeFunction,
        also: Collection[str] = (),
        **notes: Any,
    ) -> set[str]:
        """Rewrite the partitions in ``incoming`` and ``also`` with ``merge_fn(stored, incoming)``, and return them."""
        if not self.parts():
            return self.replace((), merge_fn(self.read(), incoming), **notes)
        with cached(incoming):
            affected = self.parts_of(incoming).union(also)
            return (
                self.replace(affected, merge_fn(self.read(affected), incoming), **notes)
                if affected
                else affected
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version no longer references, for a retention job to expire."""
        manifest = self._current()
        referenced = {
            segment["folder"]
            for segments in manifest["parts"].values()
            for segment in segments
        }
        version_folders = [
            folder
            for folder in self._inside("data")
            if folder < f"data/{manifest['number'] + 1:010d}"
        ]
        return [
            f"{self._path}/{subfolder}"
            for folder in version_folders
            for subfolder in self._inside(folder)
            if subfolder not in referenced
        ]
