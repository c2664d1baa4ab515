"""Distributed file listing that handles skewed directory trees.

A task traverses a folder until its listing budget is exhausted, then defers the unvisited folders
to the next round of tasks. A small tree takes one round, while an archive nested under a single
year and month is still distributed across the cluster.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.locations import Location
from earshot.operators.batches import concat_pages
from earshot.session import get_parallelism
from earshot.workspace import materialize_with_metrics

# The budget is measured in files. A folder costs more because listing it takes a separate request.
LISTING_BUDGET = 20_000
_FOLDER_LISTING_COST = 200
_ENTRIES_PER_BATCH = 10_000


def walk(root: Location, start_path: str, budget: int) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_file)`` for the files under ``start_path`` and the folders not visited within ``budget``."""
    queue = deque([start_path])
    while queue and budget > 0:
        folder = queue.popleft()
        for name, is_folder in root.entries(folder):
            if name.startswith((".", "_")):
                continue
            budget -= _FOLDER_LISTING_COST if is_folder else 1
            if is_folder and budget > 0:
                queue.append(f"{folder}/{name}")
            else:
                yield f"{folder}/{name}", not is_folder
    yield from ((folder, False) for folder in queue)


def list_files(
    spark: SparkSession,
    root: Location,
    folders: Sequence[str],
    budget: int = LISTING_BUDGET,
) -> DataFrame:
    """Recursively list the files in one or more ``folders``, returning each ``path`` relative to ``root``.

    Names that start with ``.`` or ``_`` are skipped. The listing is materialized, so all readers and
    retried tasks see the same snapshot while new files arrive. ``budget`` does not affect the result.
    """
    if budget < 1:
        raise ValueError("effort must be at least 1")

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_paths = (path for batch in batches for path in batch["path"].to_pylist())
        entry_iter = (
            entry for path in start_paths for entry in walk(root, path, budget)
        )
        while chunk := list(islice(entry_iter, _ENTRIES_PER_BATCH)):
            paths, is_file = zip(*chunk, strict=True)
            yield pa.record_batch({"path": paths, "is_file": is_file})

    folder_indices = spark.range(len(folders), numPartitions=len(folders))
    pending = folder_indices.select(F.lit(list(folders))[F.col("id")].alias("path"))
    file_dfs = []
    while True:
        entries = pending.mapInArrow(list_partition, "path string, is_file boolean")
        listing, metrics = materialize_with_metrics(
            entries, folders=F.count_if(~F.col("is_file"))
        )
        file_dfs.append(listing.filter("is_file").select("path"))
        if not metrics["folders"]:
            return concat_pages(*file_dfs)
        pending = (
            listing.filter("NOT is_file")
            .select("path")
            .repartition(get_parallelism(spark), "path")
        )
