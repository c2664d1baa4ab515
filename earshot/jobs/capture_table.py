"""Compact a folder of many small capture files into one Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.folders import Folder
from earshot.operators.lots import iter_materialized_batches
from earshot.sources.captures import CAPTURE_KINDS, list_captures, read_captures

_SCHEMA = "path string, capture_id bigint, body string, n_bytes bigint, kind string"


def load_captures(
    spark: SparkSession,
    capture_root: str,
    table: str,
    kinds: Sequence[str] = CAPTURE_KINDS,
    commit_every: int = 10_000_000,
) -> DataFrame:
    """Incrementally append new files to ``table``, partitioned by ``kind``, and return the whole table.

    Files are matched by path before they are opened, so a rerun reads only the new ones. They are
    committed in batches of about ``commit_every`` files, so an interruption loses at most one batch of work.
    """
    listing = list_captures(spark, capture_root, kinds)
    if Folder(spark, table).exists():
        listing = listing.join(
            spark.read.schema(_SCHEMA).parquet(table), "path", "left_anti"
        )
    for batch in iter_materialized_batches(listing, commit_every):
        captures = read_captures(batch, capture_root)
        captures.hint("rebalance", "kind").write.mode("append").partitionBy(
            "kind"
        ).parquet(table)
    return spark.read.schema(_SCHEMA).parquet(table)
