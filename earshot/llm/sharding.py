"""Range-partition a corpus into shards of similar byte size using sampled splitters.

A document's key is a hash of its text followed by a hash of its ID, so shards are well shuffled and
identical texts are adjacent. Splitters divide the key space into ranges much smaller than a shard.
They are quantiles of a size-weighted sample, and oversized ranges are resampled and split again.
Each shard consists of consecutive ranges and can be written by many tasks in parallel.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.corpus import pack_documents, unpack_documents, text_or_empty
from earshot.session import get_parallelism
from earshot.workspace import materialize_with_metrics, release

_ID_MASK = (1 << 20) - 1
_SAMPLES_PER_RANGE = 16


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one byte for a separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def _shard_key() -> Column:
    return (
        F.xxhash64(text_or_empty())
        .bitwiseAND(~_ID_MASK)
        .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(_ID_MASK))
    )


def _assign_ranges(df: DataFrame, ranges: pd.DataFrame) -> DataFrame:
    """Add a ``range`` struct with the row of ``ranges`` that contains each ``key``. Each range starts at ``low``."""
    broadcast_ranges = df.sparkSession.sparkContext.broadcast(ranges)

    @F.pandas_udf(", ".join(f"{name} bigint" for name in ranges))
    def lookup_range(keys: pd.Series) -> pd.DataFrame:
        return broadcast_ranges.value.iloc[
            broadcast_ranges.value["low"].searchsorted(keys, "right") - 1
        ]

    return df.withColumn("range", lookup_range("key"))


def _compute_range_stats(keys: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Return the ``low`` and ``high`` keys, ``bytes`` and ``rows`` of each non-empty range, sorted by key."""
    ranges = _assign_ranges(keys, pd.DataFrame({"low": splitters})).groupBy("range")
    bounds = F.min("key").alias("low"), F.max("key").alias("high")
    stats = ranges.agg(
        *bounds, F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    return stats.drop("range").toArrow().sort_by("low").to_pandas()


def _sample_splitters(
    keys: DataFrame, ranges: pd.DataFrame, max_bytes: float, seed: int
) -> np.ndarray:
    """Sample splitters for the ``overfull`` ranges, about ``max_bytes / 2`` bytes apart.

    Splitting on both sides of each sampled quantile isolates skewed keys. In a range with multiple
    distinct texts, ``mask`` widens the isolated interval to all keys with the quantile's text hash.
    """
    step_bytes = max_bytes / _SAMPLES_PER_RANGE
    uniform_hash = F.pmod(F.xxhash64("key", F.lit(seed)), 1 << 52) / (1 << 52)
    sampled_keys = _assign_ranges(
        keys.where(uniform_hash * step_bytes < F.col("bytes")),
        ranges[["low", "overfull", "mask"]].astype("int64"),
    )
    sample = (
        sampled_keys.where("range.overfull = 1")
        .select("key", "bytes", "range.mask")
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )
    quantile = np.maximum(sample["bytes"], step_bytes).cumsum() // (max_bytes / 2)
    pivots = sample[quantile.diff() != 0]
    # Split off each oversized range's last text or key to guarantee progress even if the sample missed the range.
    oversized = ranges[ranges["overfull"]]
    return np.concatenate(
        [
            pivots["key"] & ~pivots["mask"],
            (pivots["key"] | pivots["mask"]) + 1,
            oversized["high"] & ~oversized["mask"],
        ]
    )


def _find_ranges(
    keys: DataFrame, full_range: pd.DataFrame, max_bytes: float
) -> pd.DataFrame:
    """Split ranges until each fits within ``max_bytes`` or contains a single key."""
    ranges = full_range
    for seed in count():
        has_multiple_texts = (ranges["low"] ^ ranges["high"]) & ~_ID_MASK != 0
        needs_split = (ranges["bytes"] > max_bytes) & (ranges["low"] < ranges["high"])
        if not needs_split.any():
            return ranges
        flagged = ranges.assign(
            overfull=needs_split, mask=has_multiple_texts * _ID_MASK
        )
        ranges = _compute_range_stats(
            keys,
            np.union1d(
                ranges["low"], _sample_splitters(keys, flagged, max_bytes, seed)
            ),
        )


def _assign_balanced_parts(sizes: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign items to contiguous partitions of similar total size, based on each item's midpoint offset."""
    return np.minimum(
        ((sizes.cumsum() - sizes / 2) / sizes.sum() * n_parts).astype(np.int64),
        n_parts - 1,
    )


def shard_documents(
    docs: DataFrame, shards: int, tolerance: float = 0.01, task_bytes: int = 512 << 20
) -> DataFrame:
    """Add zero-based, consecutive ``shard`` and ``slot`` numbers, and partition the rows by them.

    Each shard's total ``document_size`` deviates from an equal share by at most ``tolerance`` times that
    share or one document, whichever is larger. Rows with the same ID and text count as one document for
    this bound, but each gets its own slot. Identical texts are adjacent and are only separated at shard
    boundaries. Null text is treated as empty. Very small inputs may leave some shards empty, and empty
    input returns an empty DataFrame. Existing ``shard`` and ``slot`` columns are replaced.

    Only the ranges and a few samples per range are collected to the driver. Their count is a small
    multiple of ``shards / tolerance`` or of the number of tasks, whichever is larger.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key_stats = docs.groupBy(_shard_key().alias("key")).agg(
        F.sum(document_size()).alias("bytes"), F.count("*").alias("rows")
    )
    keys, metrics = materialize_with_metrics(
        key_stats,
        low=F.min("key"),
        high=F.max("key"),
        bytes=F.sum("bytes"),
        rows=F.sum("rows"),
    )
    if not metrics["rows"]:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})
    ranges = _find_ranges(
        keys,
        pd.DataFrame([metrics]),
        min(tolerance * metrics["bytes"] / shards, task_bytes),
    )
    release(keys)

    n_tasks = max(
        get_parallelism(docs.sparkSession), math.ceil(metrics["bytes"] / task_bytes)
    )
    sizes = ranges["bytes"].to_numpy()
    plan = ranges[["low"]].assign(
        shard=_assign_balanced_parts(sizes, shards),
        task=_assign_balanced_parts(sizes, n_tasks),
    )
    plan["first_slot"] = ranges["rows"].groupby(plan["shard"]).cumsum() - ranges["rows"]
    assigned_docs = _assign_ranges(
        pack_documents(docs, key=_shard_key()), plan
    ).withColumn("task", F.col("range.task").cast("int"))
    range_window = Window.partitionBy("task", "range.low").orderBy(
        "key", "doc.doc_id", "doc.text"
    )
    slot = F.col("range.first_slot") + F.row_number().over(range_window) - 1
    return unpack_documents(
        assigned_docs.repartitionById(n_tasks, "task"),
        shard=F.col("range.shard").cast("int"),
        slot=slot,
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``shard_documents`` to a new Parquet directory partitioned by shard, and read it back."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )
