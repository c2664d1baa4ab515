"""Streaming deduplication of mentions, regardless of how late the original or a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.sinks.versioned import Period, VersionedTable, partition_by_period
from earshot.streaming.job import BatchUpdate, make_idempotent
from earshot.workspace import cached


class SeenMentions:
    """Tracks the mention ids a job has seen, partitioned by the ``period`` in which they were received.

    Duplicates of a mention share ``received_at``, so a batch is compared only with the partitions that
    it touches. No watermark is needed, and executors hold no state that grows with the feed.
    """

    _SCHEMA = "mention_id bigint, received_at timestamp_ntz, batch_id bigint"

    def __init__(self, spark: SparkSession, folder: str, period: Period = "day"):
        self._ids = VersionedTable(
            spark,
            f"{folder}/seen",
            self._SCHEMA,
            partition_by_period(period, "received_at"),
        )

    def first_arrivals_to(self, update: BatchUpdate) -> BatchUpdate:
        """Wrap ``update`` to deduplicate mentions within and across batches. A replayed batch yields the same rows."""

        def record_seen_ids(new_mentions: DataFrame, batch_id: int) -> None:
            self._ids.append(
                new_mentions.withColumn("batch_id", F.lit(batch_id)), batch_id=batch_id
            )

        def deduplicate_and_update(batch: DataFrame, batch_id: int) -> None:
            seen_ids = self._ids.read(self._ids.parts_of(batch)).filter(
                F.col("batch_id") < batch_id
            )
            with cached(
                batch.distinct().join(seen_ids, "mention_id", "left_anti")
            ) as new_mentions:
                make_idempotent(self._ids, record_seen_ids)(new_mentions, batch_id)
                update(new_mentions, batch_id)

        return deduplicate_and_update
