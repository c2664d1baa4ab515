"""Base class and helpers for streaming jobs: output folder, checkpointing and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.session import overridden, get_parallelism
from earshot.sinks.versioned import VersionedTable

BatchUpdate = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored under ``folder``."""

    #: Input table names, in the order in which ``writer`` takes their streams.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query, including its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def _start(
        self, streams: Sequence[DataFrame], **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query with shuffle partitions capped, as the default of 200 would overload one machine.

        A query copies the session config on startup, so the override is only needed until then.
        """
        num_partitions = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            get_parallelism(self.spark),
        )
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return writer.start()

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the query with ``every`` as its processing-time trigger interval."""
        return self._start(streams, processingTime=every)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._start(streams, availableNow=True).awaitTermination()


def make_idempotent(table: VersionedTable, update: BatchUpdate) -> BatchUpdate:
    """Wrap a non-idempotent update, such as incrementing counts, so that a replayed batch is skipped.

    After a restart, Spark replays the last batch. ``update`` must commit each batch's id with the
    data, under the metadata key ``batch_id``, so the table records whether that batch was applied.
    """

    def idempotent_update(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = table.note("batch_id")
        if last_batch_id is None or batch_id > last_batch_id:
            update(batch, batch_id)
        elif batch_id < last_batch_id:
            raise RuntimeError(
                f"the table holds batch {last_batch_id}, but the checkpoint is at batch {batch_id}"
            )

    return idempotent_update
