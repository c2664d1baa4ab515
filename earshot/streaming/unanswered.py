"""Find low-rated reviews that were not answered in time, from the review and comment streams.

A comment may arrive before its review, or so late that the review must be retracted from the output.
A stream-stream join could neither wait that long nor retract a row. Instead, low-rated reviews and
comments are partitioned by submission date. A comment can only answer reviews submitted within the
preceding response window, so a batch recomputes just the few output partitions that it can affect.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earshot.reviews.insights import is_bad
from earshot.sinks.versioned import (
    Period,
    VersionedTable,
    add_distinct,
    partition_by_period,
)
from earshot.streaming.job import StreamJob
from earshot.workspace import cached

_REVIEW_SCHEMA = (
    "review_id bigint, product_id string, rating int, submitted_at timestamp_ntz"
)


def _filter_unanswered(overdue: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the reviews that have no comment between their ``submitted_at`` and ``deadline``."""
    replies = comments.selectExpr(
        "review_id AS answered_id", "submitted_at AS answered_at"
    )
    join_condition = F.expr(
        "review_id <=> answered_id AND answered_at BETWEEN submitted_at AND deadline"
    )
    # Keep comments on the left: it is the only side where Spark can split a partition skewed by a popular review.
    answered_ids = (
        replies.join(overdue, join_condition, "left_semi")
        .selectExpr("answered_id AS review_id")
        .distinct()
    )
    return overdue.join(answered_ids, "review_id", "left_anti")


class UnansweredReviews(StreamJob):
    """Lists the one- and two-star reviews that received no comment within ``response_window``.

    A review is listed once the event-time clock (the latest submission in either stream) passes its deadline.
    """

    inputs = ("reviews", "review_comments")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        response_window: timedelta = timedelta(hours=72),
        period: Period = "day",
    ):
        super().__init__(spark, folder)
        self._wait = response_window
        partitioning = partition_by_period(period, "submitted_at")
        self._events = VersionedTable(
            spark,
            f"{folder}/events",
            f"{_REVIEW_SCHEMA}, is_comment boolean",
            partitioning,
        )
        self._list = VersionedTable(
            spark,
            f"{folder}/unanswered",
            f"{_REVIEW_SCHEMA}, deadline timestamp_ntz",
            partitioning,
        )

    def writer(self, reviews: DataFrame, comments: DataFrame) -> DataStreamWriter:
        review_events = reviews.select(
            "review_id",
            "product_id",
            "rating",
            "submitted_at",
            F.lit(False).alias("is_comment"),
        )
        comment_events = comments.select(
            "review_id", "submitted_at", F.lit(True).alias("is_comment")
        )
        return review_events.unionByName(
            comment_events, allowMissingColumns=True
        ).writeStream.foreachBatch(self._update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            max_event_time = batch.agg(F.max("submitted_at").cast("string")).first()[0]
            if max_event_time is None:
                return
            affected_days = self._events.merge(
                batch.filter(F.col("is_comment") | is_bad()), add_distinct
            )
        previous_clock = self._list.note("clock") or max_event_time
        # Reviews that were still open at the previous clock value may be overdue now.
        previous_clock_day = previous_clock.partition(" ")[0]
        self._rebuild_around(
            [*affected_days, previous_clock_day],
            clock=max(previous_clock, max_event_time),
        )

    def _rebuild_around(self, days: Iterable[str], clock: str) -> None:
        """Recompute the output partitions whose reviews could be answered on any of ``days``."""
        partitions = sorted(self._events.parts())

        def get_open_partitions(day: str) -> list[str]:
            """Return the partitions, each named by its first day, that may hold a review still open on ``day``."""
            earliest_day = (datetime.fromisoformat(day) - self._wait).date().isoformat()
            return partitions[
                max(bisect_right(partitions, earliest_day) - 1, 0) : bisect_right(
                    partitions, day
                )
            ]

        stale_partitions = {p for day in days for p in get_open_partitions(day)}
        comment_partitions = [
            p
            for p in partitions
            if stale_partitions.intersection(get_open_partitions(p))
        ]
        overdue = (
            self._events.read(stale_partitions)
            .filter("NOT is_comment")
            .withColumn("deadline", F.col("submitted_at") + F.lit(self._wait))
            .filter(F.col("deadline") < F.lit(clock).cast("timestamp_ntz"))
        )
        comments = self._events.read(comment_partitions).filter("is_comment")
        self._list.replace(
            stale_partitions, _filter_unanswered(overdue, comments), clock=clock
        )

    def read(self) -> DataFrame:
        return self._list.read()
