"""Streaming jobs over the social feed.

The feed contains duplicates and delivers some mentions days after they were posted. No job drops a
mention based on when it was posted, received or delivered.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earshot.feed.delivery import LATENESS_THRESHOLD, is_late
from earshot.feed.panels import latest_first_order
from earshot.feed.search import match_saved_searches
from earshot.feed.sessions import SESSION_GAP, merge_sessions, build_partial_sessions
from earshot.functions.sentiment import (
    LABELS,
    is_labelled,
    label_counts,
    label_share,
    labelled_total,
)
from earshot.functions.times import day_of
from earshot.operators.ordering import distinct_top_k
from earshot.sinks.exports import write_table
from earshot.sinks.versioned import (
    Period,
    VersionedTable,
    sum_by,
    partition_by_hash,
    partition_by_period,
)
from earshot.sources.tables import SCHEMAS
from earshot.streaming.arrivals import SeenMentions
from earshot.streaming.job import StreamJob, make_idempotent
from earshot.workspace import cached


class DailyMentions(StreamJob):
    """Counts mentions per UTC day and source.

    Mentions received more than ``late_after`` after posting are written to a separate table instead.
    """

    inputs = ("mentions",)
    _SCHEMA = "day date, source string, mentions bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = LATENESS_THRESHOLD,
        period: Period = "day",
    ):
        super().__init__(spark, folder)
        self._late_after = late_after
        self._seen = SeenMentions(spark, folder, period)
        self._counts = VersionedTable(
            spark, f"{folder}/counts", self._SCHEMA, partition_by_period("month", "day")
        )

    def writer(self, mentions: DataFrame) -> DataStreamWriter:
        update = make_idempotent(
            self._counts, self._seen.first_arrivals_to(self._update)
        )
        return mentions.writeStream.foreachBatch(update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        late_condition = is_late(self._late_after)
        write_table(
            batch.filter(late_condition), f"{self.folder}/late/batch={batch_id}"
        )
        increments = batch.filter(~late_condition).select(
            day_of("ts").alias("day"), "source", F.lit(1).alias("mentions")
        )
        self._counts.merge(increments, sum_by("day", "source"), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()

    def late_mentions(self) -> DataFrame:
        """Return the deduplicated mentions that arrived too late to be counted."""
        return (
            self.spark.read.schema(SCHEMAS["mentions"])
            .parquet(f"{self.folder}/late")
            .drop("batch")
        )


class SearchAlerts(StreamJob):
    """Emits one alert per saved search for each negative match from an account with at least ``min_authority``."""

    inputs = ("mentions",)
    _SCHEMA = "search_id bigint, mention_id bigint, ts timestamp_ntz, source string, username string, authority int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        searches: DataFrame,
        min_authority: int = 7,
        period: Period = "day",
    ):
        super().__init__(spark, folder)
        self._searches = searches
        self._min_authority = min_authority
        self._seen = SeenMentions(spark, folder, period)
        self._alerts = VersionedTable(
            spark, f"{folder}/alerts", self._SCHEMA, partition_by_period("month", "ts")
        )

    def writer(self, mentions: DataFrame) -> DataStreamWriter:
        candidates = mentions.filter(
            (F.col("sentiment") == "negative")
            & (F.col("authority") >= self._min_authority)
        )
        update = make_idempotent(
            self._alerts, self._seen.first_arrivals_to(self._update)
        )
        return candidates.writeStream.foreachBatch(update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.append(
            match_saved_searches(batch, self._searches), batch_id=batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class SentimentWindows(StreamJob):
    """Maintains each source's sentiment shares over sliding windows of ``length`` that start every ``slide``."""

    inputs = ("mentions",)
    _SCHEMA = "window_start timestamp_ntz, source string, positive bigint, neutral bigint, negative bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        period: Period = "day",
    ):
        super().__init__(spark, folder)
        self._length = length
        self._slide = slide
        self._seen = SeenMentions(spark, folder, period)
        self._windows = VersionedTable(
            spark,
            f"{folder}/windows",
            self._SCHEMA,
            partition_by_period("month", "window_start"),
        )

    def writer(self, mentions: DataFrame) -> DataStreamWriter:
        labelled = mentions.filter(is_labelled()).select(
            "mention_id", "received_at", "ts", "source", "sentiment"
        )
        update = make_idempotent(
            self._windows, self._seen.first_arrivals_to(self._update)
        )
        return labelled.writeStream.foreachBatch(update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        window_start = F.window("ts", self._length, self._slide)["start"].alias(
            "window_start"
        )
        counts = batch.groupBy(window_start, "source").agg(*label_counts())
        self._windows.merge(counts, sum_by("window_start", "source"), batch_id=batch_id)

    def read(self) -> DataFrame:
        shares = [label_share(label).alias(label) for label in LABELS]
        return self._windows.read().select(
            "window_start", "source", labelled_total().alias("labelled"), *shares
        )


class LatestMentions(StreamJob):
    """Maintains the ``k`` latest matches for each saved search.

    A duplicate is either already in the top ``k`` or too old to qualify, so seen ids are not tracked.
    """

    inputs = ("mentions",)
    _SCHEMA = "search_id bigint, rank int, mention_id bigint, ts timestamp_ntz, username string, content string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        searches: DataFrame,
        k: int = 20,
        buckets: int = 4,
    ):
        super().__init__(spark, folder)
        self._searches, self._k = searches, k
        self._panels = VersionedTable(
            spark,
            f"{folder}/panels",
            self._SCHEMA,
            partition_by_hash(buckets, "search_id"),
        )

    def writer(self, mentions: DataFrame) -> DataStreamWriter:
        matches = match_saved_searches(mentions, self._searches)
        panel_rows = matches.select(
            "search_id", "mention_id", "ts", "username", "content"
        )
        return panel_rows.writeStream.foreachBatch(self._update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._panels.merge(batch, self._keep_newest)

    def _keep_newest(self, existing: DataFrame, matches: DataFrame) -> DataFrame:
        return distinct_top_k(
            existing.drop("rank").unionByName(matches),
            ["search_id"],
            latest_first_order(),
            self._k,
        )

    def read(self) -> DataFrame:
        return self._panels.read()


class PostingSessions(StreamJob):
    """Maintains each account's posting sessions. A late mention may extend a session or merge two.

    Sessions are partitioned by the ``period`` in which they end. Those that ended more than ``gap``
    before a batch's earliest mention cannot change, so their partitions are pruned.
    """

    inputs = ("mentions",)
    _SCHEMA = "username string, first_ts timestamp_ntz, last_ts timestamp_ntz, mentions bigint, negative bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        period: Period = "day",
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._seen = SeenMentions(spark, folder, period)
        self._sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            self._SCHEMA,
            partition_by_period(period, "last_ts"),
        )

    def writer(self, mentions: DataFrame) -> DataStreamWriter:
        posts = mentions.select(
            "mention_id", "received_at", "ts", "username", "sentiment"
        )
        update = make_idempotent(
            self._sessions, self._seen.first_arrivals_to(self._update)
        )
        return posts.writeStream.foreachBatch(update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(batch, self._gap)) as partial_sessions:
            earliest_ends = partial_sessions.select(
                (F.col("first_ts") - F.lit(self._gap)).alias("last_ts")
            )
            first_partition = min(self._sessions.parts_of(earliest_ends), default=None)
            if first_partition is not None:
                affected_partitions = [
                    partition
                    for partition in self._sessions.parts()
                    if partition >= first_partition
                ]
                merged = merge_sessions(
                    self._sessions.read(affected_partitions).unionByName(
                        partial_sessions
                    ),
                    self._gap,
                )
                self._sessions.replace(affected_partitions, merged, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read()
