"""Tables built incrementally by merging batches of captures.

Conflicts are resolved by capture time, so merges are idempotent and the results do not depend on
how captures are batched or on the order of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.dashboard.activity import get_valid_points
from earshot.dashboard.cards import extract_mention_cards, cast_card_fields
from earshot.feed.sketches import build_reach_sketches
from earshot.functions.text import collapse_whitespace, strip_text
from earshot.operators.faults import accepted
from earshot.operators.ordering import top_k
from earshot.reviews.history import OBSERVATION_ORDER, sightings
from earshot.sinks.versioned import (
    SINGLE_PARTITION,
    Period,
    VersionedTable,
    partition_by_period,
)

_DAY_MS = 86_400_000


class ReviewStore:
    """The latest version of every crawled review.

    The table is merge-on-read: a merge appends only the batch's versions, and reads select the
    latest of the few rows stored for each review.
    """

    _SCHEMA = """
        review_id string, first_seen timestamp_ntz,
        latest struct<started_at: timestamp_ntz, capture_id: bigint, pos: int,
                      product_id: string, title: string, review_text: string, rating: int>
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, f"{folder}/reviews", self._SCHEMA, SINGLE_PARTITION
        )

    def merge(self, captures: DataFrame) -> None:
        """Upsert the reviews in a batch of responses, keeping the most recently observed version of each."""
        observations = sightings(captures, ["ProductId", "Title", "ReviewText"]).dropna(
            subset=["Title", "ReviewText"]
        )
        # Structs are compared field by field, so the maximum is the latest observation.
        version = F.struct(
            *OBSERVATION_ORDER,
            F.col("ProductId").alias("product_id"),
            strip_text("Title").alias("title"),
            collapse_whitespace("ReviewText").alias("review_text"),
            "rating",
        )
        incoming = observations.select(
            "review_id",
            F.col("started_at").alias("first_seen"),
            version.alias("latest"),
        )
        self._table.append(self._keep_latest(incoming), self._keep_latest)

    @staticmethod
    def _keep_latest(versions: DataFrame) -> DataFrame:
        by_review = versions.groupBy("review_id")
        return by_review.agg(
            F.min("first_seen").alias("first_seen"), F.max("latest").alias("latest")
        )

    def read(self) -> DataFrame:
        return self._keep_latest(self._table.read()).select(
            "review_id",
            *(
                f"latest.{name}"
                for name in ("product_id", "title", "review_text", "rating")
            ),
            "first_seen",
            F.col("latest.started_at").alias("last_seen"),
        )


class ActivityStore:
    """One activity time series per search and source, merged from the overlapping windows of many runs.

    Each partition spans a fixed number of days, so a batch of new runs rewrites only recent partitions.
    """

    _POINT = ("search_id", "source", "epoch_ms")
    _RECENCY = ("started_at", "run_id", "source_pos", "pos")
    _SCHEMA = """
        search_id bigint, source string, epoch_ms bigint, mentions bigint,
        started_at timestamp_ntz, run_id bigint, source_pos int, pos int
    """

    def __init__(self, spark: SparkSession, folder: str, days_per_partition: int = 14):
        partition_expr = f"epoch_ms div {days_per_partition * _DAY_MS}"
        self._table = VersionedTable(
            spark, f"{folder}/activity", self._SCHEMA, partition_expr
        )

    def merge(self, runs: DataFrame) -> None:
        """Upsert a batch of runs, keeping the latest run's count for each data point even if it is lower."""
        points = get_valid_points(runs).select(*self._POINT, "mentions", *self._RECENCY)
        self._table.merge(points, self._keep_newest)

    def _keep_newest(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return top_k(
            existing.unionByName(incoming),
            self._POINT,
            [F.desc(name) for name in self._RECENCY],
            1,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._POINT, "mentions", "run_id")


class CardArchive:
    """The mentions captured for each search, deduplicated across runs.

    A separate table records which run observed which mention, so a run merged twice is still
    counted once. Both tables are partitioned by the ``period`` of ``posted_at``.
    """

    _MENTION = ("search_id", "username", "posted_at", "content")
    _CARD = "search_id bigint, username string, posted_at timestamp_ntz, content string, country string, authority int"

    def __init__(self, spark: SparkSession, folder: str, period: Period = "day"):
        partition_expr = partition_by_period(period, "posted_at")
        observation_schema = (
            f"{self._CARD}, run_id bigint, started_at timestamp_ntz, pos int"
        )
        archive_schema = f"{self._CARD}, runs bigint, first_seen timestamp_ntz"
        self._showings = VersionedTable(
            spark, f"{folder}/card_showings", observation_schema, partition_expr
        )
        self._cards = VersionedTable(
            spark, f"{folder}/cards", archive_schema, partition_expr
        )

    def merge(self, runs: DataFrame) -> None:
        """Merge the complete, dated cards from a batch of runs."""
        cards = extract_mention_cards(
            runs.select("run_id", "search_id", "started_at", "page_html"), "keep"
        )
        affected_partitions = self._showings.merge(
            cast_card_fields(accepted(cards)), self._first_card_per_run
        )
        latest_fields = F.max_by(
            F.struct("country", "authority"), F.struct("started_at", "run_id")
        )
        archived = (
            self._showings.read(affected_partitions)
            .groupBy(*self._MENTION)
            .agg(
                latest_fields.alias("shown"),
                F.count("*").alias("runs"),
                F.min("started_at").alias("first_seen"),
            )
        )
        self._cards.replace(affected_partitions, archived.select("*", "shown.*"))

    def _first_card_per_run(
        self, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        return top_k(
            existing.unionByName(incoming), [*self._MENTION, "run_id"], ["pos"], 1
        )

    def read(self) -> DataFrame:
        return self._cards.read()


class ReachStore:
    """HyperLogLog sketches of the posting accounts per source and day.

    They estimate reach over any date range without rescanning the feed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "source string, day date, sketch binary"
        self._table = VersionedTable(
            spark, f"{folder}/reach", schema, partition_by_period("month", "day")
        )

    def merge(self, mentions: DataFrame) -> None:
        """Merge a batch of mentions. Adding an account that is already in a sketch has no effect."""
        self._table.merge(build_reach_sketches(mentions), self._unite)

    @staticmethod
    def _unite(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy("source", "day")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    def read(self) -> DataFrame:
        return self._table.read()
