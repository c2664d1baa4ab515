"""Streaming jobs over review responses and reviews.

These jobs must never drop late data, so they set no watermark. Their state is stored in
partitioned tables, and each batch reads only the partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earshot.operators.joins import attach
from earshot.operators.ordering import top_k
from earshot.reviews.answer import newest_first_order
from earshot.reviews.crawls import CRAWL, capture_log, crawl_status, page_log
from earshot.reviews.insights import is_rated
from earshot.reviews.responses import REVIEW_COLUMNS, validate_responses
from earshot.sinks.versioned import (
    SINGLE_PARTITION,
    VersionedTable,
    add_distinct,
    partition_by_hash,
)
from earshot.streaming.job import StreamJob, make_idempotent
from earshot.workspace import cached


class ReviewIngest(StreamJob):
    """Parses incoming responses into rows of the Reviews table and quarantines invalid records.

    Both outcomes are partitions of one file sink, so each response is decoded once and the two
    commit together.
    """

    inputs = ("review_pages",)
    _SCHEMA = """
        capture_id bigint, pos int, Device string, Title string, ReviewText string, SubmissionTime date,
        UserNickname string, Rating int, error string, payload string, outcome string
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self._products = products

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        validated = validate_responses(
            captures.select("capture_id", "body"), self._products
        )
        outcome = F.when(F.col("error").isNull(), "accepted").otherwise("quarantined")
        output_df = validated.select(
            "capture_id",
            "pos",
            *REVIEW_COLUMNS,
            "error",
            "payload",
            outcome.alias("outcome"),
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/reviews")
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        return (
            self.spark.read.schema(self._SCHEMA)
            .parquet(f"{self.folder}/reviews")
            .filter(F.col("outcome") == outcome)
        )

    def read(self) -> DataFrame:
        return self._with_outcome("accepted").select(
            "capture_id", "pos", *REVIEW_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the unparseable captures and invalid reviews, with ``error`` and ``payload``."""
        return self._with_outcome("quarantined").select(
            "capture_id", "pos", "error", "payload"
        )


class CrawlMonitor(StreamJob):
    """Maintains each crawl's status: its pages, failures, and the offset at which it reached its total.

    Crawl ids increase over time, so blocks of consecutive ids share a bucket. A batch then touches
    only the few buckets that contain active crawls.
    """

    inputs = ("review_pages",)
    _LOG = """
        capture_id bigint, crawl_id bigint, product_id string, page_offset bigint, started_at timestamp_ntz,
        fetched_at timestamp_ntz, http_status int, total_results bigint, n_rows bigint
    """
    _STATUS = """
        product_id string, crawl_id bigint, pages bigint, collected bigint, failures bigint,
        expected bigint, reached_offset bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_block: int = 4096,
        buckets: int = 256,
    ):
        super().__init__(spark, folder)
        partitioning = partition_by_hash(buckets, f"crawl_id div {ids_per_block}")
        self._log = VersionedTable(
            spark, f"{folder}/capture_log", self._LOG, partitioning
        )
        self._status = VersionedTable(
            spark, f"{folder}/status", self._STATUS, partitioning
        )

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        return capture_log(captures).writeStream.foreachBatch(self._update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            affected_partitions = self._log.merge(batch, add_distinct)
            crawl_keys = batch.select(*CRAWL).distinct()
            updated = crawl_status(
                page_log(attach(self._log.read(affected_partitions), crawl_keys, CRAWL))
            )
            unchanged = self._status.read(affected_partitions).join(
                crawl_keys, CRAWL, "left_anti"
            )
            self._status.replace(affected_partitions, unchanged.unionByName(updated))

    def read(self) -> DataFrame:
        return self._status.read()


class RatingBoard(StreamJob):
    """Maintains each product's average rating, overall and over its latest ``num_recent`` reviews.

    Each batch appends one partial aggregate per affected product: review count, rating sum and latest
    ratings. Merging these keeps the same size bound, so rows do not grow with a product's review count.
    """

    inputs = ("reviews",)
    _SCHEMA = """
        product_id string, n bigint, stars bigint,
        recent array<struct<submitted_at: timestamp_ntz, precedence: bigint, rating: int>>
    """

    def __init__(self, spark: SparkSession, folder: str, num_recent: int = 30):
        super().__init__(spark, folder)
        self._recent = num_recent
        self._board = VersionedTable(
            spark, f"{folder}/board", self._SCHEMA, SINGLE_PARTITION
        )

    def writer(self, reviews: DataFrame) -> DataStreamWriter:
        ratings = reviews.filter(is_rated()).select(
            "product_id", "submitted_at", "review_id", "rating"
        )
        return ratings.writeStream.foreachBatch(
            make_idempotent(self._board, self._update)
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("product_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("stars")
        )
        # Break timestamp ties by treating the review with the lower id as newer.
        entry = F.struct(
            "submitted_at", F.bitwise_not("review_id").alias("precedence"), "rating"
        )
        recent = top_k(
            batch, ["product_id"], newest_first_order("review_id"), self._recent
        ).withColumn("recent", F.array(entry))
        deltas = totals.unionByName(
            recent.select("product_id", "recent"), allowMissingColumns=True
        )
        self._board.append(self._add_up(deltas), self._add_up, batch_id=batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        recent = F.slice(
            F.sort_array(F.flatten(F.collect_list("recent")), asc=False),
            1,
            self._recent,
        ).alias("recent")
        return df.groupBy("product_id").agg(
            F.sum("n").alias("n"), F.sum("stars").alias("stars"), recent
        )

    def read(self) -> DataFrame:
        recent_rating_sum = F.aggregate(
            "recent.rating", F.lit(0), lambda total, rating: total + rating
        )
        return self._add_up(self._board.read()).select(
            "product_id",
            "n",
            (F.col("stars") / F.col("n")).alias("avg_rating"),
            F.array_max("recent.submitted_at").alias("newest_at"),
            (recent_rating_sum / F.array_size("recent")).alias("recent_avg"),
        )
