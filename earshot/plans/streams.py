"""Streaming jobs, each backfilled from the stored tables in multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.tables import read_table
from earshot.streaming.backfill import backfill
from earshot.streaming.job import StreamJob
from earshot.streaming.mentions import (
    DailyMentions,
    LatestMentions,
    PostingSessions,
    SearchAlerts,
    SentimentWindows,
)
from earshot.streaming.reviews import CrawlMonitor, RatingBoard, ReviewIngest
from earshot.streaming.unanswered import UnansweredReviews
from earshot.workspace import new_scratch_path

# Backfill batches span months, so daily partitions would not reduce the data read or rewritten.
_PERIOD = "month"


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    backfill(job, data_dir, f"{job.folder}/inbox")
    return job.read()


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Reviews table incrementally from a stream of responses."""
    products = read_table(spark, data_dir, "products")
    return _run_backfill(
        ReviewIngest(spark, new_scratch_path(spark, "review-ingest"), products),
        data_dir,
    )


def stream_crawl_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each crawl's status as its responses arrive."""
    return _run_backfill(
        CrawlMonitor(spark, new_scratch_path(spark, "crawl-monitor")), data_dir
    )


def stream_rating_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's mean rating, overall and for its 30 latest reviews, as reviews arrive."""
    return _run_backfill(
        RatingBoard(spark, new_scratch_path(spark, "rating-board")), data_dir
    )


def stream_unanswered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- and two-star reviews with no comment within three days, using the review and comment streams."""
    return _run_backfill(
        UnansweredReviews(
            spark, new_scratch_path(spark, "unanswered-reviews"), period=_PERIOD
        ),
        data_dir,
    )


def stream_daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per day and source, excluding those that arrive more than 24 hours late."""
    job = DailyMentions(
        spark, new_scratch_path(spark, "daily-mentions"), period=_PERIOD
    )
    return _run_backfill(job, data_dir)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a negative post from a high-authority account matches a saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    job = SearchAlerts(
        spark, new_scratch_path(spark, "search-alerts"), searches, period=_PERIOD
    )
    return _run_backfill(job, data_dir)


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per source over 24-hour windows that slide every six hours."""
    job = SentimentWindows(
        spark, new_scratch_path(spark, "sentiment-windows"), period=_PERIOD
    )
    return _run_backfill(job, data_dir)


def stream_latest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 20 latest mentions matching each saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    return _run_backfill(
        LatestMentions(spark, new_scratch_path(spark, "latest-mentions"), searches),
        data_dir,
    )


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's posts to help detect rants and automated accounts."""
    job = PostingSessions(
        spark, new_scratch_path(spark, "posting-sessions"), period=_PERIOD
    )
    return _run_backfill(job, data_dir)
