"""Queries over the widgets and pages captured from the social listening dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.dashboard import activity, sentiment
from earshot.jobs.csv_delivery import CsvDelivery
from earshot.jobs.dashboard_exports import (
    export_daily_mentions,
    export_latest_mentions,
    export_sentiment,
)
from earshot.jobs.run_archive import RunArchive
from earshot.jobs.stores import ActivityStore, CardArchive
from earshot.operators.batches import split_into_batches
from earshot.operators.daily_table import main_sources_table
from earshot.operators.faults import accepted
from earshot.operators.markup import extract_records
from earshot.sources.tables import read_table
from earshot.workspace import new_scratch_path


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_runs", spread=True)


def daily_mentions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's Daily mentions table, aligning series by position, and return the main sources' counts."""
    cells = export_daily_mentions(
        _runs(spark, data_dir), new_scratch_path(spark, "daily-export")
    )
    return main_sources_table(cells, ["run_id", "pos", "days"])


def sentiment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's Sentiment table, preserving the shares reported by the widget."""
    return export_sentiment(
        read_table(spark, data_dir, "dashboard_runs"),
        new_scratch_path(spark, "sentiment-export"),
    )


def latest_mentions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mention cards from each run's page and return all cards with a ``complete`` flag."""
    cards = export_latest_mentions(
        _runs(spark, data_dir), new_scratch_path(spark, "cards-export")
    )
    return cards.withColumn("complete", F.col("error").isNull()).drop("error")


def dashboard_run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each run's three tables under its timestamp tag and return the stored row counts."""
    archive = RunArchive(spark, new_scratch_path(spark, "run-archive"), period="month")
    archive.resume(_runs(spark, data_dir))
    return archive.summary()


def dashboard_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three CSV files per run and read the cells back, casting sentiment shares to double."""
    delivery = CsvDelivery(spark, new_scratch_path(spark, "csv-delivery"))
    delivery.deliver(_runs(spark, data_dir))
    is_share = F.expr("file = 'sentiment' AND record > 0 AND col > 0 AND value <> ''")
    value_col = F.col("value")
    typed_columns = {
        "value": F.when(~is_share, value_col),
        "share": F.when(is_share, value_col.cast("double")),
    }
    return delivery.cells().withColumns(typed_columns)


def daily_mentions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's Daily mentions table, aligning by date so that ragged series are handled correctly."""
    return main_sources_table(
        activity.align_by_date(_runs(spark, data_dir)), ["run_id", "days"], fill=0
    )


def activity_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity series where positional alignment produces misplaced, dropped or empty cells."""
    return activity.find_misaligned_series(_runs(spark, data_dir))


def activity_series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runs into a store in two batches and return one continuous activity series per search and source."""
    store = ActivityStore(spark, new_scratch_path(spark, "activity-store"))
    for batch in split_into_batches(_runs(spark, data_dir), "run_id", 2):
        store.merge(batch)
    return store.read()


def stack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment bounds for each run's stacked sentiment bars."""
    sentiment_df = accepted(
        sentiment.build_sentiment_table(
            read_table(spark, data_dir, "dashboard_runs"), on_error="keep"
        )
    )
    segments = sentiment.stack_segments(sentiment_df, ["run_id", "pos", "Sentiment"])
    return segments.select("run_id", "pos", "label", "Sentiment", "share", "lo", "hi")


def sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net sentiment between consecutive runs for each search and source."""
    return sentiment.sentiment_drift(read_table(spark, data_dir, "dashboard_runs"))


def mention_card_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runs in two batches and return each search's typed, deduplicated mention cards."""
    archive = CardArchive(
        spark, new_scratch_path(spark, "card-archive"), period="month"
    )
    for batch in split_into_batches(_runs(spark, data_dir), "run_id", 2):
        archive.merge(batch)
    return archive.read()


def extract_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the card extractor to arbitrary web pages and return the first advertisement in each page's body."""
    pages = read_table(spark, data_dir, "pages", spread=True).select("page_id", "html")
    return extract_records(
        pages, tag="body", css_class=None, fields={"ad": "ad"}, on_error="keep"
    ).drop("error")
