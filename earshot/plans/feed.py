"""Dashboard panels and trends computed directly from the social feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.feed import buzz, delivery, panels, saved_searches, sketches
from earshot.feed.repeats import deduplicate_mentions
from earshot.feed.search import filter_by_keyword
from earshot.jobs.search_report import publish_search_report
from earshot.jobs.stores import ReachStore
from earshot.operators.daily_table import main_sources_table
from earshot.plans import WATCHED_KEYWORD, WATCHED_SEARCH
from earshot.sources.tables import read_table
from earshot.workspace import new_scratch_path

DESK_ZONE = "America/New_York"


def _watched_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return WATCHED_SEARCH.hits(read_table(spark, data_dir, "mentions"))


def _read_mention_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed for queries that tokenise every mention."""
    return read_table(spark, data_dir, "mentions", spread=True)


def daily_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feed's Daily mentions table: one row per UTC day, with main-source counts and a total."""
    return main_sources_table(
        panels.daily_counts(read_table(spark, data_dir, "mentions")), ["days"], fill=0
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per source and day in New York time, matching the activity widget."""
    return panels.daily_counts(read_table(spark, data_dir, "mentions"), DESK_ZONE)


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feed's Sentiment table: the sentiment distribution of labelled mentions per source."""
    return panels.sentiment_shares(read_table(spark, data_dir, "mentions"))


def mention_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched search's deduplicated hits: English-language mentions of the brand from the USA."""
    return deduplicate_mentions(
        _watched_search_hits(spark, data_dir),
        "ts",
        "source",
        "username",
        "content",
        "authority",
        "sentiment",
    )


def latest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Latest mentions table from the watched search's 100 most recent hits."""
    return panels.latest_mentions(_watched_search_hits(spark, data_dir))


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms and their display weights for the watched search's word cloud."""
    return buzz.term_weights(
        _watched_search_hits(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def buzz_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence edges between the watched search's top 50 terms."""
    return buzz.build_term_cooccurrence_graph(
        _watched_search_hits(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
        WATCHED_KEYWORD,
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the watched search's four panels under one tag, and summarise its hits per source."""
    mentions = read_table(spark, data_dir, "mentions")
    stop_words = read_table(spark, data_dir, "stop_words")
    return publish_search_report(
        mentions, stop_words, WATCHED_SEARCH, new_scratch_path(spark, "search-report")
    ).summary


def mention_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the watched brand's mentions by country, with account counts and net sentiment."""
    return panels.summarise_by_country(
        filter_by_keyword(read_table(spark, data_dir, "mentions"), WATCHED_KEYWORD)
    )


def top_voices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts per source, ranked by the total authority of their mentions of the watched brand."""
    return panels.top_voices(
        filter_by_keyword(read_table(spark, data_dir, "mentions"), WATCHED_KEYWORD)
    )


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and accounts for every combination of the country, language and source filters."""
    return panels.filter_rollup(read_table(spark, data_dir, "mentions"))


def saved_search_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's matches per day and source, with a breakdown by sentiment."""
    return saved_searches.search_activity(
        _read_mention_texts(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
    )


def saved_search_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 word cloud terms for each saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    stop_words = read_table(spark, data_dir, "stop_words")
    return saved_searches.search_word_clouds(
        read_table(spark, data_dir, "mentions"), searches, stop_words
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a saved search's mention count was at least twice its daily mean over the preceding week."""
    return saved_searches.detect_mention_spikes(
        _read_mention_texts(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 terms by week-over-week growth."""
    return buzz.trending_terms(
        read_table(spark, data_dir, "mentions"),
        read_table(spark, data_dir, "stop_words"),
    )


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and late-arriving mentions per source and week to show what the live daily counts exclude."""
    return delivery.delivery_health(read_table(spark, data_dir, "mentions"))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts per source from stored daily sketches."""
    store = ReachStore(spark, new_scratch_path(spark, "reach-store"))
    store.merge(read_table(spark, data_dir, "mentions"))
    return sketches.estimate_trailing_reach(store.read())


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.5% of a language's feed, using bounded memory."""
    return sketches.find_frequent_terms(
        _read_mention_texts(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )
