"""Reports for all saved searches, computed in a single pass over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.feed.repeats import count_distinct_mentions
from earshot.feed.search import match_saved_searches
from earshot.functions.columns import evaluate_once
from earshot.functions.text import tokens
from earshot.functions.times import day_of
from earshot.operators.calendar import day_range_window
from earshot.operators.terms import leading_terms, term_counts


def search_activity(mentions: DataFrame, searches: DataFrame) -> DataFrame:
    """Count matching mentions and their sentiment labels per search, UTC day and source."""
    return count_distinct_mentions(
        match_saved_searches(mentions, searches),
        "search_id",
        day_of("ts").alias("day"),
        "source",
    )


def search_word_clouds(
    mentions: DataFrame, searches: DataFrame, stop_words: DataFrame, k: int = 25
) -> DataFrame:
    """Return the ``k`` most frequent terms in each search's matches, excluding its keyword."""
    matches = F.collect_set(F.struct("search_id", "keyword")).alias("matches")
    # Deduplication shuffles only matching mentions, once each regardless of how many searches they match.
    posts = (
        match_saved_searches(mentions, searches)
        .groupBy("mention_id", "content")
        .agg(matches)
    )
    hits = posts.select(
        "matches", evaluate_once(tokens("content")).alias("tokens")
    ).select("*", F.inline("matches"))
    terms = F.array_remove("tokens", F.col("keyword"))
    return leading_terms(
        term_counts(hits, terms, stop_words, ["search_id"]), k, ["search_id"]
    )


def detect_mention_spikes(
    mentions: DataFrame,
    searches: DataFrame,
    min_mentions: int = 10,
    factor: int = 2,
    lookback_days: int = 7,
) -> DataFrame:
    """Return days on which a search reached both ``min_mentions`` and ``factor`` times its trailing daily mean.

    The feed's first days lack a full lookback window and are never flagged.
    """
    daily = (
        search_activity(mentions, searches)
        .groupBy("search_id", "day")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("negative").alias("negative"),
            F.min_by("source", F.struct(-F.col("mentions"), "source")).alias(
                "top_source"
            ),
        )
    )
    lookback_total = F.coalesce(
        F.sum("mentions").over(day_range_window(["search_id"], -lookback_days, -1)),
        F.lit(0),
    )
    first_comparable_day = mentions.agg(
        F.date_add(day_of(F.min("ts")), lookback_days)
    ).scalar()
    spikes = daily.withColumn("before", lookback_total).filter(
        (F.col("mentions") >= min_mentions)
        & (F.col("mentions") * lookback_days >= F.col("before") * factor)
        & (F.col("day") >= first_comparable_day)
    )
    baseline = F.col("before") / lookback_days
    return spikes.select(
        "search_id",
        "day",
        "mentions",
        baseline.alias("baseline"),
        "negative",
        "top_source",
    )
