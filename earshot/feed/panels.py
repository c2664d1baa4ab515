"""Dashboard panels computed from the feed or from search results. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.feed.repeats import deduplicate_mentions, count_distinct_mentions
from earshot.functions.sentiment import (
    LABELS,
    label_count,
    label_counts,
    label_share,
    labelled_total,
    net_sentiment,
)
from earshot.functions.times import clock_time, day_of, local_day
from earshot.operators.ordering import distinct_top_k, top_k


def latest_first_order() -> list[Column]:
    """Return sort keys for descending timestamp, with ties broken by ascending mention ID."""
    return [F.desc("ts"), F.asc("mention_id")]


def daily_counts(mentions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Count mentions per ``source`` and day in time zone ``tz``, with ``days`` formatted as ``yyyy-MM-dd``."""
    counts = count_distinct_mentions(
        mentions, local_day("ts", tz).alias("days"), "source"
    )
    return counts.select(F.col("days").cast("string"), "source", "mentions")


def sentiment_shares(mentions: DataFrame) -> DataFrame:
    """Build the Sentiment table: each label's fraction of a source's ``labelled`` mentions."""
    counts = count_distinct_mentions(mentions, "source")
    shares = [label_share(label).alias(label.capitalize()) for label in LABELS]
    return counts.select(
        F.col("source").alias("Sentiment"), labelled_total().alias("labelled"), *shares
    )


def latest_mentions(mentions: DataFrame, k: int = 100) -> DataFrame:
    """Build the Latest mentions table: the ``k`` most recent, with their ``rank`` and display fields as strings."""
    posts = mentions.select(
        "mention_id", "ts", "username", "content", "country", "authority"
    )
    return distinct_top_k(posts, [], latest_first_order(), k).select(
        "rank",
        "mention_id",
        "username",
        "content",
        "country",
        F.col("authority").cast("string"),
        clock_time("ts").alias("time"),
        day_of("ts").cast("string").alias("date"),
    )


def summarise_by_country(mentions: DataFrame) -> DataFrame:
    """Return mention count, share of all mentions, distinct accounts and net sentiment per normalised country."""
    country = F.coalesce(
        F.nullif(F.upper(F.trim("country")), F.lit("")), F.lit("UNKNOWN")
    )
    posts = deduplicate_mentions(
        mentions, country.alias("country"), "username", "sentiment"
    )
    counts = posts.groupBy("country").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("username").alias("accounts"),
        *label_counts(),
    )
    share = (F.col("mentions") / posts.agg(F.count("*")).scalar()).alias("share")
    return counts.select(
        "country", "mentions", share, "accounts", net_sentiment().alias("net_sentiment")
    )


def filter_rollup(mentions: DataFrame) -> DataFrame:
    """Return counts for every combination of the country, language and source filters.

    ``level`` identifies the grouping set, e.g. ``c-s``, which distinguishes an unset filter from a null
    value. Mentions are pre-aggregated per account, so the cube expands account rows, not mention rows.
    """
    dimensions = ("country", "lang", "source")
    per_account = count_distinct_mentions(mentions, *dimensions, "username")
    level = F.concat(
        *(F.when(F.grouping(name) == 0, name[0]).otherwise("-") for name in dimensions)
    )
    cube = per_account.cube(*dimensions).agg(
        level.alias("level"),
        F.sum("mentions").alias("mentions"),
        F.count_distinct("username").alias("accounts"),
        F.sum("negative").alias("negative"),
    )
    return cube.select("level", *dimensions, "mentions", "accounts", "negative")


def top_voices(mentions: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts per source by ``score``, the total authority of their mentions."""
    posts = deduplicate_mentions(
        mentions.filter(F.col("username").isNotNull()),
        "source",
        "username",
        "authority",
        "sentiment",
    )
    account_scores = posts.groupBy("source", "username").agg(
        F.coalesce(F.sum("authority"), F.lit(0)).alias("score"),
        F.count("*").alias("mentions"),
        label_count("negative"),
    )
    top_accounts = top_k(
        account_scores, ["source"], [F.desc("score"), F.desc("mentions"), "username"], k
    )
    return top_accounts.select(
        "source", "username", "rank", "score", "mentions", "negative"
    )
