"""Run a dashboard search against the feed and publish its four panels under one run tag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.dashboard.cards import CARD_FIELDS
from earshot.dashboard.sentiment import SENTIMENT_COLUMNS
from earshot.feed.panels import daily_counts, latest_mentions, sentiment_shares
from earshot.feed.repeats import deduplicate_mentions
from earshot.feed.search import Search
from earshot.functions.sentiment import LABELS, label_counts, label_share
from earshot.functions.text import tokens
from earshot.functions.times import day_of
from earshot.operators.daily_table import daily_table
from earshot.operators.terms import leading_terms, term_counts
from earshot.sinks.exports import current_run_tag, write_run
from earshot.workspace import materialize

PANEL_ROWS = 100


@dataclass(frozen=True)
class SearchReport:
    """The run tag of the published panels and a per-source summary of the same search hits."""

    run_tag: str
    summary: DataFrame


def _summarise_sources(hits: DataFrame, terms: DataFrame, keyword: str) -> DataFrame:
    """Summarise distinct hits by source: volume, peak day, sentiment shares, latest hit and top non-keyword term."""
    # Bitwise NOT reverses the id order, so the maximum struct is the latest hit, with ties broken by lowest id.
    recency = F.struct("ts", F.bitwise_not("mention_id").alias("reversed_id"))
    daily_stats = hits.groupBy("source", day_of("ts").cast("string").alias("day")).agg(
        F.count("*").alias("n"), *label_counts(), F.max(recency).alias("latest")
    )
    source_stats = daily_stats.groupBy("source").agg(
        F.sum("n").alias("mentions"),
        F.min_by("day", F.struct(-F.col("n"), "day")).alias("peak_day"),
        F.max("n").alias("peak_mentions"),
        *(F.sum(label).alias(label) for label in LABELS),
        F.bitwise_not(F.max("latest")["reversed_id"]).alias("latest_id"),
    )
    top_terms = leading_terms(
        terms.filter(F.col("term") != keyword.lower()), 1, ["source"]
    )
    return source_stats.join(top_terms, "source", "left").select(
        "source",
        "mentions",
        "peak_day",
        "peak_mentions",
        *(label_share(label).alias(label.capitalize()) for label in LABELS),
        "latest_id",
        F.col("term").alias("top_term"),
    )


def publish_search_report(
    mentions: DataFrame,
    stop_words: DataFrame,
    search: Search,
    folder: str,
    run_tag: str | None = None,
) -> SearchReport:
    """Write a search's panels as CSV to ``<folder>/<panel>/run_tag=<tag>``, and summarise its hits.

    ``run_tag`` defaults to the job's start time. Output under other tags is preserved. The feed is
    searched once, so all panels use the same snapshot of hits even if new mentions arrive.
    """
    run_tag = run_tag or current_run_tag()
    columns = (
        "ts",
        "source",
        "username",
        "content",
        "country",
        "authority",
        "sentiment",
    )
    hits = materialize(deduplicate_mentions(search.hits(mentions), *columns))
    terms = materialize(term_counts(hits, tokens("content"), stop_words, ["source"]))
    word_cloud = leading_terms(
        terms.groupBy("term").agg(F.sum("n").alias("n")), PANEL_ROWS
    )
    panels = {
        "daily_mentions": daily_table(daily_counts(hits), ["days"], fill=0).orderBy(
            "days"
        ),
        "sentiment": sentiment_shares(hits)
        .select(*SENTIMENT_COLUMNS)
        .orderBy("Sentiment"),
        "top_terms": word_cloud.sortWithinPartitions("rank"),
        "latest_mentions": latest_mentions(hits, PANEL_ROWS)
        .sortWithinPartitions("rank")
        .select(*CARD_FIELDS),
    }
    write_run(panels, folder, run_tag)
    return SearchReport(run_tag, _summarise_sources(hits, terms, search.keyword))
