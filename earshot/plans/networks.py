"""Graph queries over accounts, replies, terms and review authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.feed import buzz, network
from earshot.reviews import rings
from earshot.sources.tables import read_table


def influencer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence by its PageRank in the directed account interaction graph."""
    return network.rank_influencers(read_table(spark, data_dir, "mentions"))


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention with its thread's root post, its reply depth and the thread size."""
    return network.conversation_threads(read_table(spark, data_dir, "mentions"))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly interact with one another."""
    return network.detect_account_communities(read_table(spark, data_dir, "mentions"))


def buzz_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's terms into themes using connected components of the co-occurrence graph."""
    return buzz.cluster_terms(
        read_table(spark, data_dir, "mentions"),
        read_table(spark, data_dir, "stop_words"),
    )


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of authors whose ratings appear to be coordinated."""
    return rings.find_reviewer_rings(read_table(spark, data_dir, "reviews"))
