"""Graph analytics for the feed: influencer ranking, community detection and conversation threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.feed.repeats import deduplicate_mentions
from earshot.graphs.communities import detect_communities
from earshot.graphs.forests import find_roots
from earshot.graphs.messages import ShardedGraph, is_self_loop
from earshot.graphs.pagerank import page_rank
from earshot.operators.joins import attach
from earshot.workspace import materialize


def accounts(mentions: DataFrame) -> DataFrame:
    """Return each mention's lowercased username as ``id``, skipping nulls."""
    return mentions.filter(F.col("username").isNotNull()).select(
        F.lower("username").alias("id")
    )


def extract_mention_edges(mentions: DataFrame) -> DataFrame:
    """Return one edge per ``@name`` reference from a mention's author, ``src``, to another known account, ``dst``."""
    handles = F.regexp_extract_all(F.lower("content"), F.lit("@([a-z0-9_]+)"), 1)
    edges = mentions.filter(F.col("content").contains("@")).select(
        "mention_id", F.lower("username").alias("src"), F.explode(handles).alias("dst")
    )
    known_accounts = accounts(mentions).select(F.col("id").alias("dst")).distinct()
    return attach(edges.filter("src <> dst"), known_accounts, ["dst"])


def rank_influencers(
    mentions: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each account's in-degree and PageRank ``score``, with PageRank edges weighted by mention count."""
    edges = deduplicate_mentions(extract_mention_edges(mentions), "src", "dst").select(
        "src", "dst", F.lit(1).alias("weight")
    )
    graph = ShardedGraph.build(accounts(mentions), edges)
    in_degrees = graph.edges.groupBy(F.col("dst").alias("id")).agg(
        F.count_if(~is_self_loop()).alias("addressed_by")
    )
    return in_degrees.join(
        page_rank(graph, damping, tolerance), "id"
    ).withColumnRenamed("id", "username")


def detect_account_communities(
    mentions: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Detect communities in the undirected ``@name`` graph, each labelled by its smallest username."""
    both_directions = F.expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    edges = materialize(
        extract_mention_edges(mentions).select(both_directions).distinct()
    )
    graph = ShardedGraph.build(
        edges.select(F.col("src").alias("id")), edges.withColumn("weight", F.lit(1))
    )
    members = detect_communities(graph, tolerance).join(graph.vertices(), "id")
    communities = members.groupBy("community").agg(
        F.min("id").alias("name"), F.count("*").alias("community_size")
    )
    return attach(members, communities, ["community"]).select(
        F.col("id").alias("username"),
        F.col("out_weight").alias("degree"),
        F.col("name").alias("community"),
        "community_size",
    )


def conversation_threads(mentions: DataFrame) -> DataFrame:
    """Return each mention's thread ``root_id``, its ``depth`` below that root, and the ``thread_size``.

    A self-reply or a reply to an unknown mention starts a new thread. All three columns are null
    for a mention whose reply chain leads into a cycle.
    """
    replies = deduplicate_mentions(
        mentions.filter("reply_to <> mention_id"), "reply_to"
    ).toDF("id", "parent")
    children = attach(
        replies, deduplicate_mentions(mentions).toDF("parent"), ["parent"]
    )
    resolved_replies = find_roots(children).selectExpr(
        "id AS mention_id", "root AS root_id", "int(depth) AS depth"
    )
    root_mentions = deduplicate_mentions(mentions).join(
        resolved_replies, "mention_id", "left_anti"
    )
    roots = root_mentions.selectExpr(
        "mention_id", "mention_id AS root_id", "0 AS depth"
    )
    reply_counts = resolved_replies.groupBy("root_id").agg(
        F.count("*").alias("replies")
    )
    thread_size = F.when(
        F.col("root_id").isNotNull(), F.coalesce("replies", F.lit(0)) + 1
    )
    threads = attach(
        roots.unionByName(resolved_replies), reply_counts, ["root_id"], "left"
    )
    return threads.select(
        "mention_id", "root_id", "depth", thread_size.alias("thread_size")
    )
