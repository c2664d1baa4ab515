"""Detect rings of authors who give the same products the same ratings on the same days.

A vote is a (product, day, rating) tuple. Two authors are linked if they share votes on two
different products. A full self-join would be quadratic for high-degree votes or authors, so each
link is found from its lower-degree side (following Chiba and Nishizeki, 1985):

* If a vote's voter count is at most the author's vote count, the author is paired with its other voters.
* Otherwise, the vote is paired with the author's lower-degree votes. All authors who share the
  same pair of votes are linked to each other and form a clique.

Small cliques are expanded into pairwise links. For large ones, such as account farms, links are only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.bits import set_fingerprint
from earshot.functions.times import day_of
from earshot.graphs.components import connected_components
from earshot.operators.joins import attach
from earshot.session import get_parallelism
from earshot.workspace import materialize, run_concurrently


def _get_shared_votes(reviews: DataFrame) -> DataFrame:
    """Return (``author``, ``vote``) pairs with ``voters`` per vote and ``votes`` per author, where both exceed 1."""
    vote = F.struct("product_id", day_of("submitted_at").alias("day"), "rating")
    valid_reviews = reviews.dropna(subset=["author_id", "rating"])
    votes = valid_reviews.select(
        F.col("author_id").alias("author"), vote.alias("vote")
    ).distinct()
    voter_counts = (
        votes.groupBy("vote").agg(F.count("*").alias("voters")).filter("voters > 1")
    )
    vote_counts = (
        votes.groupBy("author").agg(F.count("*").alias("votes")).filter("votes > 1")
    )
    return attach(attach(votes, voter_counts, ["vote"]), vote_counts, ["author"])


def _get_high_activity_author_links(votes: DataFrame) -> DataFrame:
    """Find links (``a`` < ``b``) through votes whose voter count is at most the author's vote count."""
    co_voters = (
        votes.filter("votes >= voters")
        .alias("x")
        .join(votes.alias("y"), "vote")
        .filter("x.author <> y.author")
    )
    pairs = co_voters.groupBy(
        F.least("x.author", "y.author").alias("a"),
        F.greatest("x.author", "y.author").alias("b"),
    )
    has_multiple_products = F.min("vote.product_id") != F.max("vote.product_id")
    return (
        pairs.agg(has_multiple_products.alias("linked")).filter("linked").drop("linked")
    )


def _get_clique_members(votes: DataFrame) -> DataFrame:
    """Return each ``author`` of each ``clique`` (shared vote pair), with its ``size`` and ``lowest`` author id."""
    vote_pairs = (
        votes.filter("voters > votes")
        .alias("x")
        .join(votes.alias("y"), "author")
        .filter(
            "(x.voters, x.vote) > (y.voters, y.vote) AND x.vote.product_id <> y.vote.product_id"
        )
        .selectExpr("author", "struct(x.vote AS larger, y.vote AS smaller) AS clique")
    )
    cliques = vote_pairs.groupBy("clique").agg(
        F.count("*").alias("size"), F.min("author").alias("lowest")
    )
    return attach(vote_pairs, cliques.filter("size > 1"), ["clique"])


def _expand_clique_links(small_cliques: DataFrame) -> DataFrame:
    pairs = (
        small_cliques.alias("x")
        .join(small_cliques.alias("y"), "clique")
        .filter("x.author < y.author")
    )
    return pairs.selectExpr("x.author AS a", "y.author AS b")


def _count_links(
    explicit_links: DataFrame, large_cliques: DataFrame, cohorts_per_block: int
) -> DataFrame:
    """Count each author's distinct neighbours across ``explicit_links`` and the large cliques.

    Authors in exactly the same large cliques form a cohort. Cohorts that share a clique are fully
    connected, so their sizes are summed. An explicit link is counted only if no large clique covers it.
    """
    cohorts = large_cliques.groupBy("author").agg(
        set_fingerprint("clique").alias("cohort")
    )
    representatives = cohorts.groupBy("cohort").agg(
        F.min("author").alias("author"), F.count("*").alias("members")
    )
    clique_cohorts = large_cliques.join(representatives, "author")
    # Salt the self-join by block, so a clique with many cohorts is not processed by a single task.
    n_blocks = F.ceil(F.count("*") / cohorts_per_block).alias("n_blocks")
    clique_cohorts = attach(
        clique_cohorts, clique_cohorts.groupBy("clique").agg(n_blocks), ["clique"]
    )
    replicated = clique_cohorts.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    neighbours = materialize(
        clique_cohorts.withColumn(
            "block", F.pmod(F.xxhash64("cohort"), F.col("n_blocks"))
        )
        .repartition(get_parallelism(clique_cohorts.sparkSession), "clique", "block")
        .alias("x")
        .join(replicated.alias("y"), ["clique", "block"])
        .select("x.cohort", F.col("y.cohort").alias("other_cohort"), "y.members")
        .distinct()
    )
    cohort_link_counts = neighbours.groupBy("cohort").agg(
        (F.sum("members") - 1).alias("links")
    )
    clique_link_counts = attach(cohorts, cohort_link_counts, ["cohort"]).select(
        "author", "links"
    )
    uncovered_links = (
        explicit_links.selectExpr("stack(2, a, b, b, a) AS (author, other)")
        .transform(attach, cohorts, ["author"], "left")
        .transform(attach, cohorts.toDF("other", "other_cohort"), ["other"], "left")
        .join(neighbours, ["cohort", "other_cohort"], "left_anti")
        .select("author", F.lit(1).alias("links"))
    )
    return (
        clique_link_counts.unionByName(uncovered_links)
        .groupBy("author")
        .agg(F.sum("links").alias("links"))
    )


def find_reviewer_rings(reviews: DataFrame, small_clique_limit: int = 32) -> DataFrame:
    """Return each linked author with their ``links`` count, ``ring_id`` (lowest author id) and ``ring_size``.

    ``small_clique_limit`` is the largest clique size expanded into pairwise links. It only affects performance.
    """
    votes = materialize(_get_shared_votes(reviews))
    members = materialize(_get_clique_members(votes))
    small = members.filter(F.col("size") <= small_clique_limit)
    large = members.filter(F.col("size") > small_clique_limit)
    explicit_links = materialize(
        _get_high_activity_author_links(votes)
        .unionByName(_expand_clique_links(small))
        .distinct()
    )
    spanning_links = explicit_links.unionByName(
        large.selectExpr("lowest AS a", "author AS b")
    )
    rings, link_counts = run_concurrently(
        reviews.sparkSession,
        lambda: connected_components(spanning_links),
        lambda: _count_links(explicit_links, large, max(small_clique_limit, 1) ** 2),
    )
    return link_counts.toDF("author_id", "links").join(
        rings.toDF("author_id", "ring_id", "ring_size"), "author_id"
    )
