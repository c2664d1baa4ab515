"""Term analytics for the feed: word clouds, co-occurrence graphs, term clusters and trending terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.feed.repeats import deduplicate_mentions
from earshot.functions.text import distinct_tokens, tokens
from earshot.functions.times import week_start
from earshot.graphs.components import connected_components
from earshot.graphs.cooccurrence import find_strong_links
from earshot.operators.calendar import day_range_window
from earshot.operators.ordering import top_k
from earshot.operators.terms import leading_terms, term_counts, without_stop_words
from earshot.workspace import materialize


def term_weights(mentions: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent terms for a word cloud, with weights normalized to a maximum of 1."""
    return leading_terms(
        term_counts(
            deduplicate_mentions(mentions, "content"), tokens("content"), stop_words
        ),
        k,
    )


def build_term_cooccurrence_graph(
    mentions: DataFrame, stop_words: DataFrame, keyword: str, k: int = 50
) -> DataFrame:
    """Count co-occurrences within a mention for the top ``k`` terms by document frequency, excluding ``keyword``.

    Mentions are reduced to those terms and identical term sets are aggregated before edges are
    generated, so ``k`` bounds both the fan-out per mention and the result size.
    """
    words = F.array_remove(distinct_tokens("content"), F.lower(F.lit(keyword)))
    posts = materialize(
        deduplicate_mentions(mentions, "content").select(words.alias("words"))
    )
    top_terms = (
        leading_terms(term_counts(posts, F.col("words"), stop_words), k)
        .orderBy("term")
        .take(k)
    )
    nodes = F.lit([row.term for row in top_terms]).cast("array<string>")
    doc_freq = F.map_from_arrays(
        nodes, F.lit([row.n for row in top_terms]).cast("array<bigint>")
    )

    term_sets = posts.groupBy(F.array_intersect(nodes, "words").alias("nodes")).count()
    edges = (
        term_sets.select("*", F.posexplode("nodes").alias("pos", "term_a"))
        .withColumn("term_b", F.explode(F.slice("nodes", F.col("pos") + 2, k)))
        .groupBy("term_a", "term_b")
        .agg(F.sum("count").alias("together"))
    )
    n_a = doc_freq[F.col("term_a")]
    n_b = doc_freq[F.col("term_b")]
    pair_count = F.col("together")
    jaccard = pair_count / (n_a + n_b - pair_count)
    return edges.select(
        "term_a",
        "term_b",
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        pair_count,
        jaccard.alias("strength"),
    )


def trending_terms(
    mentions: DataFrame, stop_words: DataFrame, k: int = 20, smoothing: int = 5
) -> DataFrame:
    """Return the top ``k`` terms by week-over-week mention growth for each week after the first.

    ``smoothing`` is added to both counts so that small increases, such as 0 to 2, do not dominate the ranking.
    """
    posts = deduplicate_mentions(mentions, week_start("ts").alias("week"), "content")
    weekly = term_counts(posts, distinct_tokens("content"), stop_words, ["week"])
    previous_count = F.coalesce(
        F.sum("n").over(day_range_window(["term"], -7, -7, "week")), F.lit(0)
    )
    first_week = mentions.agg(week_start(F.min("ts"))).scalar()
    rising_terms = (
        weekly.withColumn("previous", previous_count)
        .filter((F.col("n") > F.col("previous")) & (F.col("week") > first_week))
        .withColumn(
            "growth", (F.col("n") + smoothing) / (F.col("previous") + smoothing)
        )
    )
    top_terms = top_k(
        rising_terms, ["week"], [F.desc("growth"), F.desc("n"), "term"], k
    )
    return top_terms.select("week", "term", "rank", "n", "previous", "growth")


def cluster_terms(
    mentions: DataFrame,
    stop_words: DataFrame,
    min_support: int = 3,
    inverse_min_jaccard: int = 5,
) -> DataFrame:
    """Cluster terms into connected components of the co-occurrence graph, each labelled by its smallest term.

    Two terms are linked if they co-occur in at least ``min_support`` mentions and their Jaccard similarity
    is at least ``1 / inverse_min_jaccard``. Duplicate texts are processed once, weighted by their count.
    """
    # Count duplicates by digest so the full texts are shuffled only once.
    posts = mentions.filter(F.col("content").isNotNull()).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    by_digest = deduplicate_mentions(posts, "digest").groupBy("digest")
    text_counts = by_digest.agg(
        F.min("mention_id").alias("text_id"), F.count("*").alias("copies")
    )
    unique_texts = (
        posts.select("digest", "content")
        .dropDuplicates(["digest"])
        .join(text_counts, "digest")
    )
    length_bucket = F.floor(F.log2(F.octet_length("content")))
    postings = unique_texts.withColumn("length_class", length_bucket).select(
        "text_id",
        "copies",
        "length_class",
        F.explode(distinct_tokens("content")).alias("term"),
    )
    edges, counts = find_strong_links(
        materialize(without_stop_words(postings, stop_words)),
        min_support,
        inverse_min_jaccard,
    )
    clusters = connected_components(edges).toDF("term", "cluster", "cluster_size")
    return counts.join(clusters, "term")
