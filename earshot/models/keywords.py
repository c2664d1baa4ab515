"""Query expansion for saved searches: suggest terms that occur in contexts similar to the keyword's.

A term's vector is its positive pointwise mutual information (PPMI) with the terms just before and
after it (Levy et al., 2015). Vectors are stored as DataFrame rows, so vocabulary size is unbounded,
and only the keyword vectors are compared with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once
from earshot.functions.text import tokens
from earshot.operators.joins import attach
from earshot.operators.ordering import top_k
from earshot.operators.terms import stop_word_filter
from earshot.workspace import materialize, materialize_with_metrics, release

# Number of salt buckets used to reduce join skew, since one context can cover most of the vocabulary.
_SALTS = 16


def _context_counts(
    mentions: DataFrame, stop_words: DataFrame, reach: int
) -> DataFrame:
    """Count (``n``) each ``term`` and ``context`` pair. A context is a term within ``reach``, prefixed by its side.

    Texts are deduplicated first so that viral posts do not dominate the counts.
    """
    terms = evaluate_once(stop_word_filter(stop_words)(tokens("content")))
    texts = mentions.select("content").distinct().select(terms.alias("terms"))
    words = texts.select("terms", F.posexplode("terms").alias("pos", "term"))
    pairs = words.select(
        "term", F.explode(F.slice("terms", F.col("pos") + 2, reach)).alias("later")
    )
    return (
        pairs.groupBy("term", "later")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "stack(2, term, '>' || later, later, '<' || term) AS (term, context)", "n"
        )
    )


def _term_vectors(counts: DataFrame, total: int) -> DataFrame:
    """Return sparse vectors as ``term``, ``context`` and ``weight``. Add-one smoothing damps chance co-occurrences."""
    per_term = counts.groupBy("term").agg(F.sum("n").alias("term_n"))
    per_context = counts.groupBy("context").agg(F.sum("n").alias("context_n"))
    pair_stats = attach(attach(counts, per_term, ["term"]), per_context, ["context"])
    pmi = F.log1p("n") - F.log1p(F.col("term_n") / total * F.col("context_n"))
    return pair_stats.select(
        "term", "context", (pmi * F.log1p("n")).alias("weight")
    ).filter("weight > 0")


def related_keywords(
    mentions: DataFrame,
    searches: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    reach: int = 2,
    smoothing: float = 20,
) -> DataFrame:
    """Return the top ``k`` terms by cosine ``similarity`` to each search's keyword, with their ``rank``.

    There is no minimum term frequency. ``smoothing`` is added to each vector's squared norm, which lowers
    the similarity of rare terms. A keyword that shares no context with any term produces no rows.
    """
    counts, metrics = materialize_with_metrics(
        _context_counts(mentions, stop_words, reach), total=F.sum("n")
    )
    vectors = materialize(_term_vectors(counts, metrics["total"] or 1))
    release(counts)
    norms = vectors.groupBy("term").agg(
        F.sqrt(F.sum(F.col("weight") ** 2) + smoothing).alias("length")
    )

    keywords = searches.select(
        "search_id", "keyword", F.lower("keyword").alias("anchor")
    )
    keyword_vectors = vectors.toDF("anchor", "context", "anchor_weight").join(
        keywords, "anchor", "left_semi"
    )
    dot_products = (
        vectors.withColumn("salt", F.pmod(F.hash("term"), _SALTS))
        .join(
            keyword_vectors.withColumn("salt", F.explode(F.lit(list(range(_SALTS))))),
            ["context", "salt"],
        )
        .filter("term <> anchor")
        .groupBy("anchor", "term")
        .agg(F.expr("sum(weight * anchor_weight)").alias("product"))
    )
    pairs_with_norms = attach(
        attach(dot_products, norms, ["term"]),
        norms.toDF("anchor", "anchor_length"),
        ["anchor"],
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    similarities = pairs_with_norms.withColumn(
        "similarity", F.expr("round(product / length / anchor_length, 9)")
    )
    top_terms = top_k(similarities, ["anchor"], [F.desc("similarity"), "term"], k)
    return top_terms.join(keywords, "anchor").select(
        "search_id", "keyword", "rank", "term", "similarity"
    )
