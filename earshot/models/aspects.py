"""Aspect-based sentiment analysis of product reviews, aggregated per device.

Aspects are discovered from the data rather than predefined. An aspect is a cluster of
rating-neutral terms that frequently co-occur in neighbouring sentences, such as "battery" and
"charger". Each sentence that mentions an aspect is then scored by a rating model trained on
sentences labelled with the star rating of their review.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once
from earshot.functions.text import distinct_tokens
from earshot.graphs.components import connected_components
from earshot.models.ratings import RatingModel
from earshot.operators.joins import attach
from earshot.operators.ordering import top_k
from earshot.operators.terms import stop_word_filter
from earshot.reviews.answer import STARS
from earshot.reviews.insights import is_rated
from earshot.workspace import materialize, materialize_with_metrics, run_concurrently

_SENTENCE_END = "[.!?。！？]+"
# A term is an opinion word if its rating distribution exceeds this total variation distance from the baseline.
_MAX_RATING_SHIFT = 0.25
_MIN_LIFT = 2.5
# Minimum edge affinity, as a fraction of the strongest edge of each of its two terms.
_MIN_RELATIVE_AFFINITY = 0.5
_TERMS_PER_NAME = 10
# Sentences scored within this many stars of three are neutral.
_NEUTRAL_STARS = 0.5


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _split_sentences(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each review's ``language`` and ``sentences``, an array of ``sentence`` and distinct ``terms`` structs."""
    drop_stop_words = stop_word_filter(stop_words)
    language = F.coalesce(F.lower(F.substring("locale", 1, 2)), F.lit("")).alias(
        "language"
    )
    sentences = F.transform(
        F.filter(F.split("review_text", _SENTENCE_END), _has_letter),
        lambda text: F.struct(
            text.alias("sentence"),
            drop_stop_words(distinct_tokens(text)).alias("terms"),
        ),
    )
    return reviews.select(
        "review_id", "product_id", "rating", language, sentences.alias("sentences")
    )


def _explode_sentences(tokenized: DataFrame) -> DataFrame:
    exploded = tokenized.select(
        "*", F.posexplode("sentences").alias("sentence_pos", "entry")
    )
    return exploded.select(
        "review_id", "product_id", "rating", "language", "sentence_pos", "entry.*"
    )


def _find_subject_terms(tokenized: DataFrame) -> DataFrame:
    """Return each ``term`` whose ratings are close to its ``language`` baseline, with its sentence count ``n``."""
    histogram = F.array(
        *(F.count_if(F.col("rating") == stars) / F.count("*") for stars in STARS)
    )
    rated = _explode_sentences(tokenized.filter(is_rated())).withColumn(
        "term", F.explode("terms")
    )
    per_term = rated.groupBy("language", "term").agg(
        F.count("*").alias("n"), histogram.alias("shares")
    )
    overall = rated.groupBy("language").agg(histogram.alias("usual"))
    shift = F.expr(
        "aggregate(zip_with(shares, usual, (a, b) -> abs(a - b)), 0D, (sum, gap) -> sum + gap) / 2"
    )
    subjects = attach(per_term, overall, ["language"]).filter(
        (shift <= _MAX_RATING_SHIFT) & _has_letter(F.col("term"))
    )
    return subjects.select("language", "term", "n")


def _count_cooccurrences(tokenized: DataFrame, reach: int) -> DataFrame:
    """Count reviews (``n``) where terms ``a`` and ``b`` occur in different sentences, at most ``reach`` terms apart.

    Same-sentence pairs are excluded to avoid linking collocations. Pairs are generated within each review's row.
    """
    flattened = F.expr(
        "flatten(transform(sentences, (one, pos) -> transform(one.terms, term -> struct(pos, term))))"
    )

    def build_pairs(first: Column, index: Column) -> Column:
        window = F.slice("placed", index + 2, reach)
        neighbours = F.filter(
            window, lambda other: (other.pos != first.pos) & (other.term != first.term)
        )["term"]
        return F.transform(
            neighbours,
            lambda term: F.concat_ws(" ", F.sort_array(F.array(first.term, term))),
        )

    texts = tokenized.withColumn(
        "placed", evaluate_once(flattened.cast("array<struct<pos: int, term: string>>"))
    )
    pairs = texts.select(
        "language",
        F.explode(F.array_distinct(F.flatten(F.transform("placed", build_pairs)))),
    )
    counts = pairs.groupBy("language", "col").agg(F.count("*").alias("n"))
    return counts.selectExpr(
        "language", "split_part(col, ' ', 1) AS a", "split_part(col, ' ', 2) AS b", "n"
    )


def _link_subject_terms(pair_counts: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return edges between subject terms with high, significant lift and an affinity near each term's maximum."""
    for side in "ab":
        pair_counts = attach(
            pair_counts,
            subjects.select("language", F.col("term").alias(side)),
            ["language", side],
        )
    symmetric_pairs = pair_counts.selectExpr(
        "language", "stack(2, a, b, b, a) AS (term, other)", "n"
    )
    pairs, metrics = materialize_with_metrics(symmetric_pairs, n=F.count("*"))
    marginals = pairs.groupBy("language", "term").agg(F.sum("n").alias("term_n"))
    pair_stats = (
        pairs.transform(attach, marginals, ["language", "term"])
        .transform(
            attach,
            marginals.toDF("language", "other", "other_n"),
            ["language", "other"],
        )
        .transform(
            attach,
            pairs.groupBy("language").agg(F.sum("n").alias("total")),
            ["language"],
        )
    )
    observed = F.col("n")
    expected = F.expr("term_n / total * other_n")
    # By the Chernoff bound, fewer than one false positive is expected across all tested pairs.
    is_significant = observed * F.log(observed / expected) - (
        observed - expected
    ) >= math.log1p(metrics["n"])
    affinity = (observed - expected) / F.sqrt(
        F.col("term_n").cast("double") * F.col("other_n")
    )
    is_candidate = is_significant & (observed >= expected * _MIN_LIFT)
    candidates = materialize(
        pair_stats.filter(is_candidate).withColumn("affinity", affinity)
    )
    max_affinity = candidates.groupBy("language", "term").agg(
        F.max("affinity").alias("best")
    )
    edges = attach(candidates, max_affinity, ["language", "term"]).filter(
        f"affinity >= best * {_MIN_RELATIVE_AFFINITY}"
    )
    undirected_edges = edges.selectExpr(
        "struct(language, least(term, other) AS term) AS a",
        "struct(language, greatest(term, other) AS term) AS b",
    )
    return undirected_edges.groupBy("a", "b").count().filter("count = 2")


def _learn_aspects(tokenized: DataFrame, reach: int) -> DataFrame:
    """Cluster terms per ``language``, naming each ``aspect`` after the first of its most frequent ``aspect_terms``."""
    vocabulary = materialize(_find_subject_terms(tokenized))
    components = connected_components(
        _link_subject_terms(_count_cooccurrences(tokenized, reach), vocabulary)
    )
    members = components.select("id.*", "component").join(
        vocabulary, ["language", "term"]
    )
    top_terms = top_k(members, ["component"], [F.desc("n"), "term"], _TERMS_PER_NAME)
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    names = top_terms.groupBy("component").agg(
        ranked_terms[0].alias("aspect"),
        F.concat_ws(" ", ranked_terms).alias("aspect_terms"),
    )
    return materialize(
        attach(members, names, ["component"]).select(
            "language", "term", "aspect", "aspect_terms"
        )
    )


def aspect_sentiment(
    reviews: DataFrame, products: DataFrame, stop_words: DataFrame, reach: int = 8
) -> DataFrame:
    """Aggregate review counts, sentence counts and sentiment by ``device``, ``language`` and ``aspect``.

    ``sentiment`` is the mean sentence score from -1 to 1; ``positive`` and ``negative`` count the sentences
    above and below the neutral range. Two terms co-occur if they are at most ``reach`` terms apart.
    """
    tokenized = materialize(
        _split_sentences(reviews.filter(F.col("review_text").isNotNull()), stop_words)
    )
    aspects, model = run_concurrently(
        reviews.sparkSession,
        lambda: _learn_aspects(tokenized, reach),
        lambda: RatingModel.train(
            _explode_sentences(tokenized.filter(is_rated())), ["sentence"]
        ),
    )
    scored = model.score(_explode_sentences(tokenized), ["sentence"])
    aspect_columns = ["language", "aspect", "aspect_terms"]
    aspect_sentences = (
        scored.withColumn("term", F.explode("terms"))
        .join(aspects, ["language", "term"])
        .select("product_id", *aspect_columns, "review_id", "sentence_pos", "predicted")
    )
    polarity = F.col("predicted") - 3
    return (
        aspect_sentences.distinct()
        .join(products, "product_id")
        .groupBy("device", *aspect_columns)
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.count("*").alias("n_sentences"),
            F.count_if(polarity > _NEUTRAL_STARS).alias("positive"),
            F.count_if(polarity < -_NEUTRAL_STARS).alias("negative"),
            F.avg(polarity / 2).alias("sentiment"),
        )
    )
