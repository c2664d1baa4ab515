"""Unsupervised topic modeling for reviews, using k-means on weighted counts of all their terms."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.text import tokens
from earshot.models.convergence import UNTIL_CONVERGED, report_iterations
from earshot.operators.ordering import top_k
from earshot.operators.terms import stop_word_filter
from earshot.workspace import cached, materialize, materialize_with_metrics, release

# Number of hashed features, which bounds centroid size regardless of vocabulary size.
_FEATURES = 1 << 13
# Relative document frequency at which a term's weight is halved, so rare terms do not outweigh topical ones.
_TOPICAL_SHARE = 0.015
# K-means tends to converge with two topics merged and another split. Over-clustering leaves only splits.
_CLUSTERS_PER_TOPIC = 4
_TERMS_PER_NAME = 10


def _merge_clusters(
    centroids: np.ndarray, cluster_sizes: np.ndarray, n_topics: int
) -> np.ndarray:
    """Map clusters to topics with Ward's method: repeatedly merge the pair that increases variance least."""
    topic_ids = np.arange(len(centroids))
    while len(groups := np.unique(topic_ids)) > n_topics:
        size = {group: cluster_sizes[topic_ids == group].sum() for group in groups}
        mean = {
            group: (cluster_sizes * (topic_ids == group)) @ centroids / size[group]
            for group in groups
        }
        added_variance = {
            (a, b): np.square(mean[a] - mean[b]).sum() / (1 / size[a] + 1 / size[b])
            for a, b in combinations(groups, 2)
        }
        target, source = min(added_variance, key=added_variance.get)
        topic_ids[topic_ids == source] = target
    return np.unique(topic_ids, return_inverse=True)[1]


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``, an L2-normalized vector of the weighted counts of all ``terms``."""
    counts_df = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_FEATURES
    ).transform(df)
    idf_model = IDF(inputCol="counts", outputCol="unused").fit(counts_df)
    doc_fraction = np.maximum(idf_model.docFreq, 1) / idf_model.numDocs
    weights = Vectors.dense(
        np.log1p(1 / doc_fraction) * doc_fraction / (doc_fraction + _TOPICAL_SHARE)
    )
    weighted_df = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="weighted"
    ).transform(counts_df)
    return Normalizer(inputCol="weighted", outputCol="features").transform(weighted_df)


def _topic_names(assignments: DataFrame, n_topics: int) -> list[str]:
    """Name each topic after the terms that are frequent in its reviews and rare in other topics."""
    counts = (
        assignments.select("topic", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(
            F.array(
                *(F.count_if(F.col("topic") == topic) for topic in range(n_topics))
            ).alias("by_topic"),
            F.count("*").alias("overall"),
        )
    )
    topic_counts = counts.select(
        "term", "overall", F.posexplode("by_topic").alias("topic", "n")
    ).filter("n > 0")
    top_terms = top_k(
        topic_counts,
        ["topic"],
        [F.expr("n / overall * n").desc(), "term"],
        _TERMS_PER_NAME,
    )
    sorted_rows = sorted(top_terms.collect(), key=lambda row: row.rank)
    return [
        " ".join(row.term for row in sorted_rows if row.topic == topic)
        for topic in range(n_topics)
    ]


def review_topics(
    reviews: DataFrame,
    stop_words: DataFrame,
    n_topics: int = 8,
    tolerance: float = 0.02,
    seed: int = 1,
) -> DataFrame:
    """Return ``n_terms``, a zero-based ``topic`` and its ``top_terms`` for each review with at least one term.

    K-means runs until no centroid moves further than ``tolerance``.
    """
    tokenized_df = reviews.select(
        "review_id", stop_word_filter(stop_words)(tokens("review_text")).alias("terms")
    )
    materialized_df, metrics = materialize_with_metrics(
        tokenized_df, n=F.count_if(F.array_size("terms") > 0)
    )
    non_empty_df = materialized_df.withColumn(
        "n_terms", F.array_size("terms").cast("bigint")
    ).filter("n_terms > 0")
    if not metrics["n"]:
        return non_empty_df.select(
            "review_id",
            "n_terms",
            F.lit(0).alias("topic"),
            F.lit("").alias("top_terms"),
        )

    features_df = _with_features(non_empty_df)
    k_means = KMeans(
        k=n_topics * _CLUSTERS_PER_TOPIC,
        seed=seed,
        maxIter=UNTIL_CONVERGED,
        tol=tolerance,
        solver="row",
    )
    with cached(features_df.select("features")) as training_df:
        model = k_means.fit(training_df)
    report_iterations("review topics", model.summary.numIter)

    centroids = np.array(model.clusterCenters())
    topic_ids = _merge_clusters(
        centroids, np.maximum(model.summary.clusterSizes[: len(centroids)], 1), n_topics
    )
    topic = F.lit(topic_ids.tolist())[F.col("prediction")].alias("topic")
    assignments = materialize(
        model.transform(features_df).select("review_id", "n_terms", topic, "terms")
    )
    release(materialized_df)
    return assignments.drop("terms").withColumn(
        "top_terms", F.lit(_topic_names(assignments, n_topics))[F.col("topic")]
    )
