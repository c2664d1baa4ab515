"""Sentiment classification for unlabelled mentions, trained on the feed's existing labels."""

from __future__ import annotations

from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.feed.repeats import deduplicate_mentions
from earshot.functions.sentiment import LABELS, is_labelled
from earshot.models.convergence import UNTIL_CONVERGED
from earshot.models.text_model import TextModel, is_held_out
from earshot.sinks.exports import write_csv
from earshot.workspace import materialize


class SentimentModel(TextModel):
    """Language-agnostic multinomial logistic regression on the unigrams and bigrams of a mention."""

    @classmethod
    def train(cls, labelled: DataFrame) -> Self:
        """Train on mentions with ``content`` and one of the three ``sentiment`` labels."""
        label = F.array_position(F.lit(list(LABELS)), F.col("sentiment")) - 1
        examples = labelled.select(F.col("content").alias("text"), label.alias("label"))
        # Disable standardization so regularization is strongest on rare n-grams, which are mostly noise.
        regression = LogisticRegression(
            featuresCol="counts",
            maxIter=UNTIL_CONVERGED,
            tol=1e-2,
            regParam=1e-4,
            standardization=False,
        )
        return cls._fit(examples, range(len(LABELS)), regression)

    def score(self, mentions: DataFrame) -> DataFrame:
        """Add the ``predicted`` label of each ``content`` and its probability, ``confidence``."""
        return self._apply(mentions, F.coalesce("content", F.lit(""))).select(
            *mentions.columns,
            F.lit(list(LABELS))[F.col("prediction").cast("int")].alias("predicted"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )


def label_feed(mentions: DataFrame, folder: str) -> DataFrame:
    """Train on 80% of the labelled mentions, then score the 20% holdout and all unlabelled mentions.

    Writes ``model``, ``predictions`` and a holdout accuracy ``report`` to ``folder``, and
    returns the predictions.
    """
    posts = materialize(
        deduplicate_mentions(
            mentions.filter(F.col("content").isNotNull()), "content", "sentiment"
        )
    )
    is_training = is_labelled() & ~is_held_out("mention_id")
    model = SentimentModel.train(posts.filter(is_training))
    scored = model.score(posts.filter(~is_training)).select(
        "mention_id",
        F.when(is_labelled(), "holdout").otherwise("unlabelled").alias("split"),
        F.when(is_labelled(), F.col("sentiment")).alias("label"),
        "predicted",
        "confidence",
    )
    predictions = model.publish(scored, folder)
    report = predictions.selectExpr(
        "count(label) AS held_out", "avg(int(label = predicted)) AS accuracy"
    )
    write_csv(report, f"{folder}/report")
    return predictions
