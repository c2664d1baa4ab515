"""Shared feature extraction, persistence and holdout split for the supervised text models."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.folders import Folder
from earshot.functions.text import tokens
from earshot.models.convergence import report_iterations
from earshot.sinks.exports import write_csv, write_table
from earshot.workspace import cached, run_concurrently

# A fixed feature count bounds the size of the model and of per-task gradients, regardless of corpus size.
FEATURES = 1 << 16
# Target training input per task. An example's size is its text length plus a small per-row overhead.
_TEXT_BYTES_PER_TASK = 16 << 20
_BYTES_PER_ROW = 8


def is_held_out(id_column: str) -> Column:
    """Return a predicate for the 20% of rows held out from training for evaluation."""
    return F.col(id_column) % 5 == 0


def _with_counts(rows: DataFrame) -> DataFrame:
    """Add ``counts``, the hashed unigram and bigram counts of ``text``. Bigrams capture phrases like "not good"."""
    unigrams = F.transform(tokens("text"), lambda token: F.hash(token))
    bigrams = F.zip_with(
        "words",
        F.array_prepend("words", 0),
        lambda current, previous: F.hash(previous, current),
    )
    ngrams_df = rows.withColumn("words", unigrams).withColumn(
        "phrases", F.concat("words", bigrams)
    )
    return HashingTF(
        inputCol="phrases", outputCol="counts", numFeatures=FEATURES
    ).transform(ngrams_df)


def _repartition_by_text_size(examples: DataFrame) -> DataFrame:
    """Repartition the examples if any partition's ``text`` exceeds the per-task size target.

    Spark sizes partitions by compressed input. Feature vectors are many times larger, and each
    task reads all of its vectors in every iteration.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
    partition_sizes = examples.groupBy(F.spark_partition_id()).agg(
        F.sum(row_bytes).alias("size")
    )
    max_bytes, total_bytes = partition_sizes.agg(F.max("size"), F.sum("size")).first()
    if (max_bytes or 0) <= _TEXT_BYTES_PER_TASK:
        return examples
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartition(
        cores * math.ceil(total_bytes / (cores * _TEXT_BYTES_PER_TASK))
    )


@dataclass(frozen=True)
class TextModel:
    """A fitted pipeline that predicts from a ``text`` column. ``iterations`` is None for a loaded model."""

    pipeline: PipelineModel
    iterations: int | None = None

    @classmethod
    def _fit(
        cls, examples: DataFrame, labels: range, *stages: Estimator | Transformer
    ) -> Self:
        """Fit ``stages`` on the ``counts`` features of examples with ``text`` and ``label`` columns.

        One empty text per label acts as a prior, so every label is present even in a small training set.
        """
        spark = examples.sparkSession
        prior_df = spark.range(labels.start, labels.stop, numPartitions=1).selectExpr(
            "'' AS text", "id AS label"
        )
        features_df = _with_counts(
            _repartition_by_text_size(examples).unionByName(prior_df)
        )
        with cached(features_df.select("counts", "label")) as training_df:
            pipeline = Pipeline(stages=list(stages)).fit(training_df)
        iterations = pipeline.stages[-1].summary.totalIterations
        report_iterations(cls.__name__, iterations)
        return cls(pipeline, iterations)

    def _apply(self, rows: DataFrame, text: Column) -> DataFrame:
        return self.pipeline.transform(_with_counts(rows.withColumn("text", text)))

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        Folder(SparkSession.active(), path).require_only("metadata", "stages")
        self.pipeline.write().overwrite().save(path)

    def publish(self, predictions_df: DataFrame, folder: str) -> DataFrame:
        """Write ``model``, ``training`` metrics and ``predictions`` to ``folder``, and return the predictions."""
        spark = predictions_df.sparkSession
        metrics_df = spark.range(1, numPartitions=1).select(
            F.lit(self.iterations).cast("int").alias("iterations")
        )
        return run_concurrently(
            spark,
            partial(write_table, predictions_df, f"{folder}/predictions"),
            partial(write_csv, metrics_df, f"{folder}/training"),
            partial(self.save, f"{folder}/model"),
        )[0]

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))
