"""Star rating prediction from review text."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import median
from typing import Self

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import ElementwiseProduct, Normalizer, OneHotEncoder
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.models.convergence import UNTIL_CONVERGED
from earshot.models.text_model import FEATURES, TextModel, is_held_out
from earshot.reviews.answer import STARS
from earshot.reviews.insights import is_rated
from earshot.sinks.exports import write_csv

_TEXT_COLUMNS = ("title", "review_text")


class _Ridge(Estimator):
    """Least squares with a uniform L2 ``penalty`` on all coefficients, which limits the influence of rare n-grams.

    Spark scales its own penalty by each feature's standard deviation, which overfits n-grams seen only
    once, and it converges slowly without standardization. The penalty is therefore applied through data
    augmentation: one low-weight example per feature, a scaled one-hot vector labelled with the middle rating.
    """

    def __init__(self, penalty: float, tolerance: float):
        super().__init__()
        self._penalty = penalty
        self._tolerance = tolerance

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        indices = dataset.sparkSession.range(FEATURES, numPartitions=1)
        one_hot = (
            OneHotEncoder(inputCol="id", outputCol="alone", dropLast=False)
            .fit(indices)
            .transform(indices)
        )
        scales = np.full(FEATURES, math.sqrt(self._penalty * FEATURES))
        scaled = ElementwiseProduct(
            scalingVec=scales, inputCol="alone", outputCol="features"
        ).transform(one_hot)
        prior = scaled.select(
            "features",
            F.lit(median(STARS)).alias("label"),
            F.lit(1 / FEATURES).alias("weight"),
        )
        examples = dataset.select(
            "features", "label", F.lit(1.0).alias("weight")
        ).unionByName(prior)
        solver = LinearRegression(
            solver="l-bfgs",
            maxIter=UNTIL_CONVERGED,
            tol=self._tolerance,
            weightCol="weight",
        )
        return solver.fit(examples)


class RatingModel(TextModel):
    """Ridge regression on unigrams and bigrams, L2-normalized so that long and short texts have equal weight."""

    @classmethod
    def train(
        cls,
        rated: DataFrame,
        text_columns: Sequence[str] = _TEXT_COLUMNS,
        penalty: float = 0.3,
        tolerance: float = 0.01,
    ) -> Self:
        """Train on the text columns of rows with a ``rating`` from 1 to 5."""
        examples = rated.select(
            F.concat_ws(" ", *text_columns).alias("text"),
            F.col("rating").alias("label"),
        )
        normalizer = Normalizer(inputCol="counts", outputCol="features")
        return cls._fit(examples, STARS, normalizer, _Ridge(penalty, tolerance))

    def score(
        self, df: DataFrame, text_columns: Sequence[str] = _TEXT_COLUMNS
    ) -> DataFrame:
        """Add ``predicted``, the rating predicted from the text columns, clipped to the range 1 to 5."""
        stars = F.least(F.greatest("prediction", F.lit(min(STARS))), F.lit(max(STARS)))
        return self._apply(df, F.concat_ws(" ", *text_columns)).select(
            *df.columns, stars.alias("predicted")
        )


def check_ratings(
    reviews: DataFrame, folder: str, mismatch_stars: float = 2.0
) -> DataFrame:
    """Train on 80% of the rated reviews, then score the 20% holdout and the reviews without a valid rating.

    A holdout review is flagged as a ``mismatch`` if its absolute error is at least ``mismatch_stars``.
    Writes ``model``, ``predictions`` and a holdout error ``report`` to ``folder``, and
    returns the predictions.
    """
    reviews_with_text = reviews.filter(F.col("review_text").isNotNull())
    is_training = is_rated() & ~is_held_out("review_id")
    model = RatingModel.train(reviews_with_text.filter(is_training))
    scored = model.score(reviews_with_text.filter(~is_training)).select(
        "review_id",
        F.when(is_rated(), "holdout").otherwise("unrated").alias("split"),
        "rating",
        "predicted",
        (
            is_rated() & (F.abs(F.col("predicted") - F.col("rating")) >= mismatch_stars)
        ).alias("mismatch"),
    )
    predictions = model.publish(scored, folder)
    report = predictions.filter("split = 'holdout'").selectExpr(
        "count(*) AS held_out",
        "sqrt(avg(pow(predicted - rating, 2))) AS rmse",
        "count_if(mismatch) AS mismatches",
    )
    write_csv(report, f"{folder}/report")
    return predictions
