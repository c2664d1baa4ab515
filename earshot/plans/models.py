"""Queries that train a model on the input tables and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.models import aspects, forecast, keywords, ratings, sentiment, topics
from earshot.reviews.request import in_locale
from earshot.sources.tables import read_table
from earshot.workspace import new_scratch_path


def mention_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for all unlabelled mentions, plus a labelled holdout set for evaluation."""
    return sentiment.label_feed(
        read_table(spark, data_dir, "mentions"),
        new_scratch_path(spark, "sentiment-model"),
    )


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from review text and flag held-out reviews with a large prediction error."""
    reviews = read_table(spark, data_dir, "reviews", spread=True)
    return ratings.check_ratings(reviews, new_scratch_path(spark, "rating-model"))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model on US-English reviews and return each review's dominant topic."""
    reviews = in_locale(read_table(spark, data_dir, "reviews", spread=True))
    return topics.review_topics(reviews, read_table(spark, data_dir, "stop_words"))


def mention_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a mention volume forecast on each source's last two weeks, with actuals and a naive baseline."""
    return forecast.volume_forecast(read_table(spark, data_dir, "mentions"))


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten words used in similar contexts in the feed for each saved search's keyword."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("mentions", "saved_searches", "stop_words")
    )
    return keywords.related_keywords(*tables)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer sentiment per device and aspect, using aspects learned from the reviews."""
    reviews = read_table(spark, data_dir, "reviews", spread=True)
    products = read_table(spark, data_dir, "products")
    stop_words = read_table(spark, data_dir, "stop_words")
    return aspects.aspect_sentiment(reviews, products, stop_words)
