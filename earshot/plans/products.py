"""Product and brand performance metrics from reviews and the social feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.feed import brands, sketches
from earshot.operators.batches import split_into_batches
from earshot.reviews import insights
from earshot.reviews.request import in_locale
from earshot.reviews.search_index import ReviewIndex
from earshot.session import get_parallelism
from earshot.sources.tables import read_table
from earshot.workspace import new_scratch_path


def _read_mentions_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "mentions", spread=True), read_table(
        spark, data_dir, "products"
    )


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly mean rating and its cumulative mean at month end."""
    return insights.rating_trend(read_table(spark, data_dir, "reviews"))


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by Bayesian average rating, using a three-star prior."""
    return insights.product_leaderboard(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


def review_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-text index in two batches and return the 30 most relevant reviews for each saved search."""
    index = ReviewIndex(
        spark, new_scratch_path(spark, "review-index"), buckets=get_parallelism(spark)
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "reviews", spread=True), "review_id", 2
    ):
        index.add(batch, read_table(spark, data_dir, "stop_words"))
    return index.search(read_table(spark, data_dir, "saved_searches"))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms with the highest lift in each product's negative US-English reviews."""
    reviews = in_locale(read_table(spark, data_dir, "reviews", spread=True))
    return insights.complaint_terms(reviews, read_table(spark, data_dir, "stop_words"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with at least four times a product's usual review volume, with that day's and prior mean ratings."""
    return insights.review_bursts(read_table(spark, data_dir, "reviews"))


def resubmitted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews that an author resubmitted under a different ID, inflating a product's counts."""
    return insights.resubmitted_reviews(read_table(spark, data_dir, "reviews"))


def comment_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of answered reviews and their response times for each product."""
    reviews = read_table(spark, data_dir, "reviews")
    comments = read_table(spark, data_dir, "review_comments")
    return insights.comment_response_times(reviews, comments)


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly share of all brand mentions."""
    return brands.share_of_voice(*_read_mentions_and_products(spark, data_dir))


def net_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's daily and 7-day rolling net sentiment, including days with no mentions."""
    return brands.net_sentiment_trend(*_read_mentions_and_products(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts shared by each pair of brands."""
    return sketches.estimate_audience_overlap(
        *_read_mentions_and_products(spark, data_dir)
    )


def device_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each device's ratings, mention volume and net sentiment."""
    mentions, products = _read_mentions_and_products(spark, data_dir)
    return brands.device_scorecard(
        products, read_table(spark, data_dir, "reviews"), mentions
    )


def buzz_before_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device mentions in the week before each review, to assess whether social activity affects ratings."""
    mentions, products = _read_mentions_and_products(spark, data_dir)
    return brands.count_mentions_before_reviews(
        read_table(spark, data_dir, "reviews"), products, mentions
    )
