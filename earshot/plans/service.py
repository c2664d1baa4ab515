"""Review service queries, computed from the stored review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans import TARGET_CATEGORY
from earshot.reviews import answer, request
from earshot.sources.tables import read_table


def total_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the en_US text reviews per reviewed product. This is the expected total for a complete crawl."""
    return answer.total_results(read_table(spark, data_dir, "reviews"))


def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URLs needed to fetch the reviews of every catalogue product."""
    return answer.page_request_plan(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "reviews")
    )


def requested_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the en_US text reviews of phones."""
    phones = read_table(spark, data_dir, "products").filter(
        F.col("category") == TARGET_CATEGORY
    )
    reviews = request.filter_requested_reviews(
        read_table(spark, data_dir, "reviews"), phones
    )
    return reviews.select(
        "review_id",
        "product_id",
        "title",
        "review_text",
        "submitted_at",
        "nickname",
        "rating",
    )


def include_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reviews to authors and products, flagging whether each join found a match."""
    tables = (
        read_table(spark, data_dir, name) for name in ("reviews", "authors", "products")
    )
    return answer.include_entities(*tables).select(
        "review_id",
        "product_id",
        "author_id",
        "rating",
        F.col("author").isNotNull().alias("author_found"),
        "author.author_name",
        F.col("author.country").alias("author_country"),
        F.col("product").isNotNull().alias("product_found"),
        "product.device",
        "product.brand",
        "product.category",
    )


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest comments for each review."""
    latest_comments = answer.top_comments(
        read_table(spark, data_dir, "review_comments").drop("author_id")
    )
    return latest_comments.select(
        "review_id", "rank", "comment_id", "submitted_at", "comment_text", "locale"
    )


def include_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each review's en_US comments: the count, the three latest IDs and the latest text."""
    reviews = answer.include_comments(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_comments"),
    )
    latest_comment_text = F.get("comments", 0)["comment_text"]
    return reviews.select(
        "review_id",
        "product_id",
        "n_comments",
        answer.comment_ids().alias("comment_ids"),
        latest_comment_text.alias("newest_comment"),
    )


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, mean rating and rating histogram per product."""
    return answer.review_stats(read_table(spark, data_dir, "reviews"))


def filtered_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics over en_US text reviews. Reviewed products with no matches get zero counts."""
    return answer.filtered_review_stats(
        read_table(spark, data_dir, "reviews"), request.matches_request_filters()
    )


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each product's reviews, newest first."""
    reviews = read_table(spark, data_dir, "reviews")
    return answer.newest_first(
        reviews.select("review_id", "product_id", "submitted_at")
    )


def review_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page (rows 31 to 60) of each product's en_US text reviews."""
    filtered_reviews = read_table(spark, data_dir, "reviews").filter(
        request.matches_request_filters()
    )
    page = answer.review_page(filtered_reviews, offset=request.PAGE_SIZE)
    return page.select(
        "review_id", "product_id", "seq", "submitted_at", "title", "rating"
    )


def review_request_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service's paginated responses for all products, with one row per returned review."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("reviews", "products", "authors", "review_comments")
    )
    return answer.answer_request(*tables)
