"""Product analytics over stored reviews: rating trends, rankings, complaint terms, bursts and response times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.text import distinct_tokens
from earshot.functions.times import day_of, seconds_between
from earshot.operators.calendar import day_range_window, fill_gaps
from earshot.operators.joins import attach
from earshot.operators.ordering import exact_medians, top_k
from earshot.operators.terms import without_stop_words
from earshot.workspace import materialize


def is_rated() -> Column:
    """Return whether a review has a rating from 1 to 5. The result is never null."""
    return F.coalesce(F.col("rating").between(1, 5), F.lit(False))


def is_bad() -> Column:
    return F.col("rating").between(1, 2)


def is_good() -> Column:
    return F.col("rating").between(4, 5)


def star_totals(reviews: DataFrame, *keys: Column) -> DataFrame:
    """Return the count (``n``) and sum (``stars``) of ratings from 1 to 5, grouped by product and ``keys``."""
    rated = reviews.filter(F.col("rating").between(1, 5))
    return rated.groupBy("product_id", *keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute each product's monthly and cumulative mean rating, including months with no ratings."""
    monthly = star_totals(
        reviews, F.trunc(day_of("submitted_at"), "month").alias("month")
    )
    running_window = Window.partitionBy("product_id").orderBy("month")
    return fill_gaps(monthly, ["product_id"], "month", "month").select(
        "product_id",
        "month",
        "n",
        F.try_divide("stars", "n").alias("avg_rating"),
        F.sum("n").over(running_window).alias("n_to_date"),
        (F.sum("stars").over(running_window) / F.sum("n").over(running_window)).alias(
            "avg_to_date"
        ),
    )


def product_leaderboard(
    reviews: DataFrame,
    products: DataFrame,
    k: int = 10,
    prior_reviews: int = 10,
    prior_stars: int = 3,
) -> DataFrame:
    """Return the top ``k`` products in each category by Bayesian average rating.

    Every product is scored as if it also had ``prior_reviews`` reviews rated ``prior_stars``, so a
    few five-star reviews do not outrank hundreds of slightly lower ones.
    """
    score = (F.col("stars") + prior_reviews * prior_stars) / (
        F.col("n") + prior_reviews
    )
    scored = (
        star_totals(reviews)
        .join(products.dropna(subset=["category"]), "product_id")
        .withColumn("score", score)
    )
    top_products = top_k(
        scored, ["category"], [F.desc("score"), F.desc("n"), "product_id"], k
    )
    return top_products.select("product_id", "category", "rank", "device", "n", "score")


def complaint_terms(
    reviews: DataFrame, stop_words: DataFrame, k: int = 10, min_bad: int = 3
) -> DataFrame:
    """Return each product's top ``k`` terms by ``lift``, the ratio of smoothed frequency in bad vs. good reviews."""
    labeled = reviews.filter(F.col("review_text").isNotNull() & (is_bad() | is_good()))
    totals = labeled.groupBy("product_id").agg(
        F.count_if(is_bad()).alias("bad"), F.count_if(is_good()).alias("good")
    )
    term_counts = (
        labeled.select(
            "product_id",
            "rating",
            F.explode(distinct_tokens("review_text")).alias("term"),
        )
        .groupBy("product_id", "term")
        .agg(F.count_if(is_bad()).alias("n_bad"), F.count_if(is_good()).alias("n_good"))
    )
    frequent_terms = without_stop_words(
        term_counts.filter(F.col("n_bad") >= min_bad), stop_words
    )
    lift = ((F.col("n_bad") + 1.0) * (F.col("good") + 2.0)) / (
        (F.col("n_good") + 1.0) * (F.col("bad") + 2.0)
    )
    candidates = (
        attach(frequent_terms, totals, ["product_id"])
        .withColumn("lift", lift)
        .filter(F.col("lift") > 1)
    )
    top_terms = top_k(
        candidates, ["product_id"], [F.desc("lift"), F.desc("n_bad"), "term"], k
    )
    return top_terms.select("product_id", "term", "rank", "n_bad", "n_good", "lift")


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 4, lookback_days: int = 28
) -> DataFrame:
    """Find days when a product's review count reaches ``min_reviews`` and ``factor`` times its trailing daily mean."""
    daily = star_totals(reviews, day_of("submitted_at").alias("day"))
    lookback_window = day_range_window(["product_id"], -lookback_days, -1)
    with_baseline = daily.select(
        "product_id",
        "day",
        "n",
        F.coalesce(F.sum("n").over(lookback_window), F.lit(0)).alias("n_before"),
        (F.col("stars") / F.col("n")).alias("avg_rating"),
        (F.sum("stars").over(lookback_window) / F.sum("n").over(lookback_window)).alias(
            "avg_before"
        ),
    )
    return with_baseline.filter(
        (F.col("n") >= min_reviews)
        & (F.col("n") * lookback_days >= F.col("n_before") * factor)
    )


def comment_response_times(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Count each product's reviews with a comment from another user, and the median and max time to first response."""
    replies = comments.selectExpr(
        "review_id", "author_id AS commenter_id", "submitted_at AS commented_at"
    ).distinct()
    is_self_reply = F.coalesce(
        F.col("author_id") == F.col("commenter_id"), F.lit(False)
    )
    response_times = materialize(
        replies.join(reviews, "review_id")
        .filter((F.col("commented_at") >= F.col("submitted_at")) & ~is_self_reply)
        .groupBy("product_id", "review_id")
        .agg(
            F.min(seconds_between("submitted_at", "commented_at"))
            .cast("double")
            .alias("wait_s")
        )
    )
    answered = response_times.groupBy("product_id").agg(
        F.count("*").alias("n_answered"), F.max("wait_s").alias("max_wait_s")
    )
    return (
        reviews.groupBy("product_id")
        .agg(F.count("*").alias("n_reviews"))
        .join(answered, "product_id", "left")
        .join(
            exact_medians(response_times, ["product_id"], "wait_s", "median_wait_s"),
            "product_id",
            "left",
        )
        .fillna({"n_answered": 0})
        .select("product_id", "n_reviews", "n_answered", "median_wait_s", "max_wait_s")
    )


def resubmitted_reviews(reviews: DataFrame) -> DataFrame:
    """Find duplicate reviews by the same author, with the ``original_id`` and the ``delay_s`` since the original.

    Submitting a form twice creates two ids, and both count in a product's statistics. A duplicate has
    the same product, rating, title and text. Guest reviews have no author id and are excluded.
    """
    # Hash the content to avoid shuffling the full text.
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct("rating", "title", "review_text")), 256)
    )
    dedup_keys = ["product_id", "author_id", "content"]
    hashed = reviews.filter(F.col("author_id").isNotNull()).withColumn(
        "content", content_hash
    )
    submissions = materialize(hashed.select("review_id", "submitted_at", *dedup_keys))
    earliest = F.min(F.struct("submitted_at", "review_id"))
    originals = submissions.groupBy(*dedup_keys).agg(
        earliest.alias("first"), F.count("*").alias("n")
    )
    duplicates = attach(submissions, originals.filter("n > 1"), dedup_keys).filter(
        "review_id <> first.review_id"
    )
    return duplicates.select(
        "review_id",
        "product_id",
        "author_id",
        F.col("first.review_id").alias("original_id"),
        seconds_between("first.submitted_at", "submitted_at")
        .cast("double")
        .alias("delay_s"),
    )
