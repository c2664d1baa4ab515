"""Compute review service responses from tables for all products: totals, statistics, ordering and related entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import attach
from earshot.operators.ordering import number_rows, top_k
from earshot.reviews.request import (
    COMMENTS_PER_REVIEW,
    LOCALE,
    PAGE_SIZE,
    SERVICE_URL,
    in_locale,
    matches_request_filters,
    expand_page_requests,
    build_page_url,
)

STARS = range(1, 6)


def newest_first_order(id_column: str) -> list[Column]:
    """Return the service's sort order: submission time descending, with ties broken by ascending ID."""
    return [F.desc("submitted_at"), F.asc(id_column)]


def total_results(reviews: DataFrame, locale: str = LOCALE) -> DataFrame:
    """Count the reviews matching the request filters as ``total``, for each reviewed product."""
    return reviews.groupBy("product_id").agg(
        F.count_if(matches_request_filters(locale)).alias("total")
    )


def page_request_plan(
    products: DataFrame,
    reviews: DataFrame,
    base_url: str = SERVICE_URL,
    locale: str = LOCALE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page requests, with URLs, needed for a full crawl of the catalogue."""
    totals = products.select("product_id").join(
        total_results(reviews, locale), "product_id", "left"
    )
    pages = expand_page_requests(totals.fillna({"total": 0}), page_size)
    url = build_page_url(base_url, locale, page_size)
    return pages.select(
        "product_id", "page_offset", "page_size", "total", url.alias("url")
    )


def filtered_review_stats(reviews: DataFrame, predicate: Column) -> DataFrame:
    """Compute the count, mean rating and rating histogram of reviews matching ``predicate``, per reviewed product."""
    rating = F.when(predicate, F.col("rating"))
    return reviews.groupBy("product_id").agg(
        F.count_if(predicate).alias("n"),
        F.avg(rating).alias("avg_rating"),
        *(F.count_if(rating == stars).alias(f"n_{stars}") for stars in STARS),
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Compute the count, mean rating and histogram per product. Only the histogram excludes ratings outside 1 to 5."""
    return filtered_review_stats(reviews, F.lit(True))


def newest_first(reviews: DataFrame) -> DataFrame:
    """Add ``seq``, a one-based row number within each product, ordered newest first."""
    return number_rows(reviews, ["product_id"], newest_first_order("review_id"), "seq")


def review_page(reviews: DataFrame, offset: int, limit: int = PAGE_SIZE) -> DataFrame:
    """Return one page of reviews per product, with ``seq`` from ``offset + 1`` to ``offset + limit``."""
    top_reviews = top_k(
        reviews, ["product_id"], newest_first_order("review_id"), offset + limit, "seq"
    )
    return top_reviews.filter(F.col("seq") > offset).withColumn(
        "seq", F.col("seq").cast("bigint")
    )


def include_entities(
    reviews: DataFrame, authors: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``author`` and ``product`` struct columns. Each is null if its join key has no match."""
    with_author = reviews.join(
        authors.select("author_id", F.struct("*").alias("author")), "author_id", "left"
    )
    enriched = with_author.join(
        products.select("product_id", F.struct("*").alias("product")),
        "product_id",
        "left",
    )
    return enriched.select(*reviews.columns, "author", "product")


def top_comments(comments: DataFrame, n: int = COMMENTS_PER_REVIEW) -> DataFrame:
    """Deduplicate comments and return the latest ``n`` per review, with their ``rank``."""
    return top_k(
        comments.distinct(), ["review_id"], newest_first_order("comment_id"), n
    )


def _comment_lists(comments: DataFrame, n: int) -> DataFrame:
    fields = ["rank", *(name for name in comments.columns if name != "review_id")]
    sorted_comments = F.sort_array(F.collect_list(F.struct(*fields)))
    return (
        top_comments(comments, n)
        .groupBy("review_id")
        .agg(sorted_comments.alias("comments"))
    )


def comment_ids() -> Column:
    """Return the IDs in the ``comments`` array as a comma-separated string."""
    return F.concat_ws(",", F.col("comments.comment_id").cast("array<string>"))


def include_comments(
    reviews: DataFrame,
    comments: DataFrame,
    locale: str = LOCALE,
    n: int = COMMENTS_PER_REVIEW,
) -> DataFrame:
    """Add ``comments`` (the latest ``n``, newest first) and ``n_comments`` (the total), both filtered by locale."""
    locale_comments = in_locale(comments, locale)
    counts = (
        locale_comments.distinct()
        .groupBy("review_id")
        .agg(F.count("*").alias("n_comments"))
    )
    threads = counts.join(_comment_lists(locale_comments, n), "review_id")
    return reviews.join(threads, "review_id", "left").withColumns(
        {
            "n_comments": F.coalesce("n_comments", F.lit(0)),
            "comments": F.coalesce("comments", F.array()),
        }
    )


def answer_request(
    reviews: DataFrame,
    products: DataFrame,
    authors: DataFrame,
    comments: DataFrame,
    locale: str = LOCALE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each matching review with its page offset, position, product stats, device, author and comment IDs."""
    matches_filters = matches_request_filters(locale)
    product_stats = reviews.groupBy("product_id").agg(
        F.count_if(matches_filters).alias("total_results"),
        F.avg("rating").alias("avg_rating"),
        F.avg(F.when(matches_filters, F.col("rating"))).alias("filtered_avg_rating"),
    )
    product_metadata = product_stats.join(
        products.select("product_id", "device"), "product_id", "left"
    )
    locale_comments = in_locale(comments, locale).select(
        "review_id", "comment_id", "submitted_at"
    )
    ranked_reviews = (
        newest_first(
            reviews.filter(matches_filters).select(
                "review_id", "product_id", "author_id", "submitted_at"
            )
        )
        .join(_comment_lists(locale_comments, COMMENTS_PER_REVIEW), "review_id", "left")
        .join(authors.select("author_id", "author_name"), "author_id", "left")
    )
    row_index = F.col("seq") - 1
    return attach(ranked_reviews, product_metadata, ["product_id"]).select(
        "review_id",
        "product_id",
        (row_index - row_index % page_size).alias("page_offset"),
        (row_index % page_size).cast("int").alias("pos"),
        "total_results",
        "avg_rating",
        "filtered_avg_rating",
        "device",
        "author_name",
        comment_ids().alias("comment_ids"),
    )
