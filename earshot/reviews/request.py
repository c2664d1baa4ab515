"""Review service requests: filters, pagination and URL construction."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.payloads import request_url
from earshot.session import get_parallelism

SERVICE_URL = "https://reviews.example.com/batch.json"
LOCALE = "en_US"
PAGE_SIZE = 30
COMMENTS_PER_REVIEW = 3

_PAGES_PER_CHUNK = 10_000


def has_text() -> Column:
    return ~F.col("is_ratings_only")


def matches_request_filters(locale: str = LOCALE) -> Column:
    """Return whether a review matches the standard request filters: it has text and is in ``locale``."""
    return has_text() & (F.col("locale") == locale)


def text_reviews(reviews: DataFrame) -> DataFrame:
    """Filter out ratings-only reviews, based on the ``is_ratings_only`` flag rather than the text itself."""
    return reviews.filter(has_text())


def in_locale(rows: DataFrame, locale: str = LOCALE) -> DataFrame:
    """Return the reviews or comments whose locale matches ``locale`` exactly."""
    return rows.filter(F.col("locale") == locale)


def for_products(reviews: DataFrame, wanted: DataFrame | Collection[str]) -> DataFrame:
    """Filter reviews to the products in ``wanted``, a small collection of ids or a DataFrame with ``product_id``."""
    if isinstance(wanted, DataFrame):
        return reviews.join(wanted, "product_id", "left_semi").select(reviews.columns)
    return reviews.filter(F.col("product_id").isin(list(wanted)))


def filter_requested_reviews(
    reviews: DataFrame, wanted: DataFrame | Collection[str], locale: str = LOCALE
) -> DataFrame:
    """Apply the request's text, locale and product filters."""
    return (
        reviews.transform(text_reviews)
        .transform(in_locale, locale)
        .transform(for_products, wanted)
    )


def build_page_url(
    base_url: str = SERVICE_URL, locale: str = LOCALE, page_size: int = PAGE_SIZE
) -> Column:
    """Build a page URL from the ``product_id`` and ``page_offset`` columns. The URL contains no credentials."""
    locale_filter = f"contentlocale:eq:{locale}"
    # Query parameters, in the order they are sent to the review service.
    params = [
        ("resource.q0", "reviews"),
        ("filter.q0", "isratingsonly:eq:false"),
        ("filter.q0", F.concat(F.lit("productid:eq:"), "product_id")),
        ("filter.q0", locale_filter),
        ("sort.q0", "submissiontime:desc"),
        ("stats.q0", "reviews"),
        ("filteredstats.q0", "reviews"),
        ("include.q0", "authors,products,comments"),
        ("filter_reviews.q0", locale_filter),
        ("filter_reviewcomments.q0", locale_filter),
        ("filter_comments.q0", locale_filter),
        ("limit.q0", page_size),
        ("offset.q0", F.col("page_offset")),
        ("limit_comments.q0", COMMENTS_PER_REVIEW),
        ("callback", "test"),
    ]
    return request_url(base_url, params)


def expand_page_requests(totals: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Explode each row into one row per page of its ``total``, adding ``page_offset`` and ``page_size``.

    A zero or null total still produces the first page. Long page ranges are split into chunks and
    repartitioned before being exploded, so a very large product does not cause task skew.
    """
    last_offset = F.greatest(F.col("total") - 1, F.lit(0)).cast("bigint")
    chunk_size = page_size * _PAGES_PER_CHUNK
    chunks = totals.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), last_offset, F.lit(chunk_size)))
    )
    repartitioned = chunks.repartition(
        get_parallelism(totals.sparkSession), *chunks.columns
    )
    offsets = F.sequence(
        "_block",
        F.least(F.col("_block") + (chunk_size - 1), last_offset),
        F.lit(page_size),
    )
    return repartitioned.select(
        *totals.columns,
        F.explode(offsets).alias("page_offset"),
        F.lit(page_size).alias("page_size"),
    )
