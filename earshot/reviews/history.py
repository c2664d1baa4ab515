"""Track changes to reviews across crawls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import to_int
from earshot.operators.joins import attach
from earshot.operators.ordering import with_window_columns, with_sort_ids
from earshot.reviews.crawls import (
    CRAWL,
    PAGE,
    collected_rows,
    latest_per_offset,
    opening_total,
)
from earshot.reviews.responses import parse_responses, listed_reviews, parse_rating
from earshot.workspace import materialize

OBSERVATION_ORDER = ["started_at", "capture_id", "pos"]


def sightings(captures: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Return observations with a ``review_id`` and parseable ``rating``, plus their sort keys and ``extra_fields``."""
    parsed = parse_responses(
        captures.select("started_at", "capture_id", "body"),
        ["Id", "Rating", *extra_fields],
    )
    observations = listed_reviews(parsed).select(
        F.col("Id").alias("review_id"),
        parse_rating().alias("rating"),
        *OBSERVATION_ORDER,
        *extra_fields,
    )
    return observations.dropna(subset=["review_id", "rating"])


def rating_history(captures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per review, merging consecutive observations of the same rating into one row."""
    partition_keys = ["review_id"]
    ordered = with_sort_ids(
        materialize(sightings(captures)), partition_keys, OBSERVATION_ORDER
    )
    with_adjacent_ratings = with_window_columns(
        ordered,
        partition_keys,
        sums={"nth": F.lit(1)},
        previous={"rating_before": "rating"},
        following={"rating_after": "rating"},
    )
    # Each version runs from one boundary to the next. A sentinel after the last observation ends the final version.
    start = F.struct("nth", "rating", F.col("started_at").alias("valid_from"))
    sentinel = F.struct(
        (F.col("nth") + 1).alias("nth"),
        F.lit(None).alias("rating"),
        F.lit(None).alias("valid_from"),
    )
    row_boundaries = F.array(
        F.when(~F.col("rating").eqNullSafe(F.col("rating_before")), start),
        F.when(F.col("rating_after").isNull(), sentinel),
    )
    boundaries = materialize(
        with_adjacent_ratings.select(
            "review_id", F.inline(F.array_compact(row_boundaries))
        )
    )
    versions = with_window_columns(
        boundaries,
        partition_keys,
        "nth",
        sums={"version": F.lit(1)},
        following={"valid_to": "valid_from", "next_nth": "nth"},
    )
    return versions.filter(F.col("next_nth").isNotNull()).select(
        "review_id",
        F.col("version").cast("int"),
        "rating",
        "valid_from",
        "valid_to",
        (F.col("next_nth") - F.col("nth")).alias("sightings"),
    )


def _pages_with_review_digests(captures: DataFrame) -> DataFrame:
    """Return each crawl's pages, reducing every review to its ID and content hash before the shuffle."""

    def hash_review(review: Column) -> Column:
        content = F.struct(
            review["Title"], review["ReviewText"], to_int(review["Rating"])
        )
        return F.struct(
            review["Id"].alias("review_id"),
            F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"),
        )

    parsed = parse_responses(captures, ["Id", "Title", "ReviewText", "Rating"]).filter(
        F.col("reviews").isNotNull()
    )
    return latest_per_offset(
        parsed.select(
            *PAGE,
            "capture_id",
            "total_results",
            F.array_size("reviews").alias("n_rows"),
            F.transform("reviews", hash_review).alias("reviews"),
        )
    )


def recrawl_changes(captures: DataFrame) -> DataFrame:
    """Return the reviews added, removed or edited between consecutive complete crawls of each product."""
    pages = materialize(_pages_with_review_digests(captures))
    crawl_status = pages.groupBy(*CRAWL).agg(
        (collected_rows() >= opening_total()).alias("complete")
    )
    complete_crawls = with_sort_ids(
        crawl_status.filter("complete").select(*CRAWL), ["product_id"], ["crawl_id"]
    )
    pairs = with_window_columns(
        complete_crawls, ["product_id"], previous={"previous_crawl_id": "crawl_id"}
    ).dropna()
    # Each crawl belongs to up to two pairs: one with the previous crawl and one with the next.
    exploded_pairs = pairs.select(
        "product_id",
        F.col("crawl_id").alias("later_crawl_id"),
        "previous_crawl_id",
        F.explode(F.array("crawl_id", "previous_crawl_id")).alias("crawl_id"),
    )
    observations = attach(
        listed_reviews(pages).filter(F.col("review_id").isNotNull()),
        exploded_pairs,
        CRAWL,
    )
    is_later_crawl = F.col("crawl_id") == F.col("later_crawl_id")
    position = F.struct("page_offset", "pos")
    digest_pairs = observations.groupBy(
        "product_id", "later_crawl_id", "review_id", "previous_crawl_id"
    ).agg(
        F.min_by("digest", F.when(~is_later_crawl, position)).alias("before"),
        F.min_by("digest", F.when(is_later_crawl, position)).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before != after, "edited")
    )
    return digest_pairs.filter(change_type.isNotNull()).select(
        "product_id",
        F.col("later_crawl_id").alias("crawl_id"),
        "review_id",
        "previous_crawl_id",
        change_type.alias("change"),
    )
