"""Schedule each product's next crawl based on the expected time until its next review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once
from earshot.functions.payloads import parse_payload, unwrap_jsonp
from earshot.operators.ordering import SORT_ID, with_window_columns, with_sort_ids
from earshot.reviews.crawls import CRAWL
from earshot.reviews.responses import SUB_QUERY
from earshot.workspace import materialize, release


def extract_review_totals(captures: DataFrame) -> DataFrame:
    """Return ``total``, ``started_at`` and ``capture_id`` from each crawl's latest first page that reports a total.

    Only a plain JSON integer is a valid total. The page does not need to contain any reviews.
    """
    total = parse_payload(
        unwrap_jsonp("body"), "bigint", "BatchedResults", SUB_QUERY, "TotalResults"
    )
    first_pages = (
        captures.filter("page_offset = 0")
        .withColumn("total", evaluate_once(total))
        .filter("total IS NOT NULL")
    )
    latest_values = (
        F.max_by(name, "capture_id").alias(name)
        for name in ("total", "started_at", "capture_id")
    )
    return first_pages.groupBy(*CRAWL).agg(*latest_values)


def compute_review_growth(readings: DataFrame) -> DataFrame:
    """Compute each product's number of ``readings``, first and last reading times, ``last_total`` and ``growth``.

    Growth is the sum of positive deltas between consecutive totals. Decreases mean withdrawn reviews and are ignored.
    """
    materialized = materialize(readings)
    ordered = with_sort_ids(materialized, ["product_id"], ["started_at", "capture_id"])
    release(materialized)
    lagged = with_window_columns(ordered, ["product_id"], previous={"before": "total"})
    return lagged.groupBy("product_id").agg(
        F.count("*").alias("readings"),
        F.max_by("total", SORT_ID).alias("last_total"),
        F.min("started_at").alias("first_read_at"),
        F.max("started_at").alias("last_read_at"),
        F.sum(F.greatest(F.col("total") - F.col("before"), F.lit(0))).alias("growth"),
    )


def build_recrawl_schedule(
    captures: DataFrame, products: DataFrame, max_wait_days: int = 30
) -> DataFrame:
    """Return each product with its growth, the ``wait_days`` until ``next_crawl_on``, and whether it is ``due``.

    The wait is the mean days per new review, rounded down and clamped between 1 and ``max_wait_days``.
    It is 1 until there are two readings. The as-of date comes from the latest request in ``captures``,
    so the schedule is reproducible. Products with no readings are always due.
    """
    elapsed_days = F.extract(
        F.lit("day"), F.col("last_read_at") - F.col("first_read_at")
    )
    days_per_review = F.least(
        F.greatest(F.floor(elapsed_days / F.col("growth")), F.lit(1)),
        F.lit(max_wait_days),
    )
    wait = (
        F.when(F.col("readings") < 2, 1)
        .when(F.col("growth") == 0, max_wait_days)
        .otherwise(days_per_review)
    )
    as_of_date = captures.agg(F.max("started_at").cast("date")).scalar()
    product_growth = products.select("product_id").join(
        compute_review_growth(extract_review_totals(captures)), "product_id", "left"
    )
    return (
        product_growth.fillna(0, ["readings", "growth"])
        .select(
            "product_id",
            "readings",
            "last_total",
            "last_read_at",
            "growth",
            wait.cast("int").alias("wait_days"),
        )
        .withColumn(
            "next_crawl_on", F.date_add(F.col("last_read_at").cast("date"), "wait_days")
        )
        .withColumn(
            "due", F.coalesce(F.col("next_crawl_on") <= as_of_date, F.lit(True))
        )
    )
