from __future__ import annotations

import json
import re

import pytest
from pyspark.errors import SparkRuntimeException
from earshot.reviews.answer import include_comments, review_page
from earshot.reviews.request import for_products, expand_page_requests
from earshot.reviews.responses import explode_reviews, review_table
from tests.building import (
    after,
    make_products_df,
    make_df,
    make_review_payload,
    make_response,
    collect_sorted,
    table,
)

HEADER = ["Device", "Title", "ReviewText", "SubmissionTime", "UserNickname", "Rating"]


def make_numbered_reviews(first: int, last: int) -> list[dict]:
    return [
        make_review_payload(number, Title=str(number))
        for number in range(first, last + 1)
    ]


def crawls(spark, *ids: int):
    return make_df(
        spark,
        "product_id string, crawl_id bigint",
        [("p1", crawl_id) for crawl_id in ids],
    )


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        (make_response([make_review_payload()])[:-3], "unreadable"),
        (make_response([make_review_payload(ProductId="P1")]), "unknown_product"),
        (make_response([make_review_payload(ReviewText=None)]), "null_text"),
        (make_response([make_review_payload(Rating=2**31)]), "bad_rating"),
    ],
    ids=lambda value: value[:15],
)
def test_review_table_raises_on_invalid_input_by_default(spark, body, reason):
    with pytest.raises(SparkRuntimeException, match=reason):
        review_table(
            explode_reviews(make_df(spark, "body string", [[body]])),
            make_products_df(spark),
        ).count()


def test_page_requests_cover_each_offset_once(spark):
    totals = [None, 0, 30, 31, 61, 300_000, 300_001, 700_000]
    pages = collect_sorted(
        expand_page_requests(make_df(spark, "total bigint", zip(totals))),
        "total",
        "page_offset",
    )
    assert pages == [
        (total, offset) for total in totals for offset in range(0, total or 1, 30)
    ]


def test_pagination_returns_tied_reviews_exactly_once(spark):
    reviews = table(
        spark,
        "reviews",
        [{"review_id": n, "submitted_at": after(days=n % 2)} for n in range(7)],
    )
    pages = [
        collect_sorted(
            review_page(for_products(reviews, ["p1"]), offset, 3), "seq", "review_id"
        )
        for offset in (0, 3, 6)
    ]
    assert pages == [[(1, 1), (2, 3), (3, 5)], [(4, 0), (5, 2), (6, 4)], [(7, 6)]]


def test_comments_are_nested_as_ordered_array(spark):
    reviews = table(spark, "reviews", [{"review_id": 1}, {"review_id": 2}])
    comment_rows = [
        {"comment_id": n, "review_id": 1, "submitted_at": after(days=n // 2)}
        for n in (0, 1, 2, 3, 3)
    ]
    comments = table(
        spark,
        "review_comments",
        [*comment_rows, {"comment_id": 9, "review_id": 2, "locale": "fr_FR"}],
    )
    result = include_comments(reviews, comments)
    assert collect_sorted(result, "review_id", "n_comments", "comments.comment_id") == [
        (1, 4, [2, 3, 0]),
        (2, 0, []),
    ]
