"""Test report boundary conditions against hand-computed expected rows."""

from __future__ import annotations

from itertools import count

from earshot.feed.brands import count_mentions_before_reviews
from earshot.feed.saved_searches import detect_mention_spikes
from earshot.reviews.history import rating_history, recrawl_changes
from earshot.reviews.insights import review_bursts
from tests.building import (
    after,
    make_review_payload,
    make_response,
    collect_sorted,
    table,
)


def captures(spark, *rows: dict):
    return table(
        spark,
        "review_pages",
        [{"capture_id": capture_id, **row} for capture_id, row in enumerate(rows)],
    )


def test_mention_window_covers_prior_week_and_excludes_review_time(spark):
    timestamps = [
        after(hours=-168, microseconds=-1),
        after(hours=-168),
        after(microseconds=-1),
        after(),
    ]
    posts = [
        {"mention_id": n, "ts": ts, "content": "my #K100", "sentiment": "negative"}
        for n, ts in enumerate(timestamps)
    ]
    posts[2]["sentiment"] = "Negative"
    mentions = table(
        spark,
        "mentions",
        [*posts, posts[1], {"mention_id": 9, "ts": timestamps[1], "content": "K1000"}],
    )
    products = table(
        spark,
        "products",
        [{"product_id": name, "model": "K100"} for name in ("p1", "twin")],
    )
    submissions = [
        ("p1", after()),
        ("twin", after(days=30)),
        ("unlisted", after()),
        ("p1", timestamps[0]),
    ]
    reviews = [
        {"review_id": n, "product_id": product, "submitted_at": ts}
        for n, (product, ts) in enumerate(submissions)
    ]
    result = count_mentions_before_reviews(
        table(spark, "reviews", reviews), products, mentions
    )
    assert collect_sorted(
        result, "review_id", "mentions_7d", "negative_7d", "last_mention_at"
    ) == [
        (0, 2, 1, timestamps[2]),
        (1, 0, 0, timestamps[3]),
        (2, 0, 0, None),
        (3, 0, 0, None),
    ]


def test_spike_requires_ten_mentions_twice_the_baseline_and_full_week_of_history(spark):
    volumes = {"exact": {0: 35, 7: 10}, "short": {0: 36, 7: 10}, "few": {7: 9}}
    volumes |= {"early": {6: 50}, "later": {0: 99, 8: 10}}
    ids, negative = count(), {"sentiment": "negative"}
    posts = [
        {
            "mention_id": next(ids),
            "content": keyword,
            "ts": after(days=day),
            "source": "ba"[n % 2],
            **negative,
        }
        for keyword, daily_volumes in volumes.items()
        for day, volume in daily_volumes.items()
        for n in range(volume)
    ]
    searches = table(
        spark,
        "saved_searches",
        [{"search_id": n, "keyword": keyword} for n, keyword in enumerate(volumes)],
    )
    assert collect_sorted(
        detect_mention_spikes(table(spark, "mentions", posts * 2), searches)
    ) == [
        (0, after(days=7).date(), 10, 5.0, 10, "a"),
        (4, after(days=8).date(), 10, 0.0, 10, "a"),
    ]


def test_burst_requires_five_valid_reviews_and_four_times_the_28_day_mean(spark):
    ratings_by_product = {
        "exact": [(-28, 5)] * 35 + [(0, 1)] * 5,
        "short": [(-28, 5)] * 36 + [(0, 1)] * 5,
        "forgotten": [(-29, 5)] * 36 + [(0, 2)] * 5,
        "invalid": [(0, 1)] * 4 + [(0, 0), (0, 6), (0, None)],
    }
    reviews = [
        {"product_id": product, "submitted_at": after(days=day), "rating": rating}
        for product, submissions in ratings_by_product.items()
        for day, rating in submissions
    ]
    bursts = [
        row
        for row in collect_sorted(review_bursts(table(spark, "reviews", reviews)))
        if row[1] == after().date()
    ]
    assert bursts == [
        ("exact", after().date(), 5, 35, 1.0, 5.0),
        ("forgotten", after().date(), 5, 0, 2.0, None),
    ]


def test_recrawl_changes_compare_first_occurrences_in_complete_crawls(spark):
    first_crawl = [
        make_review_payload("same"),
        make_review_payload("gone"),
        make_review_payload("edited"),
        make_review_payload("junk", Rating="five"),
        make_review_payload(None),
    ]
    last_crawl = [
        make_review_payload("same", Rating="4.7"),
        make_review_payload("same", Title="again"),
        make_review_payload("edited", Title="t "),
    ]
    last_crawl += [
        make_review_payload("junk", Rating=None),
        make_review_payload("new"),
        7,
    ]
    bodies = {
        1: make_response(first_crawl, 5),
        2: make_response([make_review_payload("partial")], 2),
        3: make_response(last_crawl, 6),
    }
    changes = recrawl_changes(
        captures(
            spark,
            *(
                {"crawl_id": crawl_id, "body": body}
                for crawl_id, body in bodies.items()
            ),
        )
    )
    expected = [("edited", "edited"), ("gone", "removed"), ("new", "added")]
    assert collect_sorted(changes) == [
        ("p1", 3, review_id, 1, change) for review_id, change in expected
    ]


def test_reverting_to_earlier_rating_creates_new_version(spark):
    ratings_by_day = {3: [4], 0: [4, "4"], 1: ["five", 4.7], 2: [2]}
    pages = [
        {
            "started_at": after(days=day),
            "body": make_response(
                [make_review_payload(Rating=rating) for rating in ratings]
            ),
        }
        for day, ratings in ratings_by_day.items()
    ]
    assert collect_sorted(
        rating_history(
            captures(
                spark, *pages, {"body": make_response([make_review_payload(None)])}
            )
        )
    ) == [
        ("1", 1, 4, after(), after(days=2), 3),
        ("1", 2, 2, after(days=2), after(days=3), 1),
        ("1", 3, 4, after(days=3), None, 1),
    ]
