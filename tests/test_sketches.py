"""Tests that sketch estimates match exact counts within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from earshot.feed.sketches import (
    estimate_audience_overlap,
    find_frequent_terms,
    estimate_reach_between,
)
from earshot.jobs.stores import ReachStore
from earshot.plans import feed, products
from earshot.plans.products_sql import BRAND_POSTS
from earshot.plans.shared_sql import IS_TERM, words
from tests.building import collect_sorted, table
from tests.comparing import connect_duckdb


def query_grouped_values(data_dir: str, query: str) -> dict:
    """Run a DuckDB query and return lists of the last column's values, keyed by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in connect_duckdb(data_dir).sql(query).fetchall():
        groups[tuple(key) if len(key) > 1 else key[0]].append(value)
    return groups


def test_reach(spark, data_dir):
    users_by_source_day = query_grouped_values(
        data_dir,
        "SELECT source, ts::DATE, username FROM mentions WHERE username NOTNULL",
    )
    result = collect_sorted(feed.approx_reach(spark, data_dir))
    assert [row[:2] for row in result] == sorted(users_by_source_day)
    for source, day, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            daily_users = [
                users_by_source_day.get((source, day - timedelta(lag)), [])
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*daily_users)), rel=0.05, abs=2
            )


def test_top_terms(spark, data_dir):
    terms_sql = f"SELECT lang, unnest({words('content')}) AS term FROM mentions WHERE lang NOTNULL"
    counts = {
        lang: Counter(terms)
        for lang, terms in query_grouped_values(
            data_dir, f"FROM ({terms_sql}) WHERE {IS_TERM}"
        ).items()
    }
    result = collect_sorted(feed.approx_top_terms(spark, data_dir))
    for lang, term, estimate, total in result:
        assert total == counts[lang].total() and counts[lang][term] >= 0.004 * total
        assert abs(estimate - counts[lang][term]) <= 0.001 * total
    totals = {lang: freqs.total() for lang, freqs in counts.items()}
    expected = {
        (lang, term)
        for lang, freqs in counts.items()
        for term, n in freqs.items()
        if n >= 0.005 * totals[lang]
    }
    assert expected <= {row[:2] for row in result}


def test_audience_overlap(spark, data_dir):
    audiences = query_grouped_values(
        data_dir,
        f"WITH {BRAND_POSTS} SELECT brand, username FROM brand_posts WHERE username NOTNULL",
    )
    result = collect_sorted(products.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for a, b, union, intersection in result:
        exact = (
            len({*audiences[a], *audiences[b]}),
            len({*audiences[a]} & {*audiences[b]}),
        )
        assert (union, intersection) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        ) and 0 <= intersection <= union


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 300,000 mentions over three days, with far more distinct accounts and terms than a sketch can count exactly."""
    return spark.range(300_000).selectExpr(
        "id",
        "'u' || id AS username",
        "'NEWS' AS source",
        "'en' AS lang",
        "make_timestamp_ntz(2024, 1, 1 + id % 3, 0, 0, 0) AS ts",
        "concat_ws(' ', 'rare' || id, if(id < 200000, 'ay', NULL), if(id >= 150000, 'bee', NULL),"
        " if(id % 90 = 0, 'over', NULL), if(id % 120 = 0, 'under', NULL)) AS content",
    )


def test_stored_sketches_support_date_ranges_and_ignore_replays(spark, crowd, folder):
    store = ReachStore(spark, folder)
    store.merge(crowd.filter("id < 200000"))
    store.merge(crowd.filter("id >= 100000"))
    ((_, account_count),) = collect_sorted(
        estimate_reach_between(store.read(), date(2024, 1, 2), date(2024, 1, 9))
    )
    assert account_count == pytest.approx(200_000, rel=0.03)
    assert all(
        len(sketch) < 33_000 for (sketch,) in collect_sorted(store.read(), "sketch")
    )


def test_finds_frequent_terms_in_high_cardinality_data(spark, crowd):
    estimates = dict(
        collect_sorted(
            find_frequent_terms(crowd, table(spark, "stop_words", [])),
            "term",
            "n_estimate",
        )
    )
    assert estimates == pytest.approx(
        {"ay": 200_000, "bee": 150_000, "over": 3334}, abs=655
    )


def test_brands_in_different_blocks_are_paired_once(spark):
    brands = list("abcdefg")
    mentions_df = table(
        spark, "mentions", [{"username": "ann", "content": " ".join(brands)}]
    )
    result_df = estimate_audience_overlap(
        mentions_df,
        table(spark, "products", [{"brand": brand} for brand in brands]),
        brands_per_block=2,
    )
    assert collect_sorted(result_df) == [
        (*pair, 1, 1) for pair in combinations(brands, 2)
    ]


def test_overlap_of_large_audiences(spark, crowd):
    products_df = table(
        spark, "products", [{"brand": "Ay"}, {"brand": "BEE"}, {"brand": "unnamed"}]
    )
    ((*pair, union, intersection),) = collect_sorted(
        estimate_audience_overlap(crowd, products_df)
    )
    assert pair == ["ay", "bee"] and (union, intersection) == pytest.approx(
        (300_000, 50_000), abs=9000
    )
