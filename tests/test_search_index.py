from __future__ import annotations

import math

import pytest

from earshot.reviews import search_index
from earshot.reviews.search_index import ReviewIndex
from tests.building import collect_sorted, table
from tests.stopping import stopped_before_publishing

TEXTS = {
    1: ("Battery", "the battery, BATTERY life"),
    2: (None, "long life"),
    3: ("long", "life"),
    4: ("the", None),
    5: (None, None),
    6: ("Écran", "net"),
}


def reviews(spark, *ids: int):
    return table(
        spark,
        "reviews",
        [
            {"review_id": n, "title": TEXTS[n][0], "review_text": TEXTS[n][1]}
            for n in ids
        ],
    )


def make_saved_searches(spark, *keywords: str):
    return table(
        spark,
        "saved_searches",
        [{"search_id": n, "keyword": query} for n, query in enumerate(keywords)],
    )


@pytest.fixture
def stop_words(spark):
    return table(spark, "stop_words", [{"word": "the", "lang": "en"}])


def bm25(term_freq: int, doc_length: int, doc_freq: int):
    idf = math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
    return idf * 2.2 * term_freq / (term_freq + 0.3 + 0.9 * doc_length / 2.5)


@pytest.mark.parametrize("terms_in_filter", [1000, 1])
def test_overlapping_batches_match_full_corpus_scores(
    spark, folder, stop_words, monkeypatch, terms_in_filter
):
    monkeypatch.setattr(search_index, "_TERMS_IN_FILTER", terms_in_filter)
    batches = [(1, 3, 3, 4), (3, 2, 5, 6), (1, 2)]
    assert [
        ReviewIndex(spark, folder, buckets=3).add(reviews(spark, *ids), stop_words)
        for ids in batches
    ] == [2, 2, 0]
    hits_df = ReviewIndex(spark, folder).search(
        make_saved_searches(spark, "life battery Life", "ÉCRAN", "the", "?", "other"),
        k=2,
    )
    assert collect_sorted(
        hits_df, "search_id", "rank", "review_id", "score", "total_hits"
    ) == [
        (0, 1, 1, pytest.approx(bm25(3, 4, 1) + bm25(1, 4, 3)), 3),
        (0, 2, 2, pytest.approx(bm25(1, 2, 3)), 3),
        (1, 1, 6, pytest.approx(bm25(1, 2, 1)), 1),
    ]


def test_interrupted_batch_is_not_searchable_and_can_be_retried(
    spark, folder, stop_words
):
    index = ReviewIndex(spark, folder, buckets=2)
    with stopped_before_publishing():
        index.add(reviews(spark, 1, 2), stop_words)
    assert index.search(make_saved_searches(spark, "life")).isEmpty()
    assert index.add(reviews(spark, 1, 2), stop_words) == 2
