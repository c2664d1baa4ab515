"""Evaluate models on held-out sample data and on small synthetic cases with known results."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from random import Random
from statistics import fmean

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from earshot.models import text_model
from earshot.models.aspects import aspect_sentiment
from earshot.models.forecast import volume_forecast
from earshot.models.keywords import related_keywords
from earshot.models.ratings import RatingModel, check_ratings
from earshot.models.sentiment import SentimentModel, label_feed
from earshot.models.topics import review_topics
from earshot.plans import models
from earshot.plans.shared_sql import IS_TERM, words
from tests.building import after, read_csv_rows, collect_sorted, table
from tests.comparing import data_folder, connect_duckdb


@pytest.fixture(scope="module")
def sample():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def stop_words(spark):
    return table(spark, "stop_words", [{"word": "the"}, {"word": "is"}, {"word": "is"}])


def test_sentiment_beats_majority_class_baseline(spark, sample):
    result = models.mention_sentiment_model(spark, sample).collect()
    expected = connect_duckdb(sample).sql(
        """SELECT DISTINCT mention_id, if(sentiment IN ('positive', 'neutral', 'negative'), sentiment, NULL) AS label
           FROM mentions WHERE content NOTNULL AND (label IS NULL OR mention_id % 5 = 0) ORDER BY 1"""
    )
    assert sorted((row.mention_id, row.label) for row in result) == expected.fetchall()
    assert all(
        1 / 3 <= row.confidence <= 1 and (row.split == "holdout") == bool(row.label)
        for row in result
    )
    holdout = [row for row in result if row.label]
    baseline_accuracy = max(Counter(row.label for row in holdout).values()) / len(
        holdout
    )
    assert (
        fmean(row.label == row.predicted for row in holdout) >= baseline_accuracy + 0.35
    )


def test_sentiment_learns_negation_without_holdout_leakage(spark, folder):
    examples = [
        ("good", "positive"),
        ("not good", "negative"),
        ("bad", "negative"),
        ("not bad", "positive"),
    ]
    train_rows = [
        {"mention_id": 5 * n + 1, "content": text, "sentiment": label}
        for n, (text, label) in enumerate(examples * 9)
    ]
    mislabelled_holdout = [
        {"mention_id": 5 * n, "content": "good", "sentiment": "neutral"}
        for n in range(99)
    ]
    edge_cases = [{"mention_id": 2, "content": "", "sentiment": "Positive"}] * 2 + [
        {"mention_id": 3, "sentiment": "neutral"}
    ]
    result = label_feed(
        table(spark, "mentions", [*train_rows, *mislabelled_holdout, *edge_cases]),
        folder,
    )
    assert (
        collect_sorted(result.filter("split = 'holdout'"), "predicted")
        == [("positive",)] * 99
    )
    assert collect_sorted(
        result.filter("split = 'unlabelled'"), "mention_id", "label"
    ) == [(2, None)]
    assert read_csv_rows(f"{folder}/report") == [
        ["held_out", "accuracy"],
        ["99", "0.0"],
    ]
    (header,), (iterations,) = read_csv_rows(f"{folder}/training")
    assert header == "iterations" and int(iterations) > 0

    new_mentions = table(spark, "mentions", [{"content": text} for text, _ in examples])
    assert collect_sorted(
        SentimentModel.load(f"{folder}/model").score(new_mentions),
        "content",
        "predicted",
    ) == sorted(examples)


def test_rating_model_beats_training_mean_baseline(spark, sample):
    result = models.rating_from_text(spark, sample).collect()
    ((train_mean,),) = (
        connect_duckdb(sample)
        .sql(
            "SELECT avg(rating) FROM reviews WHERE review_text NOTNULL AND rating BETWEEN 1 AND 5 AND review_id % 5 <> 0"
        )
        .fetchall()
    )
    holdout = [row for row in result if row.split == "holdout"]
    assert len(holdout) > 300 and all(row.review_id % 5 == 0 for row in holdout)
    assert all(1 <= row.predicted <= 5 for row in result)
    mse = fmean((row.predicted - row.rating) ** 2 for row in holdout)
    assert mse <= 0.55**2 * fmean((train_mean - row.rating) ** 2 for row in holdout)


def test_flags_ratings_that_contradict_review_text(spark, folder):
    examples = [("superb", 5), ("awful", 1)] * 9
    train_rows = [
        {"review_id": 5 * n + 1, "review_text": text, "rating": rating}
        for n, (text, rating) in enumerate(examples)
    ]
    cases = [
        (0, "superb", 5),
        (5, "superb", 1),
        (7, "awful", 10),
        (8, "", None),
        (10, None, 3),
    ]
    eval_rows = [
        {"review_id": n, "review_text": text, "rating": rating}
        for n, text, rating in cases
    ]
    result = check_ratings(table(spark, "reviews", [*train_rows, *eval_rows]), folder)
    expected = [
        (0, "holdout", False),
        (5, "holdout", True),
        (7, "unrated", False),
        (8, "unrated", False),
    ]
    assert collect_sorted(result, "review_id", "split", "mismatch") == expected
    assert read_csv_rows(f"{folder}/report")[0] == ["held_out", "rmse", "mismatches"]
    new_reviews = table(spark, "reviews", [{"title": "Awful"}])
    assert RatingModel.load(f"{folder}/model").score(new_reviews).first().predicted < 2


def test_sample_topics_are_balanced_and_informative(spark, sample):
    result = {
        row.review_id: row for row in models.review_topics(spark, sample).collect()
    }
    terms_sql = f"SELECT review_id, unnest({words('review_text')}) AS term FROM reviews WHERE locale = 'en_US'"
    occurrences = (
        connect_duckdb(sample).sql(f"FROM ({terms_sql}) WHERE {IS_TERM}").fetchall()
    )
    assert {review: row.n_terms for review, row in result.items()} == Counter(
        review for review, _ in occurrences
    )
    topic_sizes = Counter((row.topic, row.top_terms) for row in result.values())
    assert (
        sorted(topic for topic, _ in topic_sizes) == list(range(8))
        and max(topic_sizes.values()) < len(result) / 3
    )

    top_term_counts = dict(Counter(term for _, term in occurrences).most_common(200))
    pairs = [
        (term, result[review].topic)
        for review, term in occurrences
        if term in top_term_counts
    ]
    topic_counts = Counter(topic for _, topic in pairs)
    mutual_information = sum(
        n
        / len(pairs)
        * math.log(n * len(pairs) / (top_term_counts[term] * topic_counts[topic]))
        for (term, topic), n in Counter(pairs).items()
    )
    assert mutual_information >= 0.4


@pytest.mark.parametrize(
    ("texts", "counts"),
    [
        (["The lens, the LENS", "電池", "the", None], [(0, 2), (1, 1)]),
        (["alone"], [(0, 1)]),
        (["is"], []),
    ],
)
def test_topic_model_handles_fewer_reviews_than_topics(
    spark, stop_words, texts, counts
):
    reviews = table(
        spark,
        "reviews",
        [{"review_id": n, "review_text": text} for n, text in enumerate(texts)],
    )
    assert (
        collect_sorted(review_topics(reviews, stop_words), "review_id", "n_terms")
        == counts
    )


def test_topics_include_terms_unique_to_one_review(spark, stop_words):
    reviews = table(
        spark,
        "reviews",
        [{"review_id": n, "review_text": f"common only{n}"} for n in range(100)],
    )
    result = review_topics(reviews, stop_words).collect()
    assert len({row.topic for row in result}) == 8 and all(
        "only" in row.top_terms for row in result
    )


def test_forecast_weights_full_history_by_half_life(spark):
    volumes = {day: 3 if day < 120 else 1 for day in range(224)}
    timestamps = [
        after(days=day) for day, volume in volumes.items() for _ in range(volume)
    ]
    mentions = table(
        spark,
        "mentions",
        [{"mention_id": n, "ts": ts} for n, ts in enumerate(timestamps)],
    )
    for half_life, expected in ((10, 1.0), (10_000, 3.0)):
        assert set(
            collect_sorted(
                volume_forecast(mentions, level_half_life=half_life), "forecast"
            )
        ) == {(expected,)}


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    result = models.mention_volume_forecast(spark, sample).collect()
    assert set(Counter(row.source for row in result).values()) == {14}
    assert sum(abs(row.forecast - row.actual) for row in result) < sum(
        abs(row.naive - row.actual) for row in result
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_holdout(spark):
    def seasonal_volume(day):
        return 5 if day % 7 == 0 else 20

    volumes = {("NEWS", day): seasonal_volume(day) for day in range(35)} | {
        ("NEWS", 30): 300,
        ("NEWS", 48): 999,
    }
    volumes |= {("silent since", 0): 1, ("only in the horizon", 40): 1}
    posts = [
        (source, after(days=day))
        for (source, day), volume in volumes.items()
        for _ in range(volume)
    ]
    rows = [
        {"mention_id": n, "source": source, "ts": ts}
        for n, (source, ts) in enumerate(posts)
    ]
    result = collect_sorted(volume_forecast(table(spark, "mentions", rows + rows[:50])))

    news_rows = result[:14]
    inactive_rows = result[14:]
    assert [row[1:4] for row in news_rows] == [
        (
            after(days=day).date(),
            volumes.get(("NEWS", day), 0),
            volumes["NEWS", 28 + day % 7],
        )
        for day in range(35, 49)
    ]
    assert [row[4] for row in news_rows] == pytest.approx(
        [seasonal_volume(day) for day in range(35, 49)], abs=1.5
    )
    assert [(row[0], *row[2:]) for row in inactive_rows] == [
        ("silent since", 0, 0, 0.0)
    ] * 14


def test_related_keywords_share_contexts(spark, stop_words):
    pet_phrases = product(["feed the", "walk"], ["cat", "dog"], ["now", "soon"])
    bill_phrases = product(["pay the", "owe"], ["fee", "tax"], ["now", "late"])
    texts = [*map(" ".join, [*pet_phrases, *bill_phrases]), "", None]
    mentions = table(
        spark,
        "mentions",
        [{"mention_id": n, "content": text} for n, text in enumerate(texts)],
    )
    keywords = ["CAT", "fee", "two words", "the"]
    searches = table(
        spark,
        "saved_searches",
        [{"search_id": n, "keyword": word} for n, word in enumerate(keywords)],
    )
    result = related_keywords(mentions, searches, stop_words, k=1, smoothing=0)
    assert collect_sorted(result) == [
        (0, "CAT", 1, "dog", 1.0),
        (1, "fee", 1, "tax", 1.0),
    ]


def test_single_occurrence_keyword_gets_suggestions(spark, stop_words):
    mentions = table(
        spark,
        "mentions",
        [{"content": "feed axolotl now"}, {"content": "feed newt now"}],
    )
    searches = table(spark, "saved_searches", [{"search_id": 1, "keyword": "axolotl"}])
    assert collect_sorted(
        related_keywords(mentions, searches, stop_words, reach=1), "term"
    ) == [("newt",)]


def test_brand_is_related_to_other_brands(spark, sample):
    brands = {
        brand
        for (brand,) in connect_duckdb(sample)
        .sql("SELECT lower(brand) FROM products")
        .fetchall()
    }
    related_terms = [
        row.term
        for row in models.related_keywords(spark, sample).collect()
        if row.keyword == "Zelvano"
    ]
    assert fmean(term in brands for term in related_terms) >= 0.6


def test_training_limits_text_bytes_per_task(spark, monkeypatch):
    rows_per_task = []

    class SpyRegression(LinearRegression):
        def _fit(self, dataset):
            rows_per_task.extend(
                n for _, n in dataset.groupBy(F.spark_partition_id()).count().collect()
            )
            return super()._fit(dataset)

    monkeypatch.setattr(text_model, "_TEXT_BYTES_PER_TASK", 10_000)
    examples = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('word ', 20) AS text", "id % 2 AS label"
    )
    labels = range(2)
    text_model.TextModel._fit(
        examples,
        labels,
        SpyRegression(featuresCol="counts", solver="l-bfgs", maxIter=1),
    )
    assert sum(rows_per_task) == 2000 + len(labels)
    assert max(rows_per_task) <= 100


def test_aspects_are_extracted_and_scored_per_device(spark, stop_words):
    rng = Random(4)
    aspect_nouns = [
        ("battery", "battery", "charger"),
        ("bill", "bill", "fee"),
        ("lens", "lens", "zoom"),
    ]

    def make_review(review_id):
        device = rng.choice(["p1", "p2", "unlisted"])
        nouns = rng.choice(aspect_nouns)
        is_positive = rng.random() < {("p1", "battery"): 0, ("p2", "battery"): 1}.get(
            (device, nouns[0]), 0.5
        )
        text = " ".join(
            f"The {noun} is {'fine' if is_positive else 'poor'}."
            for noun in rng.sample(nouns, 3)
        )
        return {
            "review_id": review_id,
            "product_id": device,
            "review_text": text,
            "rating": 5 if is_positive else 1,
        }

    edge_cases = [
        {"review_id": -1},
        {"review_id": -2, "review_text": "...", "locale": None, "rating": 10},
    ]
    reviews = table(spark, "reviews", [*map(make_review, range(300)), *edge_cases])
    products = table(
        spark,
        "products",
        [{"product_id": "p1", "device": "One"}, {"product_id": "p2", "device": "Two"}],
    )
    result = {
        (row.device, row.aspect): row
        for row in aspect_sentiment(reviews, products, stop_words).collect()
    }

    devices_per_aspect = Counter(row.aspect_terms for row in result.values())
    assert devices_per_aspect == {"battery charger": 2, "bill fee": 2, "lens zoom": 2}
    worst = result["One", "battery"]
    best = result["Two", "battery"]
    assert (
        worst.sentiment < -0.7
        and worst.negative == worst.n_sentences == 3 * worst.n_reviews
    )
    assert (
        best.sentiment > 0.7
        and best.negative == 0
        and abs(result["One", "bill"].sentiment) < 0.4
    )
