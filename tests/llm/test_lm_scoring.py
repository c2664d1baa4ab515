from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earshot.llm import plans
from earshot.llm.count_exchange import FAN_IN
from earshot.llm.lm_scoring import score_documents
from earshot.llm.smoothing import Smoothing
from tests.comparing import data_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    random_documents,
    with_clashing_columns,
)

SMOOTHING = Smoothing(prior=3.0, mix=0.2)


class ReferenceInterpolatedModel:
    """Recursive reference implementation of the interpolated n-gram model. None is the start and end token."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = [ngram for ngram in self.counts if len(ngram) == 1]
        self.n_tokens = sum(self.counts[word] for word in self.words)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (None, *(text or "").encode().lower().split(), None)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        smoothed_prob = (self.counts[ngram] + SMOOTHING.prior * lower_order_prob) / (
            self.counts[ngram[:-1]] + SMOOTHING.prior
        )
        return (1 - SMOOTHING.mix) * smoothed_prob + SMOOTHING.mix * lower_order_prob

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.n_tokens,
            base_score,
            score,
        )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceInterpolatedModel(
        [text for _, text in random_documents(1, 20, vocabulary=6)], order=3
    )
    for context in [(None,), (None, b"w1"), (b"w1", b"w2"), (b"unseen", b"w2")]:
        assert sum(
            model.probability(context + word) for word in [*model.words, (b"unseen",)]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, block_bytes, fan_in",
    [
        (1, 1 << 20, FAN_IN),
        (2, 500, FAN_IN),
        (3, 1 << 20, FAN_IN),
        (4, 500, FAN_IN),
        (3, 500, 4),
    ],
)
def test_automaton_scores_match_reference_model(spark, order, block_bytes, fan_in):
    rows = [
        *EDGE_CASE_ROWS,
        *random_documents(2, 60, vocabulary=12),
        (70, "W1 w2 w3 " * 5000),
        (72, "w1 never w2 seen"),
    ]
    docs = with_clashing_columns(corpus(spark, rows)).withColumn(
        "original", F.col("text")
    )
    actual = score_documents(
        docs, F.col("doc_id") % 3 != 0, order, SMOOTHING, block_bytes, fan_in
    ).collect()
    assert to_multiset(actual, "doc_id", "original") == Counter(rows)
    model = ReferenceInterpolatedModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    for row in actual:
        scores = row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score
        assert scores == pytest.approx(model.scores(row.original), rel=1e-9)
    assert_clashing_columns_preserved(actual)


def test_estimated_smoothing_favors_informative_ngram_orders(spark):
    rng = random.Random(1)

    def make_text() -> str:
        """Generate nine trigrams, each with two random words that together determine the third."""
        return " ".join(
            f"a{a} b{b} c{(a + b) % 40}"
            for a, b in (rng.choices(range(40), k=2) for _ in range(9))
        )

    docs = corpus(spark, [(doc_id, make_text()) for doc_id in range(1000)])
    is_training = F.col("doc_id") % 10 > 0

    def score_held_out(*args) -> float:
        return (
            score_documents(docs, is_training, *args)
            .filter(~is_training)
            .agg(F.sum("score"))
            .first()[0]
        )

    estimated_smoothing_score = score_held_out(3, None, 20_000)
    assert estimated_smoothing_score == pytest.approx(score_held_out(3))
    assert estimated_smoothing_score > 0.9 * max(
        score_held_out(2), score_held_out(3, Smoothing(2000, 0.3))
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(corpus(spark, [(1, "two words")]), F.lit(False)).collect()
    assert tuple(row) == (1, 3, 0, 0, 0.0, 0.0)
    assert score_documents(corpus(spark, []), F.lit(True)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    actual = plans.language_model_scores(spark, data_folder("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in actual
    )
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
