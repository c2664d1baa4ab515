from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest

from earshot.llm import language_id, plans
from earshot.llm.corpus import read_documents
from earshot.llm.language_id import (
    identify_language,
    filter_by_language_score,
    fit_language_profiles,
)
from tests.comparing import data_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    with_clashing_columns,
)

LABELLED = [
    ("en", "The weather was rather nice, and they thought of nothing else."),
    ("en", "With this and that, the other things went through the night."),
    ("de", "Die schöne Zeitung liegt noch nicht auf dem großen Tisch."),
    ("el", "Η καλή μέρα από το πρωί φαίνεται."),
    ("xx", None),
    (None, "zzzz qqqq zzzz"),
]


def ranked_ngrams(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in (
        f" {''.join(chars)} "
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ):
        counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def brute_force(text: str | None, size: int, document_size: int) -> tuple[str, float]:
    doc_profile = ranked_ngrams(text or "", document_size)
    distances = {}
    for language in ("de", "el", "en"):
        profile = ranked_ngrams(
            " ".join(sample for label, sample in LABELLED if label == language), size
        )
        rank_diffs = (
            abs(profile.index(ngram) - rank) if ngram in profile else size
            for rank, ngram in enumerate(doc_profile)
        )
        distances[language] = sum(rank_diffs)
    best_language = min(distances, key=distances.get)
    return (
        (best_language, 1 - distances[best_language] / (size * len(doc_profile)))
        if doc_profile
        else ("und", 0.0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        spark.createDataFrame(LABELLED, "lang string, text string"), size=90
    )


def test_predictions_match_out_of_place_measure_on_full_texts(spark, profiles):
    mostly_german_text = "the other thing " * 20_000 + "die schöne Zeitung " * 60_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, "noch nicht"),
        (2, "12 + 34"),
        (3, "καλή"),
        (4, "жжж"),
        (5, mostly_german_text),
    ]
    actual = identify_language(
        with_clashing_columns(corpus(spark, rows)), profiles, document_size=40
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(rows)
    for row in actual:
        assert (row.lang_pred, row.score) == pytest.approx(
            brute_force(row.text, 90, 40)
        )
    assert {row.doc_id: row.lang_pred for row in actual if row.doc_id in (2, 5)} == {
        2: "und",
        5: "de",
    }
    assert_clashing_columns_preserved(actual)


def test_filter_drops_unknown_languages_and_preserves_input_columns(spark, profiles):
    docs = corpus(
        spark,
        [(1, "the other thing"), (2, "1234"), (3, None), (4, "совсем другой язык")],
    )
    docs = docs.selectExpr("*", "'mine' AS score")
    assert [
        tuple(row) for row in filter_by_language_score(docs, profiles).collect()
    ] == [(1, "the other thing", "mine")]


def test_predicts_undetermined_without_training_data(spark, profiles):
    empty_profiles = fit_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert identify_language(corpus(spark, [(1, "words")]), empty_profiles).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(corpus(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            spark.createDataFrame(LABELLED, "lang string, text string")
        )


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.01")
    predictions = plans.language_predictions(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    n_held_out, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 200 < n_held_out < 300 and accuracy > 0.98
