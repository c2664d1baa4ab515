"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length 1 to 3, with spaces marking word
boundaries. A document is assigned the language whose profile has the smallest out-of-place distance.
Each n-gram is packed into one integer, using 21 bits per code point.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    get_lengths,
    run_starts,
    slice_by_size,
    with_computed_columns,
)
from earshot.llm.corpus import pack_documents, unpack_documents, text_or_empty
from earshot.operators.ordering import top_k

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
DOCUMENT_SIZE = 400

_BLANK = ord(" ")
_POINT_BITS = 21
_POINT_MASK = (1 << _POINT_BITS) - 1
_CHARACTERS_AT_ONCE = 1 << 20


def _build_letter_table() -> np.ndarray:
    """Build a boolean lookup table marking which code points are letters."""
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _sum_ngram_counts(
    sorted_ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(sorted_ngrams)
    return sorted_ngrams[starts], np.add.reduceat(counts, starts)


def _count_trigrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct character trigrams and their counts, treating non-letters as spaces."""
    if len(text) > _CHARACTERS_AT_ONCE:
        middle = len(text) // 2
        halves = _count_trigrams(text[: middle + 2], is_letter), _count_trigrams(
            text[middle:], is_letter
        )
        trigrams, counts = map(np.concatenate, zip(*halves, strict=True))
        order = np.argsort(trigrams)
        return _sum_ngram_counts(trigrams[order], counts[order])
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    code_points[~is_letter[code_points]] = _BLANK
    trigrams = np.sort(
        code_points[:-2] << 2 * _POINT_BITS
        | code_points[1:-1] << _POINT_BITS
        | code_points[2:]
    )
    return _sum_ngram_counts(trigrams, np.ones(len(trigrams), np.int64))


def _count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's n-grams and their counts. Unigrams and bigrams are derived from trigram prefixes."""
    trigrams, trigram_counts = _count_trigrams(f" {text.lower()}  ", is_letter)
    bigrams, bigram_counts = _sum_ngram_counts(trigrams >> _POINT_BITS, trigram_counts)
    unigrams, unigram_counts = _sum_ngram_counts(bigrams >> _POINT_BITS, bigram_counts)
    within_word = np.concatenate(
        [
            unigrams != _BLANK,
            bigrams != _BLANK << _POINT_BITS | _BLANK,
            trigrams >> _POINT_BITS & _POINT_MASK != _BLANK,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        ngrams[within_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[within_word],
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    ranked: Mapping[str, list[int]]
    size: int

    @cached_property
    def _letters(self) -> np.ndarray:
        return _build_letter_table()

    @cached_property
    def _table(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The languages, n-gram vocabulary and rank matrix. Missing n-grams get ``-size`` for the maximum penalty."""
        languages = sorted(self.ranked)
        ngrams = np.unique(np.concatenate(list(self.ranked.values())))
        ranks = np.full(
            (len(ngrams), len(languages)),
            -self.size,
            np.min_scalar_type(-self.size - 1),
        )
        for column, language in enumerate(languages):
            ranks[np.searchsorted(ngrams, self.ranked[language]), column] = np.arange(
                len(self.ranked[language])
            )
        return languages, ngrams, ranks

    def scores(
        self, text: str, document_size: int = DOCUMENT_SIZE
    ) -> np.ndarray | None:
        """Return 1 minus the normalized distance per language in sorted order, or None if the text has no letters."""
        ngrams, counts = _count_ngrams(text, self._letters)
        if not (len(ngrams) and self.ranked):
            return np.zeros(0) if len(ngrams) else None
        profile = ngrams[np.argsort(-counts, kind="stable")[:document_size]]
        _, vocabulary, ranks = self._table
        rows = np.searchsorted(vocabulary, profile) % len(vocabulary)
        doc_ranks = np.flatnonzero(vocabulary[rows] == profile)
        out_of_place = np.minimum(
            np.abs(ranks[rows[doc_ranks]] - doc_ranks[:, None]), self.size
        )
        distances = out_of_place.sum(axis=0) + self.size * (
            len(profile) - len(doc_ranks)
        )
        return 1 - distances / (self.size * len(profile))

    def closest(self, text: str, document_size: int) -> tuple[str, float]:
        """Return the best-matching language and its score."""
        scores = self.scores(text, document_size)
        if scores is None or not self.ranked:
            return UNDETERMINED, 0.0
        return self._table[0][scores.argmax()], scores.max()


def fit_language_profiles(labelled: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank n-grams by frequency for each ``lang``, ignoring rows where it is null.

    Ties are broken by shorter n-gram, then by lower code points. The result holds at most ``size``
    times ``MAX_LANGUAGES`` n-grams. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_letter = _build_letter_table()
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in slice_by_size(get_lengths(texts)):
                    ngrams, counts = _count_ngrams(
                        " ".join(texts[chunk].to_pylist()), is_letter
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    texts = labelled.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    counts = texts.mapInArrow(
        count_partition_ngrams, "lang string, gram bigint, n bigint"
    ).groupBy("lang", "gram")
    top_ngrams = top_k(
        counts.agg(F.sum("n").alias("n")), ["lang"], [F.desc("n"), "gram"], size
    )
    profiles = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    ranked = dict(profiles.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(ranked, size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = DOCUMENT_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], based on the top ``document_size`` n-grams of the full text.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if ``profiles`` is empty.
    Ties between languages are broken alphabetically. Rows are scored independently, without a shuffle.
    Existing columns with the same names are overwritten. Empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        predictions = [
            profiles.closest(text or "", document_size) for text in texts.to_pylist()
        ]
        languages, scores = zip(*predictions, strict=True)
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return with_computed_columns(
        docs, "text", predict_batch, "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, whose text has letters and scores at least ``min_score`` in some language."""
    scored = identify_language(pack_documents(docs, text=text_or_empty()), profiles)
    return unpack_documents(
        scored.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )
