"""Filter out documents in no known language, using thresholds calibrated on the corpus.

Scores depend on language and text length: a script with thousands of characters scores about half
as high as English. Some labelled texts are therefore held out from profile training and split into
chunks of 16, 64, 256, ... characters to estimate the score distribution for each language and
length. A document is rejected only if it scores well below the expected range in every language.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import with_computed_columns
from earshot.llm.corpus import (
    fingerprint,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from earshot.llm.language_id import (
    MAX_LANGUAGES,
    LanguageProfiles,
    fit_language_profiles,
)
from earshot.llm.sized import Limits
from earshot.workspace import materialize_with_metrics

NO_LETTERS = "no_letters"
NO_KNOWN_LANGUAGE = "no_known_language"

_MIN_CHUNK_CHARS = 16
_LENGTH_CLASSES = 16
_log = logging.getLogger(__name__)


def _length_class(n_chars: int) -> int:
    """Return the length class: 0 below the minimum chunk size, then one class per 4x increase in length."""
    return ((n_chars // _MIN_CHUNK_CHARS).bit_length() + 1) // 2


def _pieces(text: str) -> Iterator[str]:
    """Split text into chunks of each successive length class's minimum size. The last includes the remainder."""
    start = 0
    for length in (_MIN_CHUNK_CHARS << 2 * step for step in count()):
        if len(text) - start < 5 * length:
            yield text[start:]
            return
        yield text[start : start + length]
        start += length


@dataclass(frozen=True)
class LanguageFilter:
    """Language profiles with a score threshold for each language and length class that had enough samples."""

    profiles: LanguageProfiles
    floors: Mapping[tuple[str, int], float]

    @cached_property
    def _floor_table(self) -> np.ndarray:
        """Thresholds by length class and language. Uncalibrated classes fall back to the next shorter one, or 0."""
        table = np.full((_LENGTH_CLASSES, len(self.profiles.ranked)), np.nan)
        language_index = {
            language: index
            for index, language in enumerate(sorted(self.profiles.ranked))
        }
        table[:, [language_index[language] for language, _ in self.floors]] = 0
        for (language, length_class), threshold in sorted(self.floors.items()):
            table[length_class:, language_index[language]] = threshold
        return table

    def objection(self, text: str) -> str | None:
        """Return the rejection reason, or None. Text whose best-matching language has no thresholds is accepted."""
        scores = self.profiles.scores(text)
        if scores is None:
            return NO_LETTERS
        cutoffs = self._floor_table[_length_class(len(text))]
        if (
            not self.floors
            or (scores >= cutoffs).any()
            or (scores.max() > 0 and np.isnan(cutoffs[scores.argmax()]))
        ):
            return None
        return NO_KNOWN_LANGUAGE


def _compute_score_quantiles(
    held_out: DataFrame, profiles: LanguageProfiles, min_samples: int, quantile: float
) -> DataFrame:
    """Score chunks against their labelled language and return the ``quantile`` per language and length class."""
    language_index = {
        language: index for index, language in enumerate(sorted(profiles.ranked))
    }

    def score_chunks(language: str, text: str) -> list[tuple[int, float]]:
        chunks = (
            (_length_class(len(chunk)), profiles.scores(chunk))
            for chunk in _pieces(text)
        )
        return [
            (length_class, scores[language_index[language]])
            for length_class, scores in chunks
            if scores is not None
        ]

    @F.arrow_udf("array<struct<length_class: int, score: double>>")
    def score_batch(languages: pa.Array, texts: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct([("length_class", pa.int32()), ("score", pa.float64())])
        )
        return pa.array(
            map(score_chunks, languages.to_pylist(), (text.as_py() for text in texts)),
            result_type,
        )

    chunks = held_out.filter(F.col("lang").isin(list(language_index))).select(
        "lang", F.inline(score_batch("lang", "text"))
    )
    # Round the scores to keep the exact percentile's histogram small.
    score = F.when(
        F.count("*") >= min_samples, F.percentile(F.round("score", 3), quantile)
    )
    return chunks.groupBy("lang", "length_class").agg(score.alias("score")).dropna()


def fit_language_filter(
    docs: DataFrame, min_samples: int = 20, quantile: float = 0.1, margin: float = 0.7
) -> LanguageFilter:
    """Fit a filter on rows with a non-null ``lang``. Each threshold is ``margin`` times the score ``quantile``.

    A threshold requires ``min_samples`` chunks. A quarter of the texts are held out for calibration,
    except in languages with too few texts to supply that many. Duplicate texts fall in the same split.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    eligible_langs = (
        labelled.groupBy("lang")
        .count()
        .filter(F.col("count") >= 4 * min_samples)
        .take(MAX_LANGUAGES)
    )
    is_held_out = F.col("lang").isin([row.lang for row in eligible_langs]) & (
        F.crc32("text") % 4 == 0
    )
    profiles = fit_language_profiles(labelled.filter(~is_held_out))
    quantiles = _compute_score_quantiles(
        labelled.filter(is_held_out), profiles, min_samples, quantile
    ).collect()
    return LanguageFilter(
        profiles,
        {(row.lang, row.length_class): margin * row.score for row in quantiles},
    )


def find_rejected_documents(
    docs: DataFrame, language_filter: LanguageFilter
) -> DataFrame:
    """Return ``doc_id``, ``content`` (the text fingerprint) and ``reason`` for each rejected row."""

    def get_rejection_reasons(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(language_filter.objection, texts.to_pylist()), pa.string())
        ]

    texts = docs.select(
        "doc_id",
        fingerprint(text_or_empty()).alias("content"),
        text_or_empty().alias("text"),
    )
    return (
        with_computed_columns(texts, "text", get_rejection_reasons, "reason string")
        .filter("reason IS NOT NULL")
        .drop("text")
    )


def keep_known_languages(
    docs: DataFrame, language_filter: LanguageFilter, limits: Limits = Limits()
) -> DataFrame:
    """Return the rows that pass the filter, unchanged, and log a warning with rejection counts by reason.

    Null and empty texts are dropped because they have no letters. The decision depends only on the
    full text, so duplicates get the same result. Empty input produces empty output.
    """
    metrics = {
        reason: F.count_if(F.col("reason") == reason)
        for reason in (NO_LETTERS, NO_KNOWN_LANGUAGE)
    }
    rejected, counts = materialize_with_metrics(
        find_rejected_documents(docs, language_filter), **metrics
    )
    if any(counts.values()):
        _log.warning(
            "the language filter drops %d of %d documents: %s",
            sum(counts.values()),
            docs.count(),
            counts,
        )
    rejected_keys = limits.lookup_table(rejected.select("content").distinct())
    return unpack_documents(
        pack_documents(docs, content=fingerprint(text_or_empty())).join(
            rejected_keys, "content", "left_anti"
        )
    )
