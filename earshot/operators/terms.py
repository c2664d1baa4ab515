"""Count and rank terms. A term is a token that is not a stop word."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.ordering import top_k

MAX_STOP_WORDS = 100_000


def without_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` is a stop word in any language."""
    return df.join(
        stop_words.select(F.col("word").alias("_stop_word")),
        F.expr("term = _stop_word"),
        "left_anti",
    )


def stop_word_filter(stop_words: DataFrame) -> Callable[[Column], Column]:
    """Return a function that removes stop words from a token array column, preserving token order.

    The words are embedded in the query plan, so more than ``MAX_STOP_WORDS`` raises ``ValueError``.
    """
    words = [
        word for (word,) in stop_words.select("word").dropna().take(MAX_STOP_WORDS + 1)
    ]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
    return lambda tokens: F.filter(tokens, lambda token: ~token.isin(words))


def term_counts(
    df: DataFrame, tokens: Column, stop_words: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences ``n`` of each ``term`` in the ``tokens`` arrays, grouped by ``keys``.

    Stop words are the most skewed keys, so the anti join is applied after aggregation. When the stop
    word table is small enough to broadcast, the optimizer pushes that join below the aggregation.
    """
    counts = (
        df.select(*keys, F.explode(tokens).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("n"))
    )
    return without_stop_words(counts, stop_words)


def leading_terms(counts: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent terms per ``keys``, with ``rank`` and ``weight`` (count / group maximum)."""
    top_terms = top_k(counts, keys, [F.desc("n"), "term"], k)
    weight = F.col("n") / F.max("n").over(Window.partitionBy(*keys))
    return top_terms.select(*keys, "term", "rank", "n", weight.alias("weight"))
