"""Filter mentions by a single search, or match them against all saved searches at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.text import has_token, tokens


def filter_by_country(mentions: DataFrame, country: str) -> DataFrame:
    """Return mentions whose country exactly matches ``country``."""
    return mentions.filter(F.col("country") == country)


def filter_by_language(mentions: DataFrame, language: str) -> DataFrame:
    """Return mentions whose language exactly matches ``language``."""
    return mentions.filter(F.col("lang") == language)


def filter_by_keyword(mentions: DataFrame, keyword: str) -> DataFrame:
    """Return mentions whose content contains ``keyword`` as a whole token, ignoring case."""
    return mentions.filter(has_token("content", keyword))


@dataclass(frozen=True)
class Search:
    """A keyword search with optional country and language filters."""

    keyword: str
    country: str | None = None
    language: str | None = None

    def hits(self, mentions: DataFrame) -> DataFrame:
        if self.country is not None:
            mentions = filter_by_country(mentions, self.country)
        if self.language is not None:
            mentions = filter_by_language(mentions, self.language)
        return filter_by_keyword(mentions, self.keyword)


def match_saved_searches(mentions: DataFrame, searches: DataFrame) -> DataFrame:
    """Return a row per mention and matching search, adding ``tokens``, ``search_id`` and lower-case ``keyword``.

    Uses an equi-join on tokens, so the feed is scanned once regardless of the number of searches.
    """
    criteria = searches.select(
        "search_id",
        F.lower("keyword").alias("keyword"),
        F.col("country").alias("_country"),
        F.col("lang").alias("_lang"),
    )
    in_scope = (
        "(_country IS NULL OR _country = country) AND (_lang IS NULL OR _lang = lang)"
    )
    tokenized = mentions.withColumn("tokens", tokens("content"))
    exploded = tokenized.withColumn("keyword", F.explode(F.array_distinct("tokens")))
    return exploded.join(criteria, "keyword").filter(in_scope).drop("_country", "_lang")
