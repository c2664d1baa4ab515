"""Deduplication and distinct counts for the feed, which can deliver exact duplicates of a mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.bits import bit_mask, bitset_word_index
from earshot.functions.columns import ColumnOrName
from earshot.functions.sentiment import LABELS


def deduplicate_mentions(mentions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``mention_id`` and ``columns`` and drop duplicate rows.

    Duplicates are exact copies, so they can be dropped after filtering and projection to minimise
    the shuffle. Duplicates within a task are removed map-side.
    """
    return mentions.select("mention_id", *columns).distinct()


def count_distinct_mentions(mentions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count distinct ``mentions`` per ``keys``, along with ``positive``, ``neutral`` and ``negative`` counts.

    Deduplicating first would shuffle one row per mention. Instead, each ID sets one bit of a 64-bit
    bitset word, so neighbouring IDs are combined map-side and duplicates have no effect.
    """
    mask = bit_mask("mention_id")
    masks = {"mentions": mask} | {
        label: F.when(F.col("sentiment") == label, mask) for label in LABELS
    }
    bitset_words = mentions.groupBy(*keys, bitset_word_index("mention_id")).agg(
        *(F.bit_or(value).alias(name) for name, value in masks.items())
    )
    counts = [
        F.expr(f"coalesce(sum(bit_count({name})), 0) AS {name}") for name in masks
    ]
    return bitset_words.groupBy(*bitset_words.columns[: len(keys)]).agg(*counts)
