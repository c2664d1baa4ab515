"""Metrics computed from the sentiment labels of mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only these exact values are valid labels.
LABELS = ("positive", "neutral", "negative")


def is_labelled() -> Column:
    """Return whether the ``sentiment`` column contains a valid label; never null."""
    return F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False))


def label_count(label: str) -> Column:
    """Return an aggregate that counts rows with ``label``, aliased to the label's name."""
    return F.count_if(F.col("sentiment") == label).alias(label)


def label_counts() -> list[Column]:
    return [label_count(label) for label in LABELS]


def labelled_total() -> Column:
    """Sum the three columns produced by ``label_counts``."""
    return F.col("positive") + F.col("neutral") + F.col("negative")


def label_share(label: str) -> Column:
    """Return the fraction of labelled rows with ``label``, or null if no rows are labelled."""
    return F.try_divide(label, labelled_total())


def net_sentiment() -> Column:
    """Return positive minus negative as a fraction of labelled rows, or null if no rows are labelled."""
    return F.try_divide(F.col("positive") - F.col("negative"), labelled_total())
