"""Split a DataFrame into batches and union batches back together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat_pages(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, batches)


def compute_batch_boundaries(
    df: DataFrame, column: str, n_batches: int
) -> list[str | None]:
    """Return the quantiles of a numeric or time column that split ``df`` into ``n_batches`` roughly equal ranges."""
    if n_batches == 1:
        return []
    quantiles = F.percentile_approx(
        column, [i / n_batches for i in range(1, n_batches)], 100
    )
    # Collect the boundaries as strings to avoid conversion to the driver's local time zone.
    return df.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        n_batches - 1
    )


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[str | None]
) -> list[DataFrame]:
    """Return one batch per inclusive upper bound in ``boundaries``, plus a final batch of the remaining rows.

    Every row is in exactly one batch; nulls go into the last. The filters are simple comparisons, so
    predicate pushdown lets a scan of one batch skip the files and row groups of the others.
    """
    batches = []
    for boundary in boundaries:
        in_batch = F.col(column) <= F.lit(boundary).cast(df.schema[column].dataType)
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch | F.col(column).isNull())
    return [*batches, df]


def split_into_batches(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` batches of roughly equal size, by range of a numeric or time column."""
    return split_at_boundaries(
        df, column, compute_batch_boundaries(df, column, n_batches)
    )
