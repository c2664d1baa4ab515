"""Operators for time series with one row per key and date.

The input is already aggregated, so the date range bounds the row count per key, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    step: Literal["day", "month"] = "day",
) -> DataFrame:
    """Add rows for missing dates between each key's first and last date, with 0 in all measure columns."""
    interval = F.expr(f"INTERVAL 1 {step}")
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    ranges_df = df.withColumn(
        "_until", F.coalesce((next_date - interval).cast("date"), date_col)
    )
    filled_df = ranges_df.withColumn(
        "_date", F.explode(F.sequence(date_col, "_until", interval))
    )
    is_original = F.col("_date") == F.col(date_col)
    measures = [name for name in df.columns if name not in (*keys, date_col)]
    return filled_df.select(
        *keys,
        F.col("_date").alias(date_col),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def day_range_window(
    keys: Sequence[str], start: int, end: int, date_col: str = "day"
) -> WindowSpec:
    """Return a range window in days relative to each row's date; ``(-7, -1)`` covers the previous seven days."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )
