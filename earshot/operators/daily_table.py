"""Build the Daily mentions table: one row per day, one column per source, and a total."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import quoted

TOTAL = "ALL SOURCES"
OTHERS = "OTHER SOURCES"
# Sources whose column heading differs from their name.
HEADINGS = {"TWITTER_GRID": "TWITTER", "INSTAGRAM_GRID": "INSTAGRAM"}
MAIN_SOURCES = ("TWITTER_GRID", "INSTAGRAM_GRID", "NEWS", "BLOG", "FORUM")

_FIXED_COLUMNS = ("run_id", "pos", "days", TOTAL, OTHERS, "")


def _column_names(requested_names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to colliding column names. Names come from data, and Spark is case-insensitive."""
    used_names = {name.lower() for name in _FIXED_COLUMNS}
    names = []
    for name in requested_names:
        unique_name, suffix = name, 1
        while unique_name.lower() in used_names:
            suffix += 1
            unique_name = f"{name} ({suffix})"
        used_names.add(unique_name.lower())
        names.append(unique_name)
    return names


def find_sources(long_df: DataFrame) -> list[str]:
    """Return the distinct sources, ordered by minimum ``source_pos`` if that column exists, then by name.

    Like Spark's built-in pivot, this fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    limit = int(long_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    position = F.min("source_pos" if "source_pos" in long_df.columns else F.lit(0))
    rows = (
        long_df.groupBy("source")
        .agg(position.alias("position"))
        .orderBy("position", "source")
        .take(limit + 1)
    )
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} sources cannot each have a column; name the ones that should"
        )
    return [row.source for row in rows]


def pivot_sources(
    long_df: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str] | None = None,
    fill: int | None = None,
) -> DataFrame:
    """Sum ``mentions`` by ``keys`` into one column per source, plus ``OTHERS`` for unlisted sources.

    Null sums are replaced with ``fill``. Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    sources = find_sources(long_df) if sources is None else list(sources)
    conditions = [
        *(F.col("source") == source for source in sources),
        ~F.col("source").isin(sources),
    ]
    agg_exprs = [
        F.coalesce(F.sum(F.when(condition, F.col("mentions"))), F.lit(fill)).alias(name)
        for condition, name in zip(
            conditions, [*_column_names(sources), OTHERS], strict=True
        )
    ]
    return long_df.groupBy(*keys).agg(*agg_exprs)


def row_total(wide: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add ``TOTAL``, the sum of the source columns and ``OTHERS``, treating nulls as 0."""
    counts = F.array(
        *(
            F.coalesce(quoted(name), F.lit(0))
            for name in [*_column_names(sources), OTHERS]
        )
    )
    return wide.withColumn(
        TOTAL, F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    )


def label_sources(
    wide: DataFrame, sources: Sequence[str], headings: Mapping[str, str] = HEADINGS
) -> DataFrame:
    """Select the keys, the source columns renamed to their headings, and the total, in that order."""
    names = _column_names(sources)
    labels = _column_names([headings.get(source, source) for source in sources])
    keys = [name for name in wide.columns if name not in (*names, OTHERS, TOTAL)]
    source_cols = [
        F.col(quoted(name)).alias(label)
        for name, label in zip(names, labels, strict=True)
    ]
    return wide.select(*keys, *source_cols, TOTAL)


def daily_table(
    long_df: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str] | None = None,
    fill: int | None = None,
) -> DataFrame:
    """Pivot by source, add the total and apply headings. ``sources`` defaults to every source in the data."""
    sources = find_sources(long_df) if sources is None else sources
    return (
        pivot_sources(long_df, keys, sources, fill)
        .transform(row_total, sources)
        .transform(label_sources, sources)
    )


def main_sources_table(
    long_df: DataFrame, keys: Sequence[str], fill: int | None = None
) -> DataFrame:
    """Build the table with a fixed schema for use in SQL: the ``MAIN_SOURCES``, and the total as ``ALL_SOURCES``."""
    return daily_table(long_df, keys, MAIN_SOURCES, fill).withColumnRenamed(
        TOTAL, "ALL_SOURCES"
    )
