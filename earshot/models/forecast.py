"""Forecasts of daily mention volume per source, as a recent level times a day-of-week seasonal profile.

Both components use recency-weighted medians over the full history, which makes the forecast robust
to outliers such as incidents. Each window partition has at most one row per day for a single source,
so its size is independent of feed volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earshot.feed.panels import daily_counts
from earshot.operators.calendar import fill_gaps
from earshot.workspace import materialize

# Additive smoothing for the weekday ratio. Shrinks the seasonal profile of low-volume sources towards 1.
_PROFILE_PRIOR = 2.0


def _with_weighted_median(
    series: DataFrame,
    name: str,
    value: Column,
    group: WindowSpec,
    half_life_days: float,
) -> DataFrame:
    """Add column ``name`` with the exponentially weighted median of ``value`` over each group's history."""
    weight = F.when(F.col("age") > 0, F.pow(0.5, F.col("age") / half_life_days))
    in_upper_half = weight.isNotNull() & (
        F.sum(weight).over(group.orderBy(value)) * 2 >= F.sum(weight).over(group)
    )
    return series.withColumn(name, F.when(in_upper_half, value)).withColumn(
        name, F.min(name).over(group)
    )


def volume_forecast(
    mentions: DataFrame,
    horizon_days: int = 14,
    level_half_life: float = 10,
    profile_half_life: float = 60,
) -> DataFrame:
    """Backtest a forecast on the feed's last ``horizon_days``, for each source with earlier history.

    Returns ``forecast``, ``actual`` and ``naive``, a seasonal naive baseline using the same weekday in the last
    week before the horizon. The half-lives, in days, control how quickly the level and the profile adapt.
    """
    counts = materialize(
        daily_counts(mentions).select(
            "source", F.col("days").cast("date").alias("day"), "mentions"
        )
    )
    last_day = counts.agg(F.max("day")).scalar()
    end_padding = counts.select(
        "source", last_day.alias("day"), F.lit(0).alias("mentions")
    )
    padded = (
        counts.unionByName(end_padding)
        .groupBy("source", "day")
        .agg(F.sum("mentions").alias("actual"))
    )
    # The last day of history has age 1; days in the forecast horizon have age <= 0.
    series = fill_gaps(padded, ["source"], "day").withColumn(
        "age", F.datediff(last_day, "day") - horizon_days + 1
    )

    source_window = Window.partitionBy("source")
    weekday_window = Window.partitionBy("source", F.weekday("day"))
    actual = F.col("actual")
    profile = F.coalesce(
        (F.col("on_weekday") + _PROFILE_PRIOR) / (F.col("on_any_day") + _PROFILE_PRIOR),
        F.lit(1.0),
    )
    naive = F.coalesce(
        F.sum(F.when(F.col("age").between(1, 7), actual)).over(weekday_window), F.lit(0)
    )
    fitted = (
        series.transform(
            _with_weighted_median,
            "on_any_day",
            actual,
            source_window,
            profile_half_life,
        )
        .transform(
            _with_weighted_median,
            "on_weekday",
            actual,
            weekday_window,
            profile_half_life,
        )
        .transform(
            _with_weighted_median,
            "level",
            actual / profile,
            source_window,
            level_half_life,
        )
        .withColumns({"naive": naive, "forecast": F.col("level") * profile})
    )
    return fitted.filter("age <= 0 AND forecast IS NOT NULL").select(
        "source", "day", "actual", "naive", "forecast"
    )
