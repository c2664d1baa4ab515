"""Feed delivery metrics: ingestion lag, late arrivals and duplicates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import seconds_between, week_start

LATENESS_THRESHOLD = timedelta(hours=24)


def is_late(lateness_threshold: timedelta = LATENESS_THRESHOLD) -> Column:
    """Check whether a mention was received more than ``lateness_threshold`` after it was posted."""
    return F.col("received_at") > F.col("ts") + F.lit(lateness_threshold)


def delivery_health(
    mentions: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute distinct, duplicate and late mention counts and the maximum lag per source and posting week."""
    posts = mentions.groupBy("mention_id", "source", "ts", "received_at").count()
    return posts.groupBy("source", week_start("ts").alias("week")).agg(
        F.count("*").alias("mentions"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(is_late(lateness_threshold)).alias("late"),
        F.max(seconds_between("ts", "received_at")).cast("double").alias("max_lag_s"),
    )
