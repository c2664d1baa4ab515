"""Sessionization: group each account's mentions into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.sentiment import label_count

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    mentions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate already deduplicated mentions per account and tumbling window of length ``gap``.

    Mentions in one window always share a session. Aggregation starts map-side and yields one row per
    window even for skewed accounts, whereas a session window would sort all their mentions in one task.
    """
    tumbling_window = F.window("ts", f"{gap // timedelta(microseconds=1)} microseconds")
    partial_sessions = (
        mentions.filter(F.col("username").isNotNull())
        .groupBy("username", tumbling_window)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("mentions"),
            label_count("negative"),
        )
    )
    return partial_sessions.drop("window")


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each account's partial or existing sessions that overlap or are at most ``gap`` apart."""
    account_window = Window.partitionBy("username").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("first_ts") > previous_end + F.lit(gap)
        )
        .withColumn("session", F.count_if("after_pause").over(account_window))
        .groupBy("username", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("mentions").alias("mentions"),
            F.sum("negative").alias("negative"),
        )
        .drop("session")
    )
