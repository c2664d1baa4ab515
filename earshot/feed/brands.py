"""Social mention metrics for catalogue brands and devices, standalone and joined with reviews."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.feed.repeats import deduplicate_mentions, count_distinct_mentions
from earshot.functions.sentiment import LABELS, net_sentiment
from earshot.functions.text import distinct_tokens
from earshot.functions.times import day_of, week_start
from earshot.operators.calendar import day_range_window, fill_gaps
from earshot.operators.joins import attach, semi_join
from earshot.operators.ordering import with_window_columns, with_sort_ids
from earshot.reviews.insights import star_totals


def match_catalogue_mentions(
    mentions: DataFrame, products: DataFrame, attribute: str
) -> DataFrame:
    """Return one row per mention and matching ``brand`` or ``model``, lowercased in the ``attribute`` column."""
    mention_tokens = mentions.withColumn(
        attribute, F.explode(distinct_tokens("content"))
    )
    return semi_join(
        mention_tokens, products.select(F.lower(attribute).alias(attribute)), attribute
    )


def share_of_voice(mentions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's share of weekly brand mentions and its rank. Window partitions hold one row per brand."""
    weekly = count_distinct_mentions(
        match_catalogue_mentions(mentions, products, "brand"),
        week_start("ts").alias("week"),
        "brand",
    ).drop(*LABELS)
    week_window = Window.partitionBy("week")
    return weekly.withColumns(
        {
            "share": F.col("mentions") / F.sum("mentions").over(week_window),
            "rank": F.rank().over(week_window.orderBy(F.desc("mentions"))),
        }
    )


def net_sentiment_trend(mentions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day net sentiment per brand, filling date gaps in its history."""
    daily = count_distinct_mentions(
        match_catalogue_mentions(mentions, products, "brand"),
        "brand",
        day_of("ts").alias("day"),
    )
    trailing_week = day_range_window(["brand"], -6, 0)
    rolling_counts = (
        fill_gaps(daily, ["brand"], "day")
        .withColumn("net", net_sentiment())
        .withColumns({label: F.sum(label).over(trailing_week) for label in LABELS})
    )
    return rolling_counts.select(
        "brand", "day", "mentions", "net", net_sentiment().alias("net_7d")
    )


def device_scorecard(
    products: DataFrame, reviews: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each product's review count and average rating, with its model's mention count and net sentiment."""
    mention_counts = count_distinct_mentions(
        match_catalogue_mentions(mentions, products, "model"), "model"
    )
    product_ratings = products.withColumn("model", F.lower("model")).join(
        star_totals(reviews), "product_id", "left"
    )
    return attach(product_ratings, mention_counts, ["model"], "left").select(
        "product_id",
        "device",
        F.coalesce("n", F.lit(0)).alias("n_reviews"),
        (F.col("stars") / F.col("n")).alias("avg_rating"),
        F.coalesce("mentions", F.lit(0)).alias("n_mentions"),
        net_sentiment().alias("net_sentiment"),
    )


def count_mentions_before_reviews(
    reviews: DataFrame, products: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Count device mentions in the 168 hours before each review, and find the latest prior mention of any age.

    A range join would pair every review of a popular model with a week of its mentions. Instead,
    both boundaries of each review's lookback window are sorted into the model's mention timeline,
    and the count is the difference between the running totals at those boundaries.
    """
    model_mentions = deduplicate_mentions(
        match_catalogue_mentions(mentions, products, "model"),
        "model",
        "ts",
        F.expr("sentiment = 'negative' AS is_negative"),
    )
    window_bounds = F.array(
        F.struct(
            (F.col("submitted_at") - F.lit(timedelta(hours=168))).alias("ts"),
            F.lit(-1).alias("sign"),
        ),
        F.struct(F.col("submitted_at").alias("ts"), F.lit(1).alias("sign")),
    )
    boundaries = reviews.join(products, "product_id", "left").select(
        F.lower("model").alias("model"),
        "review_id",
        "product_id",
        "rating",
        F.inline(window_bounds),
    )
    # Boundary rows sort before mentions with the same timestamp, so their totals cover strictly earlier mentions.
    sort_keys = ["ts", F.asc_nulls_first("mention_id"), "review_id"]
    timeline = with_sort_ids(
        boundaries.unionByName(model_mentions, allowMissingColumns=True),
        ["model"],
        sort_keys,
    )
    is_mention = F.col("mention_id").isNotNull()
    running_totals = with_window_columns(
        timeline,
        ["model"],
        sums={
            "mentions_so_far": is_mention.cast("int"),
            "negative_so_far": F.col("is_negative").cast("int"),
        },
        maxima={"last_ts": F.when(is_mention, F.col("ts"))},
    )
    return (
        running_totals.filter(~is_mention)
        .groupBy("review_id", "product_id", "rating")
        .agg(
            F.sum(F.col("sign") * F.col("mentions_so_far")).alias("mentions_7d"),
            F.sum(F.col("sign") * F.col("negative_so_far")).alias("negative_7d"),
            F.max("last_ts").alias("last_mention_at"),
        )
    )
