"""Estimates from fixed-size, mergeable sketches, for panels where exact distinct counts are too expensive.

Each task pre-aggregates its own rows, so only sketches are shuffled, regardless of skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.feed.brands import match_catalogue_mentions
from earshot.functions.text import tokens
from earshot.functions.times import day_of
from earshot.operators.calendar import day_range_window
from earshot.operators.terms import without_stop_words
from earshot.session import get_parallelism
from earshot.workspace import materialize_with_metrics

# 2 ** 15 buckets give both HLL and theta sketches a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def _with_account_hash(mentions: DataFrame) -> DataFrame:
    """Drop null usernames and hash the rest, because sketches ignore the empty string, a valid username."""
    return mentions.filter(F.col("username").isNotNull()).withColumn(
        "account", F.xxhash64("username")
    )


def build_reach_sketches(mentions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of posting accounts per source and UTC day."""
    by_day = _with_account_hash(mentions).groupBy("source", day_of("ts").alias("day"))
    return by_day.agg(F.hll_sketch_agg("account", _HLL_LG_CONFIG_K).alias("sketch"))


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``accounts`` per source over an inclusive date range from daily sketches."""
    in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return in_range.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts")
    )


def estimate_trailing_reach(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct accounts per trailing window from daily sketches, in columns such as ``accounts_7d``."""

    def estimate_accounts(days: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            day_range_window(["source"], 1 - days, 0)
        )
        return F.hll_sketch_estimate(merged).alias(f"accounts_{days}d")

    return sketches.select("source", "day", *map(estimate_accounts, window_days))


def find_frequent_terms(
    mentions: DataFrame,
    stop_words: DataFrame,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return all terms with at least ``min_share`` of a language's occurrences, and none below ``min_share - error``.

    Rows are not deduplicated, which matches what a streaming counter would see.
    """
    # A frequent-items sketch has an error bound of 3.5 / num_counters of the total, here about a third of `error`.
    num_counters = round(10 / error)
    threshold = min_share - error / 2
    terms = mentions.filter(F.col("lang").isNotNull()).select(
        "lang", F.explode(tokens("content")).alias("term")
    )
    summaries = (
        without_stop_words(terms, stop_words)
        .groupBy("lang")
        .agg(
            F.expr(
                f"approx_top_k(term, {round(1 / (min_share - error))}, {num_counters})"
            ).alias("leaders"),
            F.count("*").alias("total_terms"),
        )
    )
    top_terms = summaries.select(
        "lang", F.inline("leaders").alias("term", "n_estimate"), "total_terms"
    )
    return top_terms.filter(F.col("n_estimate") >= F.col("total_terms") * threshold)


def estimate_audience_overlap(
    mentions: DataFrame, products: DataFrame, brands_per_block: int = 32
) -> DataFrame:
    """For each pair of brands, estimate how many accounts mention either and how many mention both.

    The feed is reduced to one theta sketch per brand. Brands are hashed into blocks and the blocks
    are self-joined, so a sketch is shuffled once per block and brand pairs are only expanded within a task.
    """
    posts = match_catalogue_mentions(_with_account_hash(mentions), products, "brand")
    sketches = posts.groupBy("brand").agg(
        F.theta_sketch_agg("account", _HLL_LG_CONFIG_K).alias("sketch")
    )
    audiences, metrics = materialize_with_metrics(sketches, n=F.count("*"))
    bucketed = audiences.withColumn(
        "block", F.pmod(F.xxhash64("brand"), metrics["n"] // brands_per_block + 1)
    )
    by_block = bucketed.repartition(
        get_parallelism(mentions.sparkSession), "block"
    ).groupBy("block")
    blocks = by_block.agg(F.collect_list(F.struct("brand", "sketch")).alias("own"))
    replicated_blocks = blocks.selectExpr(
        "block AS home", "own AS others", "explode(sequence(0, block)) AS block"
    )
    joined = blocks.join(replicated_blocks.hint("merge"), "block").withColumn(
        "a", F.explode("own")
    )
    pairs = joined.withColumn("b", F.explode("others")).filter(
        "block < home OR a.brand < b.brand"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        F.least("a.brand", "b.brand").alias("brand_a"),
        F.greatest("a.brand", "b.brand").alias("brand_b"),
        union_size.alias("accounts_either"),
        F.least(intersection_size, union_size).alias("accounts_both"),
    )
