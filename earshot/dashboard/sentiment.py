"""Parse the sentiment widget: three shares per source, as fractions or percentages. Values are never rescaled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.dashboard import SUB_QUERY
from earshot.functions.columns import evaluate_once
from earshot.functions.payloads import parse_payload
from earshot.operators.faults import OnError, first_error, handle_errors
from earshot.operators.ordering import (
    SORT_ID,
    with_window_columns,
    top_k,
    with_sort_ids,
)

# Sentiment table column -> widget JSON field. The "Sentiment" column holds the source name.
SENTIMENT_COLUMNS = {
    "Sentiment": "searchSource",
    "Positive": "posTotalPerDecimal",
    "Neutral": "neuTotalPerDecimal",
    "Negative": "negTotalPerDecimal",
}
SHARES = ("Positive", "Neutral", "Negative")

_SEGMENT_SCHEMA = "struct<label: string, share: double, lo: double, hi: double>"


def decode_sentiment(
    runs: DataFrame, key: str = SUB_QUERY, on_error: OnError = "fail"
) -> DataFrame:
    """Replace ``sentiment_json`` with ``sentiment``, an array of the run's Sentiment rows, or null if unparseable."""
    dtypes = {
        column: "double" if column in SHARES else "string"
        for column in SENTIMENT_COLUMNS
    }
    source_ddl = ", ".join(
        f"{field}: {dtypes[column]}" for column, field in SENTIMENT_COLUMNS.items()
    )
    target_ddl = ", ".join(f"{column}: {dtype}" for column, dtype in dtypes.items())
    rows = parse_payload("sentiment_json", f"array<struct<{source_ddl}>>", key).cast(
        f"array<struct<{target_ddl}>>"
    )
    decoded = runs.withColumn("sentiment", evaluate_once(rows)).drop("sentiment_json")
    return handle_errors(
        decoded.withColumn(
            "error", first_error(unreadable=F.col("sentiment").isNull())
        ),
        on_error,
    )


def sentiment_rows(decoded: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Explode ``sentiment`` into rows with the run's ``keys``, ``pos`` and the Sentiment table columns."""
    return decoded.select(*keys, F.posexplode("sentiment").alias("pos", "row")).select(
        *keys, "pos", "row.*"
    )


def build_sentiment_table(
    runs: DataFrame, key: str = SUB_QUERY, on_error: OnError = "fail"
) -> DataFrame:
    """Build each run's Sentiment table. With ``keep``, an unparseable run yields one row of nulls with an ``error``."""
    exploded = decode_sentiment(runs, key, "keep").select(
        "*", F.posexplode_outer("sentiment").alias("pos", "row")
    )
    flattened = exploded.filter("pos IS NOT NULL OR error IS NOT NULL").select(
        "run_id", "pos", "row.*", "error"
    )
    return handle_errors(flattened, on_error)


def stack_segments(sentiment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each Sentiment row into three stacked-bar segments with ``label``, ``share`` and ``lo``/``hi`` bounds."""
    segments, lo = [], F.lit(0.0)
    for label in SHARES:
        hi = lo + F.coalesce(label, F.lit(0.0))
        segments.append(
            F.struct(F.lit(label), F.col(label), lo, hi).cast(_SEGMENT_SCHEMA)
        )
        lo = hi
    return sentiment.select(*keys, F.inline(F.array(*segments)))


def sentiment_drift(runs: DataFrame) -> DataFrame:
    """Return net sentiment per run and source, with the previous run's value for the same search and source.

    Normalizing by the sum of the shares makes fractions and percentages comparable. If a run has
    duplicate rows for a source, the first valid one is used.
    """
    sentiment = sentiment_rows(
        decode_sentiment(runs, on_error="keep"), ["run_id", "search_id", "started_at"]
    )
    total = F.col("Positive") + F.col("Neutral") + F.col("Negative")
    valid_rows = sentiment.filter(F.col("Sentiment").isNotNull() & (total > 0))
    net_scores = top_k(valid_rows, ["run_id", "Sentiment"], ["pos"], 1).select(
        "run_id",
        F.col("Sentiment").alias("source"),
        "search_id",
        "started_at",
        ((F.col("Positive") - F.col("Negative")) / total).alias("net"),
    )
    partition_keys = ["search_id", "source"]
    ordered = with_sort_ids(net_scores, partition_keys, ["started_at", "run_id"])
    lagged = with_window_columns(
        ordered,
        partition_keys,
        previous={"previous_run_id": "run_id", "previous_net": "net"},
    )
    return lagged.drop(SORT_ID, "started_at")
