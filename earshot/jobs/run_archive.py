"""The end-to-end dashboard job, which archives each run's three tables under its timestamp tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.dashboard.activity import explode_daily_counts, with_aligned_days
from earshot.dashboard.cards import parse_page_cards, page_validation_error
from earshot.dashboard.sentiment import decode_sentiment, sentiment_rows
from earshot.functions.columns import evaluate_once
from earshot.functions.times import local_time, time_tag
from earshot.operators.batches import concat_pages
from earshot.operators.daily_table import daily_table
from earshot.operators.faults import first_error
from earshot.sinks.exports import write_run
from earshot.sinks.versioned import (
    Period,
    VersionedTable,
    partition_by_period,
    upsert_by,
)

_SCHEMA = """
    run_id bigint, search_id bigint, run_tag string, failed_table string, error string,
    daily array<struct<days: string, counts: array<struct<source: string, mentions: bigint>>>>,
    sentiment array<struct<Sentiment: string, Positive: double, Neutral: double, Negative: double>>,
    cards array<struct<username: string, content: string, country: string, authority: string,
                       time: string, date: string>>
"""
_TAG_DATE_EXPR = (
    "concat_ws('-', left(run_tag, 4), substr(run_tag, 5, 2), substr(run_tag, 7, 2))"
)


def derive_tables(runs: DataFrame) -> DataFrame:
    """Return one row per run with its tables as array columns. A failed table and all later ones are null."""
    decoded = (
        with_aligned_days(runs, "keep")
        .withColumnRenamed("error", "daily_error")
        .transform(decode_sentiment, on_error="keep")
        .withColumnRenamed("error", "sentiment_error")
        .withColumn("cards", evaluate_once(parse_page_cards()))
    )
    errors = {
        "daily_mentions": F.col("daily_error"),
        "sentiment": F.col("sentiment_error"),
        "latest_mentions": page_validation_error(F.col("cards")),
    }
    error = F.coalesce(*errors.values())
    return decoded.select(
        "run_id",
        "search_id",
        time_tag(local_time("started_at", F.col("tz"))).alias("run_tag"),
        first_error(
            **{table: table_error.isNotNull() for table, table_error in errors.items()}
        ).alias("failed_table"),
        error.alias("error"),
        "daily",
        F.when(F.col("daily_error").isNull(), F.col("sentiment")).alias("sentiment"),
        F.when(error.isNull(), F.col("cards")).alias("cards"),
    )


class RunArchive:
    """Dashboard runs, retrievable by tag: the run's start in its own zone, as ``yyyyMMdd-HHmmss``.

    A run is stored as one row with its tables nested in it, so they appear or change together,
    and a run does not cost three tiny files. Rows are partitioned by the ``period`` of their tag.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period = "day"):
        self._spark = spark
        self._table = VersionedTable(
            spark,
            f"{folder}/runs",
            _SCHEMA,
            partition_by_period(period, _TAG_DATE_EXPR),
        )

    def store(self, runs: DataFrame) -> None:
        """Upsert ``runs`` by ``run_id``. An existing run is replaced even if its tag has changed."""
        previous_partitions = self._table.parts_of(
            self._table.read().join(runs, "run_id", "left_semi")
        )
        self._table.merge(
            derive_tables(runs), upsert_by("run_id"), also=previous_partitions
        )

    def resume(self, runs: DataFrame) -> None:
        """Insert only the runs that are not archived yet, for example after an interruption."""
        new_runs = runs.join(self._table.read(), "run_id", "left_anti")
        self._table.merge(derive_tables(new_runs), concat_pages)

    def summary(self) -> DataFrame:
        """Return each run with its tag and table row counts. The count is null for a table that was not stored."""
        count_columns = {
            "daily_rows": "daily",
            "sentiment_rows": "sentiment",
            "mention_rows": "cards",
        }
        counts = [
            F.array_size(table).cast("bigint").alias(name)
            for name, table in count_columns.items()
        ]
        return self._table.read().select("run_id", "run_tag", *counts)

    def stopped_runs(self) -> DataFrame:
        """Return the failed runs, with their ``failed_table`` and ``error``."""
        return (
            self._table.read()
            .filter("error IS NOT NULL")
            .select("run_id", "run_tag", "failed_table", "error")
        )

    def _tagged(self, run_tag: str) -> DataFrame:
        partitions = self._table.parts_of(
            self._spark.range(1).select(F.lit(run_tag).alias("run_tag"))
        )
        return self._table.read(partitions).filter(F.col("run_tag") == run_tag)

    def daily_mentions(self, run_tag: str) -> DataFrame:
        """Return the Daily mentions table for the runs with this tag, distinguished by ``run_id``."""
        return daily_table(
            explode_daily_counts(self._tagged(run_tag)), ["run_id", "pos", "days"]
        )

    def sentiment(self, run_tag: str) -> DataFrame:
        """Return the Sentiment table for the runs with this tag."""
        return sentiment_rows(self._tagged(run_tag))

    def latest_mentions(self, run_tag: str) -> DataFrame:
        """Return the Latest mentions table for the runs with this tag."""
        cards = self._tagged(run_tag).select(
            "run_id", F.posexplode("cards").alias("pos", "card")
        )
        return cards.select("run_id", "pos", "card.*")

    def export(self, run_tag: str, root: str) -> None:
        """Write a tag's three tables as CSV to ``<root>/<table>/run_tag=<tag>``, with rows in capture order."""
        if self._tagged(run_tag).isEmpty():
            raise LookupError(f"no run is archived under the tag {run_tag}")
        tables = {
            reader.__name__: reader(run_tag)
            for reader in (self.daily_mentions, self.sentiment, self.latest_mentions)
        }
        with_sort_keys = {
            name: df.withColumn("pos", F.struct("run_id", "pos"))
            for name, df in tables.items()
        }
        write_run(with_sort_keys, root, run_tag, position="pos")
