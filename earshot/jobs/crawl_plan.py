"""The work queue that the planning job writes for the next scheduled crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.reviews.schedule import build_recrawl_schedule
from earshot.sinks.versioned import SINGLE_PARTITION, VersionedTable
from earshot.workspace import materialize


class CrawlQueue:
    """A queue of the products that are due for crawling.

    Updates are atomic: a crawl that starts during planning reads either the old queue or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark,
            f"{folder}/work_list",
            "product_id string, next_crawl_on date",
            SINGLE_PARTITION,
        )

    def plan(
        self, captures: DataFrame, products: DataFrame, max_interval_days: int = 30
    ) -> DataFrame:
        """Overwrite the queue with the products ``build_recrawl_schedule`` marks due, and return the full schedule."""
        schedule = materialize(
            build_recrawl_schedule(captures, products, max_interval_days)
        )
        self._table.replace(self._table.parts(), schedule.filter("due"), planned=True)
        return schedule

    def read(self) -> DataFrame:
        """Return each queued ``product_id`` and its ``next_crawl_on``, which is null if the product was never read."""
        if not self._table.note("planned"):
            raise FileNotFoundError("no work list has been planned in this folder")
        return self._table.read()
