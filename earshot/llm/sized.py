"""Choose cheaper query plans for tables and groups known to be small. The choice does not affect results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.joins import attach
from earshot.workspace import materialize_with_metrics


@dataclass(frozen=True)
class Limits:
    """Maximum numbers of narrow rows to broadcast and to process in one task for a single key."""

    broadcast_rows: int = 1_000_000
    task_rows: int = 1_000_000

    def joinable(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within the broadcast limit."""
        return F.broadcast(rows) if max_rows <= self.broadcast_rows else rows

    def lookup_table(self, rows: DataFrame) -> DataFrame:
        """Materialize and count ``rows``, and add a broadcast hint if the result is small enough."""
        materialized, metrics = materialize_with_metrics(rows, rows=F.count("*"))
        return self.joinable(materialized, metrics["rows"])

    def with_aggregates(
        self, rows: DataFrame, keys: Sequence[str], largest: int, **aggregates: Column
    ) -> DataFrame:
        """Add group aggregates to each row, using a window if the ``largest`` group fits in one task, else a join."""
        if largest <= self.task_rows:
            return rows.withColumns(
                {
                    name: expr.over(Window.partitionBy(*keys))
                    for name, expr in aggregates.items()
                }
            )
        return attach(
            rows,
            rows.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            ),
            keys,
        )
