"""Deliver each dashboard run as three separate CSV files, for consumers without Spark.

A run's files are ``<folder>/<yyyyMMdd>/<table>_<run_tag>_<run_id>.csv``, where the table is
``daily``, ``sentiment`` or ``mentions``. They are rendered within the run's row and written by the
task that decoded it, so one job delivers any number of runs without shuffling their content.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.dashboard.cards import CARD_FIELDS
from earshot.dashboard.sentiment import SENTIMENT_COLUMNS
from earshot.functions.csv_text import from_csv_text, to_csv_text
from earshot.jobs.run_archive import derive_tables
from earshot.operators.daily_table import HEADINGS, TOTAL
from earshot.operators.ordering import top_k
from earshot.sinks.exports import write_csv
from earshot.sinks.files import with_files_written
from earshot.sinks.versioned import SINGLE_PARTITION, VersionedTable
from earshot.sources.captures import read_captures

_LOG = "delivery bigint, run_id bigint, run_tag string, failed_table string, error string, paths array<string>"
_FILE_NAME_PATTERN = r"/([a-z]+)_([^_]+)_(-?\d+)\.csv\z"


def _daily_records() -> Column:
    """Build the Daily mentions CSV records, with a column for each of the run's sources in payload order."""
    header_map = F.create_map(
        *(F.lit(name) for pair in HEADINGS.items() for name in pair)
    )
    headers = F.transform(
        F.get("daily", 0)["counts"]["source"],
        lambda source: F.coalesce(header_map[source], source),
    )

    def build_record(day: Column) -> Column:
        counts = day["counts"]["mentions"]
        zero = F.lit(0).cast("decimal(38, 0)")
        total = F.aggregate(
            counts, zero, lambda acc, count: acc + F.coalesce(count, zero)
        )
        return F.concat(
            F.array(day["days"]),
            counts.cast("array<string>"),
            F.array(total.cast("string")),
        )

    return F.array_prepend(
        F.transform("daily", build_record),
        F.concat(F.lit(["days"]), headers, F.lit([TOTAL])),
    )


def _fixed_schema_records(array_col: str, columns: Iterable[str]) -> Column:
    records = F.transform(
        array_col, lambda row: F.array(*(row[name].cast("string") for name in columns))
    )
    return F.array_prepend(records, F.lit(list(columns)))


def render_files(runs: DataFrame) -> DataFrame:
    """Return one row per run with its files' ``paths`` and ``texts``, omitting a failed table and any after it."""
    tables = {
        "daily": _daily_records(),
        "sentiment": _fixed_schema_records("sentiment", SENTIMENT_COLUMNS),
        "mentions": _fixed_schema_records("cards", CARD_FIELDS),
    }
    day = F.substring_index("run_tag", "-", 1)
    paths = F.array(
        *(
            F.format_string(f"%s/{table}_%s_%d.csv", day, "run_tag", "run_id")
            for table in tables
        )
    )
    texts = F.array_compact(F.array(*map(to_csv_text, tables.values())))
    rendered = derive_tables(runs).select(
        "run_id", "run_tag", "failed_table", "error", texts.alias("texts")
    )
    return rendered.withColumn("paths", F.slice(paths, 1, F.size("texts")))


class CsvDelivery:
    """An output folder with a log of the files written by each delivery.

    The log is committed after the files are written, so an interrupted delivery can be completed by
    retrying the call or by ``resume``. Files are never deleted: if a run is redelivered with another tag,
    or now fails at an earlier table, its stale files are listed by ``superseded_files`` instead of ``files``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._log = VersionedTable(
            spark, f"{folder}/deliveries", _LOG, SINGLE_PARTITION
        )

    def deliver(self, runs: DataFrame) -> None:
        """Write the files for ``runs``, replacing their previous versions, and report all failed runs."""
        delivery_id = (self._log.note("deliveries") or 0) + 1
        written = with_files_written(render_files(runs), self._folder)
        self._log.append(
            written.withColumn("delivery", F.lit(delivery_id)), deliveries=delivery_id
        )
        write_csv(self.stopped_runs(), f"{self._folder}/stopped_runs")

    def resume(self, runs: DataFrame) -> None:
        """Deliver only the runs that are not part of a completed delivery."""
        self.deliver(runs.join(self._log.read(), "run_id", "left_anti"))

    def _current(self) -> DataFrame:
        return top_k(self._log.read(), ["run_id"], [F.desc("delivery")], 1)

    def stopped_runs(self) -> DataFrame:
        """Return the runs that produced fewer than three files, with their ``failed_table`` and ``error``."""
        return (
            self._current()
            .filter("error IS NOT NULL")
            .select("run_id", "run_tag", "failed_table", "error")
        )

    def files(self) -> DataFrame:
        """Return the ``path`` of every file in each run's latest delivery, relative to the output folder."""
        return self._current().select(F.explode("paths").alias("path"))

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` of every file written only by a run's earlier deliveries, for retention cleanup."""
        return (
            self._log.read()
            .select(F.explode("paths").alias("path"))
            .subtract(self.files())
        )

    def cells(self) -> DataFrame:
        """Read the delivered files as one row per cell, with its position and ``value``.

        ``run_id``, ``run_tag`` and ``file`` are parsed from the path. ``record`` and ``col`` are
        zero-based, and the header is record 0.
        """
        table, run_tag, run_id = (
            F.regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
        )
        path_columns = (
            run_id.cast("bigint").alias("run_id"),
            run_tag.alias("run_tag"),
            table.alias("file"),
        )
        texts = read_captures(self.files().select("path", *path_columns), self._folder)
        records = texts.select(
            "*", F.posexplode(from_csv_text("body")).alias("record", "cells")
        )
        return records.select(
            "run_id",
            "run_tag",
            "file",
            "record",
            F.posexplode("cells").alias("col", "value"),
        )
