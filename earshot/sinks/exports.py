"""Full-overwrite exports: CSV for spreadsheets and DataFrame libraries, Parquet for downstream jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.folders import Folder
from earshot.functions.columns import ColumnOrName, quoted
from earshot.workspace import run_concurrently

# Standard CSV dialect. By default Spark escapes quotes with a backslash, trims values and drops microseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    rows: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[ColumnOrName] = (),
) -> None:
    """Write CSV part files, each with a header, overwriting any previous export at ``path``.

    With ``order_by``, which may use columns that are not written, reading the files in name order
    yields sorted rows. Fails if the folder contains anything other than CSV part files.
    """
    Folder(rows.sparkSession, path).require_only("part-*.csv")
    ordered = rows.orderBy(*order_by) if order_by else rows
    ordered.select(*map(quoted, columns or rows.columns)).write.mode(
        "overwrite"
    ).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export. Empty strings and nulls are indistinguishable in CSV, so both are read as null."""
    options = {**CSV_OPTIONS, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one at ``path``, and read it back."""
    Folder(rows.sparkSession, path).require_only("part-*.parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def current_run_tag() -> str:
    """The present UTC time as ``yyyyMMdd-HHmmss``."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}"


def write_run(
    tables: Mapping[str, DataFrame],
    root: str,
    run_tag: str | None = None,
    position: str | None = None,
) -> str:
    """Export tables to ``<root>/<name>/run_tag=<tag>`` under one shared tag, and return the tag.

    Other runs are preserved. Reading ``<root>/<name>`` returns all runs, with ``run_tag`` available for
    partition pruning. If given, the ``position`` column sorts each table's rows and is not written.
    """
    run_tag = run_tag or current_run_tag()
    if not re.fullmatch(r"\d{8}-\d{6}", run_tag):
        raise ValueError(f"a run tag is written yyyyMMdd-HHmmss, not {run_tag!r}")

    def export_table(name: str, rows: DataFrame) -> None:
        columns = [column for column in rows.columns if column != position]
        write_csv(
            rows,
            f"{root}/{name}/run_tag={run_tag}",
            columns,
            [position] if position else [],
        )

    if tables:
        spark = next(iter(tables.values())).sparkSession
        run_concurrently(
            spark, *(partial(export_table, name, rows) for name, rows in tables.items())
        )
    return run_tag
