"""Builders for small test inputs. All names, texts and addresses are synthetic."""

from __future__ import annotations

import csv
import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from earshot.sources.tables import SCHEMAS

# Half an hour before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 1, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULTS = {
    "reviews": {
        "product_id": "p1",
        "submitted_at": START,
        "locale": "en_US",
        "is_ratings_only": False,
    },
    "review_comments": {"submitted_at": START, "locale": "en_US"},
    "review_pages": {
        "product_id": "p1",
        "crawl_id": 1,
        "page_offset": 0,
        "started_at": START,
        "http_status": 200,
    },
    "mentions": {"ts": START, "received_at": START, "source": "NEWS"},
    "dashboard_runs": {"search_id": 1, "started_at": START},
}


def session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a new session with the given SQL settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def session_with_viewfs(
    spark: SparkSession, mount_point: str, target: Path
) -> SparkSession:
    """Create a session whose default file system is ViewFS, with ``target`` mounted at ``mount_point``."""
    name = uuid.uuid4().hex
    links = {f"link.{mount_point}": target.as_uri(), "linkFallback": "file:///"}
    mount_table = {
        f"fs.viewfs.mounttable.{name}.{key}": value for key, value in links.items()
    }
    return session_with_settings(
        spark, {"fs.defaultFS": f"viewfs://{name}/", **mount_table}
    )


def after(**duration: float) -> datetime:
    return START + timedelta(**duration)


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named input table as an Arrow table. Missing columns get a default value or null."""
    return pa.Table.from_pylist(
        [_DEFAULTS.get(name, {}) | row for row in rows], arrow_schema(SCHEMAS[name])
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def make_products_df(spark: SparkSession) -> DataFrame:
    return table(spark, "products", [{"product_id": "p1", "device": "Phone One"}])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression on column ``x`` for each value, preserving input order."""
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", ([value] for value in values))
        .select(expression)
        .collect()
    ]


def read_csv_rows(path: str) -> list[list[str]]:
    """Read a directory of CSV part files without Spark and return the header followed by the data rows."""
    parts = []
    for part in sorted(Path(path).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def make_review_payload(review_id: object = "1", **overrides: object) -> dict:
    """Build a valid review in the service's response format, with optional field overrides."""
    defaults = {
        "ProductId": "p1",
        "Title": "t",
        "ReviewText": "x",
        "SubmissionTime": "2024-01-02T03:04:05Z",
        "Rating": 4,
    }
    return {
        "Id": None if review_id is None else str(review_id),
        **defaults,
        **overrides,
    }


def make_response(reviews: Sequence[dict | None], total: int | None = None) -> str:
    return f"cb({json.dumps({'BatchedResults': {'q0': {'TotalResults': total, 'Results': list(reviews)}}})})"


def activity(*series: tuple[str | None, Sequence[tuple[int | None, object]]]) -> str:
    sources = [
        {
            "source": source,
            "mentions": [
                {"dateTime": epoch_ms, "mention": count} for epoch_ms, count in points
            ],
        }
        for source, points in series
    ]
    return json.dumps({"query1": {"sources": sources}})


def shares(*rows: Sequence) -> str:
    field_names = (
        "searchSource",
        "posTotalPerDecimal",
        "neuTotalPerDecimal",
        "negTotalPerDecimal",
    )
    return json.dumps(
        {"query1": [dict(zip(field_names, row, strict=False)) for row in rows]}
    )


def card(**overrides: str | None) -> str:
    """Build the HTML for a mention card. Fields set to None are omitted."""
    fields = {
        "username": "ann",
        "mentionContent": "hi",
        "country": "USA",
        "authority": "4",
    }
    fields |= {"time": "3:05 PM", "date": "Mar 7, 2024"} | overrides
    inner_html = "".join(
        f'<span class="{name}">{text}</span>'
        for name, text in fields.items()
        if text is not None
    )
    return f'<div class="card latestMention">{inner_html}</div>'
