"""Tests for streaming jobs with out-of-order rows, duplicates across batches, and failures before a batch commits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot.cli import STREAMS
from earshot.plans import crawls_sql, streams_sql
from earshot.sources.tables import read_table, stream_table
from earshot.streaming.backfill import backfill
from earshot.streaming.job import StreamJob
from earshot.streaming.mentions import DailyMentions, PostingSessions
from earshot.streaming.reviews import RatingBoard
from earshot.streaming.unanswered import UnansweredReviews
from tests.building import (
    after,
    arrow_table,
    collect_sorted,
    table,
    session_with_settings,
)
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.stopping import stopped_before_publishing


@pytest.fixture(scope="module")
def session(spark):
    return session_with_settings(spark, {"spark.sql.shuffle.partitions": "2"})


def streams(job: StreamJob) -> list:
    return [
        stream_table(job.spark, f"{job.folder}/inbox/{name}", name)
        for name in job.inputs
    ]


def deliver(job: StreamJob, *tables: pa.Table) -> None:
    for name, rows in zip(job.inputs, tables, strict=True):
        input_dir = Path(job.folder, "inbox", name)
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def feed(job: StreamJob, *rows: list[dict]) -> None:
    deliver(job, *map(arrow_table, job.inputs, rows))
    job.catch_up(*streams(job))


def delete_commit_marker(job: StreamJob, batch_id: int) -> None:
    for marker in Path(job.folder, "checkpoint", "commits").glob(f"*{batch_id}*"):
        marker.unlink()


@pytest.fixture(scope="module")
def troubled(session, awkward_dir, tmp_path_factory):
    """Run every job on its input split into two interleaved batches, replaying the first batch."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(name: str) -> StreamJob:
        job_type, lookups = STREAMS[name]
        job = job_type(
            session,
            str(root / name),
            *(read_table(session, awkward_dir, table) for table in lookups),
        )
        tables = [
            pq.read_table(f"{awkward_dir}/{table}.parquet") for table in job.inputs
        ]
        for row_offset in (1, 0):
            deliver(
                job,
                *(rows.take(list(range(row_offset, len(rows), 2))) for rows in tables),
            )
            job.catch_up(*streams(job))
            if row_offset:
                delete_commit_marker(job, 0)
        return job

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(STREAMS, pool.map(run_job, STREAMS), strict=True))


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_result_matches_batch_query(troubled, awkward_dir, name):
    query = getattr(streams_sql, f"STREAM_{name.upper().replace('-', '_')}")
    assert_tables_equal(
        troubled[name].read().toArrow(),
        connect_duckdb(awkward_dir).sql(query).to_arrow_table(),
    )


def test_invalid_records_are_quarantined_exactly_once(troubled, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        f"SELECT capture_id, pos, error FROM ({crawls_sql.REVIEW_QUARANTINE})"
    )
    assert_tables_equal(
        troubled["review-ingest"].quarantine().drop("payload").toArrow(),
        expected.to_arrow_table(),
    )


def test_late_mentions_are_recorded_exactly_once(troubled, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        "SELECT DISTINCT * FROM mentions WHERE received_at > ts + INTERVAL 1 DAY"
    )
    assert_tables_equal(
        troubled["daily-mentions"].late_mentions().toArrow(), expected.to_arrow_table()
    )


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("daily-mentions", "sum(mentions)"),
        ("search-alerts", "count(*)"),
        ("sentiment-windows", "sum(labelled) div 4"),
        ("posting-sessions", "sum(mentions)"),
    ],
)
def test_new_mention_arriving_weeks_late_is_counted_once(session, folder, name, total):
    def make_mention(mention_id, **offset):
        alert_fields = {
            "username": "ann",
            "content": "acme",
            "sentiment": "negative",
            "authority": 9,
        }
        return {
            "mention_id": mention_id,
            "ts": after(**offset),
            "received_at": after(**offset),
            **alert_fields,
        }

    job_type, lookups = STREAMS[name]
    lookup_dfs = [
        table(session, lookup, [{"search_id": 1, "keyword": "acme"}])
        for lookup in lookups
    ]
    job = job_type(session, folder, *lookup_dfs)
    feed(
        job,
        [
            make_mention(1),
            make_mention(2, weeks=3),
            make_mention(3) | {"received_at": datetime(1970, 1, 1)},
        ],
    )
    feed(
        job,
        [
            make_mention(1),
            make_mention(2, weeks=3),
            make_mention(4, days=1),
            make_mention(4, days=1),
        ],
    )
    assert job.read().selectExpr(total).first()[0] == 4


@pytest.fixture(scope="module")
def interrupted(session, awkward_dir, tmp_path_factory):
    """Backfill every job, interrupting once before and once after it processes a batch, then resuming."""
    root = tmp_path_factory.mktemp("backfills")

    def run_backfill(name: str) -> StreamJob:
        job_type, lookups = STREAMS[name]
        job = job_type(
            session,
            str(root / name),
            *(read_table(session, awkward_dir, table) for table in lookups),
        )
        input_dir = f"{job.folder}/inbox"
        original_catch_up = job.catch_up

        def catch_up_then_fail(*inputs):
            original_catch_up(*inputs)
            raise InterruptedError

        for failure in (InterruptedError, catch_up_then_fail):
            with patch.object(job, "catch_up", side_effect=failure), pytest.raises(
                InterruptedError
            ):
                backfill(job, awkward_dir, input_dir, batches=2)
        backfill(job, awkward_dir, input_dir, batches=2)
        return job

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(STREAMS, pool.map(run_backfill, STREAMS), strict=True))


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    interrupted, awkward_dir, name
):
    query = getattr(streams_sql, f"STREAM_{name.upper().replace('-', '_')}")
    assert_tables_equal(
        interrupted[name].read().toArrow(),
        connect_duckdb(awkward_dir).sql(query).to_arrow_table(),
    )


def test_failure_between_deduplication_and_aggregation_loses_no_data(session, folder):
    job = DailyMentions(session, folder)
    with stopped_before_publishing(after_versions=1):
        feed(job, [{"mention_id": 1}, {"mention_id": 2}])
    feed(job, [{"mention_id": 2}])
    assert collect_sorted(job.read(), "mentions") == [(2,)]


def test_late_mention_merges_sessions_across_time_partitions(session, folder):
    def make_mention(minutes):
        return {
            "mention_id": minutes,
            "username": "ann",
            "ts": after(hours=22, minutes=minutes),
        }

    job = PostingSessions(session, folder)
    feed(job, [make_mention(0), make_mention(60), make_mention(91)])
    assert collect_sorted(job.read(), "mentions") == [(1,), (1,), (1,)]
    feed(job, [make_mention(30)])
    assert collect_sorted(job.read(), "last_ts", "mentions") == [
        (make_mention(60)["ts"], 3),
        (make_mention(91)["ts"], 1),
    ]


def test_unanswered_review_is_added_as_event_time_advances_and_removed_by_late_comment(
    session, folder
):
    job = UnansweredReviews(session, folder, period="day")
    feed(
        job,
        [
            {"review_id": 1, "rating": 1},
            {"review_id": 2, "rating": 5, "submitted_at": after(hours=72)},
        ],
        [],
    )
    assert collect_sorted(job.read()) == []
    feed(job, [{"review_id": 3, "rating": 5, "submitted_at": after(days=90)}], [])
    assert collect_sorted(job.read(), "review_id") == [(1,)]
    with stopped_before_publishing(after_versions=1):
        feed(
            job,
            [],
            [{"comment_id": 1, "review_id": 1, "submitted_at": after(hours=72)}],
        )
    job.catch_up(*streams(job))
    assert collect_sorted(job.read()) == []


def test_job_preserves_spark_session_config(spark, folder):
    session = session_with_settings(spark, {"spark.sql.shuffle.partitions": "5000"})
    original_conf = session.conf.getAll
    feed(DailyMentions(session, folder), [{"mention_id": 1}])
    assert session.conf.getAll == original_conf


def test_aggregation_rejects_checkpoint_behind_output_table(session, folder):
    job = RatingBoard(session, folder)
    for review_id in (1, 2):
        feed(job, [{"review_id": review_id, "rating": 5}])
    fresh_writer = job.writer(*streams(job)).option(
        "checkpointLocation", f"{folder}/another checkpoint"
    )
    with pytest.raises(StreamingQueryException, match="the table holds batch 1"):
        fresh_writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted(job.read(), "n") == [(2,)]
