"""Tests that merged tables are unaffected by batching, ordering, replays and interruptions."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot.jobs.stores import ActivityStore, CardArchive, ReviewStore
from earshot.operators.batches import split_into_batches
from earshot.sources.tables import read_table
from tests.building import make_review_payload, make_response, collect_sorted, table
from tests.stopping import stopped_before_publishing


@pytest.mark.parametrize(
    ("store_type", "source", "tables"),
    [
        (ReviewStore, "review_pages", 1),
        (ActivityStore, "dashboard_runs", 1),
        (CardArchive, "dashboard_runs", 2),
    ],
)
def test_reordered_interrupted_and_replayed_merges_match_single_merge(
    spark, awkward_dir, folder, store_type, source, tables
):
    captures_df = read_table(spark, awkward_dir, source)
    baseline_store = store_type(spark, f"{folder}/clean")
    incremental_store = store_type(spark, f"{folder}/troubled")
    baseline_store.merge(captures_df)

    older_df, newer_df = split_into_batches(captures_df, "started_at", 2)
    incremental_store.merge(newer_df)
    rows_before_failure = collect_sorted(incremental_store.read())
    with stopped_before_publishing(after_versions=tables - 1):
        incremental_store.merge(older_df)
    assert (
        collect_sorted(incremental_store.read())
        == rows_before_failure
        != collect_sorted(baseline_store.read())
    )

    incremental_store.merge(older_df)
    assert collect_sorted(incremental_store.read()) == collect_sorted(
        baseline_store.read()
    )
    incremental_store.merge(newer_df)
    assert collect_sorted(incremental_store.read()) == collect_sorted(
        baseline_store.read()
    )


def test_small_review_batch_does_not_rewrite_existing_rows(spark, folder):
    def merge_and_count_stored_rows(review_ids: range, rating: int) -> int:
        body = make_response(
            [make_review_payload(review_id, Rating=rating) for review_id in review_ids]
        )
        ReviewStore(spark, folder).merge(
            table(spark, "review_pages", [{"capture_id": rating, "body": body}])
        )
        return sum(
            pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
        )

    assert merge_and_count_stored_rows(range(2000), rating=1) == 2000
    assert merge_and_count_stored_rows(range(0, 2000, 40), rating=5) == 2050
    assert collect_sorted(
        ReviewStore(spark, folder).read().groupBy("rating").count()
    ) == [(1, 1950), (5, 50)]
