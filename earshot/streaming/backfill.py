"""Backfill a streaming job's tables by replaying historical data in arrival order."""

from __future__ import annotations

import json
from functools import partial

from earshot.folders import Folder
from earshot.operators.batches import compute_batch_boundaries, split_at_boundaries
from earshot.sources.tables import read_table, stream_table
from earshot.streaming.job import StreamJob
from earshot.workspace import run_concurrently

# For each table, the column that increases with arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "mentions": "received_at",
    "review_pages": "capture_id",
    "reviews": "review_id",
    "review_comments": "comment_id",
}
_PLAN_FILENAME = "_backfill.json"


def backfill(job: StreamJob, data_dir: str, landing_dir: str, batches: int = 3) -> None:
    """Write the job's input tables to ``<landing_dir>/<table>`` in ``batches``, running the job after each.

    The batch boundaries are saved first, and each batch is published atomically under a fixed name.
    After an interruption at any point, the same call therefore writes only the missing batches. The
    job can then be started on the same landing directory to continue from there.
    """
    folder = Folder(job.spark, landing_dir)
    if not folder.holds(_PLAN_FILENAME):
        tables = {name: read_table(job.spark, data_dir, name) for name in job.inputs}
        boundaries = {
            name: compute_batch_boundaries(df, ARRIVAL_ORDER_COLUMNS[name], batches)
            for name, df in tables.items()
        }
        folder.publish_text(
            _PLAN_FILENAME,
            json.dumps({"data_dir": data_dir, "batches": batches, "cuts": boundaries}),
        )
    resume_backfill(job, landing_dir)


def resume_backfill(job: StreamJob, landing_dir: str) -> None:
    """Resume the backfill started in ``landing_dir``, if there is one."""
    spark = job.spark
    folder = Folder(job.spark, landing_dir)
    if not folder.holds(_PLAN_FILENAME):
        return
    plan = json.loads(folder.read_text(_PLAN_FILENAME))

    def publish_batch(name: str, batch_index: int) -> None:
        table_folder = Folder(spark, f"{landing_dir}/{name}")
        batch_name = f"backfill-{batch_index:05d}"
        if not table_folder.holds(batch_name):
            df = read_table(spark, plan["data_dir"], name, spread=True)
            batch = split_at_boundaries(
                df, ARRIVAL_ORDER_COLUMNS[name], plan["cuts"][name]
            )[batch_index]
            table_folder.publish_folder(batch_name, batch.write.parquet)

    for batch_index in range(plan["batches"]):
        run_concurrently(
            spark, *(partial(publish_batch, name, batch_index) for name in job.inputs)
        )
        job.catch_up(
            *(stream_table(spark, f"{landing_dir}/{name}", name) for name in job.inputs)
        )
