"""Scratch space in the cluster's shared folder, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.folders import Folder
from earshot.session import is_local, overridden, get_parallelism

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> str:
    path = f"{shared.rstrip('/')}/earshot-{uuid.uuid4().hex}"
    Folder(spark, path).create_until_exit()
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Data written there is kept until the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. The Parquet copy is also compressed, supports
    column pruning, and gives the planner accurate size statistics. Filters on the
    ``partition_by`` column benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_TABLES[materialized] = path
    return materialized


def materialize_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so repeated joins on those keys read it without a shuffle.

    Bucketing is skipped if the result is small enough to broadcast. Spark reads bucketing metadata only
    from its catalog, so the files are registered as an external table until the DataFrame is resolved.
    """
    spark = rows.sparkSession
    unbucketed = materialize(rows)
    _, size_bytes = Folder(spark, _SCRATCH_TABLES[unbucketed]).files_and_bytes()
    if (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return unbucketed
    path = new_scratch_path(spark, "table")
    name = f"earshot_scratch_{uuid.uuid4().hex}"
    num_buckets = get_parallelism(spark)
    unbucketed.repartition(num_buckets, *keys).write.bucketBy(
        num_buckets, *keys
    ).saveAsTable(name, "parquet", path=path)
    release(unbucketed)
    try:
        bucketed = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
    _SCRATCH_TABLES[bucketed] = path
    return bucketed


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_TABLES.pop(df, None):
            Folder(df.sparkSession, path).discard()


def materialize_with_metrics(
    rows: DataFrame, partition_by: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass, e.g. for a loop's exit condition."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, partition_by), observation.get


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files as jobs finish instead of waiting for garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
