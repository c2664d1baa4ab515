"""Split work into materialized batches so that a long-running job can commit incrementally."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.folders import Folder
from earshot.workspace import materialize_with_metrics, release, new_scratch_path


def iter_materialized_batches(
    df: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` rows, or one batch if it is None. Each scans only its own directory."""
    if batch_size is None:
        yield df
        return
    spark = df.sparkSession
    materialized_df, metrics = materialize_with_metrics(df, n=F.count("*"))
    if metrics["n"] <= batch_size:
        yield materialized_df
        return
    path = new_scratch_path(spark, "lots")
    n_batches = metrics["n"] // batch_size + 1
    batched_df = materialized_df.withColumn(
        "_lot", F.pmod(F.xxhash64(*df.columns), n_batches)
    )
    batched_df.repartition("_lot").write.partitionBy("_lot").parquet(path)
    release(materialized_df)
    for batch_id in range(n_batches):
        if Folder(spark, path).holds(f"_lot={batch_id}"):
            yield spark.read.schema(df.schema).parquet(f"{path}/_lot={batch_id}")
