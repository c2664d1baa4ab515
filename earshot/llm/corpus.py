"""Corpus readers and column conventions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName
from earshot.sources.tables import repartition_small_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text`` and any additional columns."""
    path = f"{data_dir}/documents.parquet"
    return repartition_small_table(spark.read.parquet(path), path)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table: the ``item_id`` and ``text`` of test items to exclude from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def fingerprint(value: ColumnOrName) -> Column:
    """Return a 128-bit hash of a value. The collision probability among 10 ** 12 values is below 10 ** -14."""
    return F.struct(F.xxhash64(value), F.xxhash64(F.lit(1), value)).cast(
        "struct<low: bigint, high: bigint>"
    )


def document_key(content_hash: Column | None = None) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids and sorts by id, nulls last."""
    content_hash = (
        fingerprint(text_or_empty()) if content_hash is None else content_hash
    )
    return F.struct(
        F.when(F.isnull("doc_id"), True).alias("unnamed"),
        "doc_id",
        content_hash.alias("content"),
    )


def pack_documents(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack each row into a ``doc`` struct alongside ``working_cols`` to avoid column name collisions."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_documents(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``doc`` struct and append ``result_cols``, replacing columns of the same name in place."""
    columns = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in rows.schema["doc"].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in result_cols.items()}
    return rows.select(*columns.values())
