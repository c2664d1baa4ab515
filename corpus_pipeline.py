"""Corpus preprocessing pipeline: language filtering, line dedup, near dedup, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import byte_bpe
from earshot.llm.corpus import (
    pack_documents,
    read_benchmark,
    read_documents,
    unpack_documents,
    text_or_empty,
)
from earshot.llm.decontamination import drop_contaminated, find_leaks
from earshot.llm.language_filter import keep_known_languages, fit_language_filter
from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.minhash import MinHash
from earshot.llm.near_dedup import drop_near_duplicates
from earshot.llm.plans import multilingual_tokenizer
from earshot.session import build_session, overridden
from earshot.workspace import materialize, materialize_with_metrics, release

# Executor heaps reach their maximum size by the last stage, leaving little memory for Python workers.
_WORD_CACHE_BYTES = 12 << 20
# Each task holds several off-heap copies of an Arrow batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_log = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language filter on the labelled documents and drop documents that clearly match no known language.

    Texts that are null, empty or contain no letters are dropped. Each row is scored on its text alone,
    so duplicates get the same result and a null ``lang`` or id is allowed. If there are too few labelled
    rows to calibrate the scores, all texts with letters are kept. Dropped rows are reported in a warning.
    """
    with overridden(spark, _SMALL_BATCH_CONF):
        return keep_known_languages(docs, fit_language_filter(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that are left with only whitespace.

    Unmodified texts are kept, even if null or empty. The occurrence with the smallest id is kept (nulls
    last), and rows with the same id and text get the same result. ``n_chars`` is recomputed if present.
    """
    # Pack the input columns to avoid name collisions with the operator's output columns.
    packed = pack_documents(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned = remove_repeated_lines(
        packed.withColumn("doc", F.col("doc").withField("text", F.lit("")))
    )
    filtered = cleaned.filter(
        (F.size("removed_runs") == 0) | F.col("text").rlike(r"\S")
    )
    length_columns = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return unpack_documents(filtered, text=F.col("text"), **length_columns)


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null ids sort last, and ties are broken by a hash of the text. Identical rows are reduced to one.
    Null, empty and blank texts are never treated as duplicates of another document.
    """
    with overridden(spark, _SMALL_BATCH_CONF):
        return drop_near_duplicates(docs, MinHash(shingle_words=5), threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or duplicated.
    """
    return drop_contaminated(docs, find_leaks(docs, read_benchmark(spark, sf_dir)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and check that they decode to the original text.

    Returns one row per input row, including duplicates. A null text is treated as empty and has no tokens.
    The result is materialized before it is returned.
    """
    encoded = byte_bpe.round_trip(
        docs.select("doc_id", "text"), multilingual_tokenizer(), _WORD_CACHE_BYTES
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_bytes") == text_or_empty().cast("binary")).alias("round_trip"),
    )
    with overridden(spark, _SMALL_BATCH_CONF):
        return materialize(encoded)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_near_copies),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, encode_stage) = STAGES
    for name, stage in filter_stages:
        filtered, metrics = materialize_with_metrics(
            stage(spark, docs, sf_dir), rows=F.count("*")
        )
        _log.info("%s leaves %d documents", name, metrics["rows"])
        release(docs)
        docs = filtered
    encoded = encode_stage(spark, docs, sf_dir)
    release(docs)
    return encoded


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with the tables documents and benchmark")
    parser.add_argument("out", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    logging.basicConfig()
    _log.setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
