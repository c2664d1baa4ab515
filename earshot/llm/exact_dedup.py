"""Incremental exact deduplication of document batches (deliveries) against a persistent digest index.

The index consists of a few sorted runs: Parquet tables bucketed by digest, with one sorted file per
bucket. Each delivery is anti-joined with them bucket by bucket, without shuffling or re-sorting the
index, and its new digests are appended as a new run. Directory layout:

- ``deliveries/<number>-<name hash>/``: the ``run`` a delivery added, and all its candidate rows (``claims``);
- ``merged/<number>/``: one compacted run that supersedes those of all deliveries up to that number.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.folders import Folder
from earshot.llm.corpus import pack_documents, unpack_documents, text_or_empty
from earshot.operators.joins import attach
from earshot.session import overridden, get_parallelism

_BUCKETS_FILE = "buckets"
_TEXTS_PER_BUCKET = 4_000_000
_ENTRY_SCHEMA = "digest binary, keep_id bigint, delivery string, row bigint"
_CANDIDATE_SCHEMA = "digest binary, doc_id bigint, delivery string, row bigint"
# Without this setting, a bucketed scan does not report its sort order to the planner.
_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_NON_CANONICAL_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest() -> Column:
    """Return the SHA-256 digest of the text after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _NON_CANONICAL_WHITESPACE, " "), 256)
    )


def estimate_bucket_count(spark: SparkSession, n_texts: int) -> int:
    """Estimate the bucket count for an index expected to grow to ``n_texts`` texts."""
    return max(math.ceil(n_texts / _TEXTS_PER_BUCKET), get_parallelism(spark))


class DigestIndex:
    """Persistent index of every text ``digest`` seen so far, with the retained row's ``keep_id`` and ``delivery``.

    ``buckets`` is fixed when the index is created. Runs are compacted once there are ``max_runs``. Any
    session can reopen the index, but concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        max_runs: int = 8,
    ):
        root = Folder(spark, folder)
        if not root.holds(_BUCKETS_FILE):
            root.publish_text(_BUCKETS_FILE, str(buckets or get_parallelism(spark)))
        self._spark = spark
        self._folder = root.create()
        self._max_runs = max_runs
        self._buckets = int(root.read_text(_BUCKETS_FILE))
        self._deliveries, self._merged = (
            Folder(spark, f"{self._folder}/{name}") for name in ("deliveries", "merged")
        )

    def _runs(self) -> list[str]:
        compacted = self._merged.names()[-1:]
        uncompacted = self._deliveries.names()[int(compacted[0]) if compacted else 0 :]
        return [f"merged/{number}" for number in compacted] + [
            f"deliveries/{name}/run" for name in uncompacted
        ]

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{path}" for path in paths)
        )
        return df if paths else df.limit(0)

    @contextmanager
    def _catalogued(self, location: str) -> Iterator[str]:
        """Temporarily register a run as an external table, since Spark reads bucketing metadata only from the catalog."""
        table = f"digest_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _write_run(self, bucketed_entries: DataFrame, location: str) -> None:
        with self._catalogued(Folder(self._spark, location).create()) as table:
            bucketed_entries.write.insertInto(table)

    @contextmanager
    def unseen(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows with a new ``digest``, using a sort-merge anti-join per run. Valid only inside the context."""
        with ExitStack() as stack, overridden(self._spark, _SORTED_SCAN_CONF):
            for run in self._runs():
                table = stack.enter_context(self._catalogued(f"{self._folder}/{run}"))
                df = df.join(
                    self._spark.table(table).hint("merge"), "digest", "left_anti"
                )
            yield df

    def entries(self) -> DataFrame:
        return self._read(_ENTRY_SCHEMA, self._runs())

    def _write_delivery(self, docs: DataFrame, delivery: str, location: str) -> None:
        row_key_cols = F.lit(delivery).alias(
            "delivery"
        ), F.monotonically_increasing_id().alias("row")
        candidates = docs.select(
            text_digest().alias("digest"), F.col("doc_id").cast("bigint"), *row_key_cols
        )
        candidates.write.parquet(f"{location}/claims")
        canonical_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias(
            "best"
        )
        deduplicated = (
            self._spark.read.schema(_CANDIDATE_SCHEMA)
            .parquet(f"{location}/claims")
            .groupBy("digest")
            .agg(canonical_row)
        )
        with self.unseen(
            deduplicated.repartition(self._buckets, "digest")
        ) as new_entries:
            self._write_run(
                new_entries.select(
                    "digest", "best.doc_id", F.lit(delivery), "best.row"
                ),
                f"{location}/run",
            )

    def add(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index a named delivery's new texts in one pass over the index and return their entries.

        Among duplicates, the row from the earliest delivery is retained, then the smallest id, nulls last.
        Null and empty texts are equal, other columns are ignored, and empty input adds nothing. The write
        is atomic and idempotent: re-adding a delivery under the same name returns the same entries.
        """
        name_hash = hashlib.sha256(delivery.encode()).hexdigest()[:32]
        existing = self._deliveries.names()
        name = next(
            (name for name in existing if name.endswith(name_hash)),
            f"{len(existing) + 1:08d}-{name_hash}",
        )
        if name not in existing:
            if len(self._runs()) >= max(self._max_runs, 2):
                all_entries = self.entries().repartition(self._buckets, "digest")
                self._merged.publish_folder(
                    f"{len(existing):08d}",
                    lambda staging_dir: self._write_run(all_entries, staging_dir),
                )
            self._deliveries.publish_folder(
                name,
                lambda staging_dir: self._write_delivery(docs, delivery, staging_dir),
            )
        return self._read(_ENTRY_SCHEMA, [f"deliveries/{name}/run"])

    def verdicts(self) -> DataFrame:
        """Return ``delivery``, ``doc_id``, ``digest`` and the retained ``keep_id`` for every row of every delivery.

        ``kept`` is true for exactly one row per text, even among identical rows, and ``group_size``
        is the number of rows with that text across all deliveries.
        """
        candidates = self._read(
            _CANDIDATE_SCHEMA,
            [f"deliveries/{name}/claims" for name in self._deliveries.names()],
        )
        row_key = F.struct("delivery", "row")
        group_sizes = candidates.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = (
            self.entries()
            .select("digest", "keep_id", row_key.alias("winner"))
            .join(group_sizes, "digest")
        )
        is_retained = (row_key == F.col("winner")).alias("kept")
        return attach(candidates, groups, ["digest"]).select(
            "delivery", "doc_id", "digest", "keep_id", is_retained, "group_size"
        )


def select_deduplicated_documents(docs: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Select one row of a delivery, with all its columns, for each entry returned by ``DigestIndex.add``."""
    retained_keys = new_entries.select("digest", F.col("keep_id").alias("doc_id"))
    candidates = pack_documents(docs, digest=text_digest(), doc_id=F.col("doc_id"))
    return unpack_documents(
        attach(candidates, retained_keys, ["digest", "doc_id"]).dropDuplicates(
            ["digest"]
        )
    )
