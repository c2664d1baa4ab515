"""Incremental secret scanning across all document versions, without rescanning identical content.

Each text is treated as a blob keyed by its SHA-256. A ledger records the matches, if any, for each pair
of blob and rule version. A scan appends the missing pairs and then joins the ledger to the input rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.folders import Folder
from earshot.functions.columns import evaluate_once
from earshot.llm.corpus import pack_documents, unpack_documents, text_or_empty
from earshot.operators.joins import attach, approx_semi_join
from earshot.workspace import materialize_with_metrics, release

_LEDGER_SCHEMA = "blob binary, versions array<string>, spans array<struct<version: string, start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost non-overlapping matches and drops those whose ``group`` is too short.

    The pattern must behave the same in Python's ASCII mode and in RE2, which prefilters the texts.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Match assignments to credential-like names, AWS access key IDs and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Also match PEM private key headers, JSON Web Tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    # Match and then discard a JWT header with no payload and signature, to avoid rescanning the same characters.
    Rule("web_token", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{8,})?", group=1),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+~!$&*=-]+@"),
)


def _content_hash() -> Column:
    return evaluate_once(F.unhex(F.sha2(text_or_empty(), 256)))


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the ``text`` of each ``blob`` with its pending rule ``versions`` and return ledger rows."""
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    spans_type = to_arrow_schema(schema).field("spans").type
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans_by_row = [[] for _ in range(len(batch))]
            row_indices = pc.list_parent_indices(batch["versions"])
            versions = batch["versions"].flatten()
            for version, rule in rules_by_version.items():
                pending = row_indices.filter(pc.equal(versions, version))
                candidates = pending.filter(
                    pc.match_substring_regex(batch["text"].take(pending), rule.pattern)
                )
                for row in candidates.to_pylist():
                    spans_by_row[row] += [
                        (version, *span)
                        for span in rule.spans(batch["text"][row].as_py())
                    ]
            yield batch.select(["blob", "versions"]).append_column(
                "spans", pa.array(spans_by_row, spans_type)
            )

    return pending_blobs.mapInArrow(scan_batches, schema)


class SecretLedger:
    """An append-only Parquet table of scan results in ``folder``. It stores only offsets, never the secrets.

    Each row is self-contained: a blob, the rule versions applied to it, and the spans they matched. An
    interrupted run therefore leaves a valid ledger, and duplicate rows from separate runs are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder).create()

    def entries(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def update(self, docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return the number scanned."""
        applied = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("versions")).alias("applied"))
        )
        current_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
        missing_versions = F.coalesce(
            F.array_except(current_versions, "applied"),
            F.array_distinct(current_versions),
        )
        blobs = (
            docs.select(_content_hash().alias("blob"))
            .distinct()
            .join(applied, "blob", "left")
        )
        pending = blobs.select("blob", missing_versions.alias("versions")).where(
            F.size("versions") > 0
        )
        pending, metrics = materialize_with_metrics(
            pending, pairs=F.sum(F.size("versions"))
        )
        if metrics["pairs"]:
            texts = approx_semi_join(
                docs.select(
                    _content_hash().alias("blob"), text_or_empty().alias("text")
                ),
                pending,
                "blob",
            )
            _scan_blobs(
                texts.dropDuplicates(["blob"]).join(pending, "blob"), rules
            ).write.mode("append").parquet(self._folder)
        release(pending)
        return metrics["pairs"] or 0

    def scan(self, docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
        """Update the ledger and add a ``findings`` array of (``kind``, ``start``, ``end``) structs to each row.

        Only ``text`` is required. Other columns, such as a path or revision, pass through, and duplicate
        rows all receive the findings. Each span covers the full match in code points, with an exclusive end.
        Spans are sorted by start, then by position in ``rules``. Clean, empty and null texts have no findings.
        An existing ``findings`` column is replaced, and empty input returns an empty DataFrame.
        """
        self.update(docs, rules)
        versions = F.lit([rule.version for rule in rules]).cast("array<string>")
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        rule_index = F.array_position(versions, F.col("version")).cast("int") - 1
        spans = (
            self.entries()
            .select("blob", F.inline("spans"))
            .withColumn("rule", rule_index)
            .where("rule >= 0")
        )
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda span: F.struct(kinds[span["rule"]], span["start"], span["end"]),
        )
        findings_by_blob = spans.groupBy("blob").agg(
            findings.cast(_FINDINGS_SCHEMA).alias("findings")
        )
        joined = attach(
            pack_documents(docs, blob=_content_hash()),
            findings_by_blob,
            ["blob"],
            "left",
        )
        return unpack_documents(
            joined, findings=F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
        )
