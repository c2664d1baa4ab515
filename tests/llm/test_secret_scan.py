"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from earshot.llm import plans
from earshot.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule, SecretLedger
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    corpus,
    with_clashing_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123abcd" * 4


def base_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_base_rule_spans_using_code_point_offsets(spark, folder):
    rng = random.Random(1)
    fragments = [
        "Token=",
        "API_KEY' : '",
        "paſſword=",
        "short",
        "AKIA",
        "ABCDEFGHIJK",
        "0" * 31,
        "f",
        " ",
        "🙂",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "token=token:abcdefgh"),
        (301, "é " * 1_000_000 + HEX_KEY),
        *[(None, HEX_KEY)] * 2,
    ]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = base_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized,
        )

    actual = plans.secret_findings(spark, folder).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, folder):
    def make_history_df(*versions: tuple[str, int, str]):
        return spark.createDataFrame(versions, "path string, revision int, text string")

    initial_rows = [
        ("a.cfg", 1, ACCESS_KEY),
        ("a.cfg", 2, "pin 1234"),
        ("copy.cfg", 1, ACCESS_KEY),
    ]
    all_rows = [*initial_rows, ("moved.cfg", 1, ACCESS_KEY), ("b.cfg", 1, "pin 123456")]
    assert (
        SecretLedger(spark, folder).update(make_history_df(*initial_rows), BASE_RULES)
        == 2 * 3
    )
    ledger = SecretLedger(spark, folder)
    assert ledger.update(make_history_df(*initial_rows), BASE_RULES) == 0
    assert ledger.update(make_history_df(*all_rows), BASE_RULES) == 1 * 3
    assert (
        ledger.update(
            make_history_df(*all_rows), [*BASE_RULES, Rule("pin", r"pin \d+")]
        )
        == 3 * 1
    )

    stricter_rules = [*BASE_RULES, Rule("pin", r"pin \d+", min_length=10)]
    scanned_rows = ledger.scan(make_history_df(*all_rows), stricter_rules).collect()
    actual = {
        (row.path, row.revision): list(map(tuple, row.findings)) for row in scanned_rows
    }
    access_key_findings = dict.fromkeys(
        [("a.cfg", 1), ("copy.cfg", 1), ("moved.cfg", 1)], [("access", 0, 20)]
    )
    assert actual == access_key_findings | {
        ("a.cfg", 2): [],
        ("b.cfg", 1): [("pin", 0, 10)],
    }


def test_detects_additional_secret_types_and_ignores_duplicate_ledger_rows(
    spark, folder
):
    texts = [
        "-----BEGIN MADE UP PRIVATE KEY-----",
        "eyJmadeup00.eyJmadeup00.madeup00",
        "ftp://me:madeup@example.com",
    ]
    docs = with_clashing_columns(corpus(spark, enumerate(texts)))
    ledger = SecretLedger(spark, folder)
    assert ledger.scan(docs.limit(0)).collect() == []
    ledger.update(docs)
    ledger.entries().write.mode("append").parquet(folder)
    actual = ledger.scan(docs).orderBy("doc_id").collect()
    assert [[span.kind for span in row.findings] for row in actual] == [
        ["private_key"],
        ["web_token"],
        ["url_password"],
    ]
    assert_clashing_columns_preserved(actual)


def test_web_token_rule_matches_long_token_without_rescanning_partial_matches():
    rule = next(rule for rule in DEFAULT_RULES if rule.kind == "web_token")
    partial_matches = "eyJmadeup00-" * 200_000
    token = f"eyJ{'madeup00' * 9000}.eyJmadeup00.madeup00"
    assert rule.spans(f"{partial_matches} {token}") == [
        (len(partial_matches) + 1, len(partial_matches) + 1 + len(token))
    ]
