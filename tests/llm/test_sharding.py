from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
import xxhash

from earshot.llm import plans
from earshot.llm.sharding import shard_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    physical_plan,
    random_documents,
    with_clashing_columns,
)


def document_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def shard_sizes(rows: list, num_shards: int) -> list[int]:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [
        sum(document_bytes(row.text) for row in shard_rows)
        for shard_rows in rows_by_shard
    ]


def test_shards_are_balanced_preserve_rows_and_keep_duplicate_texts_adjacent(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *random_documents(1, 3000),
        *((5000 + i, "a small group " * 9) for i in range(60)),
    ]
    docs = with_clashing_columns(corpus(spark, rows))
    result = shard_documents(docs, 5).collect()
    assert to_multiset(result, "doc_id", "text") == Counter(rows)
    sizes = shard_sizes(result, 5)
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.01)
    texts = [
        row.text or "" for row in sorted(result, key=lambda row: (row.shard, row.slot))
    ]
    assert len(list(groupby(texts))) == len(set(texts))
    assert_clashing_columns_preserved(result)
    repartitioned = shard_documents(docs.repartition(7), 5).collect()
    assert to_multiset(repartitioned, "doc_id", "shard", "slot") == to_multiset(
        result, "doc_id", "shard", "slot"
    )


def compute_sort_key(doc_id: int, text: str) -> int:
    id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
    text_hash = xxhash.xxh64_intdigest(text.encode(), 42)
    return (text_hash >> 20 << 20 | id_hash % 2**20) ^ 2**63


@pytest.mark.parametrize("copies", [2, 75, 110])
def test_shard_boundaries_match_sort_key_quantiles_regardless_of_duplicates(
    spark, copies
):
    rows = [
        *random_documents(4, 2000),
        *((5000 + i, f"group {i % 9} " * 30) for i in range(9 * copies)),
    ]
    result = sorted(
        shard_documents(corpus(spark, rows), 8).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [(row.doc_id, row.text) for row in result] == sorted(
        rows, key=lambda row: compute_sort_key(*row)
    )
    target_size = sum(document_bytes(text) for _, text in rows) / 8
    assert list(accumulate(shard_sizes(result, 8))) == pytest.approx(
        [target_size * n for n in range(1, 9)], abs=target_size / 200
    )


def test_skewed_duplicate_group_is_split_across_shards(spark):
    rows = [
        *random_documents(2, 4000),
        *((10_000 + i, "copy " * 46) for i in range(2000)),
    ]
    sizes = shard_sizes(shard_documents(corpus(spark, rows), 8).collect(), 8)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)


def test_handles_oversized_document_and_more_shards_than_documents(spark):
    rows = [(1, "x" * 3_000_000), (2, "small"), (3, None)]
    assert (
        sum(shard_sizes(shard_documents(corpus(spark, rows), 8).collect(), 8))
        == 3_000_008
    )


def test_texts_are_shuffled_once(spark, folder):
    corpus(spark, random_documents(3, 50)).write.parquet(folder)
    assert (
        physical_plan(shard_documents(spark.read.parquet(folder), 2)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_balanced_shards_query_reports_sizes_and_checksums(spark, folder, rows):
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = plans.balanced_shards(spark, folder).collect()
    expected = (
        (doc_id, document_bytes(text), zlib.crc32((text or "").encode()), "bytes", None)
        for doc_id, text in rows
    )
    assert to_multiset(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(expected)
