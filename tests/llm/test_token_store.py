from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from earshot.llm import plans
from earshot.llm.corpus import read_documents
from earshot.llm.perfect_hash import PerfectHashTable
from earshot.llm.token_store import TokenStore, write_token_store
from earshot.llm.word_encoder import tokenizer_file
from tests.building import session_with_viewfs
from tests.comparing import data_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    random_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(plans.WORD_VOCABULARY))


def encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, end_id: int = 2
) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 20_000])
def test_hash_is_minimal_and_perfect_and_rejects_unknown_keys(size):
    keys, unknown_keys = np.random.default_rng(size).integers(
        0, 2**64, (2, size, 2), np.uint64
    )
    layout = PerfectHashTable(size, np.dtype("<u4"))
    table = layout.build(keys, np.arange(size))
    assert len(table) == 12 * size + 4 * (size // 2 + 1)
    assert layout.find_all(table, keys)[1].tolist() == list(range(size))
    assert not layout.find_all(table, unknown_keys)[0].any()

    read_sizes = []

    def read_at(n_bytes: int, offset: int) -> bytes:
        read_sizes.append(n_bytes)
        return table[offset : offset + n_bytes]

    assert layout.find(read_at, keys[-1]) == size - 1 and read_sizes == [4, 12]
    assert layout.find(read_at, unknown_keys[0]) is None


def test_rows_are_stored_in_id_order_and_retrievable_by_key(spark, folder, tokenizer):
    rows = [*EDGE_CASE_ROWS, *random_documents(1, 60), (70, "word " * 100_000)]
    write_token_store(
        with_clashing_columns(corpus(spark, rows)),
        folder,
        tokenizer,
        2,
        shard_bytes=1,
        keys_per_table=5,
    )
    store = TokenStore.open(folder)
    result = store.read(store.keys(spark)).orderBy("start").collect()
    expected = Counter(
        (doc_id, encode_token_bytes(tokenizer, text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in result) == expected
    assert [row.doc_id for row in result] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in result] == list(
        accumulate((row.n_tokens for row in result[:-1]), initial=0)
    )

    raw_ids = np.concatenate(
        [np.fromfile(Path(folder, name), "<u2") for name in store.shard_files]
    )
    assert raw_ids.astype("<u4").tobytes() == b"".join(row.ids for row in result)
    for row in result:
        assert store.get(row.doc_id, row["copy"]).astype("<u4").tobytes() == row.ids
    assert store.get(12345) is None and store.get(904, copy=3) is None

    lookup_keys = spark.createDataFrame(
        [(3, 1), (3, 1), (41, 1), (12345, 1)], "doc_id bigint, copy bigint"
    )
    fetched = sorted(
        (row.doc_id, bytes(row.ids)) for row in store.read(lookup_keys).collect()
    )
    assert fetched == [
        (doc_id, encode_token_bytes(tokenizer, dict(rows)[doc_id]))
        for doc_id in (3, 3, 41)
    ]


def test_orphaned_files_are_ignored_and_completed_store_is_not_overwritten(
    spark, folder, tokenizer
):
    Path(folder, "shards").mkdir(parents=True)
    Path(folder, "shards", "lost.bin").write_bytes(b"half a shard")
    docs = spark.createDataFrame([("name", "some text")], "doc_id string, text string")
    store = write_token_store(docs, folder, tokenizer, end_id=70_000)
    assert store.get("name").tobytes() == encode_token_bytes(
        tokenizer, "some text", 70_000
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, folder, tokenizer, 2)


def test_empty_corpus_produces_empty_store(spark, folder, tokenizer):
    store = write_token_store(corpus(spark, []), folder, tokenizer, 2)
    assert store.read(store.keys(spark)).collect() == [] and store.get(1) is None


def test_stored_token_ids_query_reports_offsets_and_checksums(spark, tokenizer):
    data_dir = data_folder("sf0.001")
    offset = 0
    expected = []
    for doc in read_documents(spark, data_dir).orderBy("doc_id").collect():
        token_bytes = encode_token_bytes(tokenizer, doc.text)
        expected.append(
            (doc.doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert (
        sorted(map(tuple, plans.stored_token_ids(spark, data_dir).collect()))
        == expected
    )


def test_shards_and_manifest_are_written_to_session_default_filesystem(
    spark, tmp_path, tokenizer
):
    session = session_with_viewfs(spark, "/mounted-store", tmp_path)
    write_token_store(
        corpus(session, [(1, "one"), (2, "two words")]),
        "/mounted-store/tokens",
        tokenizer,
        2,
    )
    assert {entry.name for entry in (tmp_path / "tokens").glob("[!.]*")} == {
        "shards",
        "index",
        "keys",
        "manifest.json",
    }
    store = TokenStore.open("/mounted-store/tokens", session)
    assert sorted(
        row.n_tokens for row in store.read(store.keys(session)).collect()
    ) == [2, 3]
