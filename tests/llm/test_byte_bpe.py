from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import byte_bpe, plans
from earshot.llm.word_encoder import WordEncoder, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    random_documents,
    with_clashing_columns,
)

TRICKY_TEXTS = st.lists(
    st.text(" \n\t\r\x0b\x1c\x85\xa0 　'stlLé́日1.,🙂", max_size=14) | st.text(),
    max_size=5,
)


@pytest.fixture(scope="module")
def tokenizer():
    return plans.multilingual_tokenizer()


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_file(plans.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def by_rank():
    ranks = byte_bpe.read_ranks(tokenizer_file(plans.BYTE_VOCABULARY))
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(max_examples=400, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, word_tokenizer, by_rank, texts
):
    column = pa.array(texts, pa.string())
    assert WordEncoder(tokenizer).encode(column).to_pylist() == list(
        map(by_rank.encode_ordinary, texts)
    )
    expected = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert WordEncoder(word_tokenizer).encode(column).to_pylist() == expected


def test_merges_match_tiktoken_across_vocabulary(tokenizer, by_rank):
    tokens = [token.decode(errors="ignore") for token in by_rank.token_byte_values()]
    texts = [
        first + second.strip()
        for first, second in zip(tokens, reversed(tokens), strict=True)
    ]
    assert WordEncoder(tokenizer).encode(pa.array(texts)).to_pylist() == list(
        map(by_rank.encode_ordinary, texts)
    )


def test_full_cache_does_not_affect_encoding(tokenizer, by_rank):
    encoder = WordEncoder(tokenizer, memory_bytes=2000)
    for _, text in random_documents(1, 30, vocabulary=200):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            by_rank.encode_ordinary(text)
        ]


def test_ids_offsets_and_round_trip(spark, tokenizer, by_rank):
    rows = [*EDGE_CASE_ROWS, *random_documents(2, 10), (50, "é" * 20_000)]
    encoded = byte_bpe.encode(with_clashing_columns(corpus(spark, rows)), tokenizer)
    actual = byte_bpe.decode(encoded, tokenizer).collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(rows)
    for row in actual:
        text = row.text or ""
        assert row.ids == by_rank.encode_ordinary(text)
        assert (
            list(zip(row.starts, row.ends, strict=True))
            == tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes) == (text, text.encode())
    assert_clashing_columns_preserved(actual)
    assert (
        byte_bpe.decode(
            byte_bpe.encode(corpus(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, tokenizer, by_rank
):
    ids = by_rank.encode_ordinary("a𐍈")
    ids_df = spark.createDataFrame(
        enumerate([ids, ids[:-1], None, [None, -3, 10**6]]), "n int, ids array<int>"
    )
    decoded = byte_bpe.decode(ids_df, tokenizer).orderBy("n").collect()
    assert [row.decoded_text for row in decoded] == ["a𐍈", "a�", "", "�" * 3]
    assert decoded[1].decoded_bytes == by_rank.decode_bytes(ids[:-1])


def test_query_hashes_ids_and_bytes_of_full_texts(spark, folder, by_rank):
    rows = [*EDGE_CASE_ROWS, (1, "A very long text, über 3 MB. " * 110_000)]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")

    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = by_rank.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    actual = plans.byte_bpe_round_trip(spark, folder).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )
