from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.llm.corpus import read_documents
from earshot.llm.plans import multilingual_tokenizer
from earshot.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    with_clashing_columns,
)


def sentence(seed: int, n_words: int = 80) -> str:
    """Generate synthetic words from a fixed syllable set so they resemble a single language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ta", "ke", "mi", "no", "su", "ra"], k=3))
        for _ in range(n_words)
    )


QUESTION = sentence(100, 20)
FOOTER = sentence(101, 10)
ROWS = [
    (1, f"{sentence(1)}\n{FOOTER}"),
    (2, f"{sentence(2)}\n{FOOTER}"),
    (3, f"{sentence(1)}\n{FOOTER}"),
    (4, f"{sentence(2)} tatata"),
    (5, f"{sentence(5)} {QUESTION}"),
    (6, "12345 !!!"),
    (7, None),
    (8, ""),
    (9, sentence(9)),
    (9, sentence(9)),
    (None, sentence(10, 50_000)),
]


def write_tables(spark, folder: str, rows: list[tuple]) -> None:
    lang = F.when(F.col("doc_id") != 2, "xx")
    docs = corpus(spark, rows).withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("bigint")}
    )
    with_clashing_columns(docs).withColumn("removed_runs", F.lit("mine")).write.parquet(
        f"{folder}/documents.parquet"
    )
    corpus(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_produces_expected_rows(spark, folder):
    write_tables(spark, folder, ROWS)
    docs = input_df = read_documents(spark, folder)
    expected_ids_by_stage = [
        [1, 2, 3, 4, 5, 9, 9, None],
        [1, 2, 4, 5, 9, 9, None],
        [1, 2, 5, 9, None],
        [1, 2, 9, None],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
        assert all(
            row.n_chars == len(row.text) and row.removed_runs == "mine" for row in rows
        )
        assert_clashing_columns_preserved(rows)

    encoded = {
        row.doc_id: row for row in corpus_pipeline.encode(spark, docs, folder).collect()
    }
    assert encoded[2].ids == multilingual_tokenizer().encode(sentence(2)).ids
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded.values()
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "decontamination"])
def test_downstream_stage_preserves_edge_case_rows(spark, folder, name):
    write_tables(spark, folder, EDGE_CASE_ROWS)
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, folder), folder
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) if name == "near_dedup" else EDGE_CASE_ROWS
    )
    assert_clashing_columns_preserved(actual)


def test_encodes_all_edge_case_rows(spark, folder):
    encoded = corpus_pipeline.encode(
        spark, with_clashing_columns(corpus(spark, EDGE_CASE_ROWS)), folder
    ).collect()
    actual = Counter((row.doc_id, row.n_tokens > 0, row.round_trip) for row in encoded)
    assert actual == Counter(
        (doc_id, bool(text), True) for doc_id, text in EDGE_CASE_ROWS
    )


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    docs = corpus(spark, ROWS[:8]).withColumn("lang", F.lit(None).cast("string"))
    actual = corpus_pipeline.filter_languages(spark, docs, folder).collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(ROWS[:5])


@pytest.mark.parametrize("rows, expected", [(ROWS[:8], [1, 2]), ([], [])])
def test_run_chains_all_stages(spark, folder, rows, expected):
    write_tables(spark, folder, rows)
    original_conf = spark.conf.getAll
    assert (
        sorted(row.doc_id for row in corpus_pipeline.run(spark, folder).collect())
        == expected
    )
    assert spark.conf.getAll == original_conf


def test_line_dedup_stage_adds_no_columns(spark, folder):
    assert corpus_pipeline.deduplicate_lines(
        spark, corpus(spark, ROWS[:2]), folder
    ).columns == ["doc_id", "text"]
