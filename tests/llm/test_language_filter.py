"""Language filter tests. Apart from the sample documents, all language and junk texts are synthetic."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from earshot.llm.corpus import read_documents
from earshot.llm.language_filter import (
    keep_known_languages,
    fit_language_filter,
    find_rejected_documents,
)
from tests.comparing import data_folder
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def sample(spark):
    return read_documents(spark, data_folder("sf0.01")).select("doc_id", "text", "lang")


def make_han_documents(spark, n_docs: int):
    rng = random.Random(1)
    characters = [chr(0x4E00 + offset) for offset in range(3000)]
    texts = (
        "".join(rng.choices(characters, k=int(10 * 200 ** rng.random())))
        for _ in range(n_docs)
    )
    return corpus(spark, enumerate(texts, 10_000)).withColumn("lang", F.lit("zh"))


def test_keeps_large_character_set_language_alongside_alphabetic_languages(
    spark, sample
):
    for docs in (
        make_han_documents(spark, 300),
        make_han_documents(spark, 300).union(sample),
    ):
        assert (
            keep_known_languages(docs, fit_language_filter(docs))
            .filter("lang = 'zh'")
            .count()
            >= 297
        )


def test_keeps_all_documents_when_only_one_is_labelled(spark, sample):
    labelled = corpus(spark, [(-1, "one short text")]).withColumn("lang", F.lit("en"))
    docs = sample.withColumn("lang", F.lit(None).cast("string")).union(labelled)
    assert keep_known_languages(docs, fit_language_filter(docs)).count() == docs.count()


def test_drops_and_reports_junk_but_keeps_rare_language(spark, sample, caplog):
    rng = random.Random(2)
    noise = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=length))
        for length in (70, 600, 20_000)
    ]
    junk_docs = corpus(
        spark,
        enumerate([*noise, "совсем другой язык, совсем", "12 + 34", "", None], -7),
    )
    rare_lang_docs = corpus(
        spark, [(None, "καλή μέρα σε όλους τους φίλους")] * 2
    ).withColumn("lang", F.lit("el"))
    docs = with_clashing_columns(
        sample.union(rare_lang_docs).unionByName(junk_docs, True)
    ).withColumn("reason", F.lit("mine"))
    model = fit_language_filter(docs)
    rejected = find_rejected_documents(docs, model)
    accepted = keep_known_languages(docs, model).collect()
    assert to_multiset(rejected.filter("doc_id < 0").collect(), "reason") == {
        ("no_known_language",): 4,
        ("no_letters",): 3,
    }
    assert (
        len(accepted) >= 992
        and to_multiset(accepted, "lang", "reason")["el", "mine"] == 2
    )
    assert f"drops {1009 - len(accepted)} of 1009 documents" in caplog.text
    assert_clashing_columns_preserved(accepted)
    assert keep_known_languages(docs.filter("doc_id = -99"), model).isEmpty()
