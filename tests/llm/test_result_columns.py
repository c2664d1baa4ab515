"""An output column overwrites an input column of the same name, regardless of type, and keeps its position."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.llm import byte_bpe
from earshot.llm.decontamination import find_leaks, flag_contaminated
from earshot.llm.language_id import LanguageProfiles, identify_language
from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.lm_scoring import score_documents
from earshot.llm.plans import multilingual_tokenizer
from earshot.llm.secret_scan import SecretLedger
from earshot.llm.sharding import shard_documents
from tests.llm.corpora import corpus

OPERATORS = {
    "lang_pred": lambda docs, _: identify_language(docs, LanguageProfiles({}, 10)),
    "ids": lambda docs, _: byte_bpe.encode(docs, multilingual_tokenizer()),
    "shard": lambda docs, _: shard_documents(docs, 2),
    "removed_runs": lambda docs, _: remove_repeated_lines(docs),
    "findings": lambda docs, folder: SecretLedger(docs.sparkSession, folder).scan(docs),
    "item_id": lambda docs, _: flag_contaminated(
        docs, find_leaks(docs, docs.selectExpr("7L AS item_id", "text"))
    ),
    "score": lambda docs, _: score_documents(docs, F.lit(True), order=1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_column_overwrites_input_column_with_same_name(spark, folder, name):
    docs = corpus(spark, [(1, "some words")]).select(F.lit("mine").alias(name), "*")
    result_df = OPERATORS[name](docs, folder)
    assert result_df.columns[0] == name and result_df.columns.count(name) == 1
    assert result_df.first()[name] not in ("mine", None)
