"""Predefined queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earshot.llm import byte_bpe
from earshot.llm.corpus import in_fold, read_benchmark, read_documents, text_or_empty
from earshot.llm.decontamination import find_leaks, flag_contaminated
from earshot.llm.exact_dedup import DigestIndex, estimate_bucket_count
from earshot.llm.language_id import identify_language, fit_language_profiles
from earshot.llm.lexical_search import LexicalIndex
from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.lm_scoring import score_documents
from earshot.llm.main_text import extract_main_text
from earshot.llm.minhash import MinHash
from earshot.llm.near_dedup import group_near_duplicates
from earshot.llm.secret_scan import BASE_RULES, SecretLedger
from earshot.llm.sharding import document_size, shard_documents, write_shards
from earshot.llm.token_store import TokenStore, write_token_store
from earshot.llm.word_encoder import tokenizer_file
from earshot.operators.batches import split_into_batches
from earshot.sources.tables import read_table
from earshot.workspace import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NUM_DELIVERIES = 3


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer."""
    return byte_bpe.tokenizer_from_ranks(
        byte_bpe.read_ranks(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 75% of the documents, with the rest held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    predictions = identify_language(
        docs.drop("lang"), fit_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, read each back through the index, and return its offset and checksum."""
    store_path = new_scratch_path(spark, "token-store")
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
    write_token_store(_read_texts(spark, data_dir), store_path, tokenizer, end_id=2)
    store = TokenStore.open(store_path, spark)
    return store.read(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and the decoded bytes."""
    return byte_bpe.round_trip(
        _read_texts(spark, data_dir), multilingual_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards of similar byte size, and return each document's shard and slot."""
    sharded_docs = write_shards(
        shard_documents(_read_texts(spark, data_dir), shards=8),
        new_scratch_path(spark, "shards"),
    )
    return sharded_docs.select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and count the removed runs and lines."""
    n_lines = F.aggregate(
        "removed_runs",
        F.lit(0).cast("bigint"),
        lambda acc, run: acc + run["end"] - run["start"],
    )
    n_runs = F.size("removed_runs").cast("bigint")
    deduplicated = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "text",
        n_runs.alias("n_removed_runs"),
        n_lines.alias("n_removed_lines"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the documents to a digest index in batches by ascending ID, and report which row is kept for each text."""
    docs = _read_texts(spark, data_dir)
    index = DigestIndex(
        spark,
        new_scratch_path(spark, "digest-index"),
        estimate_bucket_count(spark, docs.count()),
    )
    for batch_index, batch in enumerate(
        split_into_batches(docs, "doc_id", NUM_DELIVERIES)
    ):
        index.add(batch, f"delivery {batch_index}")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return index.verdicts().select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    groups = group_near_duplicates(
        _read_texts(spark, data_dir), MinHash(shingle_words=4), threshold=0.8
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id AS kept"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets in batches, and return each document's spans plus counts and a digest of base rule matches."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = _read_texts(spark, data_dir)
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    # Load all but the last batch, so the full-table scan only has to process that batch's new texts.
    for batch in split_into_batches(docs, "doc_id", NUM_DELIVERIES)[:-1]:
        ledger.update(batch)
    return ledger.scan(docs).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report each document's closest match."""
    docs = _read_texts(spark, data_dir)
    return flag_contaminated(
        docs, find_leaks(docs, read_benchmark(spark, data_dir))
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the documents, with the rest held out."""
    return score_documents(
        _read_texts(spark, data_dir).withColumn("held_out", in_fold(2, 7)),
        ~F.col("held_out"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages", spread=True))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents and return the top 10 matches for each benchmark item."""
    index = LexicalIndex.build(
        _read_texts(spark, data_dir), new_scratch_path(spark, "lexical-index")
    )
    return index.search(read_benchmark(spark, data_dir), k=10)
