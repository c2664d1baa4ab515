"""Ranked retrieval with integer BM25 over a term-document matrix stored as K2-treaps.

The matrix is partitioned by document into blocks of a few megabytes of text, each with its own
treap. Indexing therefore needs no shuffle, and common terms do not become hot keys. Each value is a
term's impact in a document. Term weights depend on the whole corpus and are applied at query time.
Query items are broadcast to the blocks, so searching does not shuffle the index either.

Within a block, each term is allocated roughly as many rows as its document frequency and uses only
the first. Frequent terms thus get dedicated cells, which keeps bounds tight, while rare terms share cells.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.folders import Folder
from earshot.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_to_bytes,
    get_lengths,
    run_starts,
    slice_by_size,
)
from earshot.llm.corpus import text_or_empty
from earshot.llm.k2_treap import NO_HITS, Hits, K2Treap, Queries, top_k_hits
from earshot.operators.joins import BROADCAST_BYTES, attach, semi_join
from earshot.operators.ordering import top_k
from earshot.workspace import materialize, materialize_with_metrics, new_scratch_path

# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLANK = ord(" ")
# Translation table that lowercases term bytes and maps all other bytes to a space.
_FOLDED = np.array(
    [
        bytes([byte]).lower()[0] if re.match(TERM, chr(byte)) else _BLANK
        for byte in range(256)
    ],
    np.uint8,
)

_TOTALS_FILE = "totals.json"
# Per-document overhead counted toward block size, so many short documents cannot create an oversized block.
_BYTES_PER_DOCUMENT = 64
_POSTINGS_AT_ONCE = 1 << 19
# Rows are megabytes wide, so Parquet must check page and row group sizes after every row.
_WIDE_ROWS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class BM25Params:
    """Fixed-point BM25 parameters: k1 in tenths and b in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalization factors: 100 for an average-length document, higher for longer ones."""
        b = self.b_percent
        return np.array(
            [
                100 - b + b * length * n_documents // n_terms
                for length in lengths.tolist()
            ],
            np.int64,
        )

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency saturation, in millionths."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def _case_fold_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    return np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8), offsets


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count documents with at least one term and total term occurrences, without materializing the tokens."""
    for batch in batches:
        for chunk in slice_by_size(get_lengths(batch["text"])):
            data, offsets = _case_fold_bytes(batch["text"][chunk])
            in_term = data != _BLANK
            prev_in_term = np.concatenate([[False], in_term])
            prev_in_term[offsets] = False
            lengths = np.diff(
                np.searchsorted(np.flatnonzero(in_term & ~prev_in_term[:-1]), offsets)
            )
            yield pa.record_batch(
                {"n_documents": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
            )


def _postings(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term id, document index and term frequency."""
    tokens = pc.ascii_split_whitespace(
        to_binary_array(*_case_fold_bytes(texts)).view(pa.string())
    )
    is_term = get_lengths(tokens.flatten()) > 0
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).to_numpy()[is_term]
    pairs = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices)
    starts = run_starts(pairs)
    return (
        encoded.dictionary,
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _assign_term_rows(frequencies: np.ndarray) -> np.ndarray:
    """Assign each term a row, given descending document frequencies. Power-of-two band sizes keep bands aligned."""
    return lengths_to_offsets(1 << np.frexp(frequencies)[1].astype(np.int64) - 1)[:-1]


def _index_block(
    docs: pa.RecordBatch, scoring: BM25Params, totals: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the block's index record, unless it has no terms. Matrix columns are documents sorted by id."""
    docs = docs.sort_by("doc_id")
    terms, term_ids, columns, term_freqs = _postings(docs["text"])
    if not len(terms):
        return
    lengths = np.bincount(columns, term_freqs).astype(np.int64)
    doc_freqs = np.bincount(term_ids).astype(np.int32)
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    rows = np.empty(len(terms), np.int64)
    rows[by_frequency] = _assign_term_rows(doc_freqs[by_frequency])
    impacts = scoring.impacts(
        term_freqs, scoring.length_factors(lengths, **totals)[columns]
    )
    lists = {
        "doc_ids": docs["doc_id"],
        "terms": terms.take(by_frequency),
        "frequencies": doc_freqs[by_frequency],
    }
    block = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in lists.items()
    }
    yield pa.record_batch(
        block | {"treap": [K2Treap.build(rows[term_ids], columns, impacts).to_bytes()]}
    )


def _group_batches_by_size(
    sizes: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[tuple[int, int]]:
    """Group sorted (batch id, size) pairs into inclusive id ranges of at most ``max_bytes`` or a single batch."""
    first = last = group_bytes = 0
    for batch_id, size in sizes:
        if group_bytes and group_bytes + size > max_bytes:
            yield first, last
            first, group_bytes = batch_id, 0
        last, group_bytes = batch_id, group_bytes + size
    yield first, last


class _BatchSearch:
    """Per-task search state for a query batch. Hits from earlier blocks raise the pruning thresholds for later ones."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._floors = np.ones(n_items, np.int64)
        self._best = NO_HITS

    def in_block(self, block: pa.RecordBatch, weighted_terms: pa.ListArray) -> Hits:
        treap = K2Treap.from_bytes(block["treap"][0].as_buffer())
        doc_freqs = block["frequencies"].flatten().to_numpy()
        terms, weights = weighted_terms.flatten().flatten()
        term_ids = pc.index_in(terms, block["terms"].flatten()).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        query_ids = pc.list_parent_indices(weighted_terms).to_numpy()[matched]
        term_ids = term_ids[matched]
        queries = Queries(
            query_ids,
            _assign_term_rows(doc_freqs)[term_ids],
            weights.to_numpy()[matched],
        )
        hits = [NO_HITS]
        for chunk in slice_by_size(
            np.bincount(query_ids, doc_freqs[term_ids]).astype(np.int64),
            _POSTINGS_AT_ONCE,
        ):
            entries = slice(*np.searchsorted(query_ids, [chunk.start, chunk.stop]))
            hits.append(
                treap.top_columns(
                    Queries(*(column[entries] for column in queries)),
                    self._k,
                    self._floors,
                )
            )
        self._best = top_k_hits([self._best, *hits], self._k, self._floors)
        return top_k_hits(hits, self._k, self._floors)


class LexicalIndex:
    """A BM25 index persisted in ``folder``, searchable from any Spark session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.n_documents = json.loads(Folder(spark, folder).read_text(_TOTALS_FILE))[
            "n_documents"
        ]
        self._blocks = spark.read.parquet(f"{folder}/blocks")

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        scoring: BM25Params = BM25Params(),
        block_bytes: int = 8 << 20,
    ) -> LexicalIndex:
        """Index all terms of every document into a new folder. ``block_bytes`` does not affect results.

        Each row is a separate document, even if its id is null or duplicated. Documents with null text
        or no terms are excluded from corpus statistics and search results. Other columns are ignored.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        counts = texts.select("text").mapInArrow(
            _count_terms, "n_documents bigint, n_terms bigint"
        )
        totals = (
            counts.agg(*(F.sum(name).alias(name) for name in counts.columns))
            .fillna(0)
            .first()
            .asDict()
        )

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_size(
                    get_lengths(batch["text"]) + _BYTES_PER_DOCUMENT, block_bytes
                ):
                    yield from _index_block(batch[chunk], scoring, totals)

        id_type = docs.schema["doc_id"].dataType.simpleString()
        blocks = texts.mapInArrow(
            index_partition,
            f"doc_ids array<{id_type}>, terms array<string>, frequencies array<int>, treap binary",
        )
        blocks.write.options(**_WIDE_ROWS).parquet(f"{folder}/blocks")
        Folder(docs.sparkSession, folder).publish_text(_TOTALS_FILE, json.dumps(totals))
        return cls(docs.sparkSession, folder)

    def term_weights(self, query_terms: DataFrame) -> DataFrame:
        """Return the ``weight`` (inverse document frequency, in thousandths) of each indexed query ``term``."""
        block_terms = self._blocks.select(
            F.inline(F.arrays_zip("terms", "frequencies")).alias("term", "frequency")
        )
        weight = F.floor(
            1000 * F.log((2 * self.n_documents + 2) / (2 * F.sum("frequency") + 1))
        )
        return (
            semi_join(block_terms, query_terms, "term")
            .groupBy("term")
            .agg(weight.alias("weight"))
        )

    def _batches(self, items: DataFrame, batch_bytes: int) -> DataFrame:
        """Materialize one row per query ``batch``, with its ``items``, their weighted terms and size in ``bytes``."""
        lowercased = F.translate(
            text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
        terms = F.regexp_extract_all(lowercased, F.lit(TERM), 0)
        query_terms = items.select("item_id", F.explode(terms).alias("term")).distinct()
        n_bytes = F.sum(F.octet_length(F.concat_ws("", "term", "item_id")) + 32)
        weighted, metrics = materialize_with_metrics(
            attach(
                query_terms,
                self.term_weights(query_terms).filter("weight > 0"),
                ["term"],
            ),
            bytes=F.coalesce(n_bytes, F.lit(1)),
        )
        per_item = weighted.groupBy("item_id").agg(
            F.collect_list(F.struct("term", "weight")).alias("weighted"),
            n_bytes.alias("bytes"),
        )
        batch_id = F.pmod(
            F.xxhash64("item_id"), math.ceil(metrics["bytes"] / batch_bytes)
        ).alias("batch")
        batch_items = F.collect_list(F.struct("item_id", "weighted")).alias("items")
        return materialize(
            per_item.groupBy(batch_id).agg(batch_items, F.sum("bytes").alias("bytes"))
        )

    def _passes(self, batches: DataFrame) -> Iterator[DataFrame]:
        """Yield the cross product of blocks and batches, split into index scans that fit the broadcast limit."""
        for first, last in _group_batches_by_size(
            sorted(batches.select("batch", "bytes").collect()), BROADCAST_BYTES
        ):
            replicated_blocks = self._blocks.withColumn(
                "batch", F.explode(F.sequence(F.lit(first), F.lit(last)))
            )
            yield replicated_blocks.join(
                F.broadcast(batches.filter(F.col("batch").between(first, last))),
                "batch",
            )

    def search(
        self, items: DataFrame, k: int = 10, batch_bytes: int = 4 << 20
    ) -> DataFrame:
        """Return the top ``k`` documents for each item's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        The score is the sum of weight times impact over the item's distinct terms and must be positive.
        Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last. Rows with the same
        ``item_id``, including null, are merged into one query. An item without terms or an empty index
        produces no hits. Other columns are ignored, and ``batch_bytes`` does not affect results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searches: dict[int, _BatchSearch] = {}
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                item_ids, weighted_terms = block["items"].flatten().flatten()
                batch_search = searches.setdefault(
                    block["batch"][0].as_py(), _BatchSearch(len(item_ids), k)
                )
                hits = batch_search.in_block(block, weighted_terms)
                doc_ids = block["doc_ids"].flatten().take(hits.column)
                yield pa.record_batch(
                    {
                        "item_id": item_ids.take(hits.query),
                        "doc_id": doc_ids,
                        "score": hits.score,
                    }
                )

        item_type = items.schema["item_id"].dataType
        id_type = self._blocks.schema["doc_ids"].dataType.elementType
        schema = f"item_id {item_type.simpleString()}, doc_id {id_type.simpleString()}, score bigint"
        results_path = new_scratch_path(items.sparkSession, "rankings")
        for block_batch_pairs in self._passes(self._batches(items, batch_bytes)):
            candidates = block_batch_pairs.mapInArrow(search_partition, schema)
            top_hits = top_k(
                candidates,
                ["item_id"],
                [F.desc("score"), F.asc_nulls_last("doc_id")],
                k,
            )
            top_hits.write.mode("append").parquet(results_path)
        return (
            items.sparkSession.read.schema(top_hits.schema)
            .parquet(results_path)
            .select("item_id", "rank", "doc_id", "score")
        )
