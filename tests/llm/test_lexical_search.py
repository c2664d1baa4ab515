from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from earshot.llm import lexical_search
from earshot.llm.k2_treap import K2Treap, Queries
from earshot.llm.lexical_search import LexicalIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    physical_plan,
    random_documents,
    with_clashing_columns,
)


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    term_freqs = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(terms(text)))
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    terms_by_item = defaultdict(set)
    results = Counter()
    weights = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))
    for item_id, query_terms in terms_by_item.items():
        scored = []
        for doc_id, counts in term_freqs:
            length_norm = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(
                weights[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * length_norm))
                for t in query_terms & counts.keys()
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        results.update(
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    ("n_rows", "n_columns", "greatest"),
    [(1, 1, 5), (3, 200, 2), (300, 7, 9), (64, 64, 10**6)],
)
def test_treap_top_columns_match_dense_matrix_product(n_rows, n_columns, greatest):
    rng = np.random.default_rng(n_rows)
    matrix = rng.integers(1, greatest + 1, (n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < 0.3
    )
    matrix[0, 0] = 1
    treap = K2Treap.from_bytes(
        K2Treap.build(*matrix.nonzero(), matrix[matrix > 0]).to_bytes()
    )
    assert (
        len(treap.drops) == np.count_nonzero(matrix)
        and treap.drops[0] == matrix.max()
        and treap.drops.min() >= 0
    )
    weights = (
        rng.integers(1, 9, (20, n_rows))
        * (rng.random((20, n_rows)) < 0.4)
        * matrix.any(axis=1)
    )
    hits = treap.top_columns(
        Queries(*weights.nonzero(), weights[weights > 0]), 5, np.ones(20, np.int64)
    )
    top_k = [
        (query, np.argsort(-scores, kind="stable")[:5], scores)
        for query, scores in enumerate(weights @ matrix)
    ]
    expected = [
        (query, col, scores[col])
        for query, columns, scores in top_k
        for col in columns
        if scores[col]
    ]
    assert list(zip(*hits, strict=True)) == expected


def test_treap_prunes_low_scoring_ranges(monkeypatch):
    values = np.ones(1 << 14, np.int64)
    expanded_counts = []
    original_halves = K2Treap._halves
    values[[5, 9000]] = 100
    monkeypatch.setattr(
        K2Treap,
        "_halves",
        lambda *args: expanded_counts.append(len(args[1].query))
        or original_halves(*args),
    )
    treap = K2Treap.build(np.zeros_like(values), np.arange(len(values)), values)
    hits = treap.top_columns(
        Queries(*np.array([[0], [0], [1]])), 2, np.ones(1, np.int64)
    )
    assert hits.column.tolist() == [5, 9000] and sum(expanded_counts) < len(values) / 50


@pytest.mark.parametrize(
    ("block_bytes", "batch_bytes"), [(8 << 20, 4 << 20), (3000, 900)]
)
def test_rankings_match_brute_force_across_block_and_batch_sizes(
    spark, folder, monkeypatch, block_bytes, batch_bytes
):
    monkeypatch.setattr(lexical_search, "BROADCAST_BYTES", batch_bytes)
    duplicates = [
        (doc_id, "W1 w2, w3! tied")
        for doc_id in [None, *random.Random(1).sample(range(1000, 2000), 30)]
    ]
    docs = [
        *random_documents(1, 300, vocabulary=150),
        *EDGE_CASE_ROWS,
        *duplicates,
        (2001, "w1 filler " * 100_000 + "last"),
    ]
    items = [
        *random_documents(2, 25, longest=12, vocabulary=200),
        *EDGE_CASE_ROWS,
        (50, "TIED tied"),
        (51, "last"),
        (52, "ünï ÜNÏ"),
    ]
    LexicalIndex.build(
        with_clashing_columns(corpus(spark, docs)), folder, block_bytes=block_bytes
    )
    result_df = LexicalIndex(spark, folder).search(
        with_clashing_columns(corpus(spark, items, "item_id")), 10, batch_bytes
    )
    assert to_multiset(
        result_df.collect(), "item_id", "rank", "doc_id", "score"
    ) == brute_force(docs, items, 10)


def test_large_query_set_uses_multiple_passes_without_shuffling_index(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BROADCAST_BYTES", 4000)
    index = LexicalIndex.build(
        corpus(spark, random_documents(1, 30, vocabulary=50)), folder
    )
    batches = index._batches(
        corpus(spark, random_documents(2, 60, longest=8, vocabulary=50), "item_id"),
        1000,
    )
    passes = list(index._passes(batches))
    broadcast_sizes = [
        dict(pass_df.select("batch", "bytes").collect()) for pass_df in passes
    ]
    assert len(passes) > 1 and all(
        sum(sizes.values()) <= 4000 for sizes in broadcast_sizes
    )
    assert Counter(
        (batch,) for sizes in broadcast_sizes for batch in sizes
    ) == to_multiset(batches.collect(), "batch")
    assert not any("hashpartitioning" in physical_plan(pass_df) for pass_df in passes)


def test_zero_weight_term_returns_no_matches(spark, folder):
    index = LexicalIndex.build(
        corpus(spark, [(n, "common rare" if n == 7 else "common") for n in range(600)]),
        folder,
    )
    result_df = index.search(
        corpus(spark, [(1, "common"), (2, "common rare")], "item_id")
    )
    assert to_multiset(result_df.collect(), "item_id", "doc_id") == {(2, 7): 1}


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "?!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_inputs_return_no_rows(spark, folder, docs, items):
    result_df = LexicalIndex.build(corpus(spark, docs), folder).search(
        corpus(spark, items, "item_id")
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )
