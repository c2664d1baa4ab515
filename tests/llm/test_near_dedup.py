from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.minhash import MinHash, symmetric_difference_lower_bound
from earshot.llm.near_dedup import (
    BLOCK_LOAD,
    drop_near_duplicates,
    group_near_duplicates,
)
from earshot.llm.sized import Limits
from tests.llm.corpora import (
    FORCE_DISTRIBUTED_LIMITS,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    random_words,
    with_clashing_columns,
)


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple[int, str]], width: int = 5) -> Counter:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate documents above and below the Jaccard similarity threshold.

    Includes a long transitive chain, a large cluster, and texts that only share a passage.
    """
    rng = random.Random(5)

    def replace_words(words: list[str], n_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(words)), n_edits)
        return [
            f"e{rng.random()}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]

    base_texts = [random_words(rng, 100) for _ in range(8)]
    texts = [
        replace_words(base, rng.randint(1, 3)) for base in base_texts for _ in range(10)
    ]
    texts += [replace_words(base_texts[0], rng.randint(0, 3)) for _ in range(100)]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 240, 8)]
    passage = random_words(rng, 70)
    texts += [passage + random_words(rng, rng.choice([4, 25])) for _ in range(60)]
    boundary_case = random_words(rng, 54)
    texts += [
        boundary_case,
        boundary_case[:44],
        boundary_case[:35],
        ["ONE", "two"],
        ["one", "TWO"],
        ["one"],
        [],
        [],
    ]
    return list(
        zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    "block_load, limits", [(BLOCK_LOAD, Limits()), (6000, FORCE_DISTRIBUTED_LIMITS)]
)
def test_groups_match_brute_force(spark, block_load, limits):
    rows = make_near_duplicate_docs()
    actual = group_near_duplicates(
        corpus(spark, rows), block_load=block_load, limits=limits
    ).collect()
    assert to_multiset(
        actual, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(rows)


def test_finds_all_sparse_matches_among_templated_pages(spark):
    rng = random.Random(6)
    template = random_words(rng, 262)

    def make_page() -> str:
        words = [
            f"{pos}={rng.randrange(7)}" if pos % 20 == 10 else word
            for pos, word in enumerate(template)
        ]
        return " ".join(words[: rng.randint(254, 262)])

    rows = [(doc_id, make_page()) for doc_id in range(400)]
    expected = brute_force(rows, 4)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 380
    actual = group_near_duplicates(
        corpus(spark, rows), MinHash(shingle_words=4), block_load=20_000
    ).collect()
    assert (
        to_multiset(actual, "doc_id", "n_shingles", "component_id", "kept") == expected
    )


def test_parity_lower_bound_holds_and_is_tight_for_small_differences():
    rng = random.Random(7)
    texts = [
        " ".join(f"w{word}" for word in range(rng.randrange(20), end))
        for end in range(0, 600, 7)
    ]
    left, right = np.triu_indices(len(texts))
    word_sets = [set(text.split()) for text in texts]
    exact = np.array(
        [len(word_sets[a] ^ word_sets[b]) for a, b in zip(left, right, strict=True)]
    )
    lower_bounds = symmetric_difference_lower_bound(
        MinHash(shingle_words=1).sign(pa.array(texts))[3], left, right
    )
    assert (lower_bounds <= exact).all() and lower_bounds[
        exact < 30
    ].sum() > 0.9 * exact[exact < 30].sum()


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common", [0, 50, 80, 100])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, common):
    minhash = MinHash(shingle_words=1, bits=bits)
    n_exclusive = (100 - common) // 2

    def build_sketches(start: int) -> np.ndarray:
        texts = [
            " ".join(
                f"{pair}-{word}" for word in range(start, start + common + n_exclusive)
            )
            for pair in range(100)
        ]
        return np.array(minhash.sign(pa.array(texts))[2].to_pylist())

    estimates = minhash.estimate(build_sketches(0), build_sketches(n_exclusive))
    assert estimates.mean() == pytest.approx(common / 100, abs=0.02)
    assert estimates.min() >= minhash.least_estimate(common / 100)


def test_shingle_set_sizes_for_edge_case_texts():
    texts = [text for _, text in EDGE_CASE_ROWS] + ["a b c d e " * 100, "É é"]
    assert list(map(len, MinHash().shingle_sets(pa.array(texts)))) == [
        len(get_shingles(text)) for text in texts
    ]


def test_keeps_one_complete_row_per_group(spark):
    long_text = " ".join(random_words(random.Random(1), 300_000))
    unique_rows = [
        *dict.fromkeys(EDGE_CASE_ROWS),
        (1, long_text),
        (3, "Short and equal"),
    ]
    duplicate_rows = [
        (904, "the same row twice"),
        (2, long_text + " more"),
        (None, "short AND\tequal"),
    ]
    actual = drop_near_duplicates(
        with_clashing_columns(corpus(spark, unique_rows + duplicate_rows))
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(unique_rows)
    assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(corpus(spark, [])).collect() == []
