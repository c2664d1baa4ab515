from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earshot.llm import plans
from earshot.llm.corpus import read_benchmark, read_documents
from earshot.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from earshot.llm.simhash import (
    BitWeightAccumulator,
    build_hamming_index,
    join_within_radius,
)
from earshot.llm.sized import Limits
from earshot.workspace import materialize
from tests.comparing import data_folder
from tests.llm.corpora import (
    FORCE_DISTRIBUTED_LIMITS,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    random_words,
    with_clashing_columns,
)


def to_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def brute_force(
    docs: list[list[str]], items: list[list[str]], shingle_size: int, threshold: float
) -> dict:
    """Return the most similar window (earliest on ties) for each document-item pair that meets the threshold."""

    def get_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[start : start + shingle_size])
            for start in range(len(words) - shingle_size + 1)
        )

    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )

    def sum_weights(shingles: Counter) -> int:
        return sum(
            n * (len(items) // max(item_frequency[shingle], 1)).bit_length()
            for shingle, n in shingles.items()
        )

    matches = {}
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc_id, words in enumerate(docs):
            starts = range(max(len(words) - len(item), 0) + 1)
            windows = (
                get_shingles(words[start : start + len(item)]) for start in starts
            )
            similarities = [
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles)
                for window in windows
            ]
            if max(similarities) >= threshold:
                matches[doc_id, item_id] = similarities.index(
                    max(similarities)
                ), pytest.approx(max(similarities))
    return matches


def collect_leaks(
    spark, docs: list[list[str]], items: list[list[str]], *args, **kwargs
) -> dict:
    benchmark_df = corpus(spark, enumerate(map(" ".join, items)), "item_id")
    docs_df = corpus(spark, enumerate(", ".join(words).upper() for words in docs))
    leaks = find_leaks(docs_df, benchmark_df, *args, **kwargs).collect()
    return {
        (leak.doc_id, leak.item_id): (leak.first_word, leak.similarity)
        for leak in leaks
    }


@pytest.mark.parametrize("heaviest", [3, 100_000])
def test_packed_counters_compute_weighted_majority_per_bit(spark, heaviest):
    rng = random.Random(heaviest)
    features = [
        (to_int64(rng.getrandbits(64)), rng.randint(1, heaviest)) for _ in range(20)
    ]
    total = sum(weight for _, weight in features)
    majority = (
        2 * sum(weight for value, weight in features if value >> bit & 1) > total
        for bit in range(64)
    )
    accumulator = BitWeightAccumulator.up_to(total)
    votes = [F.sum(vote) for vote in accumulator.votes(F.col("value"), F.col("weight"))]
    fingerprint = accumulator.fingerprint(votes, F.sum("weight"))
    actual = spark.createDataFrame(features, "value bigint, weight bigint").agg(
        fingerprint
    )
    assert actual.first()[0] == to_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority))
    )


def test_hamming_index_finds_each_fingerprint_within_radius_once(spark):
    rng = random.Random(1)
    items = [(item, 9, to_int64(rng.getrandbits(64))) for item in range(5)]
    probes = [
        (
            item,
            flips,
            size,
            to_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), flips))),
        )
        for item, _, bits in items
        for flips in [*range(18), *[15] * 40]
        for size in (9, 10)
    ]
    index = build_hamming_index(
        spark.createDataFrame(items, "item int, size int, fingerprint bigint"), 15
    )
    actual = join_within_radius(
        spark.createDataFrame(
            probes, "near int, flips int, size int, fingerprint bigint"
        ),
        index,
        15,
    )
    expected = Counter(
        (item, flips) for item, flips, size, _ in probes if flips <= 15 and size == 9
    )
    assert to_multiset(actual.collect(), "item", "distance") == expected


@pytest.mark.parametrize("limits", [Limits(), FORCE_DISTRIBUTED_LIMITS])
def test_leaks_match_brute_force(spark, limits):
    rng = random.Random(2)
    template = random_words(rng, 30)
    items = [random_words(rng, length) for length in (5, 6, 14, 14, 33, 70)] + [
        ["ha"] * 12
    ]
    items += [template + random_words(rng, 4) for _ in range(5)]
    injected = [
        *items,
        items[4][2:],
        items[4][:20],
        items[5][:30] + ["edit"] + items[5][31:],
        template,
        items[2] * 2,
    ]
    docs = [
        random_words(rng, rng.choice([0, 1, 65, 66, 140]))
        + words
        + random_words(rng, 3)
        for words in injected
    ]
    docs += [items[3], items[0] + items[1], random_words(rng, 200)]
    assert collect_leaks(spark, docs, items, 5, 0.8, limits=limits) == brute_force(
        docs, items, 5, 0.8
    )


def test_bounds_and_running_sums_are_exact_with_repeated_shingles(spark):
    rng = random.Random(3)
    items = [random_words(rng, rng.randint(4, 30), vocabulary=4) for _ in range(12)]
    docs = [
        random_words(rng, rng.randint(2, 120), vocabulary=rng.choice([3, 4, 5]))
        for _ in range(120)
    ]
    expected = brute_force(docs, items, 2, 0.7)
    assert (
        len(expected) > 30 and collect_leaks(spark, docs, items, radius=64) == expected
    )


def test_detects_items_without_spaces_and_items_of_any_length(spark):
    rng = random.Random(4)
    question = "欧洲最长的河流是哪一条它最后流入了哪一片海"
    long_item = random_words(rng, 8000)
    docs = [
        [f"有人问{question}这很难回答"],
        [*random_words(rng, 5000), *long_item, "end"],
        ["a", "lone"],
        ["欧洲的河流"],
    ]
    actual = collect_leaks(spark, docs, [[question], long_item, ["lone"]])
    assert actual == {(0, 0): (3, 1.0), (1, 1): (5000, 1.0), (2, 2): (1, 1.0)}


def test_detects_most_sample_items_after_single_word_edit(spark):
    rng = random.Random(5)
    benchmark_df = read_benchmark(spark, data_folder("sf0.1"))
    items, texts = benchmark_df.collect(), []
    for n_removed, inserted in [(1, ["changed"]), (1, []), (0, ["added"])]:
        for item in items:
            words = item.text.split()
            pos = rng.randrange(2, len(words) - 2)
            texts.append(
                [
                    *random_words(rng, 20),
                    *words[:pos],
                    *inserted,
                    *words[pos + n_removed :],
                    *random_words(rng, 20),
                ]
            )
    leaks = find_leaks(
        corpus(spark, enumerate(map(" ".join, texts))), benchmark_df
    ).collect()
    assert all(
        leak.item_id == items[leak.doc_id % len(items)].item_id for leak in leaks
    )
    leak_counts = Counter(leak.doc_id // len(items) for leak in leaks)
    assert all(leak_counts[edit_type] >= 0.95 * len(items) for edit_type in range(3))


def test_handles_edge_case_documents_and_items(spark):
    question = "Which of these rivers is the longest one in Europe?"
    items = [
        (7, question),
        (3, question.lower()),
        (3, question),
        (4, None),
        (5, "?!"),
        (None, "quite short item"),
    ]
    contaminated_rows = [
        (1, "filler " * 200_000 + question),
        (None, question),
        (2, question),
        (2, question),
    ]
    contaminated_rows.append((905, "a quite short item indeed"))
    docs = with_clashing_columns(corpus(spark, EDGE_CASE_ROWS + contaminated_rows))
    leaks = materialize(
        find_leaks(docs, with_clashing_columns(corpus(spark, items, "item_id")))
    )
    flagged = flag_contaminated(docs, leaks).collect()
    expected = [(doc_id, False, 0, None, None) for doc_id, _ in EDGE_CASE_ROWS] + [
        (905, True, 1, None, 1.0)
    ]
    expected += [(doc_id, True, 1, 3, 1.0) for doc_id in (1, None, 2, 2)]
    assert to_multiset(
        flagged, "doc_id", "contaminated", "n_items", "item_id", "similarity"
    ) == Counter(expected)
    clean = drop_contaminated(docs, leaks).collect()
    assert to_multiset(clean, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_clashing_columns_preserved(flagged + clean)


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "one two three four five")]), ([(1, "some text")], [])]
)
def test_empty_tables(spark, docs, items):
    assert (
        find_leaks(corpus(spark, docs), corpus(spark, items, "item_id")).collect() == []
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark):
    data_dir = data_folder("sf0.01")
    items = [item.text.lower() for item in read_benchmark(spark, data_dir).collect()]
    docs = read_documents(spark, data_dir).collect()
    expected = {
        doc.doc_id: any(item in doc.text.lower() for item in items) for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            plans.benchmark_contamination(spark, data_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
