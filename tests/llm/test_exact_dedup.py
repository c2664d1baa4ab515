from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

from earshot.llm import plans
from earshot.llm.exact_dedup import DigestIndex, select_deduplicated_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    physical_plan,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "kept", "group_size")


def test_keeps_one_row_per_distinct_text(spark, folder):
    long_text = "word " * 500_000
    rows = [
        (5, "a\tb"),
        (3, "a \r\n b"),
        (None, "a b"),
        (4, " a b"),
        (6, "a\xa0b"),
        (7, None),
        (8, ""),
    ]
    rows += [
        (9, "twice"),
        (9, "twice"),
        (None, "unnamed"),
        (10, long_text),
        (11, long_text + "x"),
    ]
    docs = with_clashing_columns(corpus(spark, rows))
    index = DigestIndex(spark, folder, buckets=4)
    new_entries = index.add(docs, "first")
    dedup_results = index.verdicts()
    duplicates = [
        (5, 3, False, 3),
        (None, 3, False, 3),
        (8, 7, False, 2),
        (9, 9, False, 2),
    ]
    group_sizes = {3: 3, 4: 1, 6: 1, 7: 2, 9: 2, None: 1, 10: 1, 11: 1}
    assert to_multiset(dedup_results.collect(), *RESULT_COLUMNS) == Counter(
        duplicates + [(n, n, True, size) for n, size in group_sizes.items()]
    )
    deduplicated = select_deduplicated_documents(docs, new_entries).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(list(group_sizes))
    assert_clashing_columns_preserved(deduplicated)


def test_new_batches_are_deduplicated_against_stored_index_and_replays_are_idempotent(
    spark, folder
):
    DigestIndex(spark, folder, buckets=4).add(
        corpus(spark, [(10, "old"), (11, "older")]), "monday"
    )
    index = DigestIndex(spark, folder, max_runs=2)
    assert index.add(corpus(spark, []), "nothing").collect() == []
    tuesday_batch = corpus(spark, [(1, "old"), (11, "older"), (12, "new"), (13, "new")])
    expected = Counter(
        [(1, 10, False, 2), (11, 11, False, 2), (12, 12, True, 2), (13, 12, False, 2)]
    )
    for _ in range(2):
        assert [
            row.keep_id for row in index.add(tuesday_batch, "tuesday").collect()
        ] == [12]
        assert (
            to_multiset(
                index.verdicts().filter("delivery = 'tuesday'").collect(),
                *RESULT_COLUMNS,
            )
            == expected
        )
        assert sorted(row.keep_id for row in index.entries().collect()) == [10, 11, 12]
    assert [run.name for run in Path(folder, "merged").iterdir()] == ["00000002"]
    assert not spark.catalog.listTables(pattern="digest*")


def test_bucketed_join_does_not_shuffle_or_sort_index(spark, folder):
    index = DigestIndex(spark, folder, buckets=5)
    for batch_id in "ab":
        index.add(
            corpus(spark, [(doc_id, f"{batch_id}{doc_id}") for doc_id in range(200)]),
            batch_id,
        )
    with index.unseen(
        spark.range(9).selectExpr("binary(string(id)) AS digest").distinct()
    ) as unseen:
        plan = physical_plan(unseen)
    assert (
        plan.count("SortMergeJoin")
        == plan.count("LeftAnti")
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Sort [") == 1 and "Exchange" not in plan[plan.index("Range") :]


def test_query_matches_brute_force_with_duplicates_across_batches(spark, folder):
    rng, groups = random.Random(1), defaultdict(list)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "".join(rng.choices("ab \n", k=5)))
            for doc_id in rng.sample(range(900), 400)
        ),
    ]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    expected = [
        (member_id, ids[0], len(ids), not i, digest)
        for digest, ids in groups.items()
        for i, member_id in enumerate(ids)
    ]
    assert Counter(
        map(tuple, plans.exact_duplicates(spark, folder).collect())
    ) == Counter(expected)
