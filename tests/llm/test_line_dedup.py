from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pytest

from earshot.llm import plans
from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.sized import Limits
from earshot.llm.suffix_array import suffix_array
from earshot.workspace import materialize
from tests.llm.corpora import (
    FORCE_DISTRIBUTED_LIMITS,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    with_clashing_columns,
)

BOILERPLATE_LINE = "This line is long enough to be a repeat of its own."


def remove_duplicate_lines(
    rows: list[tuple[int, str]], min_chars: int
) -> Iterator[tuple[int, str, set[int]]]:
    """Yield each document's ID, deduplicated text and removed line numbers."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and sum(len(line) + 1 for line in run) >= min_chars:
                    removed.update(range(start, end))
                seen.add(run)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), removed


def brute_force(rows: list[tuple[int, str]], min_chars: int) -> Counter:
    return Counter(
        (doc_id, text) for doc_id, text, _ in remove_duplicate_lines(rows, min_chars)
    )


def test_query_texts_and_counts_match_brute_force(spark, folder):
    rng = random.Random(9)
    lines = ["", "a", "nine char", "fourteen chars", "x" * 28, "y" * 29]
    rows = [
        (doc_id, "\n".join(rng.choices([*lines, f"own {doc_id}"], k=rng.randint(1, 9))))
        for doc_id in range(80)
    ]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    expected = [
        (
            doc_id,
            text,
            sum(line_no - 1 not in removed for line_no in removed),
            len(removed),
        )
        for doc_id, text, removed in remove_duplicate_lines(rows, 30)
    ]
    assert (
        sorted(map(tuple, plans.deduplicated_lines(spark, folder).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "first_span, limits", [(1, Limits()), (6, FORCE_DISTRIBUTED_LIMITS)]
)
def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark, first_span, limits):
    rng = random.Random(1)
    sequences = [
        rng.choices([1, 2, 2**40], [6, 2, 1], k=rng.randint(1, 25)) for _ in range(25)
    ]
    sequences += [[7] * 21, [1, 2] * 9, sequences[0], [5, *sequences[1]], []]
    sequences_df = materialize(
        spark.createDataFrame(enumerate(sequences), "seq bigint, symbols array<bigint>")
    )
    suffixes = sorted(
        (symbols[pos:], -seq, pos)
        for seq, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    )
    expected = [
        (
            -neg_seq,
            pos,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, neg_seq, pos) in enumerate(suffixes)
    ]
    actual = suffix_array(sequences_df, len(suffixes), first_span, limits).collect()
    assert [
        (row.seq, row.pos, row.lcp)
        for row in sorted(actual, key=lambda row: (row.symbol, row.rank))
    ] == expected


@pytest.mark.parametrize(
    "min_chars, first_span, limits",
    [(1, 16, Limits()), (12, 2, Limits()), (9, 8, FORCE_DISTRIBUTED_LIMITS)],
)
def test_removes_only_later_duplicates_of_runs_meeting_min_chars(
    spark, min_chars, first_span, limits
):
    rng = random.Random(min_chars)
    lines = ["", "a", "bb", "ccc", "é日", "a longer line here"]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(lines) if rng.random() < 0.9 else str(rng.random())
                for _ in range(doc_id % 14)
            ),
        )
        for doc_id in rng.sample(range(1000), 120)
    ]
    rows += [(2000 + i, rows[i % 5][1]) for i in range(40)]
    actual = remove_repeated_lines(
        corpus(spark, rows), min_chars, first_span, limits
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == brute_force(rows, min_chars)


def test_handles_edge_case_rows(spark):
    many_lines = "\n".join(f"line {line_no}" for line_no in range(30_000))
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        *[(1, f"{BOILERPLATE_LINE}\nok\nfirst")] * 2,
        (4, "ok\nfourth"),
        (5, many_lines),
    ]
    rows_with_repeats = [
        (2, f"second\n{BOILERPLATE_LINE}\nok\nend\n{BOILERPLATE_LINE}"),
        (3, BOILERPLATE_LINE),
        (None, f"{BOILERPLATE_LINE}\nunnamed"),
        (6, many_lines),
    ]
    actual = remove_repeated_lines(
        with_clashing_columns(corpus(spark, unchanged_rows + rows_with_repeats))
    ).collect()
    deduplicated_rows = [(2, "second\nend"), (3, ""), (None, "unnamed"), (6, "")]
    assert to_multiset(actual, "doc_id", "text") == Counter(
        unchanged_rows + deduplicated_rows
    )
    runs = {
        row.doc_id: list(map(tuple, row.removed_runs))
        for row in actual
        if row.removed_runs
    }
    assert runs == {2: [(1, 3), (4, 5)], 3: [(0, 1)], None: [(0, 1)], 6: [(0, 30_000)]}
    assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    result_df = remove_repeated_lines(corpus(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", "removed_runs"]
        and result_df.collect() == []
    )
