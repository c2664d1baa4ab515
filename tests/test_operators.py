from __future__ import annotations

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from earshot.operators.batches import split_into_batches
from earshot.operators.daily_table import daily_table
from earshot.operators.faults import handle_errors
from earshot.operators.joins import attach, semi_join
from earshot.operators.ordering import (
    with_window_columns,
    exact_medians,
    number_rows,
    top_k,
    with_sort_ids,
)
from tests.building import after, make_df, collect_sorted, session_with_settings

_RNG = Random(3)
ROWS = [
    (
        _RNG.choice(["hot"] * 6 + ["a", "b", None]),
        step,
        _RNG.choice([None, -3, 1, 1, 8]),
    )
    for step in _RNG.sample(range(-100, 400), 300)
] + [("only nulls", 0, None)]


def groups(reverse: bool = False) -> dict:
    grouped = defaultdict(list)
    for key, step, value in sorted(ROWS, key=lambda row: row[1], reverse=reverse):
        grouped[key].append((step, value))
    return grouped


@pytest.fixture(scope="module")
def rows(spark):
    """Return ``ROWS`` as a DataFrame with AQE coalescing disabled, so that groups span multiple partitions."""
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    return make_df(session, "key string, step bigint, value bigint", ROWS)


@pytest.mark.parametrize("placed_by", ["range partitioning", "own column"])
def test_window_columns_match_python_reference(rows, placed_by):
    input_df, order_col = (
        (rows, "step")
        if placed_by == "own column"
        else (with_sort_ids(rows, ["key"], ["step"]), "_place")
    )
    windows = {
        name: {name: "value"} for name in ("sums", "maxima", "previous", "following")
    }
    result = with_window_columns(input_df, ["key"], order_col, slice_rows=7, **windows)

    expected = set()
    for key, members in groups().items():
        values = [None, *(value for _, value in members), None]
        for index, (step, _) in enumerate(members, 1):
            prefix = [value for value in values[: index + 1] if value is not None]
            expected.add(
                (
                    key,
                    step,
                    sum(prefix),
                    max(prefix, default=None),
                    values[index - 1],
                    values[index + 1],
                )
            )
    actual = collect_sorted(result, "key", "step", *windows)
    assert len(actual) == len(ROWS) and set(actual) == expected


def test_skewed_group_is_sorted_across_multiple_tasks(rows):
    hot_key_df = with_sort_ids(rows, ["key"], ["step"]).filter("key = 'hot'")
    assert hot_key_df.select(F.input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_number_rows_spans_partitions_and_reshuffles_only_above_broadcast_threshold(
    spark, capsys, broadcast_bytes
):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    unsorted = make_df(
        session_with_settings(spark, settings),
        "key string, step bigint, value bigint",
        ROWS,
    )
    numbered = number_rows(unsorted, ["key"], ["step"], "n", broadcast_bytes)
    numbered.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (
        broadcast_bytes == 0
    )

    expected = {
        (key, *member, n)
        for key, members in groups().items()
        for n, member in enumerate(members, 1)
    }
    actual = numbered.collect()
    assert len(actual) == len(ROWS) and set(map(tuple, actual)) == expected
    assert (
        number_rows(
            unsorted.limit(0), ["key"], ["step"], "n", broadcast_bytes
        ).collect()
        == []
    )


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_with_and_without_limit_pushdown(rows, k):
    expected = {
        (key, step, rank)
        for key, members in groups(reverse=True).items()
        for rank, (step, _) in enumerate(members[:k], 1)
    }
    result = top_k(rows, ["key"], [F.desc("step")], k)
    assert set(collect_sorted(result, "key", "step", "rank")) == expected
    assert result.dtypes == [*rows.dtypes, ("rank", "int")]


def test_exact_medians(rows):
    expected = {
        key: median(step for step, _ in members) for key, members in groups().items()
    }
    assert (
        dict(collect_sorted(exact_medians(rows, ["key"], "step", "middle"))) == expected
    )
    assert "only nulls" not in dict(
        collect_sorted(exact_medians(rows, ["key"], "value", "middle"))
    )


def test_attach_uses_null_safe_join(rows):
    joined = attach(rows, rows.groupBy("key").count(), ["key"])
    assert joined.count() == len(ROWS)
    assert dict(collect_sorted(joined, "key", "count")) == {
        key: len(members) for key, members in groups().items()
    }


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 10**6], ids=["bit filter", "broadcast list"]
)
def test_semi_join_is_exact_with_both_strategies(spark, broadcast_bytes):
    words = make_df(
        spark, "word string", zip([None, "", "w7", *(f"w{n}" for n in range(5000))])
    )
    lookup_keys = [None, "", "unused", *(f"w{n}" for n in range(0, 5000, 7))]
    result = semi_join(
        words,
        make_df(spark, "word string", zip(lookup_keys * 2)),
        "word",
        broadcast_bytes,
    )
    assert collect_sorted(result) == sorted(zip(["", "w7", *lookup_keys[3:]]))


@pytest.mark.parametrize(
    "minutes", [[], [None], [5] * 9, [0, 30, 45, 60, 60, 75, 120, 150, 180, None]]
)
def test_batches_contain_every_row_once_in_order(spark, minutes):
    timestamps = [
        None if minute is None else after(minutes=minute, microseconds=1)
        for minute in minutes
    ]
    batches = split_into_batches(
        make_df(spark, "at timestamp_ntz", zip(timestamps)), "at", 3
    )
    assert len(batches) == 3
    assert [row.at for batch in batches for row in batch.collect()] == timestamps


def test_fail_mode_raises_even_when_action_reads_no_columns(spark):
    validated_df = make_df(spark, "n int, error string", [(1, None), (2, "bad_date")])
    with pytest.raises(SparkRuntimeException, match="bad_date"):
        handle_errors(validated_df, "fail").count()
    with pytest.raises(ValueError, match="on_error"):
        handle_errors(validated_df, "drop")


def test_pivot_handles_colliding_and_special_source_names(spark):
    names = ["NEWS", "News", "Q.A `x`", "TWITTER", "TWITTER_GRID", "days"]
    counts = [("d", name, 2**n) for n, name in enumerate(names)]
    long_df = make_df(spark, "days string, source string, mentions bigint", counts)
    wide_df = daily_table(long_df, ["days"])
    assert wide_df.columns == [
        "days",
        "NEWS",
        "News (2)",
        "Q.A `x`",
        "TWITTER",
        "TWITTER (2)",
        "days (2)",
        "ALL SOURCES",
    ]
    assert collect_sorted(wide_df) == [("d", 1, 2, 4, 8, 16, 32, 63)]
    assert collect_sorted(daily_table(long_df, ["days"], ["BLOG", "News"])) == [
        ("d", None, 2, 63)
    ]


def test_pivot_raises_on_too_many_sources_instead_of_truncating(spark):
    session = session_with_settings(spark, {"spark.sql.pivotMaxValues": "2"})
    long_df = make_df(
        session,
        "days string, source string, mentions bigint",
        [("d", name, 1) for name in "abc"],
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        daily_table(long_df, ["days"])
