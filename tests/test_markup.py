"""Test HTML extraction and the queries built on it against a reference parser that builds the full tree."""

from __future__ import annotations

import re
import time
import tracemalloc
from collections import defaultdict
from datetime import UTC, datetime
from random import Random
from zoneinfo import ZoneInfo, available_timezones

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earshot.dashboard.cards import CARD_CLASS, CARD_FIELDS, CARD_TAG
from earshot.operators.markup import (
    _extract_batch_records,
    _extract_page_records,
    _read_attributes,
    records,
)
from earshot.plans import dashboard, steps
from earshot.plans.shared_sql import ACTIVITY, json_list
from tests.building import card, evaluate, collect_sorted
from tests.comparing import connect_duckdb
from tests.html_tree import extract_tree_records

# Synthetic, deliberately malformed pages, mapped to the expected value of field "a" in each record.
CASES = {
    "<div class='x r'><b class=a> Fast<br>er &amp;amp; <i>cheap<!-- x -->er</div>": [
        "Faster &amp; cheaper"
    ],
    "<div class=r><b class=a>first</b><b class=a>second</b></div>": ["first"],
    '<DIV title="1 > 0" CLASS="x\tr"><B class="a"></B></DIV>': [""],
    "<div class='r a'>the container is not its own field</div>": [None],
    "<div class=r><div class=r><b class=a>inner</b></div><b class=a>outer</b></div>": [
        "inner",
        "inner",
    ],
    "<div class=r><img class=a>void</div><div class=r><b class='a'/>empty</div>": [
        "",
        "",
    ],
    "<p><div class=r><b class=a>in</i>side</p>outside": ["inside"],
    "<div class=r><b class=a>1 < 2<script>'</b>'</script><style>b{}</style>&nbsp;": [
        "1 < 2"
    ],
    "<div class=r><b class=a>cut off<i cla": ["cut off"],
    "<div class=r><b class=a>cut off<!-- <div class=r>": ["cut off"],
    "<span class=r></span><div class='R rr'></div><script>'<div class=r>'</script><![odd[ x ]]>": [],
    "": [],
    None: None,
}


def test_extraction_rules(spark):
    assert evaluate(
        spark, records("x", "DIV", "r", {"text": "a"})["text"], CASES
    ) == list(CASES.values())


@pytest.mark.parametrize(
    "junk",
    ['<a x=">" ', "<a x='", "<!--", "<script>", "<a ", "</", '<a x="> <b y="z">'],
)
def test_unterminated_markup_is_scanned_in_linear_time(junk):
    page = "<div class=r><b class=a>kept</b>" + junk * (1_000_000 // len(junk))
    start_time = time.process_time()
    assert _extract_page_records(page, "div", "r", ["a"], _read_attributes) == [
        ["kept"]
    ]
    assert time.process_time() - start_time < 3


def measure_peak_scan_memory(pages: pa.Array) -> int:
    """Return peak Python memory usage, in bytes, while scanning a batch of single-record pages."""
    tracemalloc.start()
    try:
        assert sum(
            len(chunk.flatten())
            for chunk in _extract_batch_records(pages, "div", "r", ["a"])
        ) == len(pages)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_batch_is_not_materialized_as_python_objects():
    pages = pa.array(
        [
            f"<div class=r><b class=a>\N{GRINNING FACE} {n} {'word ' * 2000}</b></div>"
            for n in range(2000)
        ]
    )
    assert measure_peak_scan_memory(pages) < pages.nbytes / 4


def test_unique_tags_do_not_accumulate_in_memory():
    pages = pa.array(
        [
            f"<div class=r data-state='{n}{'x' * 10_000}'><b class=a>text</b></div>"
            for n in range(1000)
        ]
    )
    assert measure_peak_scan_memory(pages) < pages.nbytes / 4


def test_records_stay_aligned_with_pages_across_output_chunks(spark):
    html_expr = "if(id % 7 = 0, NULL, concat(repeat(' ', 100000), '<div class=r><b class=a>', id))"
    pages = spark.range(40, numPartitions=1).selectExpr("id", f"{html_expr} AS html")
    result = pages.select("id", records("html", "div", "r", {"text": "a"})["text"])
    assert collect_sorted(result) == [
        (n, [str(n)] if n % 7 else None) for n in range(40)
    ]


def test_cards_from_large_batch_are_yielded_in_small_chunks():
    usernames = [[f"user{run}_{pos}" for pos in range(20)] for run in range(1000)]
    pages = pa.array(
        [
            "".join(card(username=name) for name in page_usernames)
            for page_usernames in usernames
        ]
    )
    chunks = list(
        _extract_batch_records(pages, CARD_TAG, CARD_CLASS, list(CARD_FIELDS.values()))
    )
    assert max(map(len, chunks)) < len(pages) / 4
    assert [
        [fields[0] for fields in cards]
        for chunk in chunks
        for cards in chunk.to_pylist()
    ] == usernames


def test_random_malformed_html_matches_reference_parser(spark):
    fragments = [
        *"<div>|</div>|</div >|<p class=a>|</p>|<b class='b a'>|</B>|<br>|<br class=b>|<i class='b'/>".split(
            "|"
        ),
        *'<a href=x/>|<div class="r">|<div data-x=\'"\' class = "b r">'.split("|"),
        *'<!-- </div> -->|<script class=a>"<p class=a>"</script>'.split("|"),
        *"one| two\n|&lt;|&#241;|&amp| & |é".split("|"),
    ]
    rng = Random(5)
    pages = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    actual = evaluate(spark, records("x", "div", "r", {"a": "a", "b": "b"}), pages)
    assert [list(map(tuple, page)) for page in actual] == [
        extract_tree_records(page, "div", "r", "ab") for page in pages
    ]


@pytest.fixture(scope="module")
def runs(data_dir):
    """Return the dashboard runs, oldest first, each with its extracted ``cards``."""
    dashboard_runs = pq.read_table(f"{data_dir}/dashboard_runs.parquet").to_pylist()
    for run in dashboard_runs:
        run["cards"] = extract_tree_records(
            run["page_html"], "div", "latestMention", CARD_FIELDS.values()
        )
    return sorted(dashboard_runs, key=lambda run: (run["started_at"], run["run_id"]))


def test_page_records(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], pos, *record)
        for page in pages
        for pos, record in enumerate(
            extract_tree_records(page["html"], "body", None, ["ad"])
        )
    ]
    assert collect_sorted(dashboard.extract_page_records(spark, data_dir)) == sorted(
        expected
    )


def test_mention_cards(spark, data_dir, runs):
    expected = sorted(
        (run["run_id"], pos, *card)
        for run in runs
        for pos, card in enumerate(run["cards"])
    )
    errors = [
        f"no_{list(CARD_FIELDS)[row.index(None) - 2]}" if None in row else None
        for row in expected
    ]
    assert collect_sorted(steps.extract_records(spark, data_dir)) == [
        (*row, error) for row, error in zip(expected, errors)
    ]
    assert collect_sorted(dashboard.latest_mentions_export(spark, data_dir)) == [
        (*row, None not in row) for row in expected
    ]


def test_card_archive(spark, data_dir, runs):
    occurrences = defaultdict(dict)
    for run in runs:
        for username, content, country, authority, time, date in (
            card for card in run["cards"] if None not in card
        ):
            try:
                posted_at = datetime.strptime(f"{date} {time}", "%b %d, %Y %I:%M %p")
            except ValueError:
                continue
            attributes = (
                country,
                int(authority) if re.fullmatch("[0-9]{1,9}", authority) else None,
            )
            by_run = occurrences[run["search_id"], username, posted_at, content]
            by_run.setdefault((run["started_at"], run["run_id"]), attributes)
    expected = [
        (*mention, *by_run[max(by_run)], len(by_run), min(by_run)[0])
        for mention, by_run in occurrences.items()
    ]
    assert collect_sorted(dashboard.mention_card_archive(spark, data_dir)) == sorted(
        expected
    )


def test_run_archive(spark, data_dir, runs):
    conn = connect_duckdb(data_dir)
    zones = available_timezones()
    day_counts = dict(
        conn.sql(
            f"WITH {ACTIVITY} SELECT run_id, count(DISTINCT pos) FROM cells GROUP BY 1"
        ).fetchall()
    )
    sources_expr = json_list("sentiment_json", "$.query1")
    source_counts = dict(
        conn.sql(f"SELECT run_id, len({sources_expr}) FROM dashboard_runs").fetchall()
    )
    expected = []
    for run in runs:
        local_time = (
            run["started_at"]
            .replace(tzinfo=UTC)
            .astimezone(ZoneInfo(run["tz"] if run["tz"] in zones else "UTC"))
        )
        is_valid_page = run["page_html"] is not None and all(
            None not in card for card in run["cards"]
        )
        counts = [
            day_counts.get(run["run_id"]),
            source_counts[run["run_id"]],
            len(run["cards"]) if is_valid_page else None,
        ]
        archived_counts = [
            None if None in counts[:index] else count
            for index, count in enumerate(counts)
        ]
        expected.append(
            (run["run_id"], f"{local_time:%Y%m%d-%H%M%S}", *archived_counts)
        )
    assert collect_sorted(dashboard.dashboard_run_archive(spark, data_dir)) == sorted(
        expected
    )
