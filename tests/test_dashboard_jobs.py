from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from earshot.dashboard.activity import align_by_date, align_by_position
from earshot.dashboard.sentiment import build_sentiment_table
from earshot.feed.search import Search
from earshot.jobs.dashboard_exports import (
    export_daily_mentions,
    export_latest_mentions,
    export_sentiment,
)
from earshot.jobs.run_archive import RunArchive
from earshot.jobs.search_report import publish_search_report
from earshot.operators.daily_table import daily_table
from earshot.operators.faults import InvalidInputError
from tests.building import (
    activity,
    after,
    card,
    read_csv_rows,
    collect_sorted,
    shares,
    table,
)
from tests.stopping import stopped_before_publishing

JUNE_7, JUNE_8, JUNE_9 = (1496808000000 + day * 86_400_000 for day in range(3))
# The second series is shorter and starts a day late; the third is longer than the first.
RAGGED_ACTIVITY = activity(
    ("TWITTER_GRID", [(JUNE_7, 10), (JUNE_8, "20")]),
    ("INSTAGRAM_GRID", [(JUNE_8, 5.6)]),
    ("Q.A SITES", [(JUNE_7, 1), (JUNE_8, 2), (JUNE_9, 3)]),
)
VALID_PAYLOADS = {
    "activity_json": RAGGED_ACTIVITY,
    "sentiment_json": shares(["NEWS", 0.25, 0.5, 0.25]),
    "page_html": card(),
}
RUN_TAG = "20240310-013000"


def runs(spark, *overrides: dict):
    return table(
        spark,
        "dashboard_runs",
        [
            {"run_id": n, **VALID_PAYLOADS, **override}
            for n, override in enumerate(overrides)
        ],
    )


def test_daily_export_aligns_by_position_and_reports_rejected_runs(spark, folder):
    point = [(JUNE_7, 1)]
    invalid_payloads = {
        "unreadable": '{"loading":true}',
        "no_sources": activity(),
        "empty_first_series": activity(("A", []), ("B", point)),
        "undated_point": activity(("A", [(None, 1)])),
        "unnamed_source": activity(("A", point), (None, point)),
        "repeated_source": activity(("A", point), ("A", point)),
        "bad_count": activity(("A", point), ("B", [*point, (JUNE_8, "n/a")])),
    }
    export_daily_mentions(
        runs(
            spark,
            {},
            *({"activity_json": payload} for payload in invalid_payloads.values()),
        ),
        folder,
    )
    assert read_csv_rows(f"{folder}/daily_mentions") == [
        ["run_id", "days", "TWITTER", "INSTAGRAM", "Q.A SITES", "ALL SOURCES"],
        ["0", "2017-06-07", "10", "5", "1", "16"],
        ["0", "2017-06-08", "20", "", "2", "22"],
    ]
    rejected_rows = sorted(read_csv_rows(f"{folder}/daily_mentions_rejected")[1:])
    assert rejected_rows == [
        [str(run_id), reason] for run_id, reason in enumerate(invalid_payloads, 1)
    ]


def test_alignment_raises_on_invalid_run_by_default(spark):
    with pytest.raises(SparkRuntimeException, match="no_sources"):
        align_by_position(runs(spark, {}, {"activity_json": activity()})).count()


def test_align_by_date_handles_ragged_series(spark):
    pivoted = daily_table(align_by_date(runs(spark, {})), ["days"], fill=0)
    assert collect_sorted(pivoted) == [
        ("2017-06-07", 10, 0, 1, 11),
        ("2017-06-08", 20, 5, 2, 27),
        ("2017-06-09", 0, 0, 3, 3),
    ]


def test_malformed_point_is_flagged_by_position_and_skipped_by_date(spark):
    payload = activity(("A", [(JUNE_7, 1)]), ("B", [(JUNE_7, 2)])).replace(
        '"mention": 2}', '"mention": 2}, 3'
    )
    invalid_runs = runs(spark, {"activity_json": payload})
    assert collect_sorted(
        align_by_position(invalid_runs, "keep"), "run_id", "source", "error"
    ) == [(0, None, "bad_count")]
    assert collect_sorted(align_by_date(invalid_runs), "source", "mentions") == [
        ("A", 1),
        ("B", 2),
    ]


def test_sentiment_table_keeps_malformed_entries_and_reports_unreadable_runs(spark):
    payloads = [shares(["NEWS", 0.25]).replace("}]", "}, 5]"), "{", shares()]
    result = build_sentiment_table(
        runs(spark, *({"sentiment_json": payload} for payload in payloads)),
        on_error="keep",
    )
    assert collect_sorted(
        result, "run_id", "pos", "Sentiment", "Positive", "error"
    ) == [
        (0, 0, "NEWS", 0.25, None),
        (0, 1, None, None, None),
        (1, None, None, None, "unreadable"),
    ]


def test_exports_preserve_capture_order(spark, folder):
    names = [f"source {number}" for number in (3, 11, 1, 2)]
    captures = {
        "sentiment_json": shares(*zip(names)),
        "page_html": "".join(card(username=name) for name in names),
    }
    two_runs = runs(spark, captures, captures).orderBy("run_id", ascending=False)
    export_sentiment(two_runs, f"{folder}/all")
    export_latest_mentions(two_runs, f"{folder}/all")
    archive = RunArchive(spark, folder)
    archive.store(two_runs)
    archive.export(RUN_TAG, folder)
    for name in ("sentiment", "latest_mentions"):
        for path in (f"{folder}/all/{name}", f"{folder}/{name}/run_tag={RUN_TAG}"):
            assert [row[:2] for row in read_csv_rows(path)[1:]] == [
                [run_id, name] for run_id in "01" for name in names
            ]
    days = [
        row[1] for row in read_csv_rows(f"{folder}/daily_mentions/run_tag={RUN_TAG}")
    ]
    assert days == ["days", *["2017-06-07", "2017-06-08"] * 2]


def test_sentiment_export_preserves_share_values(spark, folder):
    payload = shares(["TWITTER_GRID", 0.25, 0.625, 0.125], [None, 40, "0"])
    export_sentiment(
        runs(spark, {"sentiment_json": payload}, {"sentiment_json": payload[:-2]}),
        folder,
    )
    assert read_csv_rows(f"{folder}/sentiment") == [
        ["run_id", "Sentiment", "Positive", "Neutral", "Negative"],
        ["0", "TWITTER_GRID", "0.25", "0.625", "0.125"],
        ["0", "", "40.0", "", ""],
    ]
    assert read_csv_rows(f"{folder}/sentiment_rejected")[1:] == [["1", "unreadable"]]


def test_incomplete_cards_are_quarantined_or_raise_in_strict_mode(spark, folder):
    pages = runs(
        spark,
        {
            "page_html": card(mentionContent='a,\n"b"', authority=" 07 ")
            + card(country=None)
        },
    )
    with pytest.raises(InvalidInputError, match="no_country"):
        export_latest_mentions(pages, folder, strict=True)
    assert not Path(folder, "latest_mentions").exists()

    export_latest_mentions(pages, folder)
    assert read_csv_rows(f"{folder}/latest_mentions") == [
        ["run_id", "username", "content", "country", "authority", "time", "date"],
        ["0", "ann", 'a,\n"b"', "USA", "07", "3:05 PM", "Mar 7, 2024"],
    ]
    assert collect_sorted(
        spark.read.parquet(f"{folder}/incomplete_cards"), "pos", "error"
    ) == [(1, "no_country")]


def test_archived_runs_share_tag_and_stop_at_first_invalid_table(spark, folder):
    archive = RunArchive(spark, folder)
    invalid_payloads = [
        {"activity_json": None},
        {"sentiment_json": ""},
        {"page_html": None},
        {"page_html": card(date=None)},
    ]
    archive.store(runs(spark, {}, *invalid_payloads, {"tz": "Asia/Tokyo"}))
    assert collect_sorted(
        archive.stopped_runs(), "run_id", "failed_table", "error"
    ) == [
        (1, "daily_mentions", "unreadable"),
        (2, "sentiment", "unreadable"),
        (3, "latest_mentions", "no_page"),
        (4, "latest_mentions", "no_date"),
    ]
    days = [(0, "2017-06-07", 10, 5, 1, 16), (1, "2017-06-08", 20, None, 2, 22)]
    assert collect_sorted(archive.daily_mentions(RUN_TAG)) == [
        (run_id, *day) for run_id in (0, 2, 3, 4) for day in days
    ]
    assert collect_sorted(archive.sentiment(RUN_TAG)) == [
        (run_id, 0, "NEWS", 0.25, 0.5, 0.25) for run_id in (0, 3, 4)
    ]
    assert collect_sorted(archive.latest_mentions(RUN_TAG)) == [
        (0, 0, "ann", "hi", "USA", "4", "3:05 PM", "Mar 7, 2024")
    ]
    assert collect_sorted(archive.latest_mentions("20240310-103000"), "run_id") == [
        (5,)
    ]


def test_archive_store_upserts_by_run_id(spark, folder):
    archive = RunArchive(spark, folder)
    archive.store(runs(spark, {}, {}))
    archive.store(runs(spark, {"started_at": after(days=30), "sentiment_json": None}))
    assert collect_sorted(archive.summary()) == [
        (0, "20240409-013000", 2, None, None),
        (1, RUN_TAG, 2, 1, 1),
    ]


def test_resume_archives_remaining_runs_exactly_once(spark, folder):
    RunArchive(spark, folder).resume(runs(spark, {}))
    all_runs = runs(spark, {"page_html": card() * 5}, {"page_html": ""})
    with stopped_before_publishing():
        RunArchive(spark, folder).resume(all_runs)
    RunArchive(spark, folder).resume(all_runs)
    assert collect_sorted(
        RunArchive(spark, folder).summary(), "run_id", "mention_rows"
    ) == [(0, 1), (1, 0)]


def test_search_report_publishes_four_panels_from_same_hits(spark, folder):
    hit = {
        "mention_id": 1,
        "content": "the Acme, acme",
        "country": "USA",
        "sentiment": "negative",
        "authority": 7,
    }
    later_hit = {
        "mention_id": 2,
        "content": "#acme wins",
        "country": "USA",
        "source": "TWITTER_GRID",
        "ts": after(days=1),
    }
    mentions = table(
        spark,
        "mentions",
        [hit, hit, later_hit, {"mention_id": 3, "content": "acme", "country": "CAN"}],
    )
    stop_words = table(spark, "stop_words", [{"word": "the", "lang": "en"}])
    report = publish_search_report(mentions, stop_words, Search("ACME", "USA"), folder)

    def read_panel(name):
        return [
            ",".join(row)
            for row in read_csv_rows(f"{folder}/{name}/run_tag={report.run_tag}")
        ]

    assert read_panel("daily_mentions") == [
        "days,NEWS,TWITTER,ALL SOURCES",
        "2024-03-10,1,0,1",
        "2024-03-11,0,1,1",
    ]
    assert read_panel("sentiment") == [
        "Sentiment,Positive,Neutral,Negative",
        "NEWS,0.0,0.0,1.0",
        "TWITTER_GRID,,,",
    ]
    assert read_panel("top_terms") == [
        "term,rank,n,weight",
        "acme,1,3,1.0",
        f"wins,2,1,{1 / 3}",
    ]
    assert read_panel("latest_mentions") == [
        "username,content,country,authority,time,date",
        ",#acme wins,USA,,01:30,2024-03-11",
        ",the Acme, acme,USA,7,01:30,2024-03-10",
    ]
    assert collect_sorted(report.summary, "source", "mentions", "top_term") == [
        ("NEWS", 1, None),
        ("TWITTER_GRID", 1, "wins"),
    ]
