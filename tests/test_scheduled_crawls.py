from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from earshot.jobs.crawl_plan import CrawlQueue
from earshot.reviews.responses import review_table
from tests.building import (
    after,
    make_review_payload,
    make_response,
    collect_sorted,
    table,
)


def page(ids, total: int | None = 999, **fields) -> str:
    return make_response(
        [make_review_payload(review_id, **fields) for review_id in ids], total
    )


def make_pages(ids) -> list[str]:
    return [page(ids[start : start + 30], len(ids)) for start in range(0, len(ids), 30)]


def test_plan_schedules_by_review_growth_and_overwrites_queue(spark, folder):
    totals = {
        "brisk": [(0, 10), (1, 50), (2, 20), (39, 25)],
        "once": [(40, 7)],
        "quoted": [(0, '"7"'), (1, 7.5)],
        "slow": [(0, 3), (20.9, 6)],
        "still": [(20, 4), (30, 4)],
    }
    snapshots = [
        (product, *snapshot)
        for product, series in totals.items()
        for snapshot in series
    ]
    captures = [
        {
            "capture_id": -index,
            "crawl_id": index,
            "product_id": product,
            "started_at": after(days=days),
        }
        | {"body": f'cb({{"BatchedResults":{{"q0":{{"TotalResults":{total}}}}}}})'}
        for index, (product, days, total) in enumerate(snapshots)
    ]
    captures += [
        captures[0] | {"capture_id": 1, "body": "{"},
        captures[0] | {"capture_id": 2, "page_offset": 30},
    ]
    products_df = table(
        spark, "products", [{"product_id": product} for product in totals]
    )
    queue = CrawlQueue(spark, folder)
    with pytest.raises(FileNotFoundError):
        queue.read()
    assert collect_sorted(
        queue.plan(table(spark, "review_pages", captures), products_df)
    ) == [
        ("brisk", 4, 25, after(days=39), 45, 1, date(2024, 4, 19), True),
        ("once", 1, 7, after(days=40), 0, 1, date(2024, 4, 20), False),
        ("quoted", 0, None, None, 0, 1, None, True),
        ("slow", 2, 6, after(days=20.9), 3, 6, date(2024, 4, 5), True),
        ("still", 2, 4, after(days=30), 0, 30, date(2024, 5, 9), False),
    ]
    assert collect_sorted(queue.read(), "product_id") == [
        ("brisk",),
        ("quoted",),
        ("slow",),
    ]
    queue.plan(
        table(spark, "review_pages", captures),
        products_df.filter("product_id = 'once'"),
    )
    assert queue.read().isEmpty()
