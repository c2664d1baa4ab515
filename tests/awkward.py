"""A small set of input tables made up entirely of edge cases.

Values are drawn from tiny ranges, so ties, duplicates, cycles and hot keys are common, and timestamps fall
exactly on the boundaries that queries check. All texts, including the corrupted ones, are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import (
    START,
    activity,
    arrow_table,
    card,
    make_review_payload,
    shares,
)

PRODUCTS = ["p1", "p1", "p1", "P1", "p 2/é*~", "p3", "p4", "unlisted"]
SOURCES = [
    "TWITTER_GRID",
    "TWITTER_GRID",
    "INSTAGRAM_GRID",
    "NEWS",
    "News",
    "TWITTER",
    "Q.A `x`",
    "days",
]
ACCOUNTS = ["hot", "hot", "hot", "Hot", "ann", "bo_2", "cy", "di", "ed", "", None]
LOCALES = ["en_US", "en_US", "en_US", "en_us", "de_DE", None]
WORDS = [
    *"Zelvano #ZELVANO zelvano's ZelvanoPlus Brivo k1 K2 the und not good bad señal 電池 ½ 42 ｚ".split(),
    *"@hot @ANN @bo_2 @cy @di@ed @nobody".split(),
    "\N{MATHEMATICAL BOLD CAPITAL A}zelvano",
    "cafe\N{COMBINING ACUTE ACCENT}",
    '"quoted", \\',
]
SEPARATORS = [
    " ",
    " ",
    "  ",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "🙂",
]
MIDNIGHT_MS = 1_709_960_400_000


def _random_text(rng: Random) -> str | None:
    fragments = [
        rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(rng.randrange(7))
    ]
    return None if rng.random() < 0.05 else "".join(fragments) + rng.choice(["", "\n"])


def _random_timestamp(rng: Random) -> datetime:
    days = rng.choice([-45, -8, -7, -3, 0, 0, 0, 0, 1, 3, 7, 21, 22])
    return START + timedelta(
        days=days,
        minutes=30 * rng.randrange(-4, 5),
        microseconds=rng.choice([0, 0, 0, 1]),
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    return rng.sample(rows, len(rows))


def _review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "product_id": rng.choice(PRODUCTS),
        "author_id": rng.choice(
            [None, 1, rng.randrange(90), rng.randrange(90), rng.randrange(90)]
        ),
        "title": _random_text(rng),
        "review_text": _random_text(rng),
        "submitted_at": _random_timestamp(rng),
        "nickname": rng.choice([" kit ", "", None]),
        "rating": rng.choice([1, 1, 1, 2, 3, 4, 5, 5, 0, 10, None]),
        "locale": rng.choice(LOCALES),
        "is_ratings_only": rng.choice([False, False, False, False, True, None]),
    }


def _random_comment(rng: Random, comment_id: int) -> dict:
    return {
        "comment_id": comment_id,
        "review_id": rng.choice([7, rng.randrange(450), rng.randrange(450)]),
        "author_id": rng.choice([None, 1, 2]),
        "submitted_at": _random_timestamp(rng),
        "comment_text": _random_text(rng),
        "locale": rng.choice(LOCALES),
    }


def _random_mention(rng: Random, mention_id: int) -> dict:
    posted_at = _random_timestamp(rng)
    content = _random_text(rng)
    if content and rng.random() < 0.5:
        topic = rng.randrange(25)
        content += f" t{topic} t{topic + rng.randrange(3)}"
    return {
        "mention_id": mention_id,
        "ts": posted_at,
        "source": rng.choice(SOURCES),
        "username": rng.choice(ACCOUNTS),
        "content": content,
        "country": rng.choice(["USA", "USA", "USA", "usa", " USA ", "\tUSA", "", None]),
        "lang": rng.choice(["en", "en", "en", "EN", None]),
        "authority": rng.choice([0, 6, 7, 10, None]),
        "sentiment": rng.choice(
            ["positive", "neutral", "negative", "negative", "Positive", "", None]
        ),
        "reply_to": rng.choice(
            [None, mention_id, mention_id - 1, mention_id - 1, mention_id + 1, 5, 9999]
        ),
        "received_at": posted_at
        + timedelta(
            hours=rng.choice([-1, 0, 24, 200]), microseconds=rng.choice([0, 1])
        ),
    }


def _random_review_payload(rng: Random) -> dict | None:
    fields = {
        "Title": rng.choice(["", " a\n", "b"]),
        "Rating": rng.choice([4, 4, 4.7, "4", " +5 ", "-2.9", 0]),
    }
    if rng.random() < 0.2:
        fields |= {
            "ReviewText": _random_text(rng),
            "UserNickname": " kit ",
            "Extra": rng.choice([[1], {"a": 1}, True]),
        }
    if rng.random() < 0.08:
        invalid_fields = {
            "ProductId": "nope",
            "Title": None,
            "SubmissionTime": "2023-02-30T01:00:00Z",
            "Rating": "1e2",
        }
        fields |= rng.sample(
            [*invalid_fields.items(), ("Rating", True), ("ProductId", None)], 2
        )
    return (
        None
        if rng.random() < 0.01
        else make_review_payload(rng.choice([None, *range(12)]), **fields)
    )


def _random_body(rng: Random, total: int | None) -> str | None:
    reviews = [
        _random_review_payload(rng) for _ in range(rng.choice([0, 1, 2, 2, 3, 3]))
    ]
    text = json.dumps(
        {"BatchedResults": {"q1": 5, "q0": {"TotalResults": total, "Results": reviews}}}
    )
    if rng.random() < 0.8:
        return rng.choice([text, f"cb({text})", f" a.b$_1 ( {text} ) ;\n"])
    wrong_schema_body = '{"BatchedResults": {"q0": {"TotalResults": 1, "Results": {}}}}'
    return rng.choice(
        [
            None,
            "",
            "<p>Busy (later)",
            text[:-1],
            f"{text}}}",
            f"{text} x",
            f"cb({text}",
            wrong_schema_body,
        ]
    )


def _random_captures(rng: Random) -> Iterator[dict]:
    for crawl in range(70):
        product = rng.choice(PRODUCTS)
        total = rng.choice([None, 0, 1, 2, 3, 4, 5, 6, 31, 95])
        for offset in [0, 30, 60, 90, 120][: rng.randrange(6)] + rng.choices(
            [0, 30, 45, 150], k=rng.randrange(3)
        ):
            started_at = _random_timestamp(rng)
            yield {
                "crawl_id": crawl // 2,
                "product_id": product,
                "page_offset": offset,
                "started_at": started_at,
                "fetched_at": rng.choice(
                    [
                        None,
                        started_at + timedelta(microseconds=rng.randrange(-999, 10**7)),
                    ]
                ),
                "http_status": rng.choice([200, 200, 200, 503, None]),
                "body": _random_body(rng, total),
            }


def _random_series(rng: Random) -> list[tuple[int | None, object]]:
    steps = range(rng.randrange(2), rng.randrange(1, 6))
    counts = [5, "7", 5.6, -1.5, " 0 "] * 8 + ["n/a", None]
    return [
        (
            None if rng.random() < 0.03 else MIDNIGHT_MS + step * 43_200_000,
            rng.choice(counts),
        )
        for step in steps
    ]


def _page(rng: Random) -> str:
    fragments = [
        card(),
        card(country="CAN", authority=" 07 "),
        card(time="12:00 AM", authority="1234567890"),
        card(
            time="2:30 AM", date="Mar 10, 2024", mentionContent="a<br>b &amp;amp; <b>c"
        ),
        card(date=rng.choice(["Yesterday", "Feb 30, 2024", "Feb 29, 2024", None])),
        card(time="13:05 PM", mentionContent=card(username="")),
        f"<!-- {card()} --><script>'{card()}'</script>",
        "<BODY><p class='x\tad'> one <i>two</p>",
        "</body></div>",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(5)))


def _random_run(rng: Random, run_id: int) -> dict:
    def maybe_corrupt(payload: str) -> str | None:
        return (
            payload
            if rng.random() < 0.85
            else rng.choice([None, "", '{"loading":true}', '{"query1":[{"a'])
        )

    sources = [*SOURCES * 3, None]
    values = [0.25, 0.5, 40, 0, 0.125, -0.25] * 3 + [None, "0.5", "NaN"]
    return {
        "run_id": run_id,
        "search_id": rng.choice([1, 1, 2, 99]),
        "started_at": _random_timestamp(rng),
        "tz": rng.choice(
            [None, "UTC", "America/Los_Angeles", "Asia/Kolkata", "Mars/Olympus", ""]
        ),
        "activity_json": maybe_corrupt(
            activity(
                *((rng.choice(sources), _random_series(rng)) for _ in range(run_id % 4))
            )
        ),
        "sentiment_json": maybe_corrupt(
            shares(
                *(
                    [rng.choice(sources), *rng.choices(values, k=3)]
                    for _ in range(run_id % 5)
                )
            )
        ),
        "page_html": maybe_corrupt(_page(rng)),
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    devices = [
        ("p1", 'One, 6"', "Zelvano", "K1", "phone"),
        ("P1", 'One, 6"', "ZELVANO", "k1", "Phone"),
        ("p 2/é*~", "Two", "Brivo", "K2", "phone"),
        ("p3", "Three", None, None, None),
        ("p4", "Four", "Señal", "K 4", "phone"),
        ("unreviewed", "Five", "Never Named", "K5", "watch"),
    ]
    searches = [
        ("Zelvano", "USA", "en"),
        ("zelvano", "USA", "en"),
        ("ZELVANO", None, None),
        ("not good", None, None),
    ]
    searches += [("電池", "", None), ("the", None, "EN"), ("", None, None)]
    captures = list(_random_captures(rng))
    reviews = [_review(rng, review_id) for review_id in range(-20, 420)]
    resubmitted = [
        rng.choice(reviews[:9])
        | {"review_id": n, "submitted_at": _random_timestamp(rng)}
        for n in range(420, 435)
    ]
    tables = {
        "products": [
            dict(zip(("product_id", "device", "brand", "model", "category"), row))
            for row in devices
        ],
        "authors": [
            {"author_id": 1},
            {"author_id": 2, "author_name": "Bo", "country": "CAN"},
        ],
        "reviews": [*reviews, *resubmitted],
        "review_comments": _with_duplicates(
            rng, [_random_comment(rng, comment_id) for comment_id in range(500)]
        ),
        "review_pages": [
            {"capture_id": n, **row}
            for n, row in enumerate(rng.sample(captures, len(captures)))
        ],
        "mentions": _with_duplicates(
            rng, [_random_mention(rng, mention_id) for mention_id in range(-20, 500)]
        ),
        "saved_searches": [
            {"search_id": n, "keyword": keyword, "country": country, "lang": lang}
            for n, (keyword, country, lang) in enumerate(searches)
        ],
        "dashboard_runs": [_random_run(rng, run_id) for run_id in range(120)],
        "stop_words": [
            {"word": word, "lang": lang}
            for word in ("the", "und")
            for lang in ("en", "de")
        ],
        "pages": [
            {"page_id": page_id, "html": _page(rng) or None} for page_id in range(40)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
