"""Test parsing of JSON arrays that mix objects with other types, using synthetic documents (mostly edge cases)."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from earshot.functions.payloads import member_types, parse_payload
from earshot.reviews.responses import explode_reviews, profile_review_fields
from tests.building import evaluate, make_response, collect_sorted, table

NON_OBJECT_VALUES = [
    7,
    -0.5,
    True,
    None,
    "",
    "text",
    "{}",
    '{"Id":"9"}',
    ' {"Id": "9", "inner": []}',
    "\\",
    [],
    [{"Id": "8"}],
]


def pages(spark, *bodies: str):
    return table(
        spark,
        "review_pages",
        [
            {"capture_id": capture_id, "body": body}
            for capture_id, body in enumerate(bodies)
        ],
    )


def test_field_profile_ignores_non_object_entries(spark):
    profile = profile_review_fields(
        pages(
            spark,
            make_response(
                [{"Id": "1", "Rating": 4}, *NON_OBJECT_VALUES, {"Id": None, "Tags": []}]
            ),
        )
    )
    assert collect_sorted(profile, "field", "json_type", "n") == [
        ("Id", "null", 1),
        ("Id", "string", 1),
        ("Rating", "number", 1),
        ("Tags", "array", 1),
    ]


def test_field_profile_counts_duplicate_keys_once_per_object(spark):
    reviews = [
        '{"Id":"a","Id":"b"}',
        '{"Id":"a","Tags":[],"Id":2}',
        '{"Id":"c","Badges":{"top":1,"top":2}}',
    ]
    profile = profile_review_fields(
        pages(spark, make_response([]).replace("[]", f"[{','.join(reviews)}]"))
    )
    assert collect_sorted(profile, "field", "json_type", "n") == [
        ("Badges", "object", 1),
        ("Id", "number", 1),
        ("Id", "string", 2),
        ("Tags", "array", 1),
    ]


def test_member_types_match_python_json(spark):
    rng = random.Random(7)
    names = ['"a"', r'"a"', '"A"', '""', '"~"', r'"\""', r'"\\"', '"é🙂"']
    strings = [
        '"4"',
        '"null"',
        '"true"',
        '"{}"',
        '"[1]"',
        r'"\\\""',
        '"' + r"\n" * 20_000 + '"',
    ]
    values = [
        *names,
        *strings,
        "4",
        "-0.5",
        "1e999",
        "null",
        "true",
        "false",
        "[]",
        '["x"]',
        "{}",
        '{"x":1,"x":"2"}',
    ]
    types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }

    def make_entry() -> str:
        members = ",".join(
            f"{rng.choice(names)} : {rng.choice(values)}"
            for _ in range(rng.randrange(5))
        )
        return rng.choice(values) if rng.random() < 0.1 else f"{{{members}}}"

    def get_expected_types(text: str) -> list | None:
        try:
            objects = [
                entry if isinstance(entry, dict) else {}
                for entry in json.loads(text)["list"]
            ]
        except ValueError:
            return None
        return [
            sorted(
                (name, types.get(type(value), "number")) for name, value in obj.items()
            )
            for obj in objects
        ]

    valid_documents = [
        f'{{"list":[{",".join(make_entry() for _ in range(rng.randrange(4)))}]}}'
        for _ in range(400)
    ]
    documents = valid_documents + [
        text[: rng.randrange(len(text))] for text in valid_documents[:100]
    ]
    for text, actual in zip(
        documents, evaluate(spark, member_types("x", "list"), documents), strict=True
    ):
        assert (
            actual and [sorted(map(tuple, members or [])) for members in actual]
        ) == get_expected_types(text)


def test_double_encoded_review_is_not_parsed(spark):
    review = {"Id": "9", "Title": 'say "hi" \\'}
    raw_reviews = explode_reviews(
        pages(spark, make_response([json.dumps(review), review]))
    )
    assert collect_sorted(raw_reviews, "pos", "Id", "Title") == [
        (0, None, None),
        (1, "9", review["Title"]),
    ]


def test_non_object_entry_does_not_affect_other_entries(spark):
    entries = [
        r'{"Id":1.50}',
        r'{"Id":"a","Id":"b"}',
        r'{"\u0049d":"\u0022"}',
        '{"Id":{"b":1, "a":2}}',
        '{"x":1e999}',
    ]
    documents = [
        f"[{entry}{suffix}]"
        for entry in entries
        for suffix in ("", r',"{\u0022Id\u0022:1}"')
    ]
    ids = evaluate(
        spark, parse_payload("x", "array<struct<Id: string>>")["Id"], documents
    )
    assert [[*baseline_ids, None] for baseline_ids in ids[::2]] == ids[1::2]


def test_malformed_document_with_non_object_entry_parses_to_null(spark):
    malformed = [
        '[7,{"Id":"1"}',
        '[7,{"Id":"1"}]]',
        '[7,{"Id":"1"},]',
        r'[7,{"Id":"\q"}]',
        '{"Id":[7]}',
    ]
    assert evaluate(
        spark, parse_payload("x", "array<struct<Id: string>>"), malformed
    ) == [None] * len(malformed)


def test_document_with_trailing_content_parses_to_null(spark):
    suffixes = [
        "",
        ',"n":1',
        ',"whole":true}',
        ',{"list":[]}',
        ",null",
        '],"n":[1',
        ',{}],"n":[1',
        "}",
        "]",
        " 7",
    ]
    documents = [f'{{"list":[{{"Id":"1"}}]}}{suffix}' for suffix in suffixes]
    ids = evaluate(
        spark, parse_payload("x", "array<struct<Id: string>>", "list")["Id"], documents
    )
    assert ids == [["1"]] + [None] * (len(suffixes) - 1)


def test_parsing_corrupted_documents_matches_python_json(spark):
    rng = random.Random(5)

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"\\ 7'])
                + text[pos + rng.randrange(3) :]
            )
        return text[: rng.choice([None, None, -1, rng.randrange(len(text))])]

    def count_entries(text: str) -> int | None:
        try:
            entries = json.loads(text)["q"]["list"]
        except (ValueError, KeyError, TypeError):
            return None
        return len(entries) if isinstance(entries, list) else None

    valid_documents = [
        f'{{"q":{{"list":[{{"Id":"1"}},{entry}],"n":2}},"e":[]}}'
        for entry in ('{"x":[1]}', "7", '"{}"')
    ]
    documents = sorted({corrupt(rng.choice(valid_documents)) for _ in range(20_000)})
    sizes = evaluate(
        spark,
        F.array_size(parse_payload("x", "array<struct<Id: string>>", "q", "list")),
        documents,
    )
    assert [
        (text, size)
        for text, size in zip(documents, sizes, strict=True)
        if size != count_entries(text)
    ] == []


def test_parsing_nested_mixed_type_arrays_matches_python_json(spark):
    rng = random.Random(3)

    def make_entries(factory) -> list:
        return [
            rng.choice(NON_OBJECT_VALUES) if rng.random() < 0.3 else factory()
            for _ in range(rng.randrange(5))
        ]

    def make_inner() -> dict:
        return {rng.choice("ab"): rng.choice(["1", '"', "\\", "]}"])}

    def make_outer() -> dict:
        members = [
            ("Id", str(rng.randrange(9))),
            ("inner", make_entries(make_inner)),
            ("other", make_entries(make_inner)),
        ]
        return dict(rng.sample(members, rng.randint(1, 3)))

    def normalize(entries: list) -> list:
        objects = [entry if isinstance(entry, dict) else {} for entry in entries]
        return [
            (
                obj.get("Id"),
                [x if isinstance(x, dict) else {} for x in obj.get("inner") or []],
            )
            for obj in objects
        ]

    arrays = [make_entries(make_outer) for _ in range(500)]
    documents = [
        json.dumps({"q": {"list": entries, "n": 1}}, indent=rng.choice([None, 1]))
        + "\n"
        for entries in arrays
    ]
    schema = "struct<list: array<struct<Id: string, inner: array<map<string, string>>>>, n: int>"
    parsed = [
        page.asDict(recursive=True)
        for page in evaluate(spark, parse_payload("x", schema, "q"), documents)
    ]
    assert [(normalize(page["list"]), page["n"]) for page in parsed] == [
        (normalize(entries), 1) for entries in arrays
    ]
