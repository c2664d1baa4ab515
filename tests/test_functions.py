from __future__ import annotations

import re
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.functions import times
from earshot.functions.numbers import to_int
from earshot.functions.payloads import parse_payload, request_url, unwrap_jsonp
from earshot.functions.text import (
    SPACE,
    WHITESPACE,
    collapse_whitespace,
    has_token,
    strip_text,
    tokens,
)
from tests.building import after, evaluate, make_df

BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"
TEXTS = st.lists(
    st.text(WHITESPACE + f"aZé電½_'🙂{BOLD_A}\N{ZERO WIDTH SPACE}"),
    min_size=30,
    max_size=60,
)


def check(spark, expression, cases: dict, input_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, input_type), strict=True))
        == cases
    )


def test_whitespace_characters_and_regex_class_are_equivalent(spark):
    python_whitespace = {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    assert set(WHITESPACE) == python_whitespace | {"\N{MONGOLIAN VOWEL SEPARATOR}"}
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    assert evaluate(spark, F.regexp_extract_all("x", F.lit(SPACE), 0), [all_chars]) == [
        list(WHITESPACE)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_text_functions_match_python_equivalents(spark, texts):
    expression = F.struct(
        strip_text("x"), collapse_whitespace("x"), tokens("x"), has_token("x", "z")
    )
    for text, result in zip(texts, evaluate(spark, expression, texts), strict=True):
        stripped = text.strip(WHITESPACE)
        words = re.findall(r"[^\W_]+", text.lower())
        assert tuple(result) == (
            stripped,
            re.sub(f"[{WHITESPACE}]+", " ", stripped),
            words,
            "z" in words,
        )


def test_has_token_matches_whole_tokens_case_insensitively(spark):
    matching = dict.fromkeys(
        ["#SEÑAL", "señal's", "@señal_care", "señalx señal", "🙂señal"], True
    )
    check(
        spark,
        has_token("x", "Señal"),
        matching | {"SeñalPlus": False, f"{BOLD_A}señal": False, None: None},
    )


@pytest.mark.parametrize("keyword", ["dead zone", "", "a.c", "("])
def test_has_token_is_false_when_keyword_is_not_a_single_token(spark, keyword):
    check(spark, has_token("x", keyword), {keyword: False, "abc": False})


def test_to_int_truncates_numbers_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "4": 4,
        " 4 ": 4,
        "+4.7": 4,
        "-4.7": -4,
        "9007199254740993": 9007199254740993,
    }
    invalid_cases = dict.fromkeys(
        ["five", "", "4\n", "1e2", "1.0E3", "NaN", "٤", "9" * 30, None]
    )
    check(spark, to_int("x"), valid_cases | invalid_cases)
    check(
        spark,
        to_int("x"),
        {4.7: 4, -0.00001: 0, 12345678.9: 12345678, float("inf"): None},
        "double",
    )
    json_cases = {"1e3": 1000, "-2.5E-9": 0, "4.7": 4, '" 4 "': 4} | dict.fromkeys(
        ['"1.0E3"', "true", "[4]", "null"]
    )
    check(spark, to_int(F.parse_json("x")), json_cases)


def test_parse_date_preserves_local_date_and_ignores_offset(spark):
    cases = {
        "2017-06-07T23:30:00.000-05:00": date(2017, 6, 7),
        "2017-06-06T00:10:00.000+09:00": date(2017, 6, 6),
    }
    cases |= dict.fromkeys(
        ["2023-02-30T00:00:00Z", "soon", "2023-1-2", " 2023-01-02", "0000-01-01", None]
    )
    check(spark, times.parse_date("x"), cases)
    check(
        spark,
        times.parse_date("x", ["MMM d, yyyy"]),
        {"Jun 7, 2017": date(2017, 6, 7), "soon": None},
    )


@pytest.mark.parametrize(
    ("zone", "day"),
    [
        ("UTC", "2017-06-07"),
        ("America/New_York", "2017-06-07"),
        ("America/Los_Angeles", "2017-06-06"),
    ],
)
def test_epoch_day_uses_given_timezone(spark, zone, day):
    check(
        spark,
        times.epoch_day("x", zone),
        {1496808000000: day, 2**62: None, None: None},
        "bigint",
    )


def test_unknown_timezone_falls_back_to_utc(spark):
    check(
        spark,
        times.zone_or_utc("x"),
        {"Asia/Tokyo": "Asia/Tokyo", "Mars/Olympus": "UTC", "": "UTC", None: "UTC"},
    )


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    dst_gap_ts = after(hours=1, microseconds=5)
    check(spark, times.clock_time("x"), {dst_gap_ts: "02:30"}, "timestamp_ntz")
    check(spark, times.time_tag("x"), {dst_gap_ts: "20240310-023000"}, "timestamp_ntz")
    interval = make_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(after(), after(hours=2))]
    )
    assert interval.select(times.seconds_between("a", "b")).first()[0] == 7200


def test_parse_display_timestamp_accepts_only_valid_values(spark):
    timestamp = times.parse_display_timestamp(
        F.substring_index("x", "|", 1), F.substring_index("x", "|", -1)
    )
    cases = {
        "Mar 7, 2024|3:05 PM": datetime(2024, 3, 7, 15, 5),
        "Feb 29, 2024|12:00 AM": datetime(2024, 2, 29),
        "Dec 31, 2023|12:59 PM": datetime(2023, 12, 31, 12, 59),
    }
    invalid = [
        "Yesterday|3:05 PM",
        "Feb 30, 2024|3:05 PM",
        "Mar 7, 2024|13:05 PM",
        "Mar 7, 2024|0:05 AM",
        "|",
        None,
    ]
    check(spark, timestamp, cases | dict.fromkeys(invalid))


def test_unwrap_jsonp_removes_only_complete_wrappers(spark):
    document = '{"é":"(x)"}'
    wrapped = dict.fromkeys(
        [f"cb({document})", f"\N{EM SPACE}a.b$_1 ({document}) ;\n", document], document
    )
    unchanged = {
        body: body
        for body in (f"cb({document}", "<p>Busy (later)", "cb", "", ")(", None)
    }
    check(spark, unwrap_jsonp("x"), wrapped | unchanged)


def test_parse_payload_extracts_field_only_from_valid_json(spark):
    cases = {'{"a":{"q0":[1,2],"q1":"x"}}': [1, 2], ' {"a":{"q0":[]}}\n': []}
    # Deliberately corrupted documents, made up for this test.
    malformed = [
        '{"a":{"q0":[1]}',
        '{"a":{"q0":[1]}}}',
        '{"a":{"q0":[1]}} x',
        "{'a':{'q0':[1]}}",
        '[{"a":{"q0":[1]}}]',
    ]
    schema_mismatches = ['{"a":{"Q0":[1]}}', '{"a":{"q0":{}}}', "", None]
    check(
        spark,
        parse_payload("x", "array<int>", "a", "q0"),
        cases | dict.fromkeys([*malformed, *schema_mismatches]),
    )


def test_parse_payload_handles_very_long_strings(spark):
    document = F.concat(F.lit('{"a":"'), F.repeat(F.lit("z"), F.col("x")), F.lit('"}'))
    check(
        spark,
        F.length(parse_payload(document, "string", "a")),
        {21_000_000: 21_000_000},
        "int",
    )


def test_request_url_form_encodes_and_repeats_keys(spark):
    url = request_url(
        "https://example.com/r", [("f", "a:eq:1"), ("f", F.col("x")), ("n", 3)]
    )
    check(spark, url, {"é ~*": "https://example.com/r?f=a%3Aeq%3A1&f=%C3%A9+%7E*&n=3"})
