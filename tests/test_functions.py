"""Tests for column expressions, using Python's standard parsers as the reference."""

from __future__ import annotations

import base64
import json
import re
from datetime import UTC, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, when

from tests.comparing import collect_dicts
from trailhouse.functions import json_text, times, web
from trailhouse.sources.frames import create_local_df

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


def evaluate(spark, texts, expression):
    df = create_local_df(spark, enumerate(texts), "place int, text string")
    results = collect_dicts(df.select("place", expression(col("text")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def corrupt_texts(texts, fragments, count):
    """Yield `count` fuzzed strings, each made by applying up to three random edits to one of `texts`."""
    rng = Random(0)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 1) :]
            )
        yield text


def reference_parse_object(text):
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return None
    return value if isinstance(value, dict) else None


def assert_parsing_matches_python(spark, texts):
    def parse_and_edit(text):
        fields = json_text.parse_object(text)
        result = struct(
            fields.alias("fields"),
            json_text.non_string_valued_keys(text, fields).alias("typed"),
            json_text.set_json_fields(text, fields, ip=lit('"set"')).alias("edited"),
        )
        return when(fields.isNotNull(), result)

    for text, result in zip(texts, evaluate(spark, texts, parse_and_edit), strict=True):
        expected = reference_parse_object(text)
        assert (result is None) == (expected is None), text
        if result is not None:
            non_string_keys = result["typed"]
            actual = {
                key: json.loads(value) if key in non_string_keys else value
                for key, value in result["fields"]
            }
            assert actual == expected, text
            assert json.loads(result["edited"]) == {**expected, "ip": '"set"'}, text
            assert len(json.loads(result["edited"], object_pairs_hook=list)) == len(
                {*expected, "ip"}
            ), text


def test_fuzzed_json_is_accepted_exactly_when_python_accepts_it(spark):
    originals = [
        '{"a":1,"b":"x\\"y","a":"2","c":{"z":[1,true,null,"q"]},"n":null}',
        ' {"k":"[1]", "ip":"forged","t":false,"e":"", "f":-1.5e3}\n',
        "{}",
    ]
    fragments = [*"\"',:{}[]\\ \t\n1x\0é.-/", "", "]}", ",{}"]
    assert_parsing_matches_python(
        spark, list(corrupt_texts(originals, fragments, 5000))
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.text(), JSON_VALUES, max_size=4), min_size=15, max_size=30
    ),
    st.booleans(),
)
def test_arbitrary_json_objects_round_trip(spark, objects, ensure_ascii):
    assert_parsing_matches_python(
        spark, [json.dumps(value, ensure_ascii=ensure_ascii) for value in objects]
    )


def test_nested_values_serialize_to_compact_json_preserving_key_order(spark):
    [fields] = evaluate(
        spark, ['{"v": {"z": [1, "a b", "é"], "a": null}}'], json_text.parse_object
    )
    assert fields == [("v", '{"z":[1,"a b","é"],"a":null}')]


def test_duplicate_nested_keys_keep_last_value_and_strings_are_unchanged(spark):
    nested = (
        '{"k": {"x": [1, "},"]}, "o": [{"k": 1, "k": 2, "k": 3}, {"k": 4}], "k": 2.50}'
    )
    json_string = '{"k":1,"k":2}'
    [fields] = evaluate(
        spark,
        [f'{{"v": {nested}, "s": {json.dumps(json_string)}}}'],
        json_text.parse_object,
    )
    assert fields == [("v", '{"o":[{"k":3},{"k":4}],"k":2.50}'), ("s", json_string)]


def test_large_json_is_parsed_without_truncation(spark):
    assert_parsing_matches_python(
        spark, [json.dumps({"n": 1, "ip": "", "trace": 'line "x"\n' * 100_000})]
    )


def test_base64_must_be_standard_and_padded(spark):
    def reference_decode(payload):
        if not re.fullmatch(
            r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", payload
        ):
            return None
        try:
            return base64.b64decode(payload).decode()
        except UnicodeDecodeError:
            return None

    originals = [
        base64.b64encode(text.encode()).decode()
        for text in ("", "a", "ab", "abc", "größe")
    ]
    payloads = list(corrupt_texts(originals, [*"AQ= \n-é", "", "==", "    "], 3000))
    assert evaluate(spark, payloads, json_text.decode_base64) == list(
        map(reference_decode, payloads)
    )


def test_base64_has_no_line_breaks(spark):
    text = "é" * 500
    assert evaluate(spark, [text], json_text.encode_base64) == [
        base64.b64encode(text.encode()).decode()
    ]


def test_parses_iso_timestamps(spark):
    valid = [
        "2025-03-09",
        "2025-03-09T02:30",
        "2025-03-09 02:30Z",
        "2025-03-09T02:30+23:59",
        "2025-03-09T02:30:01.123456789-01:30",
        "1969-12-31T23:59:59.5Z",
    ]
    invalid = [
        None,
        "",
        "2025",
        "2025-02-29",
        "2025-3-9",
        "20250309T023000",
        "2025-03-09T24:00",
        " 2025-03-09",
    ]
    expected = [
        ts.replace(tzinfo=ts.tzinfo or UTC) for ts in map(datetime.fromisoformat, valid)
    ]
    assert evaluate(spark, valid, times.parse_iso_time) == expected
    assert evaluate(spark, invalid, times.parse_iso_time) == [None] * len(invalid)


def test_timestamps_truncate_to_milliseconds_without_changing_date(spark):
    texts = ["2025-03-09T23:59:59.999999Z", "1969-12-31T23:59:59.0019Z"]
    formatted = evaluate(
        spark, texts, lambda text: times.format_iso_time(times.parse_iso_time(text))
    )
    assert formatted == ["2025-03-09T23:59:59.999Z", "1969-12-31T23:59:59.001Z"]


def test_parses_access_log_timestamps(spark):
    texts = [
        "05/May/2025:23:22:36 -0730",
        "31/Apr/2025:10:00:00 +0000",
        "05/Mai/2025:10:00:00 +0000",
        "-",
    ]
    expected = [datetime(2025, 5, 6, 6, 52, 36, tzinfo=UTC), None, None, None]
    assert evaluate(spark, texts, times.parse_access_log_time) == expected


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            lambda text: web.cookie_value(text, "id"),
            {
                "a=1; id=x=y ; id=z": "x=y",
                "id=; id=z": None,
                "myid=x; ID=y; a=id=z": None,
                " id= x": " x",
            },
        ),
        (
            web.page_host,
            {
                "https://a.test:81/x": "a.test:81",
                "http://a.test?u=@b/": "a.test",
                "ftp://a.test": None,
            },
        ),
        (
            web.page_path,
            {"https://a.test/x/?q={|}#y": "/x/", "https://a.test#/y": "/", "/x": None},
        ),
        (
            web.referring_site,
            {"https://WWW.É.test:1/": "www.É.test", "app://": None, "a.test": None},
        ),
        (
            web.device_kind,
            {
                "X Tablet Mobile": "tablet",
                "RoBot Mobile": "bot",
                "": "unknown",
                "X": "desktop",
            },
        ),
    ],
)
def test_parses_cookies_urls_and_user_agents(spark, expression, cases):
    assert evaluate(spark, cases, expression) == list(cases.values())
