"""Tests for column expressions. The malformed JSON inputs are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hopyard.functions.dates import (
    date_text,
    epoch_second,
    matches_date_pattern,
    format_epoch_second,
)
from hopyard.functions.json import (
    array_length,
    restore_number_text,
    keep_number_text,
    parse_array,
    parse_objects,
    tag_strings,
)
from hopyard.functions.text import (
    fill_template,
    normalise_text,
    phone_digits,
    website_host,
)
from hopyard.schemas import build_schema
from tests.building import table

SINGLE_FIELD_SCHEMA = build_schema(["a"])


def evaluate(spark, expression, texts) -> dict:
    df = table(spark, build_schema(["text"]), ({"text": text} for text in texts))
    return dict(df.select("text", expression).collect())


def test_array_length_is_null_unless_input_is_valid_json_array(spark):
    valid = {"[]": 0, " [ ]\n": 0, '[{"a": 1}, {}]': 2, '[1, null, "x", [2]]': 4}
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[",
        '[{"a": 1},',
        "[1,]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
    ]
    invalid += [
        "[1]]",
        "['a']",
        "[NaN]",
        "[01]",
        '["a\tb"]',
        '[{"a": tru}]',
        '[{"a": "\\x"}]',
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, array_length(col("text")), expected) == expected


def test_parse_objects_accepts_object_array_or_single_object(spark):
    expected = {
        '[{"a": "x"}, {"b": 1}, {"a": [1, {"c": null}]}]': [
            "x",
            None,
            '[1,{"c":null}]',
        ],
        '{"a": true}': ["true"],
        '[{"A": "x"}]': [None],
        "[]": [],
        '[{"a": "x"}, null]': None,
        '[{"a": "x"}, 1]': None,
        '{"a": "x"}, {"a": "y"}': None,
    }
    assert (
        evaluate(spark, parse_objects(col("text"), SINGLE_FIELD_SCHEMA)["a"], expected)
        == expected
    )


def test_parse_array_preserves_positions_of_non_object_elements(spark):
    expected = {'[1, {"a": "x"}, null]': [None, "x", None]}
    assert (
        evaluate(spark, parse_array(col("text"), SINGLE_FIELD_SCHEMA)["a"], expected)
        == expected
    )


NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


@given(st.lists(NUMBERS, min_size=100, max_size=100))
def test_numeric_literals_are_preserved_verbatim(spark, numbers):
    numbers = [
        *numbers,
        "0.00012",
        "37.0",
        "1.50",
        "5e-05",
        "-0",
        "-0.0",
        "5551234567.0",
    ]
    expected = {f'{{"k": "\\":1.50,", "a" : {number}\n}}': number for number in numbers}
    expected[json.dumps({"k": 1e-7, "a": ': 1.50, "b": 1.50}'})] = ': 1.50, "b": 1.50}'
    nested = f'{{"lat":45.123456789,"all":[{",".join(numbers)}]}}'
    expected[f'{{"a": {nested}}}'] = nested
    value_col = restore_number_text(
        parse_objects(keep_number_text(col("text")), SINGLE_FIELD_SCHEMA)[0]["a"]
    )
    assert evaluate(spark, value_col, expected) == expected


SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=5,
)


@given(st.lists(st.lists(VALUES, max_size=3), min_size=30, max_size=30))
def test_nested_value_parsing_matches_stdlib_json(spark, values):
    expected = {json.dumps({"a": value}, indent=1): value for value in values}
    value_col = restore_number_text(
        parse_objects(keep_number_text(col("text")), SINGLE_FIELD_SCHEMA)[0]["a"]
    )
    actual = evaluate(spark, value_col, expected)
    assert {text: repr(json.loads(actual[text])) for text in actual} == {
        text: repr(value) for text, value in expected.items()
    }


@pytest.mark.parametrize("prepare", [lambda text: text, keep_number_text, tag_strings])
def test_validation_matches_stdlib_json(spark, prepare):
    def get_expected_length(text: str) -> int | None:
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    rng = random.Random(0)
    valid_json = '[{"a": [1.50, {"k": 1e-7, "k": "x\\""}], "b": null}, -0, true]'
    fragments = [
        *'[]{}",:\\ 0.e-\n',
        "",
        "",
        "null",
        '],"x":[',
        '},"members":{"a":',
        ',"a":',
    ]
    texts = [
        '[{"id":"a"}]],"x":[1',
        '[1],"x":1',
        '[1]},"x":{"y":1',
        "[1]}}",
        '[1],"rejected":null',
    ]
    for _ in range(4000):
        text = valid_json
        for offset in rng.sample(range(len(valid_json) + 1), rng.randint(1, 2)):
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(2) :]
            )
        texts.append(text)
    expected = {text: get_expected_length(text) for text in texts}
    assert evaluate(spark, array_length(prepare(col("text"))), expected) == expected


def test_event_timestamps_parse_strictly_and_round_trip(spark):
    valid = ["2025-03-09T02:30:00Z", "1969-12-31T23:59:59Z", "2024-02-29T00:00:00Z"]
    invalid = [
        None,
        "",
        "2025-02-29T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T02:30:60Z",
    ]
    invalid += [
        "2025-3-9T02:30:00Z",
        "2025-03-09T02:30:00",
        valid[0] + "\n",
        " " + valid[0],
    ]
    expected = {timestamp: timestamp for timestamp in valid} | dict.fromkeys(invalid)
    assert (
        evaluate(spark, format_epoch_second(epoch_second(col("text"))), expected)
        == expected
    )


def test_matches_date_pattern_checks_format_only(spark):
    malformed_dates = [
        "tmp",
        "2025-08-16_copy",
        "2025-08-16\n",
        "2025-8-16",
        "２０２５-08-16",
    ]
    expected = {"2025-08-16": True, "2025-13-45": True} | dict.fromkeys(
        malformed_dates, False
    )
    assert evaluate(spark, matches_date_pattern(col("text")), expected) == expected


def test_date_text_accepts_strings_and_date_objects():
    assert date_text(dt.date(2025, 8, 6)) == date_text("2025-08-06") == "2025-08-06"
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        date_text("../other")


def test_template_placeholders_are_substituted_literally(spark):
    message_col = fill_template("100% <x>, <x> < >", {"x": col("text")})
    expected = {None: "100% ,  < >", "<x> %s": "100% <x> %s, <x> %s < >"}
    assert evaluate(spark, message_col, expected) == expected
    with pytest.raises(ValueError, match="without a field: y"):
        fill_template("<y>", {"x": col("text")})


def test_normalises_text_but_preserves_accents_and_leading_zeros(spark):
    expected = {"\tNEW   york ": "new york", "Río": "río", "０1": "01", None: None}
    assert evaluate(spark, normalise_text(col("text")), expected) == expected


def test_extracts_phone_digits_and_website_host(spark):
    phones = {"(555) 01-00": "5550100", "555 010": None, "٥٥٥٠١٠٠": None, None: None}
    assert evaluate(spark, phone_digits(col("text")), phones) == phones
    hosts = {
        "HTTPS://WWW.A.example/b": "a.example",
        "www.www.a#b": "www.a",
        "http://?q": None,
    }
    hosts |= {"ftp://a.example": "ftp:", " http://a": " http:"}
    assert evaluate(spark, website_host(col("text")), hosts) == hosts
