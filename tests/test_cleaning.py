"""Test trimming, casting, default values and deduplication by key."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopyard.operators.cleaning import CleaningRules, MissingColumnsError, clean_records
from hopyard.schemas import LANDED_RECORD_SCHEMA
from tests.building import make_landed_record, table
from tests.comparing import assert_rows_equal


def run_cleaning(spark, *rows, without=()):
    return clean_records(
        table(spark, LANDED_RECORD_SCHEMA, rows).drop(*without), within=["run_date"]
    )


def test_only_ascii_spaces_are_trimmed(spark):
    cleaned = run_cleaning(
        spark, make_landed_record(" a ", name="\tAle ", city=" Rye\n")
    )
    assert_rows_equal(cleaned.select("id", "name", "city"), [("a", "\tAle", " Rye\n")])


def test_unparseable_coordinates_become_null_and_out_of_range_values_are_kept(spark):
    expected = {"n/a": None, "": None, "1,5": None, "999": 999.0, " -1.5e1 ": -15.0}
    cleaned = run_cleaning(
        spark, *(make_landed_record(f"<{text}>", latitude=text) for text in expected)
    )
    assert_rows_equal(
        cleaned.select("id", "latitude"), [(f"<{k}>", v) for k, v in expected.items()]
    )


def test_only_null_locations_default_to_unknown(spark):
    rows = make_landed_record(
        "a", country=None, state=None, state_province="North"
    ), make_landed_record("b", state="  ")
    expected = [("a", "Unknown", "Unknown"), ("b", "Tessa", "")]
    assert_rows_equal(
        run_cleaning(spark, *rows).select("id", "country", "state"), expected
    )


def test_deduplication_keeps_latest_record_and_breaks_ties_by_greatest_name(spark):
    rows = [
        make_landed_record(" a", name="Alpha", updated_at="2025-02-01"),
        make_landed_record("a", name="Older", updated_at="2025-01-01"),
        make_landed_record("a", name="Undated"),
        make_landed_record("b", name="Bravo", updated_at="2025-01-01"),
        make_landed_record("b", name="bravo", updated_at="2025-01-01"),
    ]
    assert_rows_equal(
        run_cleaning(spark, *rows).select("id", "name"),
        [("a", "Alpha"), ("b", "bravo")],
    )
    ranked_by_name = run_cleaning(spark, *rows, without=["updated_at"])
    assert_rows_equal(
        ranked_by_name.select("id", "name"), [("a", "Undated"), ("b", "bravo")]
    )


def test_tiebreaker_columns_apply_in_priority_order(spark):
    sort_columns = (
        "updated_at name brewery_type street city state postal_code country".split()
    )
    sort_columns += ["longitude", "latitude", "phone", "website_url"]

    def make_values(
        position: int, tiebreak_value: int, trailing_value: int
    ) -> list[int]:
        return (
            [5] * position
            + [tiebreak_value]
            + [trailing_value] * (len(sort_columns) - position - 1)
        )

    rows = [
        make_landed_record(
            column,
            **dict(
                zip(
                    sort_columns,
                    map(str, make_values(position, *value_pair)),
                    strict=True,
                )
            ),
        )
        for position, column in enumerate(sort_columns)
        for value_pair in ((4, 9), (6, 1))
    ]
    deduplicated = run_cleaning(spark, *rows).select("id", *sort_columns[1:]).collect()
    expected = {
        column: make_values(position, 6, 1)[1:]
        for position, column in enumerate(sort_columns)
    }
    assert {
        key: [int(value) for value in values] for key, *values in deduplicated
    } == expected


def test_null_ids_are_deduplicated_within_each_run_date(spark):
    rows = (
        make_landed_record(None),
        make_landed_record(None),
        make_landed_record(""),
        make_landed_record(" "),
        make_landed_record(None, "2025-08-17"),
    )
    expected = [("2025-08-16", None), ("2025-08-16", ""), ("2025-08-17", None)]
    assert_rows_equal(run_cleaning(spark, *rows).select("run_date", "id"), expected)


def test_missing_columns_raise_only_when_required(spark):
    assert (
        "phone"
        not in run_cleaning(spark, make_landed_record("a"), without=["phone"]).columns
    )
    with pytest.raises(MissingColumnsError, match="id, latitude"):
        run_cleaning(spark, make_landed_record("a"), without=["id", "latitude"])


def test_input_without_columns_is_returned_unchanged(spark):
    empty_df = spark.range(0).select()
    assert clean_records(empty_df) is empty_df


def test_custom_rules_support_other_schemas(spark):
    rules = CleaningRules(
        key="sku",
        version="edition",
        required=("sku",),
        trimmed=("sku",),
        numeric=("price",),
        defaults={"shelf": "none"},
        output=("sku", "shelf", "price"),
    )
    df = spark.sql(
        "VALUES (7, 1, 'top', '1'), (7, 2, NULL, '2.5') t(sku, edition, shelf, price)"
    )
    assert_rows_equal(clean_records(df, rules), [("7", "none", 2.5)])


VALUES = st.sampled_from([None, "", " ", "a", "a ", "B", "é", "￮", "🍺"])


@given(st.lists(st.tuples(VALUES, VALUES, VALUES, VALUES), min_size=60, max_size=200))
def test_deduplication_keeps_bytewise_greatest_record_regardless_of_input_order(
    spark, records
):
    def trim_spaces(text):
        return text and text.strip(" ")

    def sort_key(values):
        return [(value is not None, (value or "").encode()) for value in values]

    max_by_key = {}
    for key, updated_at, name, city in records:
        values = (updated_at, trim_spaces(name), trim_spaces(city))
        max_by_key[trim_spaces(key)] = max(
            values, max_by_key.get(trim_spaces(key), values), key=sort_key
        )
    expected = [(key, name, city) for key, (_, name, city) in max_by_key.items()]

    rows = [
        make_landed_record(key, updated_at=updated_at, name=name, city=city)
        for key, updated_at, name, city in records
    ]
    cleaned = run_cleaning(spark, *rows)
    cleaned_twice = clean_records(cleaned, within=["run_date"])
    for result in (cleaned, cleaned_twice, run_cleaning(spark, *reversed(rows), *rows)):
        assert_rows_equal(result.select("id", "name", "city"), expected)
