"""Tests for data quality check outputs and failures. The truncated page is synthetic."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from hopyard.operators.counting import compute_gold_counts
from hopyard.quality.gold import reconcile_gold
from hopyard.quality.pages import MalformedPageError, quarantine_table, validate_pages
from hopyard.quality.queries import gold_reconciliation, location_spelling_variants
from hopyard.quality.silver import check_silver, review_table
from hopyard.schemas import PAGE_SCHEMA
from tests.building import DEFAULT_DATE, listing, page, record, silver, table
from tests.comparing import assert_rows_equal, connect_duckdb

TRUNCATED_JSON = ' [{"id": "é",\n "name": "'


def test_malformed_pages_are_quarantined_and_fail_strict_validation(spark, tmp_path):
    valid_page = page(1, [record("a"), {"id": "b"}])
    pages_df = table(
        spark, PAGE_SCHEMA, [valid_page, page(2, TRUNCATED_JSON), page(1, "{", "x")]
    )
    quarantine = quarantine_table(str(tmp_path))
    assert_rows_equal(
        validate_pages(pages_df, quarantine),
        [
            (DEFAULT_DATE, 1, "ok", 2, 1),
            (DEFAULT_DATE, 2, "malformed", None, None),
            ("x", 1, "stray_folder", None, None),
        ],
    )
    with pytest.raises(MalformedPageError, match=f"page 2 of run_date={DEFAULT_DATE}"):
        validate_pages(pages_df, quarantine, strict=True)
    assert_rows_equal(quarantine.read(spark), [(DEFAULT_DATE, 2, TRUNCATED_JSON)])
    validate_pages(
        table(spark, PAGE_SCHEMA, [valid_page, page(2, [record("é")])]),
        quarantine,
        strict=True,
    )
    assert quarantine.read(spark).isEmpty()


def test_invalid_rows_are_written_to_review_table_once_and_removed_when_fixed(
    spark, tmp_path
):
    review = review_table(str(tmp_path))
    rows = [
        listing("fine"),
        listing("twice"),
        listing("twice", state="Unknown", name=""),
        listing(None, latitude=None),
        listing("adrift", latitude=float("nan")),
    ]
    check_silver(silver(spark, rows), review)
    assert_rows_equal(
        review.read(spark).select("id", "failed_checks"),
        [
            ("twice", ["repeated_id"]),
            ("twice", ["missing_name", "repeated_id", "unknown_location"]),
            (None, ["missing_id", "missing_coordinates"]),
            ("adrift", ["bad_coordinates"]),
        ],
    )
    summary_df = check_silver(silver(spark, rows[:1]), review)
    assert_rows_equal(summary_df.select("violations", "row_count"), [(0, 1)] * 7)
    assert review.read(spark).isEmpty()


def test_reconciliation_reports_each_gold_discrepancy_type(spark):
    unchanged_row = listing("same", state=None)
    previous_date = "2025-08-15"
    next_date = "2025-08-17"
    original_rows = [
        unchanged_row,
        listing("a"),
        listing("moved", state="East"),
        listing("old", previous_date),
    ]
    current_rows = [
        unchanged_row,
        listing("a"),
        listing("moved"),
        listing("b", state="West"),
    ]
    current_rows += [listing("a", next_date)]
    findings_df = reconcile_gold(
        compute_gold_counts(silver(spark, original_rows)), silver(spark, current_rows)
    )
    assert_rows_equal(
        findings_df.drop("country", "brewery_type"),
        [
            (previous_date, "North", 1, 0, "date_not_in_silver"),
            (DEFAULT_DATE, "North", 1, 2, "count_differs"),
            (DEFAULT_DATE, "East", 1, 0, "group_stale"),
            (DEFAULT_DATE, "West", 0, 1, "group_missing"),
            (next_date, "North", 0, 1, "date_not_counted"),
        ],
    )


def test_reconciliation_reports_only_loaded_dates(spark, sample_extracts):
    loaded_dates = (
        connect_duckdb(sample_extracts)
        .execute("SELECT run_date FROM bronze_records")
        .fetchall()
    )
    findings = gold_reconciliation(spark, sample_extracts).collect()
    assert {(row.ingestion_date,) for row in findings} == set(loaded_dates)
    assert "group_stale" in {row.finding for row in findings}


def test_spelling_variants_match_reference_grouping(spark, extracts):
    def normalize(text: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", text).lower().split())

    variants_by_location = defaultdict(list)
    sql = "SELECT country, state, count(*) FROM silver_snapshots GROUP BY ALL"
    for country, state, row_count in connect_duckdb(extracts).execute(sql).fetchall():
        if None not in (country, state):
            variants_by_location[normalize(country), normalize(state)].append(
                (-row_count, country, state)
            )
    expected = [
        (country, state, -negated_count, *min(variants)[1:])
        for variants in variants_by_location.values()
        for negated_count, country, state in variants
        if len(variants) > 1
    ]
    assert_rows_equal(location_spelling_variants(spark, extracts), expected)
