"""Tests for previews, rankings and approximate aggregations."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from hopyard.operators.counting import compute_gold_counts
from hopyard.operators.snapshots import Dates, with_snapshot_date
from hopyard.reports import directory, estimates, queries
from hopyard.sources.queries import ONE_SILVER_DATE_SQL
from tests.building import DEFAULT_DATE, listing, silver
from tests.comparing import connect_duckdb


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.mark.parametrize(
    ("query", "candidates", "limit"),
    [
        (queries.state_preview, queries.STATE_LISTING_SQL, 10),
        (queries.snapshot_preview, ONE_SILVER_DATE_SQL, 20),
    ],
    ids=["state", "snapshot"],
)
def test_previews_return_distinct_stored_rows(
    spark, extracts, query, candidates, limit
):
    stored_rows = set(connect_duckdb(extracts).execute(candidates).fetchall())
    preview_rows = collect_tuples(query(spark, extracts))
    assert (
        len(preview_rows)
        == len(stored_rows.intersection(preview_rows))
        == min(limit, len(stored_rows))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.largest_groups, queries.LARGEST_GROUPS_SQL),
        (queries.top_listed_states, queries.TOP_LISTED_STATES_SQL),
        (queries.top_cities, queries.TOP_CITIES_SQL),
        (queries.types_per_state, queries.TYPES_PER_STATE_SQL),
    ],
    ids=["groups", "states", "cities", "types"],
)
def test_ranking_order_matches_sql(spark, sample_extracts, query, sql):
    assert (
        collect_tuples(query(spark, sample_extracts))
        == connect_duckdb(sample_extracts).execute(sql).fetchall()
    )


def test_ties_at_limit_are_broken_by_ascending_key_with_nulls_last(spark):
    cities = ["b", None, "a", "Z"] * 3 + ["rare"] * 2
    silver_df = silver(spark, [listing(None, city=city) for city in cities])
    top_cities_df = directory.top_cities(
        silver_df, dt.date(2025, 8, 16), "Tessa", "North", rows=3
    )
    assert collect_tuples(top_cities_df) == [("Z", 3), ("a", 3), ("b", 3)]


def test_state_list_matches_exactly_and_counts_duplicate_entries(spark):
    locations = [
        ("Tessa", "North"),
        ("Tessa", "South"),
        ("Other", "South"),
        ("Tessa", "east"),
    ]
    gold_df = compute_gold_counts(
        silver(spark, [listing("a", country=c, state=s) for c, s in locations])
    )
    ranked_df = directory.top_listed_states(
        gold_df, DEFAULT_DATE, "Tessa", ["South", "South", "North", "East"]
    )
    assert collect_tuples(ranked_df) == [("South", 2), ("North", 1)]
    assert directory.top_listed_states(gold_df, DEFAULT_DATE, "Tessa", []).isEmpty()


def test_distinct_estimates_are_close_to_exact_counts(spark, extracts):
    sql = "SELECT country, state, id FROM silver_snapshots WHERE id IS NOT NULL"
    memberships = {
        (group, listing_id)
        for country, state, listing_id in connect_duckdb(extracts)
        .execute(sql)
        .fetchall()
        for group in (
            ("state", country, state),
            ("country", country, None),
            ("all", None, None),
        )
    }
    exact_counts = Counter(group for group, _ in memberships)
    actual = queries.approx_distinct_breweries(spark, extracts).collect()
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_distinct_counts_for_any_date_range_are_estimated_from_sketches(
    spark, tmp_path
):
    sketch_table = estimates.id_sketch_table(str(tmp_path))
    for day in (1, 2, 3):
        ids_df = spark.range(day * 100_000, day * 100_000 + 200_000)
        snapshot_df = ids_df.selectExpr(
            "string(id) AS id", "'Tessa' AS country", "'North' AS state"
        )
        estimates.write_id_sketches(
            with_snapshot_date(snapshot_df, dt.date(2025, 8, day)), sketch_table
        )
    for dates, exact_count in ((Dates(last="2025-08-02"), 300_000), (Dates(), 400_000)):
        actual = estimates.estimate_distinct_breweries(
            spark, sketch_table, dates
        ).collect()
        assert [row.approx_breweries for row in actual] == pytest.approx(
            [exact_count] * 3, rel=0.05
        )


def assert_frequency_estimates_accurate(actual, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row[0] for row in actual} >= {
        url for url, n in exact_counts.items() if n >= 0.002 * total
    }
    for url, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[url] >= 0.001 * total
        assert abs(estimate - exact_counts[url]) <= 0.001 * total


def test_frequent_websites_stay_within_error_bounds(spark, extracts):
    urls = (
        connect_duckdb(extracts)
        .execute("SELECT trim(website_url, ' ') FROM bronze_records")
        .fetchall()
    )
    actual = queries.approx_frequent_websites(spark, extracts).collect()
    assert_frequency_estimates_accurate(actual, Counter(url for (url,) in urls if url))


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    id_col = col("id")
    value = when(id_col % 3 == 0, floor(sqrt(id_col) / 4)).otherwise(-id_col)
    records_df = spark.range(0, 300_000, numPartitions=12).select(
        value.cast("string").alias("url")
    )
    actual = estimates.frequent_values(records_df, "url").collect()
    assert actual
    assert_frequency_estimates_accurate(
        actual, Counter(dict(records_df.groupBy("url").count().collect()))
    )
