"""Test catalog table registration, SQL queries on those tables and CSV exports."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopyard.operators.counting import compute_gold_counts
from hopyard.reports.directory import top_listed_states
from hopyard.sources.catalog import publish_table, sync_partitions
from hopyard.sources.exports import export_query, export_result
from hopyard.sources.lake import Lake
from tests.building import DEFAULT_DATE, list_data_files, listing, silver
from tests.comparing import assert_rows_equal

EDGE_CASE_STATES = [
    "01",
    "1",
    "a",
    "A",
    " a",
    "a\t",
    "a/b",
    "x: y=z",
    "%41",
    "a+b",
    "50%",
    "é",
    "é",
]
EDGE_CASE_STATES += [
    "青",
    "'",
    '"',
    "\\",
    "{a,b}",
    "*",
    "a\nb",
    ".",
    "..",
    "_x",
    "null",
    None,
]


@pytest.fixture
def name() -> str:
    return f"db_{uuid.uuid4().hex}.listings"


def test_partition_values_round_trip_by_path_and_table_name(spark, tmp_path, name):
    lake = Lake.under(str(tmp_path / "Ann's lake"))
    silver_df = silver(spark, [listing("a", state=state) for state in EDGE_CASE_STATES])
    lake.silver.overwrite_partitions(silver_df)
    assert_rows_equal(lake.silver.read(spark), silver_df.collect())
    for _ in range(2):
        publish_table(spark, lake.silver, name, comment="It's Silver")
        assert_rows_equal(spark.table(name), silver_df.collect())
    assert spark.catalog.getTable(name).description == "It's Silver"
    partition_columns = [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]
    assert partition_columns == ["ingestion_date", "country", "state"]

    spark.sql(f"DROP TABLE {name}")
    assert len(list_data_files(lake.silver.path)) == len(EDGE_CASE_STATES)


def test_sync_adds_new_partitions_and_drops_stale_partitions(spark, lake, name):
    def build_gold_counts(*rows):
        return compute_gold_counts(silver(spark, rows))

    lake.gold.overwrite_partitions(
        build_gold_counts(listing("a"), listing("b", state="South"))
    )
    publish_table(spark, lake.gold, name)
    assert spark.table(name).count() == 2

    updated_counts = build_gold_counts(
        listing("a"), listing("b"), listing("a", "2025-08-17")
    )
    lake.gold.replace_dates(updated_counts, [DEFAULT_DATE, "2025-08-17"])
    sync_partitions(spark, lake.gold, name)
    assert_rows_equal(
        spark.table(name).select(*updated_counts.columns), updated_counts.collect()
    )
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2


def test_sql_with_date_literal_and_values_clause_matches_report(spark, lake, name):
    rows = [
        listing("a"),
        listing("b"),
        listing("c", state="01"),
        listing("d", state="1"),
    ]
    lake.gold.overwrite_partitions(
        compute_gold_counts(silver(spark, [*rows, listing("a", "2025-08-15")]))
    )
    publish_table(spark, lake.gold, name)
    result = spark.sql(f"""
        WITH wanted(state) AS (VALUES 'North', '01', 'Nowhere')
        SELECT state, sum(counts.breweries_count) AS total
        FROM {name} AS counts JOIN wanted USING (state)
        WHERE ingestion_date = DATE '{DEFAULT_DATE}' AND country = 'Tessa'
        GROUP BY state ORDER BY total DESC
    """)
    report = top_listed_states(
        spark.table(name), DEFAULT_DATE, "Tessa", ["North", "01", "Nowhere"]
    )
    assert result.collect() == report.collect() == [("North", 2), ("01", 1)]


def test_publishes_empty_table_under_relative_root(spark, tmp_path, name):
    lake = Lake.under(os.path.relpath(tmp_path))
    publish_table(spark, lake.silver, name)
    assert spark.table(name).isEmpty()
    lake.silver.overwrite_partitions(silver(spark, [listing("a")]))
    publish_table(spark, lake.silver, name)
    assert spark.table(name).count() == 1


def test_rejects_table_name_registered_at_another_location(spark, lake, name):
    publish_table(spark, lake.silver, name)
    with pytest.raises(ValueError, match="already a table over"):
        publish_table(spark, lake.gold, name)


def test_only_parquet_and_delta_can_be_published(spark, lake, name):
    with pytest.raises(ValueError, match="csv"):
        publish_table(spark, replace(lake.gold, format="csv"), name)


TEXTS = st.none() | st.text("\"',\\\n\r\t #0aé ﻿\x00🍺", max_size=4)


@given(
    st.lists(
        st.tuples(TEXTS, TEXTS, st.none() | st.floats()), min_size=100, max_size=200
    )
)
def test_export_round_trips_arbitrary_strings_and_doubles(spark, tmp_path, records):
    rows = [
        {"id": key, "state": state, "latitude": latitude}
        for key, state, latitude in records
    ]
    result = silver(
        spark, [*rows, {}, {"id": "id", "name": "\\N", "city": '""', "phone": "null"}]
    )
    assert_rows_equal(
        export_result(result, str(tmp_path)).read(spark), result.collect()
    )


def test_single_column_export_preserves_nulls(spark, tmp_path):
    result = silver(spark, [{"id": None}, {"id": ""}, {"id": " "}]).select("id")
    assert_rows_equal(
        export_result(result, str(tmp_path)).read(spark), result.collect()
    )


def test_export_binds_parameters_writes_header_and_keeps_earlier_results(
    spark, tmp_path
):
    silver_df = silver(spark, [listing("a"), listing("b")]).coalesce(1)
    sql = "SELECT id, state FROM {rows} WHERE id = :wanted"
    first_export, second_export = (
        export_query(spark, sql, str(tmp_path), {"wanted": key}, rows=silver_df)
        for key in "ab"
    )
    assert_rows_equal(first_export.read(spark), [("a", "North")])
    [file] = Path(second_export.path).glob("part-*")
    assert file.read_text() == "id,state\nb,North\n"
