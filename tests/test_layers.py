"""Tests for Silver and Gold builds, reruns and backfills. The truncated pages are synthetic."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, sha2, when

from hopyard.operators.snapshots import Dates
from hopyard.plans.gold import backfill_gold, build_gold
from hopyard.plans.refresh import refresh
from hopyard.plans.silver import backfill_silver, build_silver
from hopyard.schemas import LANDED_RECORD_SCHEMA, PAGE_SCHEMA, RESPONSE_SCHEMA
from hopyard.session import session_defaults
from hopyard.sources.lake import Lake, scan_range
from hopyard.sources.paged import RecordedSource
from hopyard.sources.snapshot_table import NoSnapshotError
from tests.building import (
    DEFAULT_DATE,
    list_data_files,
    make_landed_record,
    listing,
    page,
    record,
    make_response,
    silver,
    table,
)
from tests.comparing import assert_rows_equal

PREVIOUS_DATE = "2025-08-15"


def write_bronze_pages(spark, lake, *pages) -> None:
    lake.bronze.write_pages(table(spark, PAGE_SCHEMA, pages))


def run_refresh(spark, lake, *responses):
    return refresh(
        spark, RecordedSource(table(spark, RESPONSE_SCHEMA, responses)), lake
    )


def test_bronze_to_gold_handles_edge_case_records(spark, lake):
    records = [
        record(" a ", name=" Alpha ", state=" North ", updated_at="2025-02-01"),
        record("a", name="Older", state="South", updated_at="2025-01-01"),
        record("b", latitude=46.5),
        record("c", country=None, state=None, latitude="n/a"),
        record("d", state="  ", brewery_type=None),
        record("e", state="01", extra={"id": "x"}),
        record(None, name="No id 1", state="Kärn/ten"),
        record(None, name="No id 2", state="Kärn/ten"),
    ]
    write_bronze_pages(
        spark, lake, page(1, records), page(1, [record("old")], PREVIOUS_DATE)
    )
    assert build_silver(spark, lake) == {DEFAULT_DATE: 6}
    assert_rows_equal(
        lake.silver.read(spark).select("id", "name", "country", "state", "latitude"),
        [
            ("a", "Alpha", "Tessa", "North", 1.5),
            ("b", "Brewery b", "Tessa", "North", 46.5),
            ("c", "Brewery c", "Unknown", "Unknown", None),
            ("d", "Brewery d", "Tessa", None, 1.5),
            ("e", "Brewery e", "Tessa", "01", 1.5),
            (None, "No id 2", "Tessa", "Kärn/ten", 1.5),
        ],
    )
    assert build_gold(spark, lake) == {DEFAULT_DATE: 5}
    assert_rows_equal(
        lake.gold.read(spark).select("state", "brewery_type", "breweries_count"),
        [
            ("North", "micro", 2),
            ("Unknown", "micro", 1),
            (None, None, 1),
            ("01", "micro", 1),
            ("Kärn/ten", "micro", 1),
        ],
    )


def test_truncated_page_yields_one_null_record_or_fails_in_strict_mode(spark, lake):
    write_bronze_pages(
        spark, lake, page(1, [record("a")]), page(2, '[{"id": "b"}, {"id": "c')
    )
    build_silver(spark, lake)
    with pytest.raises(
        PySparkException, match=f"Malformed page 2 of run_date={DEFAULT_DATE}"
    ):
        build_silver(spark, lake, replace_date=True, strict=True)
    assert_rows_equal(
        lake.silver.read(spark).select("id", "state"),
        [("a", "North"), (None, "Unknown")],
    )


@pytest.mark.parametrize("replace_date", [False, True])
def test_date_without_pages_writes_nothing(spark, lake, replace_date):
    lake.bronze.write_manifest(
        spark, {"run_date": DEFAULT_DATE, "per_page": 1, "pages": 0, "records": 0}
    )
    assert build_silver(spark, lake, replace_date=replace_date) == {DEFAULT_DATE: 0}
    assert build_gold(spark, lake, DEFAULT_DATE, replace_date) == {DEFAULT_DATE: 0}
    with pytest.raises(NoSnapshotError):
        build_gold(spark, lake)


@pytest.mark.parametrize(
    ("replace_date", "states"), [(False, ["East", "West"]), (True, ["West"])]
)
def test_rerun_keeps_stale_partition_unless_replace_date_is_set(
    spark, lake, replace_date, states
):
    def load_snapshot(date, state):
        write_bronze_pages(spark, lake, page(1, [record("a", state=state)], date))
        assert build_silver(spark, lake, date, replace_date) == {date: 1}
        build_gold(spark, lake, date, replace_date)

    load_snapshot(PREVIOUS_DATE, "East")
    previous_files = [
        list_data_files(layer.folder_of(PREVIOUS_DATE))
        for layer in (lake.silver, lake.gold)
    ]
    with session_defaults(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        load_snapshot(DEFAULT_DATE, "East")
        load_snapshot(DEFAULT_DATE, "West")
    for layer, files in zip((lake.silver, lake.gold), previous_files, strict=True):
        assert_rows_equal(
            layer.read(spark, Dates([DEFAULT_DATE])).select("state"), zip(states)
        )
        assert list_data_files(layer.folder_of(PREVIOUS_DATE)) == files


def test_backfill_loads_selected_dates_and_resumes_remaining_dates(spark, lake):
    dates = [f"2025-08-0{day}" for day in range(1, 6)]
    rows = [
        make_landed_record(f"b{n}", date)
        for size, date in enumerate(dates, 1)
        for n in range(size)
    ]
    records_df = table(spark, LANDED_RECORD_SCHEMA, rows * 2)
    assert backfill_silver(records_df, lake.silver, Dates([dates[0]])) == {dates[0]: 1}
    date_range = Dates(first=dt.date(2025, 8, 1), last=dates[2])
    assert backfill_silver(records_df, lake.silver, date_range) == {
        dates[1]: 2,
        dates[2]: 3,
    }

    files_before = list_data_files(lake.silver.folder_of(dates[1]))
    Path(lake.silver.folder_of(dates[3]), "country=Tessa").mkdir(parents=True)
    assert backfill_silver(records_df, lake.silver) == {dates[3]: 4, dates[4]: 5}
    assert backfill_silver(records_df, lake.silver) == {}
    assert list_data_files(lake.silver.folder_of(dates[1])) == files_before
    assert len(backfill_silver(records_df, lake.silver, reload=True)) == 5

    silver_df = lake.silver.read(spark)
    assert backfill_gold(silver_df, lake.gold, Dates(first=dates[2])) == dict.fromkeys(
        dates[2:], 1
    )
    assert backfill_gold(silver_df, lake.gold, reload=False) == dict.fromkeys(
        dates[:2], 1
    )
    assert_rows_equal(lake.gold.read(spark).select("breweries_count"), zip(range(1, 6)))


def test_failed_refresh_leaves_all_layers_unchanged(spark, lake):
    def list_layer_files() -> list[set[str]]:
        return [
            list_data_files(layer.path)
            for layer in (lake.bronze, lake.silver, lake.gold)
        ]

    run_refresh(spark, lake, make_response(1, [record("a")]))
    files_before = list_layer_files()
    report_df = run_refresh(
        spark, lake, make_response(1, [record("b")]), make_response(2, "", status=503)
    )
    assert_rows_equal(report_df, [(DEFAULT_DATE, 1, "failed", 1, 1, 0, 0)])
    assert list_layer_files() == files_before
    assert_rows_equal(lake.bronze.read_manifests(spark), [(DEFAULT_DATE, 200, 1, 1)])


@pytest.mark.parametrize("state", ["x" * 300, "/" * 90])
def test_rerun_with_oversized_partition_value_reports_record_and_preserves_snapshot(
    spark, lake, state
):
    run_refresh(spark, lake, make_response(1, [record("a", state="y" * 249)]))
    with pytest.raises(
        PySparkException, match='too long to name a folder: .*"id":"culprit"'
    ):
        run_refresh(
            spark, lake, make_response(1, [record("b"), record("culprit", state=state)])
        )
    assert_rows_equal(lake.silver.read(spark).select("id"), [("a",)])
    assert_rows_equal(lake.gold.read(spark).select("breweries_count"), [(1,)])


def test_write_failure_preserves_snapshot(spark, lake):
    unshuffled_table = replace(lake.silver, rebalance=False)
    unshuffled_table.replace_dates(silver(spark, [listing("a")]), [DEFAULT_DATE])
    failing_df = lake.silver.read(spark).withColumn(
        "name", raise_error("planned").cast("string")
    )
    with pytest.raises(PySparkException, match="planned"):
        unshuffled_table.replace_dates(failing_df, [DEFAULT_DATE])
    assert_rows_equal(lake.silver.read(spark).select("name"), [("Brewery a",)])


def test_empty_refresh_writes_only_manifest(spark, lake):
    run_refresh(spark, lake, make_response(1, [record("a")]))
    assert_rows_equal(
        run_refresh(spark, lake, make_response(1, [])),
        [(DEFAULT_DATE, 1, "empty", 0, 0, 0, 0)],
    )
    assert_rows_equal(lake.bronze.read_manifests(spark), [(DEFAULT_DATE, 200, 0, 0)])
    for df in (lake.bronze.read_records(spark), lake.silver.read(spark)):
        assert_rows_equal(df.select("id"), [("a",)])


def test_refresh_retry_discards_pages_from_failed_attempt(spark, lake):
    failed_attempt = (
        make_response(1, [record("a")]),
        make_response(2, [record("b")]),
        make_response(3, "["),
    )
    second_attempt = make_response(1, [record("c")] * 2, attempt=2)
    unused_attempt = make_response(1, [], attempt=3)
    report_df = run_refresh(
        spark, lake, *failed_attempt, second_attempt, unused_attempt
    )
    assert_rows_equal(
        report_df,
        [
            (DEFAULT_DATE, 1, "failed", 2, 2, 0, 0),
            (DEFAULT_DATE, 2, "loaded", 1, 2, 1, 1),
        ],
    )
    assert_rows_equal(lake.bronze.read_records(spark).select("id"), zip("cc"))
    assert_rows_equal(lake.bronze.read_manifests(spark), [(DEFAULT_DATE, 200, 1, 2)])


def test_range_scan_reads_only_matching_partitions(spark, lake):
    dates = ("2023-12-31", "2024-01-01", DEFAULT_DATE, "2999-01-01")
    rows = [
        listing("a", date, state=state)
        for date in dates
        for state in ("North", "South")
    ]
    lake.silver.overwrite_partitions(silver(spark, rows))
    assert scan_range(spark, lake.silver, first=None, last="2999-01-01").count() == 8
    for file in list_data_files(lake.silver.path):
        if "South" in file or dates[0] in file or dates[3] in file:
            Path(lake.silver.path, file).write_text("no longer Parquet")
    result_df = scan_range(
        spark, lake.silver, country="Tessa", states=["North", "Nowhere"]
    )
    assert_rows_equal(
        result_df.select("id", "ingestion_date"),
        [("a", "2024-01-01"), ("a", DEFAULT_DATE)],
    )
    assert len(result_df.inputFiles()) == 2


def test_skewed_partition_is_split_across_tasks_and_small_partitions_get_one_file(
    spark, lake
):
    state = when(col("id") % 100 > 3, "hot").otherwise((col("id") % 100).cast("string"))
    skewed_df = spark.range(0, 40_000, numPartitions=16).select(
        sha2(col("id").cast("string"), 256).alias("id"),
        lit(DEFAULT_DATE).alias("ingestion_date"),
        lit("Tessa").alias("country"),
        state.alias("state"),
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"}
    ):
        assert lake.silver.overwrite_partitions(skewed_df) == {DEFAULT_DATE: 40_000}
    partition_dirs = [
        Path(file).parent.name for file in list_data_files(lake.silver.path)
    ]
    assert partition_dirs.count("state=hot") >= 4
    assert min(map(partition_dirs.count, partition_dirs)) == 1


def test_rejects_unsupported_table_format():
    with pytest.raises(ValueError, match="orc"):
        Lake.under("anywhere", gold_format="orc")


@pytest.mark.parametrize(
    ("dates", "days"),
    [
        (Dates(), [1, 2, 3, 4]),
        (Dates([]), []),
        (Dates(["2025-08-01", dt.date(2025, 8, 4)], first="2025-08-02"), [4]),
        (
            Dates(last="2025-08-03")
            .without(["2025-08-01"])
            .without([dt.date(2025, 8, 3)]),
            [2],
        ),
    ],
)
def test_date_selection_filters_partitions_and_rows_consistently(spark, dates, days):
    stored_dates = [f"2025-08-0{day}" for day in range(1, 5)]
    expected_dates = [stored_dates[day - 1] for day in days]
    df = silver(spark, [listing("a", date) for date in stored_dates]).select(
        "ingestion_date"
    )
    assert dates.among(stored_dates) == expected_dates
    assert_rows_equal(
        df.filter(dates.condition(col("ingestion_date"))), zip(expected_dates)
    )
