"""Tests for the Silver completeness gate and snapshot retention policy."""

from __future__ import annotations

from pathlib import Path

import pytest

from hopyard.plans import retention
from hopyard.plans.gate import held_snapshots_table, publish_if_complete
from hopyard.plans.retention import expire_snapshots, classify_retention_dates
from hopyard.schemas import LANDED_RECORD_SCHEMA
from hopyard.sources import folders
from tests.building import (
    DEFAULT_DATE,
    list_data_files,
    make_landed_record,
    listing,
    silver,
    table,
)
from tests.comparing import assert_rows_equal

OLD_DATE = "2025-08-01"


def test_snapshot_missing_over_20_percent_is_quarantined_and_not_used_as_baseline(
    spark, lake, tmp_path
):
    day1, day2, day3 = days = ["2025-08-17", "2025-08-18", "2025-08-19"]
    ids_by_day = {day1: [None, "", *"abc"], day2: [*"abcx"], day3: [None, " ", *"ab"]}
    rows = [make_landed_record(key, day) for day in days for key in ids_by_day[day]]
    records_df = table(spark, LANDED_RECORD_SCHEMA, rows * 2)
    quarantine_table = held_snapshots_table(str(tmp_path / "held"))
    assert_rows_equal(
        publish_if_complete(records_df, lake, quarantine_table),
        [
            (day1, 5, None, 0, 0, True, 5, 5),
            (day2, 4, day1, 5, 2, False, 0, 0),
            (day3, 4, day1, 5, 1, True, 4, 4),
        ],
    )
    assert lake.silver.dates(spark) == lake.gold.dates(spark) == [day1, day3]
    quarantined_df = quarantine_table.read(spark).select(
        "id", "ingestion_date", "lost_ids"
    )
    assert_rows_equal(quarantined_df, [(key, day2, 2) for key in ids_by_day[day2]])


def test_retains_last_week_and_latest_snapshot_per_month_since_cutoff():
    expected = {
        "2023-12-31": "expired",
        "2025-06-01": "expired",
        "2025-06-02": "monthly",
    }
    expected |= {
        "2025-07-26": "expired",
        "2025-07-27": "recent",
        "2025-08-02": "recent",
    }
    assert classify_retention_dates(list(expected), 7, "2024-01-01") == expected


@pytest.fixture
def history(spark, lake) -> None:
    rows = [
        listing(key, day, state=key)
        for day in (OLD_DATE, DEFAULT_DATE)
        for key in ("East", "West")
    ]
    lake.silver.overwrite_partitions(silver(spark, rows))


def test_interrupted_expiry_resumes_without_reaggregating_partial_snapshot(
    spark, lake, history, monkeypatch
):
    def move_one_partition_and_fail(spark, source: str, target: str) -> None:
        Path(source, "country=Tessa", "state=East").rename(target)
        raise InterruptedError

    retained_files = list_data_files(lake.silver.folder_of(DEFAULT_DATE))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_one_partition_and_fail)
        expire_snapshots(spark, lake)
    expected = [(OLD_DATE, "expired", 0, 1), (DEFAULT_DATE, "recent", 1, 0)] * 2
    assert_rows_equal(expire_snapshots(spark, lake).drop("country", "state"), expected)

    gold_files = list_data_files(lake.gold.path)
    expire_snapshots(spark, lake)
    assert (
        list_data_files(lake.silver.folder_of(DEFAULT_DATE)),
        list_data_files(lake.gold.path),
    ) == (retained_files, gold_files)


def test_expiry_aborts_when_gold_reconciliation_fails(
    spark, lake, history, monkeypatch
):
    monkeypatch.setattr(retention, "load_gold", lambda *_: {})
    with pytest.raises(RuntimeError, match="does not agree"):
        expire_snapshots(spark, lake)
    assert lake.silver.dates(spark) == [OLD_DATE, DEFAULT_DATE]
