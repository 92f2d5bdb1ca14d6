"""Tests for in-place compaction of the Silver table."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hopyard.plans import compaction
from hopyard.plans.compaction import compact, get_partition_sizes
from tests.building import DEFAULT_DATE, list_data_files, listing, silver
from tests.comparing import assert_rows_equal

PARTITION_SIZES = {"01": 23, "1": 10, None: 4, "a/b}": 2, "Lone": 1}


@pytest.fixture
def rows(spark, lake) -> list:
    """Write a Silver table as many small files and return its rows."""
    silver_df = silver(
        spark,
        [
            listing(f"b{n}", state=state)
            for state, size in PARTITION_SIZES.items()
            for n in range(size)
        ],
    )
    replace(lake.silver, rows_per_file=1).overwrite_partitions(silver_df)
    return silver_df.collect()


def test_minimises_file_count_and_skips_compacted_partitions(spark, lake, rows):
    already_compact_files = {
        file for file in list_data_files(lake.silver.path) if "Lone" in file
    }
    assert compact(spark, replace(lake.silver, rows_per_file=10)) == 39
    expected = [
        (state, size, size, -(-size // 10)) for state, size in PARTITION_SIZES.items()
    ]
    assert_rows_equal(
        get_partition_sizes(spark, lake.silver).drop("ingestion_date", "country"),
        expected,
    )
    assert_rows_equal(lake.silver.read(spark), rows)

    files = list_data_files(lake.silver.path)
    assert len(files) == 7 and already_compact_files < files
    assert compact(spark, replace(lake.silver, rows_per_file=10)) == 0
    assert list_data_files(lake.silver.path) == files


def test_splits_files_over_row_limit(spark, lake, rows):
    compact(spark, lake.silver)
    assert compact(spark, replace(lake.silver, rows_per_file=12)) == 1
    assert_rows_equal(
        get_partition_sizes(spark, lake.silver).filter("files > 1").select("state"),
        [("01",)],
    )


@pytest.fixture
def interrupted(spark, lake, rows, monkeypatch) -> None:
    """Simulate a worst-case compaction failure: a partition is deleted but not yet replaced."""

    def truncate_partition_and_fail(*_):
        partition_path = f"{lake.silver.folder_of(DEFAULT_DATE)}/country=Tessa/state=01"
        silver(spark, []).select("id").write.mode("overwrite").parquet(partition_path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "_publish", truncate_partition_and_fail)
        compact(spark, lake.silver)
    assert lake.silver.read(spark).count() == len(rows) - PARTITION_SIZES["01"]


def test_recovery_preserves_data_loaded_after_interruption(spark, lake, interrupted):
    lake.silver.overwrite_partitions(silver(spark, [listing("new", state="01")]))
    compact(spark, lake.silver)
    assert_rows_equal(
        lake.silver.read(spark).filter("state = '01'").select("id"), [("new",)]
    )


def test_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, lake, rows, interrupted
):
    compact(spark, lake.silver)
    assert_rows_equal(lake.silver.read(spark), rows)
    assert get_partition_sizes(spark, lake.silver).filter("files > 1").isEmpty()

    lake.silver.overwrite_partitions(silver(spark, [listing("new", state="01")]))
    compact(spark, lake.silver)
    assert_rows_equal(
        lake.silver.read(spark).filter("state = '01'").select("id"), [("new",)]
    )


def test_compacting_empty_table_is_noop(spark, lake):
    assert compact(spark, lake.silver) == 0
