"""Tests for the change feed, SCD Type 2 versions and persisted directory on a small dataset."""

from __future__ import annotations

from pathlib import Path

import pytest

from hopyard.history.changes import change_feed, state_growth
from hopyard.history.directory import CurrentDirectory
from hopyard.history.renames import write_restatement
from hopyard.history.versions import versions
from tests.building import listing, silver
from tests.comparing import assert_rows_equal

D1 = "2025-01-01"
D2 = "2025-01-05"
D3 = "2025-02-01"
D4 = "2025-02-02"


@pytest.fixture
def story(spark):
    """Return snapshots with a reverted change, a temporarily absent brewery and a duplicate ID."""
    return silver(
        spark,
        [
            *(listing("back", day, phone="1") for day in (D1, D2, D4)),
            listing("back", D3, phone=None, state="South"),
            *(listing("away", day) for day in (D1, D3)),
            *(listing("twice", D4, state=state) for state in (None, "West", "East")),
            listing(None, D2),
        ],
    )


def test_change_feed(story):
    assert_rows_equal(
        change_feed(story),
        [
            (D2, D1, "away", "removed", None),
            (D3, D2, "away", "added", None),
            (D3, D2, "back", "changed", "phone,state"),
            (D4, D3, "away", "removed", None),
            (D4, D3, "back", "changed", "phone,state"),
            (D4, D3, "twice", "added", None),
        ],
    )


def test_reappearances_and_reverted_values_start_new_versions(story):
    assert_rows_equal(
        versions(story).select("id", "version_no", "valid_from", "valid_to", "state"),
        [
            ("back", 1, D1, D3, "North"),
            ("back", 2, D3, D4, "South"),
            ("back", 3, D4, None, "North"),
            ("away", 1, D1, D2, "North"),
            ("away", 2, D3, D4, "North"),
            ("twice", 1, D4, None, "East"),
        ],
    )


def test_state_growth_counts_reconcile(story):
    growth_df = state_growth(story)
    counts_reconcile = (
        "breweries = previous_breweries + added + moved_in - removed - moved_out"
    )
    assert growth_df.filter(counts_reconcile).count() == growth_df.count() == 6


def test_directory_merge_resumes_after_interruption_and_is_idempotent(
    spark, story, tmp_path
):
    directory = CurrentDirectory(str(tmp_path))
    assert directory.catch_up(story.filter(story.ingestion_date <= D2)) == [D1, D2]

    partial_write_path = Path(directory.path, f"as_of={D3}.000003")
    partial_write_path.mkdir()
    (partial_write_path / "part-0.parquet").write_text("cut off")
    assert directory.read(spark).count() == 2
    assert directory.catch_up(story) == [D3, D4]
    assert directory.catch_up(story) == []
    assert_rows_equal(
        directory.read(spark).select(
            "id", "first_seen", "last_seen", "snapshots_seen", "active"
        ),
        [
            ("back", D1, D4, 4, True),
            ("away", D1, D3, 2, False),
            ("twice", D4, D4, 1, True),
        ],
    )


def test_directory_backfill_matches_in_order_load(spark, story, tmp_path):
    in_order, backfilled = (
        CurrentDirectory(str(tmp_path / name)) for name in ("timely", "late")
    )
    in_order.catch_up(story)
    for dates in ([D2, D4], [D3], [D1]):
        assert (
            backfilled.catch_up(story.filter(story.ingestion_date.isin(dates))) == dates
        )
    assert_rows_equal(backfilled.read(spark), in_order.read(spark).collect())


def test_restatement_resolves_chained_renames_and_deduplicates_stale_rows(
    spark, tmp_path
):
    states_by_day = {
        D1: {"Old": "abc", "Half": "wxyz", "Unknown": "uv"},
        D2: {"Old": "ac", "Mid": "ab", "Part": "wx", "Found": "uv"},
        D3: {"New": "ab"},
        D4: {"Now": "ab"},
    }
    rows = [
        listing(key, day, country=None, state=state)
        for day, keys_by_state in states_by_day.items()
        for state, keys in keys_by_state.items()
        for key in keys
    ]
    counts_df = write_restatement(silver(spark, rows), str(tmp_path)).drop(
        "country", "brewery_type"
    )
    restated = [
        (D1, "Now", 3, 3),
        (D2, "Now", 3, 3),
        (D3, "Now", 2, 2),
        (D4, "Now", 2, 0),
    ]
    unchanged = [
        (D1, "Half", 4, 0),
        (D1, "Unknown", 2, 0),
        (D2, "Part", 2, 0),
        (D2, "Found", 2, 0),
    ]
    assert_rows_equal(counts_df, restated + unchanged)
    expected_renames = [
        (None, "Old", "Mid", D2),
        (None, "Mid", "New", D3),
        (None, "New", "Now", D4),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "renames")), expected_renames)
