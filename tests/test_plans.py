"""Tests for the physical plan properties that jobs rely on to handle large and skewed tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from hopyard.events import queries as events
from hopyard.events import streaks
from hopyard.geo.positions import materialise_points
from hopyard.history import queries as history
from hopyard.operators import nearest
from hopyard.operators import queries as operators
from hopyard.operators.counting import compute_gold_counts
from hopyard.operators.ranking import partition_by_range
from hopyard.quality import queries as quality
from hopyard.reports import directory
from hopyard.reports import queries as reports
from hopyard.session import ensure_min_parallelism, session_defaults
from hopyard.sources import queries as sources
from hopyard.sources.tables import read_table
from tests.building import DEFAULT_DATE, listing, silver


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


MAX_SHUFFLES_BY_QUERY = {
    sources.paged_source_records: 0,
    sources.bronze_json_scan: 0,
    operators.cleaned_records: 1,
    operators.gold_history: 1,
    reports.state_preview: 0,
    reports.largest_groups: 1,
    reports.top_cities: 1,
    reports.top_listed_states: 2,
    reports.gold_rollup: 2,
    quality.bronze_column_profile: 2,
    quality.location_spelling_variants: 2,
    history.snapshot_changes: 1,
    events.event_field_extract: 0,
    events.workflow_failure_alerts: 0,
    events.alert_rule_matches: 0,
    events.execution_outcomes: 2,
}


@pytest.mark.parametrize(
    "query", MAX_SHUFFLES_BY_QUERY, ids=lambda query: query.__name__
)
def test_plan_limits_shuffles_and_avoids_costly_operators_without_auto_broadcast(
    spark, sample_extracts, query
):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(query(spark, sample_extracts))
    assert count_shuffles(plan) <= MAX_SHUFFLES_BY_QUERY[query]
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_cleaning_partially_deduplicates_before_shuffle(spark, sample_extracts):
    plan = get_query_plan(operators.cleaned_records(spark, sample_extracts))
    before_shuffle = plan.partition("Exchange ")[2]
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


@pytest.mark.parametrize("query", [reports.largest_groups, reports.top_cities])
def test_rankings_push_down_filters_and_avoid_global_sort(
    spark, sample_extracts, query
):
    plan = get_query_plan(query(spark, sample_extracts), "formatted")
    assert f"EqualTo(ingestion_date,{DEFAULT_DATE})" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_listed_states_prunes_partitions_and_columns(spark, lake):
    lake.silver.overwrite_partitions(silver(spark, [listing("a")]))
    counts_df = compute_gold_counts(lake.silver.read(spark))
    plan = get_query_plan(
        directory.top_listed_states(counts_df, DEFAULT_DATE, "Tessa", ["A", "B"]),
        "formatted",
    )
    [partition_filters] = re.findall("PartitionFilters: .*", plan)
    assert (
        DEFAULT_DATE in partition_filters
        and "Tessa" in partition_filters
        and "IN (A,B)" in partition_filters
    )
    assert "ReadSchema: struct<brewery_type:string>" in plan


def test_repartitions_only_inputs_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_min_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_range_slices_are_ordered_balanced_and_in_separate_partitions(spark):
    df = spark.range(4000).selectExpr("id DIV 1500 AS hot", "id")
    partitioned_df = partition_by_range(df, ["hot", "id"], 5).selectExpr(
        "id", "slice", "spark_partition_id()"
    )
    _, slice_ids, partition_ids = zip(*sorted(partitioned_df.collect()), strict=True)
    assert slice_ids == partition_ids == tuple(sorted(slice_ids))
    assert all(400 < slice_ids.count(slice_id) < 1200 for slice_id in range(5))


def test_windows_over_range_partitions_use_single_shuffle(spark, sample_extracts):
    points_df = materialise_points(
        read_table(spark, sample_extracts, "silver_snapshots")
    )
    events_df = read_table(spark, sample_extracts, "status_events")
    for windowed_df in (
        nearest._with_search_bounds(points_df, 0),
        streaks._build_streak_segments(events_df, 8),
    ):
        assert count_shuffles(get_query_plan(windowed_df)) == 1
