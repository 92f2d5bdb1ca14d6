"""Failure streaks and time to recovery for each workflow.

Events can be heavily skewed towards one workflow, so its history is never sorted in a single task.
The log is range-partitioned into slices of similar size, and streaks are detected within each one.
Only one summary row per slice is sorted across the workflow, to merge streaks that span slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from hopyard.events.executions import execution_events
from hopyard.events.fields import TERMINAL_STATUSES, SUCCEEDED
from hopyard.functions.dates import format_epoch_second
from hopyard.operators.ranking import partition_by_range
from hopyard.session import frees_scratch, materialize, get_shuffle_partitions

_SLICE_KEY = ("state_machine", "slice")
_SORT_COLUMNS = ("second", "execution", "status")


@frees_scratch
def failure_streaks(deliveries: DataFrame, slices: int | None = None) -> DataFrame:
    """Return one row per streak of consecutive failures, with its recovery time if it has ended.

    ``slices`` defaults to the number of shuffle partitions and does not affect the result.
    """
    slices = slices or get_shuffle_partitions(deliveries.sparkSession)
    segments = materialize(_build_streak_segments(deliveries, slices), "stretches")
    is_first_segment = col("stretch") == 0
    is_recovered = col("recovered").isNotNull()
    failures = col("failures") + when(is_first_segment, col("carried")).otherwise(0)
    streak_start = least("since", when(is_first_segment, col("carried_since")))
    rank_in_slice = row_number().over(
        Window.partitionBy(*_SLICE_KEY).orderBy("stretch")
    )
    return (
        segments.join(_compute_slice_carryover(segments), list(_SLICE_KEY))
        .withColumns({"failures": failures, "since": streak_start})
        .filter((col("failures") > 0) & (is_recovered | col("is_last")))
        .select(
            "state_machine",
            (col("streaks_before") + rank_in_slice).alias("streak_no"),
            "failures",
            format_epoch_second(col("since")).alias("first_failure_at"),
            format_epoch_second(col("recovered")).alias("recovered_at"),
            (col("recovered") - col("since")).alias("recovery_seconds"),
        )
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value.cast("long")).over(preceding_rows), lit(0))


def _build_streak_segments(deliveries: DataFrame, slices: int) -> DataFrame:
    """Split each slice's terminal events into segments: zero or more failures, then one success.

    Only a slice's last segment can lack a success, and only its first can continue a streak.
    """
    is_success = col("status") == SUCCEEDED
    second = col("second")
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*_SORT_COLUMNS)
    terminal_events = materialize(
        execution_events(deliveries, TERMINAL_STATUSES).distinct(), "endings"
    )
    return (
        partition_by_range(terminal_events, ["state_machine", *_SORT_COLUMNS], slices)
        .withColumn("stretch", _sum_before(is_success, slice_window))
        .groupBy(*_SLICE_KEY, "stretch")
        .agg(
            count_if(~is_success).alias("failures"),
            F.min(when(~is_success, second)).alias("since"),
            F.max(when(is_success, second)).alias("recovered"),
        )
        .filter((col("failures") > 0) | (col("stretch") == 0))
    )


def _compute_slice_carryover(segments: DataFrame) -> DataFrame:
    """Compute the open streak carried into each slice and count the streaks completed before it."""
    is_recovered = col("recovered").isNotNull()
    failures = col("failures")
    slice_summaries = segments.groupBy(*_SLICE_KEY).agg(
        bool_or(is_recovered).alias("has_success"),
        bool_or(failures == 0).alias("opens_with_success"),
        count_if(is_recovered & (failures > 0)).alias("own_streaks"),
        F.sum(when(~is_recovered, failures)).alias("trailing"),
        F.min(when(~is_recovered, col("since"))).alias("trailing_since"),
    )
    workflow_window = Window.partitionBy("state_machine").orderBy("slice")
    # A slice with a success starts a new group (era), whose trailing failures form one streak.
    group_window = Window.partitionBy("state_machine", "era").orderBy("slice")
    ends_carried_streak = col("opens_with_success") & (col("carried") > 0)
    completed_streaks = col("own_streaks") + ends_carried_streak.cast("long")
    return (
        slice_summaries.withColumn("era", count_if("has_success").over(workflow_window))
        .withColumn("open", F.sum("trailing").over(group_window))
        .withColumn("open_since", F.min("trailing_since").over(group_window))
        .withColumn("carried", coalesce(lag("open").over(workflow_window), lit(0)))
        .select(
            *_SLICE_KEY,
            "carried",
            lag("open_since").over(workflow_window).alias("carried_since"),
            _sum_before(completed_streaks, workflow_window).alias("streaks_before"),
            lead("slice").over(workflow_window).isNull().alias("is_last"),
        )
    )
