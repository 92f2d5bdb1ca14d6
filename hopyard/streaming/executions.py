"""Workflow execution tables, updated incrementally from the stream of status events.

No watermark is set, so arbitrarily late events still update these tables. The cost of a micro-batch
is proportional to its size, except for the periodic compaction of an :class:`UpsertTable`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, floor, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from hopyard.events.executions import EXECUTION_KEY, execution_events
from hopyard.events.fields import FAILURE_STATUSES
from hopyard.functions.dates import format_epoch_second
from hopyard.schemas import build_schema
from hopyard.streaming.runner import StreamRunner, deduplicate_stream
from hopyard.streaming.upserts import UpsertTable

_SECONDS_PER_HOUR = 3600
_FAILURE_STATUS_BY_COLUMN = {status.lower(): status for status in FAILURE_STATUSES}
# Tie-breaker for an execution's events in the same second: later entries take precedence.
_STATUS_PRECEDENCE = ("RUNNING", "ABORTED", "FAILED", "SUCCEEDED", "TIMED_OUT")


def hourly_failures_table(path: str) -> UpsertTable:
    """Return the table of failed, timed-out and aborted counts per state machine and UTC hour."""
    keys = ("state_machine", "hour_start")
    schema = build_schema(
        (*keys, *_FAILURE_STATUS_BY_COLUMN),
        **dict.fromkeys(_FAILURE_STATUS_BY_COLUMN, LongType()),
    )

    def sum_failure_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _FAILURE_STATUS_BY_COLUMN)
        )

    return UpsertTable(path, schema, sum_failure_counts)


def start_hourly_failures(
    deliveries: DataFrame, table: UpsertTable, runner: StreamRunner
) -> StreamingQuery:
    """Count distinct failures per state machine and event-time hour."""
    hour_start = floor(col("second") / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR

    def flag_status(status: str) -> Column:
        return (col("status") == status).cast("long")

    increments_df = deduplicate_stream(
        execution_events(deliveries, FAILURE_STATUSES)
    ).select(
        "state_machine",
        format_epoch_second(hour_start).alias("hour_start"),
        *(
            flag_status(status).alias(name)
            for name, status in _FAILURE_STATUS_BY_COLUMN.items()
        ),
    )
    return runner.for_each_batch(increments_df, table.upsert)


def status_table(path: str) -> UpsertTable:
    """Return the table of each execution's latest status, status time and distinct event count."""
    schema = build_schema(
        (*EXECUTION_KEY, "status", "status_time", "event_count"), event_count=LongType()
    )

    def merge_statuses(df: DataFrame) -> DataFrame:
        precedence = array_position(lit(list(_STATUS_PRECEDENCE)), col("status"))
        latest_event = F.max(struct("status_time", precedence, "status"))
        return df.groupBy(*EXECUTION_KEY).agg(
            latest_event["status"].alias("status"),
            latest_event["status_time"].alias("status_time"),
            F.sum("event_count").alias("event_count"),
        )

    return UpsertTable(path, schema, merge_statuses)


def start_execution_status(
    deliveries: DataFrame, table: UpsertTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each execution's current status. An older event never overwrites a newer one."""
    updates_df = deduplicate_stream(
        execution_events(deliveries, _STATUS_PRECEDENCE)
    ).withColumns(
        {
            "status_time": format_epoch_second(col("second")),
            "event_count": lit(1).cast("long"),
        }
    )
    return runner.for_each_batch(updates_df, table.upsert)
