"""Detect executions with no terminal event by their deadline, which failure alerts would miss.

A start event is initially pending. It becomes ``overdue`` once the maximum event time passes its
deadline, and ``answered`` once a terminal event within the deadline arrives, however late it is
delivered. These transitions are monotonic, so rows merge with ``max`` regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from hopyard.events.executions import EXECUTION_KEY, execution_events
from hopyard.events.fields import TERMINAL_STATUSES, RUNNING
from hopyard.functions.dates import format_epoch_second
from hopyard.schemas import build_schema
from hopyard.session import cached
from hopyard.streaming.runner import StreamRunner
from hopyard.streaming.upserts import UpsertTable

_START_COLUMNS = (*EXECUTION_KEY, "started_at", "deadline")


def pending_starts_table(path: str) -> UpsertTable:
    """Return the table of starts with no on-time terminal event yet, flagged if ``overdue``."""
    flags = ("overdue", "answered")
    schema = build_schema(
        (*_START_COLUMNS, *flags), **dict.fromkeys(flags, BooleanType())
    )

    def merge_flags(df: DataFrame) -> DataFrame:
        return df.groupBy(*_START_COLUMNS).agg(
            *(F.max(flag).alias(flag) for flag in flags)
        )

    return UpsertTable(path, schema, merge_flags, withdrawn="answered")


def read_overdue(spark: SparkSession, table: UpsertTable) -> DataFrame:
    """Read the execution starts that are currently overdue."""
    return table.read(spark).filter("overdue").select(*_START_COLUMNS)


def start_overdue_watch(
    deliveries: DataFrame,
    table: UpsertTable,
    runner: StreamRunner,
    allowed_seconds: int = 3600,
) -> StreamingQuery:
    """Track pending starts: insert new ones, flag overdue ones and drop those that end on time."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as slots_df:
            max_event_time = slots_df.agg(format_epoch_second(F.max("latest"))).first()[
                0
            ]
            is_past_deadline = col("deadline") < lit(max_event_time or "")
            existing_df = table.rows_before(slots_df.sparkSession, batch_id)
            expired_df = existing_df.filter(
                is_past_deadline & ~col("overdue") & ~col("answered")
            ).drop("overdue")
            changes_df = _evaluate_start_deadlines(
                slots_df, allowed_seconds
            ).unionByName(expired_df)
            table.upsert(changes_df.withColumn("overdue", is_past_deadline), batch_id)

    return runner.for_each_batch(
        _aggregate_time_slots(execution_events(deliveries), allowed_seconds),
        process_batch,
    )


def _aggregate_time_slots(events_df: DataFrame, allowed_seconds: int) -> DataFrame:
    """Aggregate events into bounded-size state per execution and time slot of ``allowed_seconds``.

    A start is matched by a terminal event later in its own slot or early enough in the next, so
    only the slot's last terminal event and the next slot's first are needed. An extra row with null
    keys tracks the global maximum event time.
    """
    event_time, role = col("second"), col("role")
    is_start = col("status") == RUNNING
    is_terminal = col("status").isin(*TERMINAL_STATUSES)
    roles = array(
        lit("clock"), when(is_start | is_terminal, "own"), when(is_terminal, "next")
    )
    slot = floor(event_time / allowed_seconds) - (role == "next").cast("long")

    def get_event_time(role_name: str, condition: Column | bool = True) -> Column:
        return when((role == role_name) & condition, event_time)

    group_keys = {**{key: col(key) for key in EXECUTION_KEY}, "slot": slot}
    return (
        events_df.withColumn("role", explode(array_compact(roles)))
        .withColumns(
            {name: when(role != "clock", key) for name, key in group_keys.items()}
        )
        .groupBy(*group_keys)
        .agg(
            collect_set(get_event_time("own", is_start)).alias("starts"),
            F.max(get_event_time("own", is_terminal)).alias("last_ending"),
            F.min(get_event_time("next")).alias("next_ending"),
            F.max(get_event_time("clock")).alias("latest"),
        )
    )


def _evaluate_start_deadlines(slots_df: DataFrame, allowed_seconds: int) -> DataFrame:
    start_time = col("start")
    deadline = start_time + allowed_seconds
    ended_on_time = (col("last_ending") >= start_time) | (
        col("next_ending") <= deadline
    )
    return slots_df.withColumn("start", explode("starts")).select(
        *EXECUTION_KEY,
        format_epoch_second(start_time).alias("started_at"),
        format_epoch_second(deadline).alias("deadline"),
        coalesce(ended_on_time, lit(False)).alias("answered"),
    )
