"""Reconstruct workflow executions from status events and compute reliability metrics.

Events can arrive late, duplicated or out of order, so all calculations use event time. Events with
the same state machine, execution, time and status are counted once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    percentile_approx,
    when,
)

from hopyard.events.fields import (
    TERMINAL_STATUSES,
    EXECUTION_EVENT_PATTERN,
    EXECUTION_FIELDS,
    RUNNING,
    SUCCEEDED,
    extract_fields,
)
from hopyard.functions.dates import (
    format_epoch_day,
    epoch_day,
    epoch_second,
    format_epoch_second,
)

EXECUTION_KEY = ("state_machine", "execution")

_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def execution_events(
    deliveries: DataFrame, statuses: Collection[str] | None = None
) -> DataFrame:
    """Parse valid status events into ``state_machine``, ``execution``, ``status`` and ``second``.

    Duplicates are not removed. Supports streaming DataFrames.
    """
    fields = {
        name: EXECUTION_FIELDS[name]
        for name in (*EXECUTION_KEY, "status", "event_time")
    }
    status_pattern = {} if statuses is None else {fields["status"]: statuses}
    return (
        extract_fields(
            deliveries.select("payload"),
            fields,
            status_pattern | EXECUTION_EVENT_PATTERN,
        )
        .select(
            *EXECUTION_KEY, "status", epoch_second(col("event_time")).alias("second")
        )
        .dropna()
    )


def execution_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return each execution's start count, first start time, last end time, outcome and duration.

    ``outcome`` is the status of the latest terminal event, or OPEN if there is none.
    """
    status, second = col("status"), col("second")
    start_time = when(status == RUNNING, second)
    started_at = col("started")
    ended_at = greatest(*TERMINAL_STATUSES)
    latest_statuses = (when(col(name) == ended_at, name) for name in TERMINAL_STATUSES)
    return (
        execution_events(deliveries, (RUNNING, *TERMINAL_STATUSES))
        .groupBy(*EXECUTION_KEY)
        .agg(
            count_distinct(start_time).alias("starts"),
            F.min(start_time).alias("started"),
            *(
                F.max(when(status == name, second)).alias(name)
                for name in TERMINAL_STATUSES
            ),
        )
        .select(
            *EXECUTION_KEY,
            "starts",
            format_epoch_second(started_at).alias("started_at"),
            format_epoch_second(ended_at).alias("ended_at"),
            coalesce(greatest(*latest_statuses), lit("OPEN")).alias("outcome"),
            when(ended_at >= started_at, ended_at - started_at).alias(
                "duration_seconds"
            ),
        )
    )


def daily_failure_rates(deliveries: DataFrame) -> DataFrame:
    """Compute each workflow's failure rate over terminal events, per UTC day and trailing week."""
    week_window = Window.partitionBy("state_machine").orderBy("day").rangeBetween(-6, 0)
    weekly_rate = F.sum("failures").over(week_window) / F.sum("endings").over(
        week_window
    )
    return (
        execution_events(deliveries, TERMINAL_STATUSES)
        .distinct()
        .groupBy("state_machine", epoch_day(col("second")).alias("day"))
        .agg(
            count("*").alias("endings"),
            count_if(col("status") != SUCCEEDED).alias("failures"),
        )
        .select(
            "state_machine",
            format_epoch_day(col("day")).alias("event_date"),
            "endings",
            "failures",
            (col("failures") / col("endings")).alias("failure_rate"),
            weekly_rate.alias("weekly_failure_rate"),
        )
    )


def duration_percentiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of each workflow's successful executions.

    Each estimate is an observed duration with a relative rank error of at most ``1 / accuracy``.
    """
    status, second = col("status"), col("second")
    duration = F.max(when(status == SUCCEEDED, second)) - F.min(
        when(status == RUNNING, second)
    )
    estimates = percentile_approx("duration", list(_PERCENTILES.values()), accuracy)
    return (
        execution_events(deliveries, (RUNNING, SUCCEEDED))
        .groupBy(*EXECUTION_KEY)
        .agg(duration.alias("duration"))
        .filter(col("duration") >= 0)
        .groupBy("state_machine")
        .agg(count("*").alias("executions"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )
