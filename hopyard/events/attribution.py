"""Attribute each workflow failure to its likely cause: the latest job failure just before it.

During an outage, thousands of jobs and workflows in one account can fail within a minute. Job
failures are therefore pre-aggregated per second, so each workflow failure joins to about one row
per second of its lookback window, regardless of how many jobs failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hopyard.events.fields import (
    EXECUTION_EVENT_PATTERN,
    EXECUTION_FIELDS,
    FAILURE_STATUSES,
    JOB_EVENT_PATTERN,
    Pattern,
    extract_fields,
)
from hopyard.functions.dates import epoch_second
from hopyard.session import frees_scratch, materialize

# Payload paths of the job run fields, and the states that count as a failed run.
_JOB_FIELDS = {
    "job_name": "detail.jobName",
    "job_run_id": "detail.jobRunId",
    "job_state": "detail.state",
}
_JOB_FAILURES = ("FAILED", "TIMEOUT", "STOPPED")

_SCOPE_COLUMNS = ("account", "region")
_FAILURE_COLUMNS = ("state_machine", "execution", "status", "failed_at")


@frees_scratch
def attribute_failures(deliveries: DataFrame, span_seconds: int = 60) -> DataFrame:
    """Link each workflow failure to the latest failed job run in the preceding ``span_seconds``.

    ``candidates`` counts the distinct job failures in that window with the same account and region.
    """

    def extract_events(fields: dict[str, str], pattern: Pattern) -> DataFrame:
        events_df = extract_fields(deliveries.select("payload"), fields, pattern)
        return events_df.withColumn("second", epoch_second(col("event_time")))

    workflow_failures_df = (
        extract_events(
            EXECUTION_FIELDS,
            {"detail.status": FAILURE_STATUSES, **EXECUTION_EVENT_PATTERN},
        )
        .withColumnRenamed("event_time", "failed_at")
        .dropna(subset=[*_FAILURE_COLUMNS, "second"])
        .select(*_FAILURE_COLUMNS, *_SCOPE_COLUMNS, col("second").alias("until"))
        .distinct()
    )
    envelope_fields = {
        name: EXECUTION_FIELDS[name] for name in (*_SCOPE_COLUMNS, "event_time")
    }
    job_failures_df = extract_events(
        envelope_fields | _JOB_FIELDS,
        {"detail.state": _JOB_FAILURES, **JOB_EVENT_PATTERN},
    )
    per_second_df = _aggregate_failures_per_second(
        job_failures_df.dropna(subset=[*_SCOPE_COLUMNS, "second"])
    )

    # Bin by window length to turn the range join into an equi-join; a window spans at most two bins.
    window_end = col("until")
    bin_width = span_seconds + 1
    bins = explode(
        sequence(
            floor((window_end - span_seconds) / bin_width),
            floor(window_end / bin_width),
        )
    )
    binned_df = per_second_df.withColumn("slot", floor(col("second") / bin_width))
    in_window = col("second").between(window_end - span_seconds, window_end)
    return (
        workflow_failures_df.withColumn("slot", bins)
        .join(materialize(binned_df, "job-failures"), [*_SCOPE_COLUMNS, "slot"], "left")
        .select(
            *_FAILURE_COLUMNS,
            when(in_window, struct("scopes", "runs", "last")).alias("found"),
        )
        .distinct()
        .groupBy(*_FAILURE_COLUMNS)
        .agg(F.sum("found.runs").alias("runs"), F.max("found.last").alias("last"))
        .select(
            *_FAILURE_COLUMNS, coalesce("runs", lit(0)).alias("candidates"), "last.*"
        )
        .drop("second")
    )


def _aggregate_failures_per_second(job_failures_df: DataFrame) -> DataFrame:
    """Return the count of failed ``runs`` and the ``last`` run per account, region and second.

    A run can be reported under several accounts or regions. Runs are grouped by that set
    (``scopes``), so a count that joins to the same workflow failure through multiple scopes can be
    deduplicated.
    """
    run_key = ("second", *_JOB_FIELDS)
    return (
        job_failures_df.groupBy(*run_key)
        .agg(sort_array(collect_set(struct(*_SCOPE_COLUMNS))).alias("scopes"))
        .groupBy("scopes", "second")
        .agg(count("*").alias("runs"), F.max(struct(*run_key)).alias("last"))
        .select("*", inline("scopes"))
        .withColumn("scopes", xxhash64("scopes"))
    )
