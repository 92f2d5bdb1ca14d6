"""Queries that run a stream over all available data in a folder of extracts and return its output.

Each query is paired with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopyard.events.alerts import workflow_failure_rule
from hopyard.events.queries import (
    EXECUTION_EVENTS_SQL,
    IS_TERMINAL_SQL,
    IS_FAILURE_SQL,
    MONITORED_STATE_MACHINE,
    WORKFLOW_ALERTS_SQL,
    workflow_alerts_sql,
)
from hopyard.operators.queries import gold_sql
from hopyard.plans.queries import SILVER_FROM_RECORDS_SQL, silver_sql
from hopyard.session import new_scratch_path
from hopyard.sources.lake import Lake
from hopyard.sources.queries import LANDED_RECORDS_SQL
from hopyard.sources.tables import stream_table
from hopyard.streaming import alerts, executions, layers, overdue
from hopyard.streaming.runner import StreamRunner


def _stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "status_events")


def failure_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each delivery that reports a failure of the monitored workflow."""
    rule = workflow_failure_rule(MONITORED_STATE_MACHINE)
    path = new_scratch_path(spark, "alerts")
    runner = StreamRunner.scratch(spark)
    alerts.start_alerts(
        _stream_deliveries(spark, folder), rule, path, runner
    ).awaitTermination()
    return alerts.read_alerts(spark, path)


DELIVERED_ALERTS_SQL = WORKFLOW_ALERTS_SQL


def alert_once_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per failure of the monitored workflow, deduplicating redeliveries."""
    rule = workflow_failure_rule(MONITORED_STATE_MACHINE, subject="Breweries workflow")
    path = new_scratch_path(spark, "alerts")
    runner = StreamRunner.scratch(spark)
    alerts.start_distinct_alerts(
        _stream_deliveries(spark, folder), rule, path, runner
    ).awaitTermination()
    return alerts.read_alerts(spark, path, alerts.DISTINCT_ALERT_SCHEMA)


DISTINCT_ALERTS_SQL = (
    f"SELECT DISTINCT message FROM ({workflow_alerts_sql('Breweries workflow')})"
)


def hourly_failures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored hourly failure counts for each workflow."""
    table = executions.hourly_failures_table(new_scratch_path(spark, "hourly-failures"))
    runner = StreamRunner.scratch(spark)
    executions.start_hourly_failures(
        _stream_deliveries(spark, folder), table, runner
    ).awaitTermination()
    return table.read(spark)


HOURLY_FAILURES_SQL = f"""
SELECT state_machine, strftime(moment, '%Y-%m-%dT%H:00:00Z') AS hour_start,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'TIMED_OUT') AS timed_out,
       count(*) FILTER (status = 'ABORTED') AS aborted
FROM ({EXECUTION_EVENTS_SQL}) WHERE {IS_FAILURE_SQL} GROUP BY ALL
"""


def execution_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored table of each execution's current status."""
    table = executions.status_table(new_scratch_path(spark, "execution-status"))
    runner = StreamRunner.scratch(spark)
    executions.start_execution_status(
        _stream_deliveries(spark, folder), table, runner
    ).awaitTermination()
    return table.read(spark)


EXECUTION_STATUS_SQL = f"""
SELECT state_machine, execution, last(status ORDER BY moment, precedence) AS status,
       max(event_time) AS status_time, count(*) AS event_count
FROM (SELECT *, list_position(['RUNNING', 'ABORTED', 'FAILED', 'SUCCEEDED', 'TIMED_OUT'], status)
                    AS precedence
      FROM ({EXECUTION_EVENTS_SQL}))
WHERE precedence > 0 GROUP BY ALL
"""


def overdue_executions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the execution starts that had no terminal event within an hour."""
    table = overdue.pending_starts_table(new_scratch_path(spark, "watch-list"))
    runner = StreamRunner.scratch(spark)
    overdue.start_overdue_watch(
        _stream_deliveries(spark, folder), table, runner
    ).awaitTermination()
    return overdue.read_overdue(spark, table)


OVERDUE_EXECUTIONS_SQL = f"""
WITH seen AS ({EXECUTION_EVENTS_SQL}),
starts AS (SELECT *, moment + INTERVAL 1 HOUR AS due FROM seen WHERE status = 'RUNNING')
SELECT state_machine, execution, event_time AS started_at,
       strftime(due, '%Y-%m-%dT%H:%M:%SZ') AS deadline
FROM starts
WHERE due < (SELECT max(moment) FROM seen) AND NOT EXISTS (
    FROM (FROM seen WHERE {IS_TERMINAL_SQL}) ending
    WHERE ending.state_machine = starts.state_machine AND ending.execution = starts.execution
      AND ending.moment BETWEEN starts.moment AND due)
"""


def bronze_to_silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all Bronze pages into Silver and return the resulting table."""
    silver = Lake.scratch(spark).silver
    pages = stream_table(spark, folder, "bronze_pages")
    layers.start_silver_stream(
        pages, silver, StreamRunner.scratch(spark)
    ).awaitTermination()
    return silver.read(spark)


SILVER_FROM_PAGES_SQL = silver_sql(f"({LANDED_RECORDS_SQL})")


def gold_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all raw records into Gold and return the resulting table."""
    gold = Lake.scratch(spark).gold
    records = stream_table(spark, folder, "bronze_records")
    layers.start_gold_stream(
        records, gold, StreamRunner.scratch(spark)
    ).awaitTermination()
    return gold.read(spark)


GOLD_FROM_RECORDS_SQL = gold_sql(f"({SILVER_FROM_RECORDS_SQL})")
