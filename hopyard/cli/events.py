"""Commands for analysing the status event log and starting streaming jobs."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopyard.cli.common import (
    Subparsers,
    add_command,
    add_command_group,
    deliver,
    lake_from_options,
    lake_options,
    output_option,
    result_options,
    get_docstring_summary,
)
from hopyard.events.alerts import JOB_FAILURE_RULE, AlertRule, workflow_failure_rule
from hopyard.events.attribution import attribute_failures
from hopyard.events.delivery import delivery_delays
from hopyard.events.executions import (
    daily_failure_rates,
    duration_percentiles,
    execution_outcomes,
)
from hopyard.events.replay import rule_matches
from hopyard.events.streaks import failure_streaks
from hopyard.schemas import DELIVERY_SCHEMA, RULE_CONDITION_SCHEMA
from hopyard.sources.bronze import parse_pages
from hopyard.sources.tables import stream_parquet
from hopyard.streaming import alerts, executions, layers, overdue
from hopyard.streaming.runner import StreamRunner

_STATISTICS = {
    "outcomes": execution_outcomes,
    "failure-rates": daily_failure_rates,
    "streaks": failure_streaks,
    "causes": attribute_failures,
    "durations": duration_percentiles,
    "delays": delivery_delays,
}


def add_commands(subparsers: Subparsers) -> None:
    """Register the alerts command and the events and stream command groups."""
    event_stream_options = (_events_option, output_option, _stream_options)
    alerts_parser = add_command(
        subparsers, "alerts", _stream_alerts, *event_stream_options
    )
    rule_options = alerts_parser.add_mutually_exclusive_group(required=True)
    rule_options.add_argument(
        "--machine", help="watch the executions of this state machine"
    )
    rule_options.add_argument("--jobs", action="store_true", help="watch all job runs")
    rule_options.add_argument(
        "--rule", type=Path, help="a JSON file with pattern, fields and template"
    )
    alerts_parser.add_argument(
        "--once", action="store_true", help="do not alert again on redelivery"
    )

    events_group = add_command_group(
        subparsers, "events", "Analyse the log of status events."
    )
    for name, statistic in _STATISTICS.items():
        job = partial(_analyse, statistic)
        add_command(
            events_group,
            name,
            job,
            _events_option,
            result_options,
            about=get_docstring_summary(statistic),
        )
    replay_parser = add_command(
        events_group, "replay", _replay, _events_option, result_options
    )
    replay_parser.add_argument(
        "--rules", required=True, help="Parquet, one row per condition of a rule"
    )

    stream_group = add_command_group(
        subparsers, "stream", "Keep a table current as its input arrives."
    )
    add_command(stream_group, "silver", _stream_silver, lake_options, _stream_options)
    add_command(stream_group, "gold", _stream_gold, lake_options, _stream_options)
    add_command(
        stream_group, "status", _stream_status, *event_stream_options, result_options
    )
    add_command(
        stream_group,
        "hourly-failures",
        _stream_hourly_failures,
        *event_stream_options,
        result_options,
    )
    add_command(
        stream_group, "overdue", _stream_overdue, *event_stream_options, result_options
    )


def _stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Stream status events from a directory and write an alert for each failure."""
    start_stream = alerts.start_distinct_alerts if options.once else alerts.start_alerts
    deliveries = _read_delivery_stream(spark, options)
    start_stream(
        deliveries,
        _rule_from_options(options),
        options.output,
        _runner_from_options(options),
    ).awaitTermination()


def _rule_from_options(options: Namespace) -> AlertRule:
    if options.rule:
        return AlertRule(**json.loads(options.rule.read_text("utf-8")))
    return JOB_FAILURE_RULE if options.jobs else workflow_failure_rule(options.machine)


def _analyse(
    statistic: Callable[[DataFrame], DataFrame], spark: SparkSession, options: Namespace
) -> None:
    deliver(statistic(_read(spark, options.events, DELIVERY_SCHEMA)), options)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Replay logged deliveries against a rules table and show which rules match each one."""
    rules_df = _read(spark, options.rules, RULE_CONDITION_SCHEMA)
    deliver(
        rule_matches(_read(spark, options.events, DELIVERY_SCHEMA), rules_df), options
    )


def _stream_silver(spark: SparkSession, options: Namespace) -> None:
    """Merge incoming Bronze pages into the Silver snapshot for their date."""
    lake = lake_from_options(options)
    pages_df = lake.bronze.stream_pages(spark)
    layers.start_silver_stream(
        pages_df, lake.silver, _runner_from_options(options)
    ).awaitTermination()


def _stream_gold(spark: SparkSession, options: Namespace) -> None:
    """Update the Gold counts as pages land in Bronze."""
    lake = lake_from_options(options)
    records_df = parse_pages(lake.bronze.stream_pages(spark))
    layers.start_gold_stream(
        records_df, lake.gold, _runner_from_options(options)
    ).awaitTermination()


def _stream_status(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of each execution's latest status and output it when the stream ends."""
    table = executions.status_table(options.output)
    deliveries = _read_delivery_stream(spark, options)
    executions.start_execution_status(
        deliveries, table, _runner_from_options(options)
    ).awaitTermination()
    deliver(table.read(spark), options)


def _stream_hourly_failures(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly failure counts per workflow and output them when the stream ends."""
    table = executions.hourly_failures_table(options.output)
    deliveries = _read_delivery_stream(spark, options)
    executions.start_hourly_failures(
        deliveries, table, _runner_from_options(options)
    ).awaitTermination()
    deliver(table.read(spark), options)


def _stream_overdue(spark: SparkSession, options: Namespace) -> None:
    """Track executions that do not finish within an hour and output them when the stream ends."""
    table = overdue.pending_starts_table(options.output)
    deliveries = _read_delivery_stream(spark, options)
    overdue.start_overdue_watch(
        deliveries, table, _runner_from_options(options)
    ).awaitTermination()
    deliver(overdue.read_overdue(spark, table), options)


def _read_delivery_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_parquet(spark, options.events, DELIVERY_SCHEMA)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _events_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--events", required=True, help="the Parquet folder of deliveries"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _runner_from_options(options: Namespace) -> StreamRunner:
    return StreamRunner(options.checkpoint, options.every)
