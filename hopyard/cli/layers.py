"""Commands for loading and maintaining the Bronze, Silver and Gold layers."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import SparkSession

from hopyard.cli.common import (
    Subparsers,
    JobFailedError,
    add_command,
    date_option,
    dates_from_options,
    deliver,
    lake_from_options,
    lake_options,
    named_value,
    output_option,
    range_options,
    report,
    result_options,
)
from hopyard.functions.dates import date_text, today
from hopyard.plans.compaction import compact
from hopyard.plans.gate import MAX_LOSS_RATIO, held_snapshots_table, publish_if_complete
from hopyard.plans.gold import backfill_gold, build_gold
from hopyard.plans.ingest import ingest
from hopyard.plans.refresh import refresh
from hopyard.plans.retention import RECENT_DAYS, expire_snapshots
from hopyard.plans.silver import backfill_silver, build_silver
from hopyard.sources.endpoint import HttpSource
from hopyard.sources.lake import FIRST_SERVED_DATE
from hopyard.sources.paged import PER_PAGE


def add_commands(subparsers: Subparsers) -> None:
    """Register refresh, ingest, silver, gold, backfill, gate, expire, compact and dates."""
    add_command(subparsers, "refresh", _refresh, lake_options, _source_options)
    add_command(
        subparsers, "ingest", _ingest, lake_options, _source_options, _replace_option
    )
    silver_parser = add_command(
        subparsers, "silver", _load_silver, lake_options, date_option, _replace_option
    )
    silver_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed page"
    )
    add_command(
        subparsers, "gold", _load_gold, lake_options, date_option, _replace_option
    )
    backfill_parser = add_command(
        subparsers, "backfill", _backfill, lake_options, range_options
    )
    backfill_parser.add_argument(
        "--reload", action="store_true", help="also redo finished dates"
    )
    gate_parser = add_command(
        subparsers,
        "gate",
        _run_quality_gate,
        lake_options,
        range_options,
        output_option,
    )
    gate_parser.add_argument(
        "--allowed-loss", type=Fraction, default=MAX_LOSS_RATIO, help="a share of ids"
    )
    expire_parser = add_command(
        subparsers, "expire", _expire, lake_options, result_options
    )
    expire_parser.add_argument(
        "--days", type=int, default=RECENT_DAYS, help="keep all of the last days"
    )
    expire_parser.add_argument(
        "--first", type=date_text, default=FIRST_SERVED_DATE, help="oldest to keep"
    )
    add_command(subparsers, "compact", _compact, lake_options, range_options)
    add_command(subparsers, "dates", _list_dates, lake_options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Fetch the brewery directory and load it through Bronze, Silver and Gold."""
    run_summary = refresh(
        spark,
        _source_from_options(options),
        lake_from_options(options),
        options.per_page,
    ).first()
    report(**run_summary.asDict())
    if run_summary.outcome == "failed":
        raise JobFailedError("The fetch failed, so the lake is unchanged")


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Fetch the brewery directory and ingest its pages into Bronze."""
    source = _source_from_options(options)
    bronze = lake_from_options(options).bronze
    run_summary = ingest(
        spark, source, bronze, options.per_page, options.replace_date
    ).first()
    report(**run_summary.asDict())
    if not run_summary.ok:
        raise JobFailedError("The fetch failed, so no manifest was written")


def _load_silver(spark: SparkSession, options: Namespace) -> None:
    """Clean one Bronze snapshot (the latest by default) and load it into Silver."""
    lake = lake_from_options(options)
    row_counts = build_silver(
        spark, lake, options.date, options.replace_date, options.strict
    )
    _report_row_counts("silver", row_counts)


def _load_gold(spark: SparkSession, options: Namespace) -> None:
    """Aggregate one Silver snapshot (the latest by default) into Gold counts."""
    _report_row_counts(
        "gold",
        build_gold(
            spark, lake_from_options(options), options.date, options.replace_date
        ),
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing Silver dates from Bronze, then missing or stale Gold dates from Silver."""
    lake = lake_from_options(options)
    dates = dates_from_options(options)
    pending_silver_dates = (
        dates if options.reload else dates.without(lake.silver.finished_dates(spark))
    )
    records_df = lake.bronze.read_records(spark, pending_silver_dates)
    silver_counts_by_date = backfill_silver(
        records_df, lake.silver, reload=options.reload
    )
    _report_row_counts("silver", silver_counts_by_date)

    fresh_gold_dates = set(lake.gold.finished_dates(spark)).difference(
        silver_counts_by_date
    )
    pending_gold_dates = dates if options.reload else dates.without(fresh_gold_dates)
    _report_row_counts(
        "gold", backfill_gold(lake.silver.read(spark, pending_gold_dates), lake.gold)
    )


def _run_quality_gate(spark: SparkSession, options: Namespace) -> None:
    """Publish snapshots that pass the completeness check; copy the rest to the output table."""
    lake = lake_from_options(options)
    quarantine = held_snapshots_table(options.output)
    records_df = lake.bronze.read_records(spark, dates_from_options(options))
    check_results = sorted(
        publish_if_complete(
            records_df, lake, quarantine, options.allowed_loss
        ).collect()
    )
    for result in check_results:
        report(**result.asDict())
    if not all(result.published for result in check_results):
        raise JobFailedError(
            f"Some dates lack too many ids and are held in {quarantine.path}"
        )


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Expire old Silver snapshots once their counts are persisted in Gold."""
    deliver(
        expire_snapshots(
            spark, lake_from_options(options), options.days, options.first
        ),
        options,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small Silver files into fewer, larger files."""
    report(
        files_replaced=compact(
            spark, lake_from_options(options).silver, dates_from_options(options)
        )
    )


def _list_dates(spark: SparkSession, options: Namespace) -> None:
    """List the snapshot dates in each layer."""
    lake = lake_from_options(options)
    for name, layer in (
        ("bronze", lake.bronze),
        ("silver", lake.silver),
        ("gold", lake.gold),
    ):
        report(layer=name, dates=layer.dates(spark))


def _report_row_counts(layer: str, row_counts: Mapping[str, int]) -> None:
    for date, row_count in row_counts.items():
        report(layer=layer, date=date, rows=row_count)


def _replace_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--replace-date", action="store_true", help="keep nothing of earlier runs"
    )


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="may hold {page} and {per_page}")
    parser.add_argument(
        "--date", type=date_text, help="the run date; today in UTC by default"
    )
    parser.add_argument("--per-page", type=int, default=PER_PAGE)
    parser.add_argument("--header", type=named_value, action="append", default=[])
    parser.add_argument(
        "--timeout", type=float, default=HttpSource.timeout, help="in seconds"
    )
    parser.add_argument(
        "--pause", type=float, default=HttpSource.pause, help="seconds per page"
    )
    parser.add_argument("--connections", type=int, default=HttpSource.connections)


def _source_from_options(options: Namespace) -> HttpSource:
    return HttpSource(
        options.url,
        options.date or today(),
        headers=dict(options.header),
        timeout=options.timeout,
        pause=options.pause,
        connections=options.connections,
    )
