"""Test that streaming output matches batch output across incremental loads, restarts and crashes."""

from __future__ import annotations

import os
import random
import time
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hopyard.events.alerts import workflow_failure_rule
from hopyard.events.queries import MONITORED_STATE_MACHINE
from hopyard.plans.gold import load_gold
from hopyard.sources.tables import SCHEMAS, stream_table
from hopyard.streaming import alerts, executions, layers, overdue, queries
from hopyard.streaming.runner import StreamRunner
from tests.building import (
    DEFAULT_DATE,
    make_event_time,
    generate_edge_case_tables,
    list_data_files,
    deliveries,
    event,
    make_landed_record,
    listing,
    page,
    record,
    silver,
    write_parquet_file,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

RULE = workflow_failure_rule(MONITORED_STATE_MACHINE)


@dataclass(frozen=True)
class CrashingRunner(StreamRunner):
    """Runner that fails once per batch ID in `crash_in`, after the write but before the commit."""

    crash_in: set[int] = field(default_factory=set)

    def for_each_batch(self, stream_df, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in self.crash_in:
                self.crash_in.remove(batch_id)
                raise InterruptedError("planned crash")

        return super().for_each_batch(stream_df, process_and_crash)


class IncrementalStreamHarness:
    """Append files to a source extract one at a time, restarting the stream for each file."""

    def __init__(self, spark, base_dir: Path, name: str, start_query):
        self.spark = spark
        self.folder = base_dir
        self.name = name
        self.start = start_query
        self.runner = CrashingRunner(str(base_dir / "checkpoint"))
        self.files = 0

    def deliver(self, rows, days_old: int = 0) -> None:
        self.files += 1
        file_path = self.folder / f"{self.name}.parquet" / f"{self.files}.parquet"
        write_parquet_file(file_path, SCHEMAS[self.name], rows)
        os.utime(file_path, (time.time() - days_old * 86_400,) * 2)
        try:
            self._run()
        except StreamingQueryException as error:
            if "planned crash" not in str(error):
                raise
            self._run()

    def deliver_awkward_rows(self) -> None:
        rows = generate_edge_case_tables(seed=2)[self.name]
        random.Random(0).shuffle(rows)
        self.runner.crash_in.update({1, 2})
        for chunk_index in range(5):
            self.deliver(rows[chunk_index::5])
        self.deliver([])

    def _run(self) -> None:
        stream_df = stream_table(self.spark, str(self.folder), self.name)
        self.start(stream_df, self.runner).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    def make_harness(name: str, start_query, *query_args) -> IncrementalStreamHarness:
        return IncrementalStreamHarness(
            spark,
            tmp_path,
            name,
            lambda stream_df, runner: start_query(stream_df, *query_args, runner),
        )

    return make_harness


@pytest.mark.parametrize(
    ("start", "subject", "schema", "sql"),
    [
        (
            alerts.start_alerts,
            "pipeline",
            alerts.ALERT_SCHEMA,
            queries.DELIVERED_ALERTS_SQL,
        ),
        (
            alerts.start_distinct_alerts,
            "workflow",
            alerts.DISTINCT_ALERT_SCHEMA,
            queries.DISTINCT_ALERTS_SQL,
        ),
    ],
    ids=["every", "once"],
)
def test_alerts_are_written_exactly_once(
    spark, tmp_path, feed, start, subject, schema, sql
):
    path = str(tmp_path / "alerts")
    rule = workflow_failure_rule(MONITORED_STATE_MACHINE, f"Breweries {subject}")
    feed("status_events", start, rule, path).deliver_awkward_rows()
    assert_matches_sql(alerts.read_alerts(spark, path, schema), sql, str(tmp_path))


def test_reads_file_with_old_modification_time(spark, tmp_path, feed):
    path = str(tmp_path / "alerts")
    harness = feed("status_events", alerts.start_alerts, RULE, path)
    harness.deliver(deliveries([event("FAILED")]))
    harness.deliver(deliveries([event("ABORTED")], first_id=2), days_old=30)
    assert_rows_equal(
        alerts.read_alerts(spark, path).select("delivery_id"), [(1,), (2,)]
    )


def test_hourly_failures(spark, tmp_path, feed):
    table = replace(
        executions.hourly_failures_table(str(tmp_path / "out")), fold_every=2
    )
    feed(
        "status_events", executions.start_hourly_failures, table
    ).deliver_awkward_rows()
    assert_matches_sql(table.read(spark), queries.HOURLY_FAILURES_SQL, str(tmp_path))


def test_execution_status(spark, tmp_path, feed):
    table = executions.status_table(str(tmp_path / "out"))
    feed(
        "status_events", executions.start_execution_status, table
    ).deliver_awkward_rows()
    assert_matches_sql(table.read(spark), queries.EXECUTION_STATUS_SQL, str(tmp_path))
    with pytest.raises(RuntimeError, match="not written from this stream's checkpoint"):
        table.upsert(table.read(spark), 0)


def test_overdue_executions(spark, tmp_path, feed):
    table = replace(overdue.pending_starts_table(str(tmp_path / "out")), fold_every=2)
    feed("status_events", overdue.start_overdue_watch, table).deliver_awkward_rows()
    overdue_df = overdue.read_overdue(spark, table)
    assert_matches_sql(overdue_df, queries.OVERDUE_EXECUTIONS_SQL, str(tmp_path))


def test_execution_is_overdue_after_deadline_and_cleared_by_late_terminal_event(
    spark, tmp_path, feed
):
    table = overdue.pending_starts_table(str(tmp_path / "out"))
    harness = feed("status_events", overdue.start_overdue_watch, table)
    for payload, is_overdue in (
        (event("RUNNING", 10), False),
        (event("PENDING", 3610, "other"), False),
        (event("PENDING", 3611, "other"), True),
        (event("FAILED", 9), True),
        (event("SUCCEEDED", 3610), False),
    ):
        harness.deliver(deliveries([payload]))
        overdue_df = overdue.read_overdue(spark, table).select("started_at", "deadline")
        assert_rows_equal(
            overdue_df, [(make_event_time(10), make_event_time(3610))] * is_overdue
        )


def test_silver_stream(spark, tmp_path, lake, feed):
    start_with_compaction = partial(layers.start_silver_stream, fold_every=2)
    feed("bronze_pages", start_with_compaction, lake.silver).deliver_awkward_rows()
    assert_matches_sql(
        lake.silver.read(spark), queries.SILVER_FROM_PAGES_SQL, str(tmp_path)
    )


def test_gold_stream(spark, tmp_path, lake, feed):
    start_with_compaction = partial(layers.start_gold_stream, fold_every=2)
    feed("bronze_records", start_with_compaction, lake.gold).deliver_awkward_rows()
    assert_matches_sql(
        lake.gold.read(spark), queries.GOLD_FROM_RECORDS_SQL, str(tmp_path)
    )


def test_batch_reads_and_rewrites_only_affected_partitions(spark, lake, feed):
    harness = feed("bronze_pages", layers.start_silver_stream, lake.silver)
    harness.deliver(
        [page(1, [record("a", updated_at="2"), record("b", state="South")])]
    )
    [north_file] = [
        file for file in list_data_files(lake.silver.path) if "North" in file
    ]
    original_bytes = Path(lake.silver.path, north_file).read_bytes()
    Path(lake.silver.path, north_file).write_text("no longer Parquet")
    harness.deliver(
        [page(2, [record("a", updated_at="1"), record("c", state="South")])]
    )
    assert north_file in list_data_files(lake.silver.path)
    Path(lake.silver.path, north_file).write_bytes(original_bytes)
    south_files = list_data_files(lake.silver.path) - {north_file}

    harness.deliver([page(3, [record("a", state="", updated_at="3")])])
    expected = [("a", None), ("b", "South"), ("c", "South")]
    assert_rows_equal(lake.silver.read(spark).select("id", "state"), expected)
    assert south_files <= list_data_files(lake.silver.path)


def test_silver_upsert_preserves_existing_rows_unless_superseded(spark, lake, feed):
    existing_rows = [listing("old"), listing("wins", name="Z", state=None)]
    existing_rows += [listing("twice", state=state) for state in ("East", "a/b")]
    lake.silver.overwrite_partitions(silver(spark, existing_rows))
    harness = feed("bronze_pages", layers.start_silver_stream, lake.silver)
    harness.runner.crash_in.add(0)
    harness.deliver(
        [page(1, [record("new"), record("wins"), record("twice", updated_at="1")])]
    )
    expected = [("old", "North"), ("new", "North"), ("twice", "North"), ("wins", None)]
    assert_rows_equal(lake.silver.read(spark).select("id", "state"), expected)


def test_gold_stream_rejects_date_loaded_by_another_writer(spark, lake, feed):
    load_gold(silver(spark, [listing("a"), listing("b")]), lake.gold)
    harness = feed("bronze_records", layers.start_gold_stream, lake.gold)
    with pytest.raises(
        StreamingQueryException, match=f"not this stream's: {DEFAULT_DATE}"
    ):
        harness.deliver([make_landed_record("a")])
    assert_rows_equal(lake.gold.read(spark).select("breweries_count"), [(2,)])


def test_gold_stream_removes_groups_with_zero_count(spark, lake, feed):
    harness = feed("bronze_records", layers.start_gold_stream, lake.gold)
    harness.deliver(
        [
            make_landed_record("a", updated_at="1"),
            make_landed_record(None, state="South", updated_at="1"),
        ]
    )
    harness.deliver(
        [
            make_landed_record(brewery_id, brewery_type="nano", updated_at="2")
            for brewery_id in ("a", None)
        ]
    )
    assert_rows_equal(
        lake.gold.read(spark), [(DEFAULT_DATE, "Tessa", "North", "nano", 2)]
    )
