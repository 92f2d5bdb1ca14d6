"""End-to-end CLI tests, from a directory of pages that mocks the API to exported results."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest

from hopyard.cli import main
from hopyard.plans.refresh import reload_dates
from hopyard.schemas import (
    DELIVERY_SCHEMA,
    PAGE_SCHEMA,
    RULE_CONDITION_SCHEMA,
    STATE_LIST_ENTRY_SCHEMA,
)
from hopyard.sources.lake import Lake
from hopyard.streaming.alerts import read_alerts
from tests.building import (
    DEFAULT_DATE,
    deliveries,
    event,
    page,
    record,
    table,
    write_parquet_file,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, capsys):
    """Run a command, check its exit status and return the JSON lines that it printed."""

    def run_command(*args, status: int = 0) -> list[dict]:
        assert main([str(arg) for arg in args], spark) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def source(tmp_path) -> list:
    for page_number, records in enumerate(
        [[record("a"), record("a"), record("b")], []], 1
    ):
        (tmp_path / f"{page_number}.json").write_text(json.dumps(records))
    return [
        "--root",
        tmp_path,
        "--url",
        tmp_path.as_uri() + "/{page}.json",
        "--pause",
        0,
    ]


def read_exported_text(report: list[dict]) -> str:
    return "".join(
        file.read_text() for file in Path(report[0]["exported_to"]).glob("part-*")
    )


def test_daily_jobs_run_individually_and_backfill_loads_missing_date(
    run, source, tmp_path
):
    run("silver", "--root", tmp_path, status=1)
    for date in ("2025-08-15", DEFAULT_DATE):
        assert run("ingest", *source, "--date", date)[0]["records"] == 3
    assert run("silver", "--root", tmp_path) == [
        {"layer": "silver", "date": DEFAULT_DATE, "rows": 2}
    ]
    assert run("gold", "--root", tmp_path) == [
        {"layer": "gold", "date": DEFAULT_DATE, "rows": 1}
    ]
    assert [line["date"] for line in run("backfill", "--root", tmp_path)] == [
        "2025-08-15"
    ] * 2
    assert [len(line["dates"]) for line in run("dates", "--root", tmp_path)] == [
        2,
        2,
        2,
    ]
    assert run("compact", "--root", tmp_path) == [{"files_replaced": 0}]


def test_gate_exits_nonzero_when_snapshot_is_quarantined(run, source, tmp_path):
    run("ingest", *source, "--date", "2025-08-15")
    (tmp_path / "1.json").write_text(json.dumps([record("a")]))
    run("ingest", *source, "--date", DEFAULT_DATE)
    gate_args = ("gate", "--root", tmp_path, "--output", tmp_path / "held")
    assert [line["published"] for line in run(*gate_args, status=1)] == [True, False]
    assert (
        run(*gate_args, "--dates", DEFAULT_DATE, "--allowed-loss", "0.5")[0][
            "gold_total"
        ]
        == 1
    )


def test_sql_command_queries_refreshed_tables(run, source, tmp_path):
    assert run("refresh", *source, "--date", DEFAULT_DATE)[0]["gold_total"] == 2
    database = f"db_{uuid.uuid4().hex}"
    table_args = [
        "--silver-table",
        f"{database}.silver",
        "--gold-table",
        f"{database}.gold",
    ]
    sql = f"SELECT state, breweries_count AS n FROM {database}.gold WHERE ingestion_date = :day"
    query_args = ["--arg", f"day={DEFAULT_DATE}", "--results", tmp_path / "results"]
    assert (
        read_exported_text(
            run("sql", sql, "--root", tmp_path, *table_args, *query_args)
        )
        == "state,n\nNorth,2\n"
    )


@pytest.mark.parametrize("command", ["ingest", "refresh"])
def test_command_exits_nonzero_on_fetch_failure(run, source, tmp_path, command):
    (tmp_path / "2.json").write_text("Try again later")
    assert run(command, *source, status=1)[0]["pages"] == 1


def test_query_command_runs_named_query_and_rejects_invalid_names(
    run, sample_extracts, tmp_path
):
    path_args = ["--extracts", sample_extracts, "--results", tmp_path]
    report = run("query", "reports.top_cities", *path_args)
    assert read_exported_text(report).startswith("city,breweries\n")
    for name in (
        "reports.nothing",
        "nothing.top_cities",
        "plans.silver_sql",
        "reports.STATES",
    ):
        with pytest.raises(SystemExit):
            run("query", name, "--extracts", sample_extracts)


@pytest.mark.parametrize(
    ("watched", "opening"),
    [("--machine nightly", "[ALERT]"), ("--rule {rule}", "Look at run-1")],
)
def test_alerts_command_supports_builtin_and_custom_rules(
    spark, run, tmp_path, watched, opening
):
    events_dir = tmp_path / "events"
    output_dir = tmp_path / "alerts"
    rule_path = tmp_path / "rule.json"
    write_parquet_file(
        events_dir / "1.parquet",
        DELIVERY_SCHEMA,
        deliveries([event("FAILED", machine="nightly")]),
    )
    custom_rule = {
        "pattern": {"detail.status": ["FAILED"]},
        "fields": {"run": "detail.name"},
    }
    rule_path.write_text(json.dumps({**custom_rule, "template": "Look at <run>"}))
    path_args = [
        "--events",
        events_dir,
        "--output",
        output_dir,
        "--checkpoint",
        tmp_path / "progress",
    ]
    run("alerts", *path_args, *(arg.format(rule=rule_path) for arg in watched.split()))
    [alert] = read_alerts(spark, str(output_dir)).collect()
    assert alert.message.startswith(opening)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Path:
    """Build a lake with two loaded dates, plus the other input tables, and return their root."""
    root = tmp_path_factory.mktemp("site")
    lake = Lake.under(str(root))
    record_a, record_b = (
        record(key, city="Rye", website_url="rye.example") for key in "ab"
    )
    pages = [page(1, [record_a], "2025-08-15"), page(1, [record_a, record_b, record_b])]
    lake.bronze.write_pages(table(spark, PAGE_SCHEMA, pages))
    reload_dates(lake.bronze.read_records(spark), lake)

    event_log = deliveries(
        [event("RUNNING"), event("FAILED", 4000), event("SUCCEEDED", 4001)]
    )
    condition = {
        "rule_name": "r",
        "field_path": "detail.status",
        "allowed_values": ["FAILED"],
    }
    write_parquet_file(root / "events" / "1.parquet", DELIVERY_SCHEMA, event_log)
    write_parquet_file(root / "rules" / "1.parquet", RULE_CONDITION_SCHEMA, [condition])
    write_parquet_file(
        root / "lists" / "1.parquet",
        STATE_LIST_ENTRY_SCHEMA,
        [{"list_name": "l", **record_a}],
    )
    return root


ROWS_BY_COMMAND = {
    "report preview --root {site} --rows 1": 1,
    "report largest-groups --root {site} --date 2025-08-15": 1,
    "report types-per-state --root {site} --country Tessa": 1,
    "report top-listed-states --root {site} --country Tessa --states North South": 1,
    "report top-cities --root {site} --country Tessa --state North --at-least 2": 1,
    "check pages --root {site} --output {new} --strict": 2,
    "check manifests --root {site}": 2,
    "check coverage --root {site} --first 2025-08-10": 7,
    "check schema --root {site} --dates 2025-08-16": 9,
    "check columns --root {site} --last 2025-08-15": 17,
    "check repeats --root {site}": 1,
    "check volume --root {site}": 2,
    "check row-counts --root {site}": 2,
    "check silver --root {site} --output {new}": 14,
    "check spellings --root {site}": 0,
    "check gold --root {site}": 0,
    "summary rollup --root {site}": 10,
    "summary top-types --root {site}": 2,
    "summary top-cities --root {site}": 0,
    "summary sample --root {site}": 3,
    "summary websites --root {site}": 1,
    "summary distinct --root {site} --output {new}": 3,
    "summary state-lists --root {site} --lists {site}/lists": 2,
    "history changes --root {site}": 1,
    "history growth --root {site}": 1,
    "history transitions --root {site}": 1,
    "history retention --root {site}": 3,
    "history restate --root {site} --output {new}": 2,
    "expire --root {site}": 2,
    "geo density --root {site}": 2,
    "geo territories --root {site} --date 2025-08-15": 1,
    "match duplicates --root {site}": 1,
    "predict type --root {site}": 2,
    "events outcomes --events {site}/events": 1,
    "events causes --events {site}/events": 1,
    "events delays --events {site}/events": 1,
    "events replay --events {site}/events --rules {site}/rules": 1,
    "stream status --events {site}/events --output {new}/rows --checkpoint {new}/log": 1,
    "stream hourly-failures --events {site}/events --output {new}/rows --checkpoint {new}/log": 1,
    "stream overdue --events {site}/events --output {new}/rows --checkpoint {new}/log": 1,
}


@pytest.mark.parametrize(("command", "rows"), ROWS_BY_COMMAND.items())
def test_analysis_command_writes_expected_row_count(
    spark, run, site, tmp_path, command, rows
):
    args = [arg.format(site=site, new=tmp_path / "table") for arg in command.split()]
    *_, report = run(*args, "--parquet", tmp_path / "result")
    assert spark.read.parquet(report["written_to"]).count() == rows


def test_history_commands_build_versions_and_directory(run, site, tmp_path):
    versions = run(
        "history", "versions", "--root", site, "--output", tmp_path / "versions"
    )
    assert versions == [{"versions": 2}]
    update_args = (
        "history",
        "directory",
        "--root",
        site,
        "--output",
        tmp_path / "directory",
    )
    assert run(*update_args) == [{"merged": ["2025-08-15", DEFAULT_DATE]}]
    assert run(*update_args) == [{"merged": []}]


def test_streams_propagate_bronze_rerun_to_silver_and_gold(
    spark, run, source, tmp_path
):
    lake = Lake.under(str(tmp_path))
    for state in ("North", "South"):
        (tmp_path / "1.json").write_text(
            json.dumps([record("a", state=state)], indent=1)
        )
        run("ingest", *source, "--date", DEFAULT_DATE)
        for name, layer in (("silver", lake.silver), ("gold", lake.gold)):
            run(
                "stream",
                name,
                "--root",
                tmp_path,
                "--checkpoint",
                tmp_path / f"{name}-progress",
            )
            assert_rows_equal(
                layer.read(spark).select("ingestion_date", "state"),
                [(DEFAULT_DATE, state)],
            )
