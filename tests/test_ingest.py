"""Tests for the paginated source and Bronze ingestion. The API is mocked with file:// URLs."""

from __future__ import annotations

import json
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from hopyard.operators.snapshots import Dates
from hopyard.plans.ingest import ingest
from hopyard.schemas import PAGE_SCHEMA, RESPONSE_SCHEMA
from hopyard.sources.endpoint import HttpSource
from hopyard.sources.paged import RecordedSource, read_records, summarise_runs
from hopyard.sources.queries import LANDED_RECORDS_SQL, bronze_inferred_scan
from hopyard.sources.snapshot_table import NoSnapshotError
from tests.building import DEFAULT_DATE, page, record, make_response, table
from tests.comparing import assert_matches_sql, assert_rows_equal

ONE = [record("a")]
TWO = [record("b"), record("c")]


def recorded(spark, *responses) -> RecordedSource:
    return RecordedSource(table(spark, RESPONSE_SCHEMA, responses))


def make_http_source(api_dir: Path, bodies: list, **options) -> HttpSource:
    api_dir.mkdir()
    for page_number, body in enumerate(bodies, 1):
        (api_dir / f"{page_number}-of-200.json").write_text(
            page(page_number, body)["body"]
        )
    url = api_dir.as_uri() + "/{page}-of-{per_page}.json"
    return HttpSource(url, DEFAULT_DATE, **{"pause": 0, "first_wave": 2, **options})


def manifest(lake) -> dict | None:
    path = Path(lake.bronze.path, f"run_date={DEFAULT_DATE}", "manifest.json")
    return json.loads(path.read_text()) if path.exists() else None


def test_runs_stop_at_first_empty_missing_or_failed_page(spark):
    runs = {
        (True, 2, 3, None): [
            make_response(1, ONE),
            make_response(2, TWO),
            make_response(3, []),
            make_response(4, ONE),
        ],
        (True, 1, 2, None): [make_response(1, TWO), make_response(3, "", status=500)],
        (True, 0, 0, None): [make_response(0, ONE), make_response(2, ONE)],
        (False, 1, 1, 2): [
            make_response(1, ONE),
            make_response(2, ONE, status=429),
            make_response(3, ONE),
        ],
        (False, 1, 2, 2): [
            make_response(1, TWO),
            make_response(2, '{"message": "wait"}'),
        ],
        (False, 0, 0, 1): [make_response(1, ONE, status=None)],
    }
    responses = [
        {**row, "attempt": n} for n, rows in enumerate(runs.values()) for row in rows
    ]
    expected = [
        (DEFAULT_DATE, attempt, *summary) for attempt, summary in enumerate(runs)
    ]
    assert_rows_equal(
        summarise_runs(table(spark, RESPONSE_SCHEMA, responses)), expected
    )


@pytest.mark.parametrize("stop", [65_535, 65_536, 65_537, 140_000])
def test_summarises_long_run_across_page_block_boundaries(spark, stop):
    status_col = when(col("id") != stop, 200)
    responses_df = spark.range(1, 150_000).select(
        lit(DEFAULT_DATE), lit(1), "id", status_col, lit("[{},{}]")
    )
    summary_df = summarise_runs(responses_df.toDF(*RESPONSE_SCHEMA.names))
    assert_rows_equal(
        summary_df, [(DEFAULT_DATE, 1, False, stop - 1, 2 * (stop - 1), stop)]
    )


def test_http_source_fetches_in_batches_until_first_empty_page(spark, tmp_path):
    pages = [[record(f"b{page_number}")] for page_number in range(1, 8)]
    records_df = read_records(
        spark, make_http_source(tmp_path / "api", [*pages, [], ONE])
    )
    (tmp_path / "api" / "1-of-200.json").write_text("[]")
    assert_rows_equal(
        records_df.select("page", "id"),
        [(page_number, f"b{page_number}") for page_number in range(1, 8)],
    )


@pytest.mark.parametrize(
    ("path", "asked"), [("api", "api?"), ("api?sort=id", "api?sort=id&")]
)
def test_appends_pagination_query_params_to_plain_url(spark, tmp_path, path, asked):
    for page_number, records in enumerate([ONE, []], 1):
        (tmp_path / f"{asked}per_page=50&page={page_number}").write_text(
            json.dumps(records)
        )
    source = HttpSource(f"{tmp_path.as_uri()}/{path}", DEFAULT_DATE, pause=0)
    assert_rows_equal(
        read_records(spark, source, per_page=50).select("page", "id"), [(1, "a")]
    )


def test_unreachable_page_fails_run_and_is_logged(spark, tmp_path, caplog):
    assert read_records(spark, make_http_source(tmp_path / "api", [ONE, TWO])).isEmpty()
    assert f"Run {DEFAULT_DATE}/1 failed at page 3" in caplog.text


def test_rate_limit_applies_across_all_connections(spark, tmp_path):
    source = make_http_source(
        tmp_path / "api", [ONE] * 7 + [[]], pause=0.5, connections=4, first_wave=8
    )
    start_time = time.monotonic()
    source.responses(spark, 200)
    assert time.monotonic() - start_time >= 7 * 0.5


def test_ingest_writes_raw_pages_and_manifest_counts(spark, lake):
    body = '[{"id": "é", "extra": {"b": null, "a": 1.50}},\n {"id": null}]'
    summary_df = ingest(
        spark,
        recorded(spark, make_response(1, body), make_response(2, ONE)),
        lake.bronze,
        50,
    )
    assert_rows_equal(summary_df, [(DEFAULT_DATE, 1, True, 50, 2, 3)])
    [file] = Path(lake.bronze.path, f"run_date={DEFAULT_DATE}", "page=0001").glob(
        "part-*"
    )
    assert file.read_text("utf-8") == body + "\n"
    assert manifest(lake) == {
        "run_date": DEFAULT_DATE,
        "per_page": 50,
        "pages": 2,
        "records": 3,
    }


def test_failed_run_writes_pages_but_no_manifest(spark, lake):
    ingest(
        spark,
        recorded(spark, make_response(1, ONE), make_response(2, "[", status=200)),
        lake.bronze,
    )
    assert_rows_equal(lake.bronze.read_pages(spark).select("page"), [(1,)])
    assert manifest(lake) is None


def test_empty_run_writes_only_manifest(spark, lake):
    ingest(spark, recorded(spark, make_response(1, [])), lake.bronze)
    assert manifest(lake) == {
        "run_date": DEFAULT_DATE,
        "per_page": 200,
        "pages": 0,
        "records": 0,
    }
    assert lake.bronze.read_records(spark).isEmpty()
    assert lake.bronze.read_inferred(spark, DEFAULT_DATE).columns == []


@pytest.mark.parametrize(("replace_date", "ids"), [(False, "abc"), (True, "bc")])
def test_shorter_rerun_keeps_stale_pages_unless_replace_date_is_set(
    spark, lake, replace_date, ids
):
    ingest(
        spark,
        recorded(spark, make_response(1, ONE), make_response(2, ONE)),
        lake.bronze,
    )
    ingest(
        spark,
        recorded(spark, make_response(1, TWO)),
        lake.bronze,
        replace_date=replace_date,
    )
    assert_rows_equal(lake.bronze.read_records(spark).select("id"), zip(ids))
    assert manifest(lake)["pages"] == 1


def test_latest_date_ignores_non_date_partitions(spark, lake):
    with pytest.raises(NoSnapshotError, match="no folder run_date="):
        lake.bronze.latest_date(spark)
    lake.bronze.write_pages(table(spark, PAGE_SCHEMA, [page(1, ONE, "tmp")]))
    with pytest.raises(NoSnapshotError, match="not dates: tmp"):
        lake.bronze.latest_date(spark)
    lake.bronze.write_pages(
        table(spark, PAGE_SCHEMA, [page(1, ONE), page(12_345, ONE, "2025-08-09")])
    )
    assert lake.bronze.latest_date(spark) == DEFAULT_DATE
    assert_rows_equal(
        lake.bronze.read_pages(spark, Dates(last="2025-08-15")).select("page"),
        [(12_345,)],
    )


def test_reads_pages_written_by_external_tools(spark, lake):
    page_dir = Path(lake.bronze.path, f"run_date={DEFAULT_DATE}", "page=0007")
    page_dir.mkdir(parents=True)
    (page_dir / "listings.json").write_text(
        json.dumps([record("a", taps=12)], indent=2)
    )
    (page_dir.parent / "manifest.json").write_text(
        json.dumps({"run_date": DEFAULT_DATE, "pages": 1})
    )
    assert_rows_equal(lake.bronze.read_records(spark).select("page", "id"), [(7, "a")])
    assert_rows_equal(
        lake.bronze.read_inferred(spark, DEFAULT_DATE).select("id", "taps"), [("a", 12)]
    )


def test_schema_inference_keeps_fields_that_differ_only_in_case(spark, lake):
    records = [{"name": "a", "Name": "b", "taps": [{"ID": 1, "id": 2}]}]
    lake.bronze.write_pages(table(spark, PAGE_SCHEMA, [page(1, records)]))
    inferred_df = lake.bronze.read_inferred(spark, DEFAULT_DATE)
    assert_rows_equal(inferred_df.select("name", "Name_", "taps.id"), [("a", "b", [2])])


def test_inferred_and_explicit_schemas_return_same_records(spark, sample_extracts):
    inferred_df = bronze_inferred_scan(spark, sample_extracts).select(
        "id", "name", "state"
    )
    sql = f"""
    SELECT id, name, state FROM ({LANDED_RECORDS_SQL}) QUALIFY run_date = max(run_date) OVER ()
    """
    assert_matches_sql(inferred_df, sql, sample_extracts)
