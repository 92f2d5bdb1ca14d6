"""Tests that each predefined query matches its DuckDB reference SQL on the same extracts."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hopyard.events import queries as events
from hopyard.geo import queries as geo
from hopyard.history import queries as history
from hopyard.matching import queries as matching
from hopyard.operators import queries as operators
from hopyard.plans import queries as plans
from hopyard.quality import queries as quality
from hopyard.reports import queries as reports
from hopyard.sources import queries as sources
from hopyard.sources.snapshot_table import NoSnapshotError
from hopyard.streaming import queries as streaming
from tests.comparing import assert_matches_sql

QUERIES = [
    (plans.ingest_to_bronze, plans.RUN_TOTALS_SQL),
    (plans.bronze_to_silver, plans.SILVER_FROM_LATEST_PAGES_SQL),
    (plans.silver_to_gold, plans.LATEST_GOLD_SQL),
    (plans.refresh_snapshot, plans.GOLD_FROM_LAST_RUN_SQL),
    (plans.refresh_restart_after_failure, plans.REFRESH_OUTCOMES_SQL),
    (plans.ingest_same_day_rerun, plans.STORED_PAGES_SQL),
    (plans.stored_manifests, plans.STORED_MANIFESTS_SQL),
    (plans.bronze_to_silver_backfill, plans.SILVER_FROM_RECORDS_SQL),
    (plans.silver_to_gold_backfill, plans.GOLD_FROM_SNAPSHOTS_SQL),
    (plans.silver_rerun_overwrite, plans.SILVER_AFTER_PARTITION_RERUN_SQL),
    (plans.rerun_replace_whole_date, plans.GOLD_AFTER_WHOLE_DATE_RERUN_SQL),
    (plans.gated_snapshot_publish, plans.PUBLISH_DECISIONS_SQL),
    (plans.snapshot_retention, plans.RETAINED_PARTITIONS_SQL),
    (sources.paged_source_records, sources.SOURCE_RECORDS_SQL),
    (sources.source_run_totals, sources.RUN_SUMMARIES_SQL),
    (sources.landed_pages, sources.LANDED_PAGES_SQL),
    (sources.bronze_json_scan, sources.LANDED_RECORDS_SQL),
    (sources.latest_bronze_snapshot, sources.LATEST_PAGE_SIZES_SQL),
    (sources.stored_silver, sources.ALL_SILVER_SQL),
    (sources.latest_silver_snapshot, sources.LATEST_SILVER_SQL),
    (sources.silver_catalog_table, sources.ALL_SILVER_SQL),
    (sources.gold_catalog_table, sources.ALL_GOLD_SQL),
    (sources.silver_date_range_scan, sources.STATES_IN_DATE_RANGE_SQL),
    (sources.query_result_export, sources.ONE_SILVER_DATE_SQL),
    (operators.trimmed_records, operators.TRIMMED_RECORDS_SQL),
    (operators.records_with_coordinates, operators.RECORDS_WITH_COORDINATES_SQL),
    (operators.records_with_location, operators.RECORDS_WITH_LOCATION_SQL),
    (operators.kept_columns, operators.SELECTED_COLUMNS_SQL),
    (operators.newest_records, operators.DEDUPLICATED_RECORDS_SQL),
    (operators.cleaned_records, operators.CLEANED_RECORDS_SQL),
    (operators.gold_history, operators.GOLD_HISTORY_SQL),
    (operators.latest_counts, operators.LATEST_COUNTS_SQL),
    (operators.state_totals, operators.STATE_TOTALS_SQL),
    (operators.brewing_cities, operators.CITY_COUNTS_SQL),
    (reports.state_listing, reports.STATE_LISTING_SQL),
    (reports.gold_of_date, reports.GOLD_FOR_DATE_SQL),
    (reports.gold_of_listed_states, reports.GOLD_FOR_LISTED_STATES_SQL),
    (reports.largest_groups, reports.LARGEST_GROUPS_SQL),
    (reports.top_listed_states, reports.TOP_LISTED_STATES_SQL),
    (reports.top_cities, reports.TOP_CITIES_SQL),
    (reports.types_per_state, reports.TYPES_PER_STATE_SQL),
    (reports.state_list_totals, reports.STATE_LIST_TOTALS_SQL),
    (reports.top_types_per_state, reports.TOP_TYPES_PER_STATE_SQL),
    (reports.top_cities_per_state, reports.TOP_CITIES_PER_STATE_SQL),
    (reports.gold_rollup, reports.GOLD_ROLLUP_SQL),
    (reports.stratified_review_sample, reports.STRATIFIED_SAMPLE_SQL),
    (quality.bronze_page_validation, quality.PAGE_VALIDATION_SQL),
    (quality.bronze_schema_drift, quality.SCHEMA_DRIFT_SQL),
    (quality.manifest_audit, quality.MANIFEST_AUDIT_SQL),
    (quality.stage_row_counts, quality.STAGE_ROW_COUNTS_SQL),
    (quality.snapshot_coverage, quality.SNAPSHOT_COVERAGE_SQL),
    (quality.bronze_column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.dedup_audit, quality.DEDUP_AUDIT_SQL),
    (quality.snapshot_volume_anomalies, quality.VOLUME_ANOMALIES_SQL),
    (quality.silver_quality_checks, quality.QUALITY_CHECKS_SQL),
    (quality.gold_reconciliation, quality.GOLD_RECONCILIATION_SQL),
    (history.snapshot_changes, history.CHANGE_FEED_SQL),
    (history.brewery_version_history, history.VERSION_HISTORY_SQL),
    (history.current_directory_upsert, history.CURRENT_DIRECTORY_SQL),
    (history.listing_cohort_retention, history.COHORT_RETENTION_SQL),
    (history.type_transitions, history.TYPE_TRANSITIONS_SQL),
    (history.state_growth, history.STATE_GROWTH_SQL),
    (history.renamed_state_restatement, history.RESTATED_COUNTS_SQL),
    (geo.brewery_density_grid, geo.DENSITY_GRID_SQL),
    (geo.nearest_brewery, geo.NEAREST_BREWERY_SQL),
    (geo.neighbours_within_radius, geo.NEIGHBOUR_COUNTS_SQL),
    (geo.brewery_districts, geo.DISTRICTS_SQL),
    (matching.linked_listing_groups, matching.CONNECTED_COMPONENTS_SQL),
    (events.event_field_extract, events.EVENT_FIELDS_SQL),
    (events.workflow_failures, events.WORKFLOW_FAILURES_SQL),
    (events.workflow_failure_alerts, events.WORKFLOW_ALERTS_SQL),
    (events.job_failure_alerts, events.JOB_ALERTS_SQL),
    (events.alert_rule_matches, events.RULE_MATCHES_SQL),
    (events.execution_outcomes, events.EXECUTION_OUTCOMES_SQL),
    (events.daily_failure_rates, events.DAILY_FAILURE_RATES_SQL),
    (events.failure_recovery_times, events.FAILURE_STREAKS_SQL),
    (events.failed_stage_attribution, events.FAILED_STAGES_SQL),
    (events.event_delivery_delays, events.DELIVERY_DELAYS_SQL),
    (streaming.failure_alert_stream, streaming.DELIVERED_ALERTS_SQL),
    (streaming.alert_once_stream, streaming.DISTINCT_ALERTS_SQL),
    (streaming.hourly_failures_stream, streaming.HOURLY_FAILURES_SQL),
    (streaming.execution_status_stream, streaming.EXECUTION_STATUS_SQL),
    (streaming.overdue_executions_stream, streaming.OVERDUE_EXECUTIONS_SQL),
    (streaming.bronze_to_silver_stream, streaming.SILVER_FROM_PAGES_SQL),
    (streaming.gold_counts_stream, streaming.GOLD_FROM_RECORDS_SQL),
]

SNAPSHOT_DEPENDENT_QUERIES = {
    plans.bronze_to_silver,
    plans.silver_to_gold,
    sources.latest_bronze_snapshot,
    sources.latest_silver_snapshot,
}


def compare(spark, query, sql: str, kind: str, folder: str) -> None:
    if kind == "empty" and query in SNAPSHOT_DEPENDENT_QUERIES:
        with pytest.raises(NoSnapshotError):
            query(spark, folder)
    else:
        assert_matches_sql(query(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def submit_comparison(query, sql: str, kind: str) -> Future:
        folder = request.getfixturevalue(f"{kind}_extracts")
        return pool.submit(compare, spark.newSession(), query, sql, kind, folder)

    pool = ThreadPoolExecutor(max_workers=6)
    tests = [test for test in request.session.items if test.module is request.module]
    yield {test.name: submit_comparison(**test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(request, comparisons, query, sql, kind):
    comparisons[request.node.name].result()
