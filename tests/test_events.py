"""Tests for event log alerts and metrics. Events, accounts and malformed payloads are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from hopyard.events import queries
from hopyard.events.alerts import AlertRule, alert_messages, workflow_failure_rule
from hopyard.events.attribution import attribute_failures
from hopyard.events.delivery import delivery_delays
from hopyard.events.fields import extract_fields
from hopyard.events.replay import rule_matches
from hopyard.events.streaks import failure_streaks
from hopyard.schemas import DELIVERY_SCHEMA, RULE_CONDITION_SCHEMA
from hopyard.sources.tables import read_table
from tests.building import make_event_time, deliveries, event, table, write_extracts
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb


def log(spark, *payloads):
    return table(spark, DELIVERY_SCHEMA, deliveries(payloads)).drop("received_at")


def test_alert_renders_missing_fields_as_empty(spark):
    failure = event("TIMED_OUT", machine="nightly") | {"region": None}
    del failure["detail"]["name"]
    ignored_payloads = (
        event("SUCCEEDED", machine="nightly"),
        event("FAILED"),
        json.dumps(failure)[:-1],
    )
    expected_message = (
        "[ALERT] Breweries pipeline  is TIMED_OUT at 2025-03-09T01:00:00Z.\n"
        "StateMachine: nightly\nExecution: x:run-1\nAccount: 007 | Region: "
    )
    alerts_df = alert_messages(
        log(spark, failure, *ignored_payloads), workflow_failure_rule("nightly")
    )
    assert_rows_equal(alerts_df, [(1, expected_message)])


def test_rule_matches_values_regardless_of_json_escaping(spark):
    rule = AlertRule(
        {"a.b": ["é/x", 'say "no"'], "kind": ["é"]}, {"what": "a.b"}, "<what>!"
    )
    payloads = [
        '{"kind": "é", "a": {"b": "é\\/x"}}',
        '{"kind": "\\u00e9", "a": {"b": "say \\"no\\""}}',
        '{"kind": "é", "a": {"c": "é/x"}, "b": "é/x"}',
    ]
    assert_rows_equal(
        alert_messages(log(spark, *payloads), rule), [(1, "é/x!"), (2, 'say "no"!')]
    )


def test_extracts_both_parent_object_and_nested_field(spark):
    fields_df = extract_fields(
        log(spark, {"a": {"b": 1}}, {"a": "x"}), {"whole": "a", "part": "a.b"}
    )
    assert_rows_equal(fields_df, [(1, '{"b":1}', "1"), (2, "x", None)])


def test_join_fallback_for_large_rule_table_matches_reference_sql(spark, extracts):
    events_df, rules_df = (
        read_table(spark, extracts, name) for name in ("status_events", "alert_rules")
    )
    matches_df = rule_matches(events_df, rules_df, inline_limit=0)
    assert_matches_sql(matches_df, queries.RULE_MATCHES_SQL, extracts)


def test_rule_field_paths_allow_special_characters(spark):
    conditions = [
        {"rule_name": "odd", "field_path": "a[0].it's b", "allowed_values": ["x"]}
    ]
    events_df = log(spark, {"a[0]": {"it's b": "x"}}, {"a": [{"it's b": "x"}]})
    assert_rows_equal(
        rule_matches(events_df, table(spark, RULE_CONDITION_SCHEMA, conditions)),
        [(1, "odd", 1)],
    )


@pytest.mark.parametrize("inline_limit", [0, 200])
def test_rules_and_fields_use_last_value_of_duplicate_json_key(spark, inline_limit):
    conditions = [
        {"rule_name": "top", "field_path": "source", "allowed_values": ["x"]},
        {"rule_name": "deep", "field_path": "o.k", "allowed_values": ["2"]},
    ]
    payloads = (
        '{"source":"x","o":{"k":1,"k":2}}',
        '{"source":"x","source":"y","o":{"k":1,"k":"2"}}',
    )
    events_df = log(spark, *payloads)
    rules_df = table(spark, RULE_CONDITION_SCHEMA, conditions)
    assert_rows_equal(
        rule_matches(events_df, rules_df, inline_limit), [(1, "top", 1), (2, "deep", 1)]
    )
    assert_rows_equal(
        extract_fields(events_df, {"source": "source"}), [(1, "x"), (2, "y")]
    )


def test_failure_is_attributed_to_latest_job_in_time_window_and_scope(spark):
    def make_job_event(second: int, name: str | None, **scope) -> dict:
        envelope = {"source": "aws.glue", "detail-type": "Glue Job State Change"}
        detail = {"jobName": name, "state": "STOPPED"}
        return event(None, second) | envelope | scope | {"detail": detail}

    failure = event("FAILED", 100)
    other_region = {"region": "xx-west-2"}
    jobs = [
        make_job_event(39, "early"),
        make_job_event(40, "first"),
        make_job_event(99, None),
        make_job_event(99, "last"),
        make_job_event(101, "late"),
    ]
    jobs += [
        make_job_event(99, "last", **other_region),
        make_job_event(50, "west", **other_region),
        make_job_event(100, "x", account="8"),
    ]
    unmatched_failure = event("ABORTED", 100, "run-2") | {"account": None}
    result_df = attribute_failures(
        log(
            spark,
            failure,
            failure,
            failure | other_region,
            unmatched_failure,
            *jobs * 2,
        )
    )
    expected = [
        ("x:run-1", make_event_time(100), 4, "last"),
        ("x:run-2", make_event_time(100), 0, None),
    ]
    assert_rows_equal(
        result_df.select("execution", "failed_at", "candidates", "job_name"), expected
    )


@pytest.mark.parametrize("slices", [1, 7, 100, 500])
def test_failure_streaks_are_independent_of_partitioning(spark, tmp_path, slices):
    rng = random.Random(slices)
    payloads = [
        event(
            "SUCCEEDED" if rng.random() < success_rate else "FAILED",
            rng.randrange(600),
            str(n),
            machine,
        )
        for machine, success_rate in (
            ("never", 0),
            ("rarely", 0.1),
            ("often", 0.6),
            ("always", 1),
        )
        for n in range(200)
    ]
    extracts_dir = write_extracts(tmp_path, status_events=deliveries(payloads))
    streaks_df = failure_streaks(
        read_table(spark, extracts_dir, "status_events"), slices
    )
    assert_matches_sql(streaks_df, queries.FAILURE_STREAKS_SQL, extracts_dir)


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, extracts
):
    sql = f"""
    SELECT state_machine, list(seconds ORDER BY seconds)
    FROM (SELECT state_machine, date_diff('second', min(moment) FILTER (status = 'RUNNING'),
                                          max(moment) FILTER (status = 'SUCCEEDED')) AS seconds
          FROM ({queries.EXECUTION_EVENTS_SQL}) GROUP BY state_machine, execution)
    WHERE seconds >= 0 GROUP BY ALL
    """
    durations = dict(connect_duckdb(extracts).execute(sql).fetchall())
    actual = queries.approx_duration_percentiles(spark, extracts).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(name, len(values)) for name, values in durations.items()],
    )
    for machine, n, *estimates in actual:
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = math.ceil((p + 0.01) * n)
            assert estimate in durations[machine][min_rank - 1 : max_rank]


def test_delay_uses_first_delivery_and_counts_redeliveries_as_duplicates(spark):
    on_time_event = event("RUNNING")
    late_event = event("FAILED")
    rows = deliveries(
        [on_time_event, on_time_event, late_event, on_time_event | {"id": None}, "ping"]
    )
    for row, second in zip(rows, (90_000, 3_600, 3_601, 0, 0), strict=True):
        row["received_at"] = dt.datetime.fromisoformat(make_event_time(second))
    delays_df = delivery_delays(table(spark, DELIVERY_SCHEMA, rows))
    assert_rows_equal(delays_df, [("aws.states", "2025-03-09", 2, 3, 1, 1, 3_601)])
