"""Event queries that run against a folder of extracts.

Queries are paired with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopyard.events import executions
from hopyard.events.alerts import (
    JOB_FAILURE_RULE,
    alert_messages,
    workflow_failure_rule,
)
from hopyard.events.attribution import attribute_failures
from hopyard.events.delivery import delivery_delays
from hopyard.events.fields import EXECUTION_FIELDS, extract_fields
from hopyard.events.replay import rule_matches
from hopyard.events.streaks import failure_streaks
from hopyard.sources.tables import read_table

# The state machine that runs the daily refresh.
MONITORED_STATE_MACHINE = (
    "arn:aws:states:xx-east-1:000000000001:stateMachine:refresh-dev"
)

_EVENTS_SQL = (
    "(SELECT delivery_id, try_cast(payload AS JSON) AS event FROM status_events)"
)
_FIELDS_SQL = """
    event ->> '$.detail.stateMachineArn' AS state_machine,
    event ->> '$.detail.executionArn' AS execution, event ->> '$.detail.name' AS execution_name,
    event ->> '$.detail.status' AS status, event ->> 'time' AS event_time,
    event ->> 'account' AS account, event ->> 'region' AS region
"""
_IS_EXECUTION_EVENT_SQL = """
    (event ->> 'source') = 'aws.states'
    AND (event ->> 'detail-type') = 'Step Functions Execution Status Change'
"""
IS_FAILURE_SQL = "status IN ('FAILED', 'TIMED_OUT', 'ABORTED')"
IS_TERMINAL_SQL = f"(status = 'SUCCEEDED' OR {IS_FAILURE_SQL})"

EXECUTION_EVENTS_SQL = f"""
SELECT DISTINCT state_machine, execution, status, event_time,
       try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS moment
FROM (SELECT {_FIELDS_SQL} FROM {_EVENTS_SQL} WHERE {_IS_EXECUTION_EVENT_SQL})
WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = event_time
  AND state_machine IS NOT NULL AND execution IS NOT NULL AND status IS NOT NULL
"""


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_events").select("delivery_id", "payload")


def event_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each delivery into the seven fields used in alerts."""
    return extract_fields(_read_deliveries(spark, folder), EXECUTION_FIELDS)


EVENT_FIELDS_SQL = f"SELECT delivery_id, {_FIELDS_SQL} FROM {_EVENTS_SQL}"


def workflow_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract fields from deliveries that report a failure of the monitored workflow."""
    rule = workflow_failure_rule(MONITORED_STATE_MACHINE)
    return extract_fields(_read_deliveries(spark, folder), rule.fields, rule.pattern)


WORKFLOW_FAILURES_SQL = f"""{EVENT_FIELDS_SQL}
WHERE {_IS_EXECUTION_EVENT_SQL} AND state_machine = '{MONITORED_STATE_MACHINE}' AND {IS_FAILURE_SQL}
"""


def workflow_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Build alert messages for logged failures of the monitored workflow."""
    return alert_messages(
        _read_deliveries(spark, folder), workflow_failure_rule(MONITORED_STATE_MACHINE)
    )


def workflow_alerts_sql(subject: str) -> str:
    """Build DuckDB SQL for the monitored workflow's alerts, using ``subject`` as its name."""
    return f"""
    SELECT delivery_id, concat(
        '[ALERT] {subject} ', execution_name, ' is ', status, ' at ', event_time, '.', chr(10),
        'StateMachine: ', state_machine, chr(10), 'Execution: ', execution, chr(10),
        'Account: ', account, ' | Region: ', region) AS message
    FROM ({WORKFLOW_FAILURES_SQL})
    """


WORKFLOW_ALERTS_SQL = workflow_alerts_sql("Breweries pipeline")


def job_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Build an alert message for each logged job run that failed or timed out."""
    return alert_messages(_read_deliveries(spark, folder), JOB_FAILURE_RULE)


JOB_ALERTS_SQL = f"""
SELECT delivery_id, concat(
    '[ALERT] Glue job ', event ->> '$.detail.jobName', ' is ', event ->> '$.detail.state',
    ' at ', event ->> 'time', '.', chr(10), 'JobRunId: ', event ->> '$.detail.jobRunId', chr(10),
    'Account: ', event ->> 'account', ' | Region: ', event ->> 'region') AS message
FROM {_EVENTS_SQL}
WHERE (event ->> 'source') = 'aws.glue' AND (event ->> 'detail-type') = 'Glue Job State Change'
  AND (event ->> '$.detail.state') IN ('FAILED', 'TIMEOUT')
"""


def alert_rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each logged delivery against the stored alert rules."""
    return rule_matches(
        _read_deliveries(spark, folder), read_table(spark, folder, "alert_rules")
    )


RULE_MATCHES_SQL = f"""
SELECT delivery_id, rule_name, count(*) OVER (PARTITION BY delivery_id)::INT AS rules_matched
FROM (SELECT *, json_extract(event, '/' || replace(field_path, '.', '/')) AS value
      FROM {_EVENTS_SQL}, alert_rules)
GROUP BY delivery_id, rule_name
HAVING bool_and(
    (json_type(value) = 'VARCHAR' AND list_contains(allowed_values, value ->> '$')) IS TRUE)
"""


def execution_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workflow execution's start time, end time, outcome and duration."""
    return executions.execution_outcomes(_read_deliveries(spark, folder))


EXECUTION_OUTCOMES_SQL = f"""
SELECT * EXCLUDE (seconds), if(seconds >= 0, seconds, NULL) AS duration_seconds
FROM (
    SELECT state_machine, execution, count(*) FILTER (is_start) AS starts,
           min(event_time) FILTER (is_start) AS started_at,
           max(event_time) FILTER (NOT is_start) AS ended_at,
           coalesce(last(status ORDER BY moment, status) FILTER (NOT is_start), 'OPEN') AS outcome,
           date_diff('second', min(moment) FILTER (is_start), max(moment) FILTER (NOT is_start))
               AS seconds
    FROM (SELECT *, status = 'RUNNING' AS is_start FROM ({EXECUTION_EVENTS_SQL}))
    WHERE is_start OR {IS_TERMINAL_SQL}
    GROUP BY ALL)
"""


def daily_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each workflow's daily and rolling seven-day failure rates."""
    return executions.daily_failure_rates(_read_deliveries(spark, folder))


DAILY_FAILURE_RATES_SQL = f"""
SELECT state_machine, day::VARCHAR AS event_date, endings, failures,
       failures / endings AS failure_rate,
       sum(failures) OVER week / sum(endings) OVER week AS weekly_failure_rate
FROM (SELECT state_machine, moment::DATE AS day, count(*) AS endings,
             count(*) FILTER ({IS_FAILURE_SQL}) AS failures
      FROM ({EXECUTION_EVENTS_SQL}) WHERE {IS_TERMINAL_SQL} GROUP BY ALL)
WINDOW week AS (PARTITION BY state_machine ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def failure_recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workflow's failure streaks and their time to recovery."""
    return failure_streaks(_read_deliveries(spark, folder))


FAILURE_STREAKS_SQL = f"""
WITH endings AS (
    SELECT *, {IS_FAILURE_SQL} AS failed,
           count(*) FILTER (status = 'SUCCEEDED') OVER (
               PARTITION BY state_machine ORDER BY moment, execution, status
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
    FROM ({EXECUTION_EVENTS_SQL}) WHERE {IS_TERMINAL_SQL})
SELECT state_machine,
       row_number() OVER (PARTITION BY state_machine ORDER BY successes_before) AS streak_no,
       count(*) FILTER (failed) AS failures, min(event_time) AS first_failure_at,
       max(event_time) FILTER (NOT failed) AS recovered_at,
       date_diff('second', min(moment), max(moment) FILTER (NOT failed)) AS recovery_seconds
FROM endings GROUP BY state_machine, successes_before HAVING failures > 0
"""


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of each workflow's successful executions."""
    return executions.duration_percentiles(_read_deliveries(spark, folder))


def event_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count late and duplicated events per source and day."""
    return delivery_delays(read_table(spark, folder, "status_events"))


DELIVERY_DELAYS_SQL = f"""
WITH received AS (
    SELECT event ->> 'id' AS event_id, event ->> 'source' AS source, event ->> 'time' AS event_time,
           try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS moment, received_at
    FROM {_EVENTS_SQL} JOIN status_events USING (delivery_id)),
seen AS (
    SELECT event_id, source, event_time, count(*) AS copies,
           min(floor(epoch(received_at)) - epoch(moment))::BIGINT AS delay
    FROM received
    WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = event_time
      AND event_id IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL)
SELECT source, left(event_time, 10) AS event_date, count(*) AS events,
       sum(copies)::BIGINT AS deliveries, count(*) FILTER (copies > 1) AS repeated_events,
       count(*) FILTER (delay > 3600) AS late_events, max(delay) AS longest_delay_seconds
FROM seen GROUP BY ALL
"""


def failed_stage_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each workflow failure to the job run that most likely caused it."""
    return attribute_failures(_read_deliveries(spark, folder))


FAILED_STAGES_SQL = f"""
WITH timed AS (
    SELECT event, {_FIELDS_SQL}, try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS moment
    FROM {_EVENTS_SQL} WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = event_time),
failures AS (
    FROM timed WHERE {_IS_EXECUTION_EVENT_SQL} AND {IS_FAILURE_SQL}
        AND state_machine IS NOT NULL AND execution IS NOT NULL),
jobs AS (
    SELECT account, region, moment, event ->> '$.detail.jobName' AS job_name,
           event ->> '$.detail.jobRunId' AS job_run_id, event ->> '$.detail.state' AS job_state
    FROM timed
    WHERE (event ->> 'source') = 'aws.glue' AND (event ->> 'detail-type') = 'Glue Job State Change'
      AND job_state IN ('FAILED', 'TIMEOUT', 'STOPPED')),
pairs AS (
    SELECT DISTINCT state_machine, execution, status, event_time AS failed_at, jobs.moment,
           job_name, job_run_id, job_state
    FROM failures f LEFT JOIN jobs ON jobs.account = f.account AND jobs.region = f.region
        AND jobs.moment BETWEEN f.moment - INTERVAL 60 SECONDS AND f.moment)
SELECT state_machine, execution, status, failed_at, count(moment) OVER failure AS candidates,
       job_name, job_run_id, job_state
FROM pairs WINDOW failure AS (PARTITION BY state_machine, execution, status, failed_at)
QUALIFY row_number() OVER (
    failure ORDER BY moment DESC, job_name DESC NULLS LAST, job_run_id DESC NULLS LAST,
                     job_state DESC) = 1
"""
