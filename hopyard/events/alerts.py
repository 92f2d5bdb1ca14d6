"""Alert rules: event patterns and their message templates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopyard.events.fields import (
    EXECUTION_EVENT_PATTERN,
    EXECUTION_FIELDS,
    FAILURE_STATUSES,
    JOB_EVENT_PATTERN,
    Pattern,
    extract_fields,
)
from hopyard.functions.text import fill_template


@dataclass(frozen=True)
class AlertRule:
    """An event pattern and the alert message to render when it matches.

    Attributes:
        pattern: the allowed values for each dotted path; an event must match on every path.
        fields: maps each template placeholder to a dotted path in the event.
        template: the message, with ``<name>`` placeholders. Missing fields render as empty strings.
    """

    pattern: Pattern
    fields: Mapping[str, str]
    template: str


def workflow_failure_rule(
    state_machine: str, subject: str = "Breweries pipeline"
) -> AlertRule:
    """Build a rule matching failed, timed-out or aborted executions of ``state_machine``.

    ``subject`` is the workflow's display name in the alert message.
    """
    return AlertRule(
        pattern={
            "detail.status": FAILURE_STATUSES,
            "detail.stateMachineArn": (state_machine,),
            **EXECUTION_EVENT_PATTERN,
        },
        fields=EXECUTION_FIELDS,
        # Message template for workflow alerts.
        template=(
            f"[ALERT] {subject} <execution_name> is <status> at <event_time>.\n"
            "StateMachine: <state_machine>\n"
            "Execution: <execution>\n"
            "Account: <account> | Region: <region>"
        ),
    )


# Alert rule for job runs that failed or timed out.
JOB_FAILURE_RULE = AlertRule(
    pattern={**JOB_EVENT_PATTERN, "detail.state": ("FAILED", "TIMEOUT")},
    fields={
        "job": "detail.jobName",
        "run": "detail.jobRunId",
        "state": "detail.state",
        "event_time": "time",
        "account": "account",
        "region": "region",
    },
    template=(
        "[ALERT] Glue job <job> is <state> at <event_time>.\n"
        "JobRunId: <run>\n"
        "Account: <account> | Region: <region>"
    ),
)


def alert_messages(deliveries: DataFrame, rule: AlertRule) -> DataFrame:
    """Return ``delivery_id`` and ``message`` for each matching delivery (batch or streaming)."""
    message = fill_template(rule.template, {name: col(name) for name in rule.fields})
    matched_df = extract_fields(deliveries, rule.fields, rule.pattern)
    return matched_df.select("delivery_id", message.alias("message"))
