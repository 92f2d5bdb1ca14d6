"""Extract named fields from raw JSON events."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_, getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from hopyard.functions.json import (
    restore_number_text,
    keep_number_text,
    parse_object,
    schema_for_paths,
)

Pattern = Mapping[str, Collection[str]]

# JSON paths of the workflow status event fields used in alerts.
EXECUTION_FIELDS = {
    "state_machine": "detail.stateMachineArn",
    "execution": "detail.executionArn",
    "execution_name": "detail.name",
    "status": "detail.status",
    "event_time": "time",
    "account": "account",
    "region": "region",
}

# Event pattern matching workflow execution status changes.
EXECUTION_EVENT_PATTERN = {
    "source": ("aws.states",),
    "detail-type": ("Step Functions Execution Status Change",),
}

# Event pattern matching job run state changes.
JOB_EVENT_PATTERN = {"source": ("aws.glue",), "detail-type": ("Glue Job State Change",)}

# Execution statuses.
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILURE_STATUSES = ("FAILED", "TIMED_OUT", "ABORTED")
TERMINAL_STATUSES = (SUCCEEDED, *FAILURE_STATUSES)


def extract_fields(
    deliveries: DataFrame, fields: Mapping[str, str], pattern: Pattern | None = None
) -> DataFrame:
    """Replace ``payload`` with a string column for each name and dotted path in ``fields``.

    All fields are null if the payload is not a complete JSON object. If ``pattern`` is given, keep
    only events with an allowed value at each of its paths. Supports streaming DataFrames.
    """
    pattern = pattern or {}
    path_groups = _group_compatible_paths({*fields.values(), *pattern})

    def get_field(path: str) -> Column:
        group_index = next(
            index for index, paths in enumerate(path_groups) if path in paths
        )
        return restore_number_text(
            reduce(getitem, path.split("."), col(f"_event{group_index}"))
        )

    parsed_columns = [
        parse_object(col("payload"), schema_for_paths(paths)).alias(f"_event{index}")
        for index, paths in enumerate(path_groups)
    ]
    predicates = (
        get_field(path).isin(list(allowed)) for path, allowed in pattern.items()
    )
    passthrough_columns = [
        column for column in deliveries.columns if column != "payload"
    ]
    return (
        deliveries.filter(_build_prefilter(pattern))
        .withColumn("payload", keep_number_text(col("payload")))
        # The generator blocks predicate pushdown, so payloads are parsed once, not once per field.
        .select(*passthrough_columns, inline(array(struct(*parsed_columns))))
        .filter(reduce(and_, predicates, lit(True)))
        .select(
            *passthrough_columns,
            *(get_field(path).alias(name) for name, path in fields.items()),
        )
    )


def _group_compatible_paths(paths: set[str]) -> list[list[str]]:
    """Group paths that can share a schema; a path and its descendants need separate parses."""
    if not paths:
        return []
    parents = {
        path for path in paths if any(other.startswith(f"{path}.") for other in paths)
    }
    return [sorted(paths - parents), *_group_compatible_paths(parents)]


def _build_prefilter(pattern: Pattern) -> Column:
    """Build a substring filter that drops most non-matching events before JSON parsing.

    A value without quotes, slashes or control characters appears verbatim in the raw payload,
    unless the payload uses Unicode escapes.
    """
    payload = col("payload")
    predicates = (
        reduce(or_, (payload.contains(text) for text in (*allowed, "\\u")))
        for allowed in pattern.values()
        if all(text.isprintable() and not set(text) & set('"/\\[{') for text in allowed)
    )
    return reduce(and_, predicates, lit(True))
