"""Replay the event log against a table of rules.

Each row defines one condition of a rule: the event's value at ``field_path`` must be a JSON string
listed in ``allowed_values``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    from_json,
    lit,
    size,
    split,
    struct,
    substr,
    when,
)

from hopyard.functions.json import (
    MEMBERS_TYPE,
    STRING_TAG,
    deduplicate_keys,
    parse_document,
    tag_strings,
)
from hopyard.operators.counting import count_by
from hopyard.session import materialize

_TERM_KEY = ["field_path", "text"]


def rule_matches(
    deliveries: DataFrame, rules: DataFrame, inline_limit: int = 200
) -> DataFrame:
    """Return one row per delivery and matching rule, with the delivery's ``rules_matched`` count.

    With at most ``inline_limit`` allowed values, the rules are compiled into a single expression
    to avoid shuffling the log. Larger rule tables are joined to the flattened event fields.
    """
    # Keep an empty allowed_values array as a null, so the condition is required but never matches.
    terms = rules.select(
        "rule_name",
        "field_path",
        explode_outer(array_distinct("allowed_values")).alias("text"),
    )
    document = deduplicate_keys(
        parse_document(tag_strings(col("payload")), MEMBERS_TYPE)
    )
    events = deliveries.select("delivery_id", explode(array(document)).alias("event"))
    collected_terms = terms.take(inline_limit + 1)
    if 0 < len(collected_terms) <= inline_limit:
        matched = _match_inline(events, collected_terms)
    else:
        matched = _match_by_join(events, terms.distinct())
    # With a plain explode, Spark would infer a filter that evaluates every rule a second time.
    return matched.select(
        "delivery_id",
        explode_outer("rules").alias("rule_name"),
        size("rules").alias("rules_matched"),
    ).filter(col("rule_name").isNotNull())


def _parse_object_members(value: Column) -> Column:
    """Parse a tagged JSON value into a map, or return null if it is not an object."""
    return when(value.startswith("{"), deduplicate_keys(from_json(value, MEMBERS_TYPE)))


def _match_inline(events: DataFrame, terms: Sequence[Row]) -> DataFrame:
    rules: dict[str, dict[tuple, list[str]]] = defaultdict(lambda: defaultdict(list))
    # Parse each parent object along a field path once, into its own column.
    object_columns: dict[tuple, str] = {(): "event"}
    for rule_name, path, text in terms:
        keys = tuple(STRING_TAG + key for key in path.split("."))
        rules[rule_name][keys] += [] if text is None else [STRING_TAG + text]
        for prefix in (keys[:depth] for depth in range(1, len(keys))):
            if prefix not in object_columns:
                object_columns[prefix] = f"object{len(object_columns)}"
                value = col(object_columns[prefix[:-1]])[prefix[-1]]
                events = events.withColumn(
                    object_columns[prefix], _parse_object_members(value)
                )

    def matches_condition(keys: tuple, allowed: list[str]) -> Column:
        return col(object_columns[keys[:-1]])[keys[-1]].isin(allowed)

    matched_names = (
        when(
            reduce(and_, map(matches_condition, conditions, conditions.values())),
            rule_name,
        )
        for rule_name, conditions in rules.items()
    )
    return events.select(
        "delivery_id", array_compact(array(*matched_names)).alias("rules")
    )


def _match_by_join(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Evaluate each rule only on the events that satisfy its most selective condition.

    Most rules share conditions that match most events, such as the source. Joining on every
    condition would produce nearly a cross join of events and rules.
    """
    max_depth = terms.agg(F.max(size(split("field_path", r"\.")))).first()[0] or 0
    string_fields = materialize(
        _flatten_string_fields(events, max_depth).join(terms, _TERM_KEY, "left_semi"),
        "event-strings",
    )
    rule_stats = (
        terms.join(count_by(string_fields, _TERM_KEY, "events"), _TERM_KEY, "left")
        .groupBy("rule_name", "field_path")
        .agg(coalesce(F.sum("events"), lit(0)).alias("events"))
        .groupBy("rule_name")
        .agg(
            F.min(struct("events", "field_path")).alias("rarest"),
            count("*").alias("needed"),
        )
        .select("rule_name", "rarest.field_path", "needed")
    )
    selective_terms = materialize(
        terms.join(rule_stats, ["rule_name", "field_path"]), "rarest-terms"
    )
    matched_conditions = (
        string_fields.join(selective_terms, _TERM_KEY)
        .select("delivery_id", "rule_name", "needed")
        .join(string_fields, "delivery_id")
        .join(terms, ["rule_name", *_TERM_KEY], "left_semi")
    )
    return (
        count_by(matched_conditions, ["delivery_id", "rule_name", "needed"], "met")
        .filter(col("met") == col("needed"))
        .groupBy("delivery_id")
        .agg(collect_list("rule_name").alias("rules"))
    )


def _flatten_string_fields(events: DataFrame, max_depth: int) -> DataFrame:
    """Return one row per JSON string value, with its dotted path of at most ``max_depth`` keys."""
    key = substr("key", lit(2))
    path = col("field_path")
    value = col("value")
    flattened = events.withColumns(
        dict.fromkeys(("field_path", "value"), lit(None).cast("string"))
    )
    for level in range(max_depth):
        # Explode objects into their members; other values pass through with a null key.
        members = explode_outer(_parse_object_members(value) if level else "event")
        flattened = (
            flattened.select("*", members.alias("key", "member"))
            .filter(key.isNull() | ~key.contains("."))
            .select(
                "delivery_id",
                when(key.isNull(), value).otherwise(col("member")).alias("value"),
                coalesce(concat(path, lit("."), key), key, path).alias("field_path"),
            )
        )
    return flattened.filter(value.startswith(STRING_TAG)).select(
        "delivery_id", "field_path", substr(value, lit(2)).alias("text")
    )
