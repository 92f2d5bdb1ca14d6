"""Derive additions, removals, relocations and updates by comparing consecutive full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_set,
    concat_ws,
    explode,
    when,
)

from hopyard.history.timeline import steps
from hopyard.operators.counting import count_by, fill_missing_dates
from hopyard.operators.snapshots import get_distinct_dates
from hopyard.schemas import ATTRIBUTE_COLUMNS, LOCATION


def change_feed(silver: DataFrame) -> DataFrame:
    """Return one row per snapshot and added, removed or changed id, listing any changed columns."""
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        when(~before[name].eqNullSafe(after[name]), name) for name in ATTRIBUTE_COLUMNS
    )
    return (
        steps(silver, ATTRIBUTE_COLUMNS)
        .filter(~before.eqNullSafe(after))
        .select(
            "ingestion_date",
            "previous_date",
            "id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def type_transitions(silver: DataFrame) -> DataFrame:
    """Count breweries per snapshot and type transition, with their share of the ``from_type``."""
    transitions = (
        steps(silver, ["brewery_type"])
        .filter(col("before").isNotNull() & col("after").isNotNull())
        .select(
            "ingestion_date",
            col("before.brewery_type").alias("from_type"),
            col("after.brewery_type").alias("to_type"),
        )
    )
    from_type_total = F.sum("breweries").over(
        Window.partitionBy("ingestion_date", "from_type")
    )
    counts = count_by(transitions, transitions.columns, "breweries")
    return counts.withColumn("share", col("breweries") / from_type_total)


def state_growth(silver: DataFrame) -> DataFrame:
    """Break down each state's growth between snapshots into additions, removals and relocations."""
    before = col("before")
    after = col("after")
    location = col("place")
    was_in_state = before.eqNullSafe(location)
    is_in_state = after.eqNullSafe(location)
    metric_conditions = {
        "previous_breweries": was_in_state,
        "breweries": is_in_state,
        "added": before.isNull(),
        "removed": after.isNull(),
        "moved_in": before.isNotNull() & ~was_in_state,
        "moved_out": after.isNotNull() & ~is_in_state,
    }
    transition_counts = count_by(
        steps(silver, LOCATION), ["ingestion_date", "before", "after"], "ids"
    )
    affected_locations = array_distinct(array_compact(array(before, after)))
    return (
        transition_counts.withColumn("place", explode(affected_locations))
        .groupBy("ingestion_date", *(location[key].alias(key) for key in LOCATION))
        .agg(
            *(
                F.sum(col("ids") * condition.cast("int")).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Group ids into cohorts by first snapshot and compute each cohort's retention per snapshot."""
    cohort_listings = (
        silver.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(collect_set("ingestion_date").alias("dates"))
        .withColumn("cohort_date", array_min("dates"))
        .select("cohort_date", explode("dates").alias("ingestion_date"))
    )
    counts = count_by(cohort_listings, cohort_listings.columns, "still_listed")
    dates = get_distinct_dates(silver)
    cohort_size = F.max("still_listed").over(Window.partitionBy("cohort_date"))
    return (
        fill_missing_dates(
            counts, ["cohort_date"], "still_listed", dates, "ingestion_date"
        )
        .filter(col("ingestion_date") >= col("cohort_date"))
        .select(
            "cohort_date",
            "ingestion_date",
            cohort_size.alias("cohort_size"),
            "still_listed",
        )
        .withColumn("retention", col("still_listed") / col("cohort_size"))
    )
