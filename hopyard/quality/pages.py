"""Data quality checks to run on Bronze pages before their records are used downstream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    map_keys,
    size,
    struct,
    substr,
    when,
)

from hopyard.functions.dates import matches_date_pattern
from hopyard.functions.json import (
    MEMBERS_TYPE,
    array_length,
    json_type,
    deduplicate_keys,
    parse_object_array,
    tag_strings,
)
from hopyard.operators.cleaning import BREWERY_RULES
from hopyard.operators.counting import count_by, fill_missing_dates
from hopyard.operators.snapshots import get_distinct_dates
from hopyard.schemas import PAGE_SCHEMA, build_schema
from hopyard.session import create_local_df, materialize, materialize_with_metrics
from hopyard.sources.bronze import Bronze
from hopyard.sources.snapshot_table import SnapshotTable


class MalformedPageError(ValueError):
    """Raised by strict validation when a page is not a JSON array of objects."""


def quarantine_table(path: str) -> SnapshotTable:
    """Return the quarantine table for malformed pages."""
    return SnapshotTable(path, PAGE_SCHEMA, ("run_date",))


def validate_pages(
    pages: DataFrame, quarantine: SnapshotTable, strict: bool = False
) -> DataFrame:
    """Assign each page a ``verdict``: stray_folder, malformed or ok.

    For a valid page, ``records`` is its record count and ``incomplete_records`` counts records
    missing a key that cleaning requires. Each validated date is overwritten in ``quarantine`` with
    its malformed pages, unmodified. If ``strict``, an error naming the first malformed page is
    raised after that write. Each page is parsed only once.
    """
    required_keys = lit(list(BREWERY_RULES.required))

    def is_incomplete(record: Column) -> Column:
        return size(array_except(required_keys, map_keys(record))) > 0

    is_date_partition = matches_date_pattern(col("run_date"))
    records = col("parsed")
    is_malformed = is_date_partition & records.isNull()
    verdict = (
        when(~is_date_partition, "stray_folder")
        .when(is_malformed, "malformed")
        .otherwise("ok")
    )
    parsed_body = parse_object_array(col("body"), MEMBERS_TYPE)
    classified_df = pages.withColumn(
        "parsed", when(is_date_partition, parsed_body)
    ).select(
        "run_date",
        "page",
        verdict.alias("verdict"),
        array_size(records).cast("long").alias("records"),
        array_size(F.filter(records, is_incomplete))
        .cast("long")
        .alias("incomplete_records"),
        when(is_malformed, col("body")).alias("body"),
    )
    should_quarantine = col("verdict") == "malformed"
    results_df, metrics = materialize_with_metrics(
        classified_df,
        "verdicts",
        first=F.min(when(should_quarantine, struct("run_date", "page"))),
        dates=collect_set(when(is_date_partition, col("run_date"))),
    )
    quarantine.replace_dates(
        results_df.filter(should_quarantine).select(*PAGE_SCHEMA.names),
        metrics["dates"],
    )
    if strict and (first_malformed := metrics["first"]):
        raise MalformedPageError(
            f"Malformed page {first_malformed.page} of run_date={first_malformed.run_date}"
        )
    return results_df.drop("body")


def schema_drift(pages: DataFrame) -> DataFrame:
    """Count records per field and JSON type for each run date and the previous run date.

    An added field has ``previous_records`` 0, a removed field has ``records`` 0, and a type change
    produces one row of each. Malformed pages and non-date folders are excluded.
    """
    records = parse_object_array(tag_strings(col("body")), MEMBERS_TYPE)
    # explode_outer preserves dates whose valid pages contain no fields, as rows with a null field.
    fields_df = (
        pages.filter(matches_date_pattern(col("run_date")))
        .select("run_date", explode(array_compact(array(records))).alias("records"))
        .select("run_date", explode_outer("records").alias("record"))
        .select(
            "run_date",
            explode_outer(deduplicate_keys(col("record"))).alias("key", "value"),
        )
        .withColumns(
            {"field": substr("key", lit(2)), "json_type": json_type(col("value"))}
        )
    )
    group_keys = ["field", "json_type"]
    counts = materialize(
        count_by(fields_df, ["run_date", *group_keys], "records"), "fields"
    )
    dates = get_distinct_dates(counts, "run_date")
    previous_count = lag("records").over(
        Window.partitionBy(*group_keys).orderBy("run_date")
    )
    return (
        fill_missing_dates(
            counts.filter(col("field").isNotNull()), group_keys, "records", dates
        )
        .withColumn("previous_records", previous_count)
        .filter((col("records") > 0) | (col("previous_records") > 0))
    )


def audit_manifests(
    spark: SparkSession, bronze: Bronze, expected_dates: Iterable[str] = ()
) -> DataFrame:
    """Reconcile each date's manifest against the stored page and record counts.

    The ``verdict`` is no_manifest if no fetch of the date completed, and mismatch if the counts
    differ, as when a rerun leaves stale pages. ``expected_dates`` are reported even without data.
    """
    dates = sorted({*bronze.dates(spark), *expected_dates})
    manifest_counts = bronze.read_manifests(spark).select(
        "run_date",
        col("pages").alias("manifest_pages"),
        col("records").alias("manifest_records"),
    )
    stored_counts = (
        bronze.read_pages(spark)
        .select("run_date", array_length(col("body")).alias("records"))
        .groupBy("run_date")
        .agg(count("*").alias("stored_pages"), F.sum("records").alias("stored_records"))
    )
    counts_match = expr(
        "manifest_pages = stored_pages AND manifest_records = stored_records"
    )
    verdict = (
        when(counts_match, "match")
        .when(~counts_match, "mismatch")
        .otherwise("no_manifest")
    )
    return (
        create_local_df(spark, zip(dates), build_schema(["run_date"]))
        .join(manifest_counts, "run_date", "left")
        .join(stored_counts, "run_date", "left")
        .fillna(0, ["stored_pages", "stored_records"])
        .withColumn("verdict", verdict)
    )
