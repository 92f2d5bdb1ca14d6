"""Quality metrics for raw records: profiles, duplicates, row counts, coverage and anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    trim,
    when,
)

from hopyard.functions.dates import DateLike, date_text
from hopyard.operators.cleaning import (
    BREWERY_RULES,
    COUNTING_RULES,
    fill_defaults,
    trim_strings,
)
from hopyard.operators.counting import count_by, compute_gold_counts, fill_missing_dates
from hopyard.operators.joins import null_safe_join
from hopyard.operators.snapshots import get_distinct_dates
from hopyard.plans.silver import silver_rows
from hopyard.schemas import LOCATION, RECORD_FIELDS
from hopyard.session import materialize
from hopyard.sources.lake import FIRST_SERVED_DATE


def _normalise_as_strings(records: DataFrame) -> DataFrame:
    """Trim strings and fill defaults as cleaning does, but keep coordinates as strings."""
    fields = [field for field in RECORD_FIELDS if field != BREWERY_RULES.version]
    return fill_defaults(trim_strings(records, fields), BREWERY_RULES.defaults)


def column_profile(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and max length per date and field.

    Pre-aggregating by value evaluates each distinct value once and avoids skew on the field name.
    """
    value = col("value")
    value_count = col("copies")
    is_blank = trim(value) == ""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, value_count).otherwise(0))

    unpivoted = records.unpivot("run_date", list(fields), "field", "value")
    return (
        count_by(unpivoted, ["run_date", "field", "value"], "copies")
        .groupBy("run_date", "field")
        .agg(
            F.sum(value_count).alias("records"),
            count_where(value.isNull()).alias("null_values"),
            count_where(is_blank).alias("blank_values"),
            count_where(~is_blank & (trim(value) != value)).alias("padded_values"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def dedup_audit(records: DataFrame) -> DataFrame:
    """Summarise what deduplication discards, with one row per run date and duplicate id.

    ``variants`` counts the id's distinct records. ``tied_variants`` above 1 means the top-ranked
    records tied on ``updated_at`` and ``name``, so the remaining columns had to break the tie.
    """
    key_columns = ["run_date", "id"]
    normalised = _normalise_as_strings(records)
    # Duplicates are rare. Find them by key first to avoid shuffling full records for unique ids.
    duplicate_keys = materialize(
        count_by(normalised, key_columns, "copies", at_least=2).select(*key_columns),
        "repeated-ids",
    )
    duplicates = null_safe_join(normalised, duplicate_keys, key_columns)
    duplicate_stats = duplicates.groupBy(*key_columns).agg(
        count("*").alias("records"),
        count_distinct("page").alias("pages"),
        count_distinct(struct(*LOCATION)).alias("locations"),
    )
    variants = duplicates.select("run_date", *RECORD_FIELDS).distinct()
    variant_stats = (
        count_by(variants, [*key_columns, "updated_at", "name"], "tied")
        .groupBy(*key_columns)
        .agg(
            F.sum("tied").alias("variants"),
            F.max(struct("updated_at", "name", "tied")).alias("best"),
        )
    )
    return null_safe_join(duplicate_stats, variant_stats, key_columns).select(
        *key_columns,
        "records",
        "pages",
        "variants",
        "locations",
        col("best.updated_at").alias("newest_updated_at"),
        col("best.tied").alias("tied_variants"),
    )


def stage_row_counts(records: DataFrame) -> DataFrame:
    """Compute the Bronze row count and the resulting Silver and Gold counts for each run date."""
    bronze_counts = records.groupBy("run_date").agg(
        count_distinct("page").alias("pages"), count("*").alias("bronze_rows")
    )
    cleaned = silver_rows(records, COUNTING_RULES)
    silver_counts = (
        cleaned.groupBy("ingestion_date").count().toDF("run_date", "silver_rows")
    )
    gold_counts = (
        compute_gold_counts(cleaned)
        .groupBy(col("ingestion_date").alias("run_date"))
        .agg(
            count_distinct(struct(*LOCATION)).alias("silver_partitions"),
            count("*").alias("gold_rows"),
            F.sum("breweries_count").alias("gold_total"),
        )
    )
    return (
        bronze_counts.join(silver_counts, "run_date")
        .join(gold_counts, "run_date")
        .select(
            "run_date",
            "pages",
            "bronze_rows",
            "silver_rows",
            (col("bronze_rows") - col("silver_rows")).alias("dropped_rows"),
            "silver_partitions",
            "gold_rows",
            "gold_total",
        )
    )


def snapshot_coverage(
    records: DataFrame, silver: DataFrame, start_date: DateLike = FIRST_SERVED_DATE
) -> DataFrame:
    """Mark each date from ``start_date`` to the latest with data as loaded, pending or missing.

    Pending dates exist only in Bronze. ``served_date`` is the latest Silver snapshot as of that
    date, which is the one a reader would get.
    """
    calendar_date = col("calendar_date")
    start_date_str = date_text(start_date)
    layer_dates = records.selectExpr("run_date AS day", "true AS raw").union(
        silver.selectExpr("ingestion_date", "false")
    )
    row_counts = struct(
        count_if("raw").alias("bronze"), count_if(~col("raw")).alias("silver")
    )
    # Aggregate into a single row. It stays small because there is only one entry per day.
    summary = (
        layer_dates.filter(col("day") >= start_date_str)
        .groupBy("day")
        .agg(row_counts.alias("rows"))
        .agg(
            map_from_entries(collect_list(struct("day", "rows"))).alias("rows"),
            collect_list(when(col("rows.silver") > 0, col("day"))).alias("loaded"),
            F.max(col("day").try_cast("date")).alias("last"),
        )
    )
    date_spine = sequence(lit(start_date_str).cast("date"), "last").cast(
        "array<string>"
    )
    bronze_count = coalesce(col("rows")[calendar_date]["bronze"], lit(0))
    silver_count = coalesce(col("rows")[calendar_date]["silver"], lit(0))
    status = (
        when(silver_count > 0, "loaded")
        .when(bronze_count > 0, "pending")
        .otherwise("missing")
    )
    return summary.withColumn("calendar_date", explode(date_spine)).select(
        calendar_date,
        bronze_count.alias("bronze_rows"),
        silver_count.alias("silver_rows"),
        status.alias("status"),
        array_max(
            F.filter("loaded", lambda loaded_date: loaded_date <= calendar_date)
        ).alias("served_date"),
    )


def volume_anomalies(
    records: DataFrame, lookback: int = 3, tolerance: float = 0.5
) -> DataFrame:
    """Count records per country and run date, and flag large deviations from the rolling median.

    A country with no records on a run date gets a count of 0, which exposes partial ingests.
    """
    counts = count_by(
        _normalise_as_strings(records), ["run_date", "country"], "records"
    )
    lookback_window = (
        Window.partitionBy("country").orderBy("run_date").rowsBetween(-lookback, -1)
    )
    exceeds_tolerance = (
        F.abs(col("records") - col("baseline")) > col("baseline") * tolerance
    )
    return (
        fill_missing_dates(
            counts, ["country"], "records", get_distinct_dates(records, "run_date")
        )
        .withColumn("baseline", percentile("records", 0.5).over(lookback_window))
        .withColumn("anomalous", coalesce(exceeds_tolerance, lit(False)))
    )
