"""Data quality checks for issues that remain in Silver after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from hopyard.functions.sphere import is_plausible_position
from hopyard.functions.text import blank_to_null, normalise_text
from hopyard.operators.counting import count_by
from hopyard.operators.ranking import build_ranking_order
from hopyard.operators.snapshots import Dates, get_distinct_dates
from hopyard.schemas import LOCATION, SILVER_SCHEMA, UNKNOWN
from hopyard.session import materialize
from hopyard.sources.snapshot_table import SnapshotTable


def has_unknown_location() -> Column:
    """Return a condition that is true when country or state is null or ``UNKNOWN``."""
    country_unknown, state_unknown = (
        coalesce(column, lit(UNKNOWN)) == UNKNOWN for column in LOCATION
    )
    return country_unknown | state_unknown


def _build_checks() -> dict[str, Column]:
    """Map each check name to the condition under which a row fails it."""
    latitude = col("latitude")
    longitude = col("longitude")
    missing_coordinates = latitude.isNull() | longitude.isNull()
    return {
        "missing_id": blank_to_null(col("id")).isNull(),
        "missing_name": blank_to_null(col("name")).isNull(),
        "missing_type": blank_to_null(col("brewery_type")).isNull(),
        "repeated_id": col("copies").isNotNull(),
        "unknown_location": has_unknown_location(),
        "missing_coordinates": missing_coordinates,
        "bad_coordinates": ~missing_coordinates
        & ~is_plausible_position(latitude, longitude),
    }


def review_table(path: str) -> SnapshotTable:
    """Return the table that stores failing Silver rows with their ``failed_checks``."""
    schema = StructType(list(SILVER_SCHEMA)).add(
        "failed_checks", ArrayType(StringType())
    )
    return SnapshotTable(path, schema, ("ingestion_date",))


def check_silver(silver: DataFrame, review_sink: SnapshotTable) -> DataFrame:
    """Write failing rows to ``review_sink`` and return violation counts per date and check."""
    checks = _build_checks()
    key_columns = ["ingestion_date", "id"]
    # Materialize so Spark knows the size and can broadcast it when small, avoiding a Silver shuffle.
    duplicate_keys = materialize(
        count_by(silver, key_columns, "copies", at_least=2), "repeated-ids"
    )
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    invalid_rows = (
        silver.join(duplicate_keys, key_columns, "left")
        .filter(greatest(*checks.values()))
        .select(*SILVER_SCHEMA.names, failed_checks.alias("failed_checks"))
    )
    dates = get_distinct_dates(silver)
    review_sink.replace_dates(invalid_rows, dates)

    violations = (
        review_sink.read(silver.sparkSession, Dates(dates))
        .groupBy("ingestion_date")
        .agg(
            *(
                count_if(array_contains("failed_checks", name)).alias(name)
                for name in checks
            )
        )
    )
    return (
        count_by(silver, ["ingestion_date"], "row_count")
        .join(violations, "ingestion_date", "left")
        .fillna(0)
        .unpivot(
            ["ingestion_date", "row_count"], list(checks), "check_name", "violations"
        )
        .select("ingestion_date", "check_name", "violations", "row_count")
        .withColumn("violation_rate", col("violations") / col("row_count"))
    )


def spelling_variants(silver: DataFrame) -> DataFrame:
    """Return case, whitespace and Unicode variants of locations, with the most common spelling."""
    spelling_counts = count_by(
        silver.dropna(subset=list(LOCATION)), LOCATION, "row_count"
    )
    location_window = (
        Window.partitionBy("place")
        .orderBy(*build_ranking_order("row_count", *LOCATION))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spelling_counts.withColumn(
            "place", array(*(normalise_text(col(column)) for column in LOCATION))
        )
        .withColumns(
            {
                f"usual_{column}": first(column).over(location_window)
                for column in LOCATION
            }
        )
        .withColumn("spellings", count("*").over(location_window))
        .filter(col("spellings") > 1)
        .drop("place", "spellings")
    )
