"""Build a Type 2 slowly changing dimension (SCD) from snapshots, one row per brewery version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lead, when

from hopyard.history.timeline import build_timeline
from hopyard.schemas import ATTRIBUTE_COLUMNS


def versions(silver: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which an id's attributes are unchanged.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current version. A version ends when the id changes or is missing from a snapshot.
    """
    values = col("values")
    is_version_start = col("opens")
    is_version_end = col("closes")
    id_window = Window.partitionBy("id").orderBy("ingestion_date")
    # After filtering to version boundaries, a start-only row is directly followed by its end row.
    valid_to = when(is_version_end, col("next_date")).otherwise(
        lead("next_date").over(id_window)
    )
    return (
        build_timeline(silver, ATTRIBUTE_COLUMNS)
        .withColumn("opens", ~values.eqNullSafe(col("previous_values")))
        .withColumn("closes", ~values.eqNullSafe(col("next_values")))
        .filter(is_version_start | is_version_end)
        .withColumns(
            {
                "valid_to": valid_to,
                "version_no": count_if(is_version_start).over(id_window),
            }
        )
        .filter(is_version_start)
        .select(
            "id",
            col("version_no").cast("int"),
            col("ingestion_date").alias("valid_from"),
            "valid_to",
            "values.*",
        )
    )


def write_version_history(
    silver: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the result of :func:`versions` as Parquet and return the stored table."""
    history = versions(silver)
    history.write.mode(mode).parquet(path)
    return silver.sparkSession.read.schema(history.schema).parquet(path)
