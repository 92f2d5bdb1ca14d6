"""Reconciliation of stored Gold counts against Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hopyard.operators.counting import GOLD_DIMENSIONS, count_by


def reconcile_gold(gold_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the Gold groups whose ``stored_count`` differs from the recomputed ``silver_count``.

    ``finding`` identifies the cause, which determines the fix:

    * date_not_counted: the entire date is missing from Gold; backfill it.
    * date_not_in_silver: the entire date is missing from Silver, so its counts cannot be verified.
    * group_missing, count_differs: Silver was reloaded after aggregation; recompute the date.
    * group_stale: the group no longer has Silver rows. Only overwriting the entire date is
      guaranteed to remove it, because a partition overwrite skips states that receive no rows.
    """
    stored_count = col("stored_count")
    silver_count = col("silver_count")
    combined_counts = gold_df.withColumnRenamed(
        "breweries_count", "stored_count"
    ).unionByName(
        count_by(silver_df, GOLD_DIMENSIONS, "silver_count"), allowMissingColumns=True
    )
    # Window partitions stay small: one row per state and type, regardless of the brewery count.
    date_window = Window.partitionBy("ingestion_date")
    finding = (
        when(F.max(stored_count).over(date_window) == 0, "date_not_counted")
        .when(F.max(silver_count).over(date_window) == 0, "date_not_in_silver")
        .when(stored_count == 0, "group_missing")
        .when(silver_count == 0, "group_stale")
        .otherwise("count_differs")
    )
    return (
        combined_counts.fillna(0)
        .groupBy(*GOLD_DIMENSIONS)
        .agg(
            F.sum(stored_count).alias("stored_count"),
            F.sum(silver_count).alias("silver_count"),
        )
        .withColumn("finding", finding)
        .filter(stored_count != silver_count)
    )
