"""Grouped counts. Partial aggregation before the shuffle keeps hot keys from causing skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    grouping,
    lit,
    map_from_entries,
    struct,
    when,
)

from hopyard.schemas import PARTITION_KEYS

GOLD_DIMENSIONS = (*PARTITION_KEYS, "brewery_type")


def count_by(
    df: DataFrame, dimensions: Sequence[str], output_col: str, at_least: int = 1
) -> DataFrame:
    """Count rows per group, dropping groups smaller than ``at_least``. Null keys are included."""
    counts = df.groupBy(*dimensions).agg(F.count("*").alias(output_col))
    return counts.filter(col(output_col) >= at_least) if at_least > 1 else counts


def compute_gold_counts(silver: DataFrame) -> DataFrame:
    """Aggregate Silver rows into Gold brewery counts per date, country, state and type."""
    return count_by(silver, GOLD_DIMENSIONS, "breweries_count")


def sum_counts(
    gold: DataFrame, dimensions: Sequence[str], output_col: str
) -> DataFrame:
    """Roll up Gold counts to a coarser grain."""
    return gold.groupBy(*dimensions).agg(F.sum("breweries_count").alias(output_col))


def aggregate_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measure: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at several grains in one pass, labelling each row's grain in the ``level`` column.

    Columns outside a level's grouping set are null; use ``level`` to tell them from null keys.
    """
    keys = list(dict.fromkeys(key for grain in levels.values() for key in grain))
    grouping_flags = array(*(grouping(key) == 0 for key in keys))
    level_labels = (
        when(grouping_flags == lit([key in grain for key in keys]), name)
        for name, grain in levels.items()
    )
    grouped = df.groupingSets(
        [[*within, *grain] for grain in levels.values()], *within, *keys
    )
    result = grouped.agg(coalesce(*level_labels).alias("level"), measure)
    return result.select(*within, "level", *keys, result.columns[-1])


def fill_missing_dates(
    counts: DataFrame,
    keys: Sequence[str],
    measure: str,
    dates: Sequence[str],
    date_key: str = "run_date",
) -> DataFrame:
    """Return one row per key for each of ``dates``, filling missing counts with 0."""
    counts_by_date = map_from_entries(collect_list(struct(date_key, measure))).alias(
        "by_date"
    )
    count = coalesce(col("by_date")[col(date_key)], lit(0))
    return (
        counts.groupBy(*keys)
        .agg(counts_by_date)
        .withColumn(date_key, explode(lit(list(dates)).cast("array<string>")))
        .select(date_key, *keys, count.alias(measure))
    )
