"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    trim,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from hopyard.functions.text import blank_to_null
from hopyard.operators.counting import aggregate_levels
from hopyard.operators.snapshots import ALL_DATES, Dates
from hopyard.schemas import LOCATION, PARTITION_KEYS, build_schema
from hopyard.sources.snapshot_table import SnapshotTable

_PLACE_LEVELS = {"state": LOCATION, "country": ("country",), "all": ()}

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14
# Merge per-task frequency sketches into this many groups first to avoid a single-task bottleneck.
_MERGE_GROUPS = 64


def id_sketch_table(path: str) -> SnapshotTable:
    """Return the table that stores a HyperLogLog sketch of the ids in each Silver partition."""
    schema = build_schema((*PARTITION_KEYS, "ids"), ids=BinaryType())
    return SnapshotTable(path, schema, ("ingestion_date",))


def write_id_sketches(silver: DataFrame, sketch_table: SnapshotTable) -> None:
    """Write id sketches for the dates in ``silver``. This only needs to run once per snapshot."""
    # Hash first so that empty ids are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _SKETCH_PRECISION_BITS).alias("ids")
    rows_with_id = silver.filter(col("id").isNotNull())
    sketch_table.overwrite_partitions(rows_with_id.groupBy(*PARTITION_KEYS).agg(sketch))


def estimate_distinct_breweries(
    spark: SparkSession, sketch_table: SnapshotTable, dates: Dates = ALL_DATES
) -> DataFrame:
    """Estimate distinct id counts per state, per country and overall, without reading Silver."""
    estimate = hll_sketch_estimate(hll_union_agg("ids")).alias("approx_breweries")
    return aggregate_levels(sketch_table.read(spark, dates), _PLACE_LEVELS, estimate)


def frequent_values(
    records: DataFrame,
    column: str = "website_url",
    share: float = 0.002,
    error: float = 0.001,
) -> DataFrame:
    """Estimate which values make up at least ``share`` of a column's trimmed, non-empty values.

    Runs in a single pass without shuffling raw values. ``approx_records`` is off by at most
    ``error * total_records``, and no value with a frequency below ``share - error`` is returned.
    """
    # The sketch overestimates by less than 3.5 / max_tracked of all records and never underestimates.
    max_tracked = math.ceil(4 / error)
    max_results = math.ceil(1 / (share - error))
    return (
        records.select(blank_to_null(trim(column)).alias("value"))
        .filter(col("value").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            count("*").alias("records"),
        )
        # Group by a constant because Spark cannot combine the empty sketch of a task with no rows.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("records").alias("total_records"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")),
            "total_records",
        )
        .toDF(column, "approx_records", "total_records")
        .filter(col("approx_records") >= floor(col("total_records") * share))
    )
