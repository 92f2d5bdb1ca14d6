"""Equi-joins for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from hopyard.session import (
    drop_scratch_tables,
    materialize_with_metrics,
    get_shuffle_partitions,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join on ``keys``, treating nulls as equal."""
    join_key = struct(*keys)
    keyed_right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(keyed_right, "_key", how).drop("_key")


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = 200_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys of ``skewed`` to spread them across tasks.

    Keys with more than ``rows_per_task`` rows are salted, and their rows in ``other`` are
    replicated for every salt value. Adaptive query execution does not handle skew for a join with
    an aggregate on the same key, or for a join with a small input and a large output.

    ``sizes`` holds the key columns followed by their row count. If it is omitted, ``skewed`` is
    scanned an extra time to compute the counts, so it should be materialized.
    """
    sizes = (sizes or skewed.groupBy(*keys).count()).toDF(*keys, "_rows")
    salts_per_key = ceil(col("_rows") / rows_per_task).cast("int").alias("_slices")
    salt_counts = sizes.filter(col("_rows") > rows_per_task).select(
        *keys, salts_per_key
    )
    hot_keys, metrics = materialize_with_metrics(
        salt_counts, "hot-keys", keys=count("*")
    )
    if not metrics["keys"]:
        drop_scratch_tables(hot_keys)
        return skewed.join(other, list(keys), how)

    # Spark broadcasts the materialized hot keys if they are few, and otherwise splits this join.
    salted, replicated = (
        null_safe_join(side, hot_keys, keys, "left") for side in (skewed, other)
    )
    num_salts = coalesce("_slices", lit(1))
    salted = salted.withColumn("_slice", pmod(F.hash(*skewed.columns), num_salts))
    replicated = replicated.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [*keys, "_slice"]
    num_partitions = get_shuffle_partitions(skewed.sparkSession)
    joined = salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys), join_keys, how
    )
    return joined.drop("_slice", "_slices")
