"""Global and per-group top-N selection, and range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    desc_nulls_last,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

_SAMPLE_PER_SLICE = 20


def build_ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build the ranking order: ``measure`` descending, ``tie_breakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, k: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps ``k``, avoiding a full sort."""
    return df.orderBy(*build_ranking_order(measure, *tie_breakers)).limit(k)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in column ``rank`` if set.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key contributes at
    most ``n`` rows per task.
    """
    rank_col = rank or "_place"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(col(rank_col) <= n)
    return top_rows if rank else top_rows.drop(rank_col)


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition a materialized table by ``order_by`` into roughly equal partitions.

    The ascending partition id, ``slice``, is computed from each row using sampled bounds. A window
    partitioned by it therefore avoids the second shuffle needed after ``repartitionByRange``.
    """
    sort_key = struct(*order_by)
    sample = (
        df.select(*order_by)
        .orderBy(xxhash64(sort_key))
        .limit(_SAMPLE_PER_SLICE * num_partitions)
    )
    sorted_keys = sample.agg(sort_array(collect_list(sort_key)).alias("keys"))
    indices = sequence(lit(1), lit(num_partitions))
    stride = ceil(size("keys") / num_partitions)
    quantiles = transform(indices, lambda index: get("keys", index * stride))
    # Serialize the bounds as JSON so they enter the plan as one literal, however many there are.
    bounds_json = sorted_keys.select(to_json(array_compact(quantiles))).first()[0]
    bounds = from_json(lit(bounds_json), sorted_keys.schema["keys"].dataType)

    def bisect(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step - 1) <= sort_key, low + step).otherwise(low)

    steps = lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])
    with_partition_id = df.withColumn("slice", aggregate(steps, lit(0), bisect))
    return with_partition_id.repartitionById(num_partitions, "slice")
