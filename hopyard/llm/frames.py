"""DataFrame helpers shared by corpus jobs. None of them runs Python on executors."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, spark_partition_id

from hopyard.session import frees_scratch, materialize, materialize_with_metrics

# A hash table with this many 8-byte keys takes a few tens of megabytes.
MOST_BROADCAST_KEYS = 1_000_000


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Append underscores to ``wanted`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while wanted.lower() in existing_names:
        wanted += "_"
    return wanted


def as_lookup(keys: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join for ``rows`` distinct keys to avoid sorting texts."""
    return keys.hint("broadcast" if rows <= MOST_BROADCAST_KEYS else "shuffle_hash")


def filter_by_ids(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Semi-join wide ``rows`` to ``members`` on ``id``, counting ids to pick the join strategy."""
    ids, stats = materialize_with_metrics(
        members.select("id").distinct(), "ids", rows=count("*")
    )
    return rows.join(as_lookup(ids, stats["rows"]), "id", "left_semi")


@frees_scratch
def with_offsets(df: DataFrame, order: Column, size: Column, name: str) -> DataFrame:
    """Add the exclusive prefix sum of ``size``, sorted by ``order``, which must have no ties.

    Each range partition is summed by its own task; only one total per partition is collected.
    """
    partition_col = unique_column_name(df, "range")
    partitioned = df.repartitionByRange(order).withColumn(
        partition_col, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both passes the same partitions.
    partitioned = materialize(partitioned, "ranges")
    totals = dict(partitioned.groupBy(partition_col).agg(F.sum(size)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = array(*(lit(offset).cast("long") for offset in offsets))[
        col(partition_col)
    ]
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        name, partition_offset + F.sum(size).over(window) - size
    ).drop(partition_col)
