"""Write randomly ordered training shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets are a uniform
random permutation of the corpus, split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hopyard.llm.frames import with_offsets
from hopyard.llm.tasks import (
    BATCH_BYTES,
    Batches,
    balanced_ranges,
    map_batches,
    rebatch_by_key,
)
from hopyard.session import drop_scratch_tables, materialize, materialize_with_metrics

# Bytes per record in addition to the text, i.e. the size of the id.
_RECORD_OVERHEAD = 8
# Spark pads part file numbers to five digits; beyond that, names would not sort in slot order.
_MAX_TASKS = 100_000


def record_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus the per-record overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + _RECORD_OVERHEAD


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_tasks: int = _MAX_TASKS,
) -> DataFrame:
    """Shuffle all rows into new ``path/shard=N`` partitions and return the written data.

    Adds or replaces the ``shard`` and ``slot`` columns. The slot is the row's zero-based position
    in its shard, with files read in name order. Rows with nulls and duplicate rows are treated like
    any other, and empty input produces no shards.

    The order depends only on ids, texts, ``seed`` and ``bucket_bytes``, so task retries are
    deterministic. If rows with the same id and text would overflow a bucket, the hash is salted
    with each row's input position and materialized in a scratch table first.

    If there are more buckets than ``most_tasks``, each task processes several adjacent buckets, one
    at a time. This limits the number of shuffle blocks and files without changing the row order.
    """
    if num_shards < 1 or not 1 <= most_tasks <= _MAX_TASKS:
        raise ValueError(
            f"There must be at least one shard, and 1 to {_MAX_TASKS} tasks"
        )
    docs = docs.drop("shard", "slot")
    records = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
        record_size(text_col).alias("size"),
    )
    bucket_counts, num_rows, num_buckets, is_skewed = _count_buckets(
        records, bucket_bytes, num_shards
    )
    if is_skewed:
        salted_hash = xxhash64("draw", monotonically_increasing_id())
        records = materialize(records.withColumn("draw", salted_hash), "salted")
        drop_scratch_tables(bucket_counts)
        bucket_counts, num_rows, num_buckets, _ = _count_buckets(
            records, bucket_bytes, num_shards
        )
    # One header row per bucket is shuffled with the records and carries the bucket's start offset.
    headers = with_offsets(bucket_counts, asc("bucket"), col("rows"), "first")
    buckets_per_task = math.ceil(num_buckets / most_tasks)
    bucketed_df = (
        records.select("*", _bucket(num_buckets))
        .unionByName(headers.select("bucket", "first"), allowMissingColumns=True)
        .repartitionById(
            math.ceil(num_buckets / buckets_per_task),
            expr(f"int(bucket DIV {buckets_per_task})"),
        )
        .sortWithinPartitions("bucket")
    )

    def shuffle_buckets(batches: Batches) -> Batches:
        for bucket in rebatch_by_key(batches, "bucket"):
            yield from _shuffle_bucket(bucket, seed, num_rows, num_shards)

    schema = StructType().add("row", docs.schema.toNullable()).add("slot", "long")
    sharded_df = map_batches(
        bucketed_df, shuffle_buckets, schema.add("shard", "integer")
    )
    sharded_df = sharded_df.select("row.*", "slot", "shard")
    # Without an explicit sort, the writer sorts only by shard and may not preserve slot order.
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    drop_scratch_tables(records, bucket_counts, headers)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniform random permutation of ``range(count)`` using the Fisher-Yates shuffle."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _bucket(num_buckets: int) -> Column:
    return pmod("draw", lit(num_buckets)).cast("int").alias("bucket")


def _count_buckets(
    records: DataFrame, bucket_bytes: int, min_buckets: int
) -> tuple[DataFrame, int, int, bool]:
    """Return per-bucket row counts, total rows, bucket count, and whether any bucket is skewed."""
    hashes_df, totals = materialize_with_metrics(
        records.drop("row"), "draws", rows=F.count("*"), size=F.sum("size")
    )
    num_buckets = max(math.ceil((totals["size"] or 0) / bucket_bytes), min_buckets)
    size_excluding_largest = (F.sum("size") - F.max("size")).alias("size")
    bucket_stats = hashes_df.groupBy(_bucket(num_buckets)).agg(
        F.count("*").alias("rows"), size_excluding_largest
    )
    bucket_counts, maxima = materialize_with_metrics(
        bucket_stats, "buckets", size=F.max("size")
    )
    drop_scratch_tables(hashes_df)
    return (
        bucket_counts,
        totals["rows"],
        num_buckets,
        (maxima["size"] or 0) > 2 * bucket_bytes,
    )


def _shuffle_bucket(
    bucket: pa.RecordBatch, seed: int, num_rows: int, num_shards: int
) -> Batches:
    # Input order is arbitrary; sorting by hash makes it deterministic and puts the header last.
    sorted_indices = pc.array_sort_indices(bucket["draw"]).to_numpy()
    record_indices = sorted_indices[:-1]
    header_index = int(sorted_indices[-1])
    rng = np.random.default_rng([seed % 2**64, bucket["bucket"][header_index].as_py()])
    order = record_indices[fisher_yates(len(record_indices), rng)]

    global_positions = bucket["first"][header_index].as_py() + np.arange(len(order))
    shard_starts = np.arange(num_shards) * num_rows // num_shards
    shard_ids = np.searchsorted(shard_starts, global_positions, "right") - 1
    slots = global_positions - shard_starts[shard_ids]
    for start, stop in balanced_ranges(
        bucket["size"].take(order).to_numpy(), 4 * BATCH_BYTES
    ):
        yield pa.record_batch(
            {
                "row": bucket["row"].take(order[start:stop]),
                "slot": slots[start:stop],
                "shard": shard_ids[start:stop].astype(np.int32),
            }
        )
