"""Shared helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopyard.session import (
    SHUFFLE_PARTITIONS_CONF,
    new_scratch_path,
    session_defaults,
    get_shuffle_partitions,
)

# Arbitrarily late events are accepted, so state is never evicted. RocksDB keeps it off-heap, and
# changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a given checkpoint location and trigger.

    Attributes:
        checkpoint: the checkpoint location on shared storage. A restarted query resumes from it.
        every: a processing-time trigger interval such as "1 minute". If unset, the query processes
            all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> StreamRunner:
        """Create a runner with a fresh checkpoint and an ``availableNow`` trigger."""
        return cls(new_scratch_path(spark, "stream"))

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self._start(df, df.writeStream.format("parquet").option("path", path))

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``process_batch``, which must be idempotent."""
        return self._start(
            df, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        shuffle_settings = {
            SHUFFLE_PARTITIONS_CONF: str(get_shuffle_partitions(df.sparkSession))
        }
        with session_defaults(
            df.sparkSession, _ROCKSDB_STATE_SETTINGS | shuffle_settings
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle, which keeps bursts of redeliveries cheap.
    """
    batch_time = unix_micros(current_timestamp())
    return (
        df.withColumn("_batch_time", batch_time)
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
