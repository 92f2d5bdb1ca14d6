"""A keyed Parquet table that supports streaming upserts without a full rewrite per batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hopyard.session import create_local_df
from hopyard.sources import folders

_COMMIT_MARKER_PREFIX = "_done-"
_NUM_COMPACTION_SLOTS = 2


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches append their rows, and ``merge`` reduces them to one per key.

    The table is compacted every ``fold_every`` batches, alternating between two folders. This
    bounds both storage and read cost, and compaction never overwrites the active folder. A batch is
    committed by a marker file written after its data, and replaying it is idempotent.

    ``withdrawn`` optionally names a boolean tombstone column; a key is deleted if it merges to true.
    """

    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    withdrawn: str | None = None
    fold_every: int = 20

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of its last committed batch, with one row per key."""
        last_batch_id = self._last_batch(spark)
        df = self.rows_before(spark, last_batch_id + 1)
        return self._fold(df) if last_batch_id % self.fold_every else df

    def rows_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows stored by batches before ``batch_id``, without merging them."""
        slot_path = self._side_of(batch_id - 1)
        stored_ids = map(int, folders.list_names(spark, slot_path, "batch="))
        if paths := [
            f"{slot_path}/batch={stored_id}"
            for stored_id in stored_ids
            if stored_id < batch_id
        ]:
            return spark.read.schema(self.schema).parquet(*paths)
        return create_local_df(spark, [], self.schema)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch into the table, compacting it if due."""
        spark = changes_df.sparkSession
        slot_path = self._side_of(batch_id)
        if self._last_batch(spark) not in (batch_id - 1, batch_id):
            raise RuntimeError(
                f"{self.path} was not written from this stream's checkpoint"
            )
        changes_df = changes_df.select(*self.schema.names)
        if batch_id % self.fold_every:
            self.merge(changes_df).write.mode("overwrite").parquet(
                f"{slot_path}/batch={batch_id}"
            )
        else:
            compacted_df = self._fold(
                self.rows_before(spark, batch_id).union(changes_df)
            )
            writer = compacted_df.withColumn("batch", lit(batch_id)).write.partitionBy(
                "batch"
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                slot_path
            )
        folders.write_text(spark, f"{slot_path}/{_COMMIT_MARKER_PREFIX}{batch_id}")

    def _fold(self, df: DataFrame) -> DataFrame:
        merged_df = self.merge(df)
        return merged_df.filter(~col(self.withdrawn)) if self.withdrawn else merged_df

    def _side_of(self, batch_id: int) -> str:
        return f"{self.path}/side-{batch_id // self.fold_every % _NUM_COMPACTION_SLOTS}"

    def _last_batch(self, spark: SparkSession) -> int:
        slot_paths = (
            f"{self.path}/side-{slot}" for slot in range(_NUM_COMPACTION_SLOTS)
        )
        committed_ids = (
            int(batch_id)
            for path in slot_paths
            for batch_id in folders.list_names(spark, path, _COMMIT_MARKER_PREFIX)
        )
        return max(committed_ids, default=-1)
