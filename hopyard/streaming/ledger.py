"""A changelog that tracks the current record per date and id for the Silver and Gold streams.

Silver does not store the update time used to rank records, and Gold stores only aggregates. When
an id's top-ranked record changes, the batch therefore logs the new record here with ``change`` +1
and retracts the superseded one with -1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    collect_list,
    forall,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from hopyard.operators.joins import null_safe_join
from hopyard.operators.snapshots import Dates
from hopyard.sources import folders
from hopyard.sources.snapshot_table import SnapshotTable

KEY_COLUMNS = ("id", "run_date")

_INITIAL_BATCH_ID = -1


@dataclass(frozen=True)
class Ledger:
    """A changelog partitioned by date and batch.

    ``records`` is the record schema: the key columns followed by the precedence columns.

    Once a date has ``fold_every`` batches of entries, they are compacted into a snapshot of its
    current records, and later lookups start from that snapshot.
    """

    path: str
    records: StructType
    fold_every: int

    def dates(self, spark: SparkSession) -> list[str]:
        """Return the dates that have changelog entries."""
        return self._table("entries").finished_dates(spark)

    def open_with(self, existing_df: DataFrame) -> None:
        """Seed the ledger with records stored before the stream first processed their dates."""
        inserts_df = existing_df.select(*self.records.names, lit(1).alias("change"))
        self._write("entries", inserts_df, _INITIAL_BATCH_ID)

    def enter(
        self, batch_df: DataFrame, dates: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Idempotently write and return the changelog entries for a deduplicated batch."""
        spark = batch_df.sparkSession
        if history_dfs := [
            df for date in dates for df in self._before(spark, date, batch_id)
        ]:
            changes_df = self._changes(batch_df, reduce(DataFrame.union, history_dfs))
        else:
            changes_df = batch_df.withColumn("change", lit(1))
        self._write("entries", changes_df, batch_id)
        return self._table("entries").read(spark, Dates(dates), batch=[str(batch_id)])

    def _before(self, spark: SparkSession, date: str, batch_id: int) -> list[DataFrame]:
        """Read a date's last snapshot and later entries before ``batch_id``, compacting if due."""
        entries_table = self._table("entries")
        compacted_table = self._table("folds")
        compacted_ids = sorted(
            map(
                int,
                folders.list_names(spark, compacted_table.folder_of(date), "_done-"),
            )
        )[-1:]
        batch_range = range(
            compacted_ids[0] if compacted_ids else _INITIAL_BATCH_ID, batch_id
        )
        stored_ids = folders.list_names(spark, entries_table.folder_of(date), "batch=")
        uncompacted_ids = [
            stored_id for stored_id in stored_ids if int(stored_id) in batch_range
        ]
        history_dfs = [
            table.read(spark, Dates([date]), batch=list(map(str, batch_ids)))
            for table, batch_ids in (
                (compacted_table, compacted_ids),
                (entries_table, uncompacted_ids),
            )
            if batch_ids
        ]
        if len(uncompacted_ids) < self.fold_every:
            return history_dfs
        self._write(
            "folds", self._standing(reduce(DataFrame.union, history_dfs)), batch_id
        )
        folders.write_text(spark, f"{compacted_table.folder_of(date)}/_done-{batch_id}")
        return self._before(spark, date, batch_id)

    def _standing(self, changes_df: DataFrame) -> DataFrame:
        net_changes_df = changes_df.groupBy(*self.records.names).agg(
            F.sum("change").alias("change")
        )
        return net_changes_df.filter("change > 0").withColumn("change", lit(1))

    def _changes(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return inserts and retractions for records that are new or outrank the current ones."""
        record = struct(*self.records.names[len(KEY_COLUMNS) :])
        # A key has multiple current records only if a batch job wrote its id to several partitions.
        current_df = (
            self._standing(
                null_safe_join(history_df, batch_df.select(*KEY_COLUMNS), KEY_COLUMNS)
            )
            .groupBy(*KEY_COLUMNS)
            .agg(collect_list(record).alias("stored"))
        )
        exploded_versions = posexplode(array_prepend("stored", record)).alias(
            "place", "record"
        )
        return (
            null_safe_join(batch_df, current_df, KEY_COLUMNS, "left")
            .withColumn("stored", coalesce("stored", array()))
            .filter(forall("stored", lambda stored_record: record > stored_record))
            .select(*KEY_COLUMNS, exploded_versions)
            .selectExpr(*KEY_COLUMNS, "record.*", "IF(place = 0, 1, -1) AS change")
        )

    def _write(self, table_name: str, changes_df: DataFrame, batch_id: int) -> None:
        self._table(table_name).overwrite_partitions(
            changes_df.withColumn("batch", lit(batch_id))
        )

    def _table(self, name: str) -> SnapshotTable:
        schema = (
            StructType([*self.records]).add("change", "integer").add("batch", "long")
        )
        return SnapshotTable(
            f"{self.path}/{name}", schema, ("run_date", "batch"), rebalance=False
        )
