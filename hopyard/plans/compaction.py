"""Compact a Parquet table's small files into as few as its rows-per-file limit allows.

Spark replaces partitions one at a time on commit, so an interruption can lose a partition. Rows are
therefore first copied to a hidden staging directory under the table path. The next run restores any
missing data from that copy, unless the affected date has since been reloaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    input_file_name,
)

from hopyard.operators.counting import count_by
from hopyard.operators.joins import null_safe_join
from hopyard.operators.snapshots import (
    ALL_DATES,
    Dates,
    get_distinct_dates,
    filter_matching_partitions,
)
from hopyard.session import materialize_with_metrics, get_shuffle_partitions
from hopyard.sources import folders
from hopyard.sources.snapshot_table import SnapshotTable

log = logging.getLogger(__name__)

_STAGING_DIR = "_compaction"
_RESTORED = "_RESTORED"


def compact(spark: SparkSession, table: SnapshotTable, dates: Dates = ALL_DATES) -> int:
    """Compact the selected dates in place and return the number of files replaced.

    Partitions that are already compact are skipped.
    """
    if table.format != "parquet":
        raise ValueError(f"Only Parquet tables can be compacted, not {table.format}")
    _restore_interrupted_partitions(spark, table)
    rows = table.read(spark, dates)
    if not rows.inputFiles():
        return 0
    rows = rows.select("*", "_metadata.file_path", "_metadata.row_index")
    files, metrics = materialize_with_metrics(
        _find_files_to_rewrite(rows, table), "compaction", files=count("*")
    )
    if metrics["files"]:
        output_file_index = floor(
            (col("rows_before") + col("row_index")) / table.rows_per_file
        )
        rows_to_rewrite = (
            filter_matching_partitions(rows, files, table.partition_keys)
            .join(files.select("file_path", "rows_before"), "file_path")
            .select(*table.schema.names, output_file_index.alias("new_file"))
        )
        with folders.staging_folder(
            spark, f"{table.path}/{_STAGING_DIR}"
        ) as staging_path:
            rows_to_rewrite.write.mode("append").parquet(staging_path)
            _publish(
                spark.read.schema(rows_to_rewrite.schema).parquet(staging_path), table
            )
    log.info("Compacted %d files of %s", metrics["files"], table.path)
    return metrics["files"]


def get_partition_sizes(
    spark: SparkSession, table: SnapshotTable, key: str = "id"
) -> DataFrame:
    """Return ``row_count``, ``distinct_ids`` and the number of ``files`` per table partition."""
    rows = table.read(spark).select(
        *table.partition_keys, key, input_file_name().alias("file")
    )
    return rows.groupBy(*table.partition_keys).agg(
        count("*").alias("row_count"),
        count_distinct(key).alias("distinct_ids"),
        count_distinct("file").alias("files"),
    )


def _find_files_to_rewrite(rows: DataFrame, table: SnapshotTable) -> DataFrame:
    """Return the files in partitions that need compaction, each with its starting row offset.

    The offsets allow numbering the rows of a partition of any size without moving them to one task.
    """
    partition_window = Window.partitionBy(*table.partition_keys)
    row_count = col("count")
    target_file_count = ceil(
        F.sum(row_count).over(partition_window) / table.rows_per_file
    )
    has_too_many_files = count("*").over(partition_window) > target_file_count
    has_oversized_file = F.max(row_count).over(partition_window) > table.rows_per_file
    row_offset = (
        F.sum(row_count).over(partition_window.orderBy("file_path")) - row_count
    )
    return (
        rows.groupBy(*table.partition_keys, "file_path")
        .count()
        .withColumns(
            {
                "rows_before": row_offset,
                "rewrite": has_too_many_files | has_oversized_file,
            }
        )
        .filter("rewrite")
        .select(*table.partition_keys, "file_path", "rows_before")
    )


def _publish(staged: DataFrame, table: SnapshotTable) -> None:
    num_partitions = get_shuffle_partitions(staged.sparkSession)
    repartitioned = staged.repartition(
        num_partitions, *table.partition_keys, "new_file"
    ).drop("new_file")
    table.writer(repartitioned).save(table.path)


def _restore_interrupted_partitions(spark: SparkSession, table: SnapshotTable) -> None:
    """Restore partitions that have fewer rows than the copy staged by an interrupted run."""
    keys = table.partition_keys
    for name in folders.list_names(spark, f"{table.path}/{_STAGING_DIR}"):
        staging_path = f"{table.path}/{_STAGING_DIR}/{name}"
        staged_at = folders.get_completion_time(spark, staging_path)
        if staged_at is None or folders.exists(spark, f"{staging_path}/{_RESTORED}"):
            continue
        staged = spark.read.parquet(staging_path)
        restorable_dates = [
            date
            for date in get_distinct_dates(staged, table.date_key)
            if (folders.get_completion_time(spark, table.folder_of(date)) or 0)
            <= staged_at
        ]
        staged_counts = count_by(
            staged.filter(col(table.date_key).isin(restorable_dates)), keys, "copied"
        )
        table_counts = count_by(
            table.read(spark, Dates(restorable_dates)), keys, "stored"
        )
        partition_counts = null_safe_join(
            staged_counts, table_counts, keys, "left"
        ).fillna(0)
        incomplete_partitions = partition_counts.filter(col("stored") < col("copied"))
        _publish(filter_matching_partitions(staged, incomplete_partitions, keys), table)
        folders.write_text(spark, f"{staging_path}/{_RESTORED}")
        log.warning(
            "Finished an interrupted compaction; %s is no longer needed", staging_path
        )
