"""Incremental updates to Silver and Gold from a stream of raw records.

The ledger turns each micro-batch into changelog entries: inserts of new records and retractions of
those they supersede. Only the affected partitions are read and written. They are first backed up
under the checkpoint folder, and the new rows are derived from that backup and the entries, never
from the table itself. Replaying the batch therefore recovers from a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hopyard.operators.cleaning import (
    BREWERY_RULES,
    COUNTING_RULES,
    CleaningRules,
    keep_best,
    normalise,
)
from hopyard.operators.counting import GOLD_DIMENSIONS, sum_counts
from hopyard.operators.joins import null_safe_join
from hopyard.operators.snapshots import (
    Dates,
    get_distinct_dates,
    filter_matching_partitions,
)
from hopyard.plans.silver import with_partition_keys
from hopyard.schemas import LOCATION, PARTITION_KEYS, SILVER_SCHEMA
from hopyard.session import cached, drop_scratch_tables, materialize
from hopyard.sources import folders
from hopyard.sources.bronze import parse_pages
from hopyard.sources.snapshot_table import SnapshotTable
from hopyard.streaming.ledger import KEY_COLUMNS, Ledger
from hopyard.streaming.runner import StreamRunner


def start_silver_stream(
    pages: DataFrame, silver: SnapshotTable, runner: StreamRunner, fold_every: int = 50
) -> StreamingQuery:
    """Upsert incoming pages into their date's snapshot; an updated record may change partition.

    Existing Silver rows are retained and treated as records with a null ``updated_at``.
    """

    def load_existing_records(spark: SparkSession, dates: list[str]) -> DataFrame:
        existing_df = silver.read(spark, Dates(dates)).withColumnRenamed(
            "ingestion_date", "run_date"
        )
        return existing_df.fillna("", LOCATION).withColumn(
            "updated_at", lit(None).cast("string")
        )

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_keys = ["id", "ingestion_date"]
        unchanged_df = null_safe_join(
            existing_df,
            changes_df.filter("change < 0").select(*join_keys),
            join_keys,
            "left_anti",
        )
        return unchanged_df.union(
            changes_df.filter("change > 0").select(*SILVER_SCHEMA.names)
        )

    return _start(
        parse_pages(pages),
        BREWERY_RULES,
        load_existing_records,
        upsert,
        silver,
        runner,
        fold_every,
    )


def start_gold_stream(
    records: DataFrame, gold: SnapshotTable, runner: StreamRunner, fold_every: int = 50
) -> StreamingQuery:
    """Maintain the Gold counts, moving updated breweries between groups and dropping empty groups.

    Aggregates do not record which breweries they include, so the stream fails on a date whose
    counts were written by another job.
    """

    def reject_untracked_dates(spark: SparkSession, dates: list[str]) -> DataFrame:
        raise RuntimeError(
            f"{gold.path} has counts that are not this stream's: {', '.join(dates)}"
        )

    def apply_count_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = existing_df.union(changes_df.select(*GOLD_DIMENSIONS, "change"))
        return sum_counts(combined_df, GOLD_DIMENSIONS, "breweries_count").filter(
            "breweries_count > 0"
        )

    return _start(
        records,
        COUNTING_RULES,
        reject_untracked_dates,
        apply_count_changes,
        gold,
        runner,
        fold_every,
    )


def _start(
    records: DataFrame,
    rules: CleaningRules,
    load_initial_records: Callable[[SparkSession, list[str]], DataFrame],
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    table: SnapshotTable,
    runner: StreamRunner,
    fold_every: int,
) -> StreamingQuery:
    normalised_df = normalise(records, rules).select(*KEY_COLUMNS, *rules.precedence)
    ledger = Ledger(f"{runner.checkpoint}/ledger", normalised_df.schema, fold_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(
            keep_best(batch_df, KEY_COLUMNS, rules.precedence)
        ) as deduplicated_df:
            dates = get_distinct_dates(deduplicated_df, "run_date")
            existing_dates = Dates(dates).among(table.dates(spark))
            if untracked_dates := sorted(
                set(existing_dates) - set(ledger.dates(spark))
            ):
                ledger.open_with(load_initial_records(spark, untracked_dates))
            changes_df = with_partition_keys(
                ledger.enter(deduplicated_df, dates, batch_id)
            )
        backup_df = _back_up_affected_partitions(
            table, existing_dates, changes_df, f"{runner.checkpoint}/before", batch_id
        )
        updated_df = apply_changes(backup_df, changes_df)
        table.overwrite_partitions(updated_df)
        if existing_dates:
            # Dynamic overwrite skips partitions with no rows left, so remove them explicitly.
            empty_partitions_df = backup_df.select(*PARTITION_KEYS).subtract(
                updated_df.select(*PARTITION_KEYS)
            )
            for date, country, state in empty_partitions_df.toLocalIterator():
                table.retire(spark, date, country=country, state=state)

    return runner.for_each_batch(normalised_df, process_batch)


def _back_up_affected_partitions(
    table: SnapshotTable,
    dates: list[str],
    changes_df: DataFrame,
    backup_path: str,
    batch_id: int,
) -> DataFrame:
    """Back up the affected partitions once per batch and return their rows from before it ran."""
    spark = changes_df.sparkSession
    marker_path = f"{backup_path}/_done-{batch_id}"
    if not folders.exists(spark, marker_path):
        partitions_df = materialize(
            changes_df.select(*PARTITION_KEYS).distinct(), "touched"
        )
        affected_df = filter_matching_partitions(
            table.read(spark, Dates(dates)), partitions_df, PARTITION_KEYS
        )
        affected_df.write.mode("overwrite").parquet(backup_path)
        folders.write_text(spark, marker_path)
        drop_scratch_tables(partitions_df)
    return spark.read.schema(table.schema).parquet(backup_path)
