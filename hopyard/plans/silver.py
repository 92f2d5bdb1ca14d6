"""Bronze to Silver: one cleaned record per id and date, partitioned by date, country and state."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopyard.functions.dates import DateLike, date_text
from hopyard.functions.text import blank_to_null
from hopyard.operators.cleaning import BREWERY_RULES, CleaningRules, clean_records
from hopyard.operators.snapshots import ALL_DATES, Dates
from hopyard.schemas import LOCATION
from hopyard.sources.lake import Lake
from hopyard.sources.snapshot_table import SnapshotTable

log = logging.getLogger(__name__)


def with_partition_keys(cleaned_df: DataFrame) -> DataFrame:
    """Derive Silver's partition keys. Blanks become null, as partition values cannot be empty."""
    normalized_df = cleaned_df.withColumns(
        {key: blank_to_null(col(key)) for key in LOCATION}
    )
    return normalized_df.withColumnRenamed("run_date", "ingestion_date")


def silver_rows(records: DataFrame, rules: CleaningRules = BREWERY_RULES) -> DataFrame:
    """Transform raw records from any number of run dates into Silver rows."""
    return with_partition_keys(clean_records(records, rules, within=["run_date"]))


def load_silver(
    records: DataFrame,
    silver_table: SnapshotTable,
    dates_to_replace: Collection[str] | None = None,
) -> dict[str, int]:
    """Clean raw records, load them into Silver and return the number of rows written per date.

    By default only partitions that receive rows are overwritten, so after a rerun a brewery that
    moved may remain in its old state partition. If ``dates_to_replace`` is given, exactly those
    dates are loaded and fully overwritten.
    """
    silver_df = silver_rows(records)
    if dates_to_replace is None:
        rows_written = silver_table.overwrite_partitions(silver_df)
    else:
        rows_written = silver_table.replace_dates(silver_df, dates_to_replace)
    log.info("Silver rows written: %s", rows_written)
    return rows_written


def build_silver(
    spark: SparkSession,
    lake: Lake,
    date: DateLike | None = None,
    replace_date: bool = False,
    strict: bool = False,
) -> dict[str, int]:
    """Run the daily load for one Bronze date (default: latest); return ``{date: rows}``.

    Nothing is written for a date without pages. If ``strict``, a malformed page fails the job.
    """
    target_date = lake.bronze.latest_date(spark) if date is None else date_text(date)
    records = lake.bronze.read_records(spark, Dates([target_date]), strict)
    if replace_date and records.isEmpty():
        return {target_date: 0}
    return {target_date: 0} | load_silver(
        records, lake.silver, [target_date] if replace_date else None
    )


def backfill_silver(
    records: DataFrame,
    silver_table: SnapshotTable,
    dates: Dates = ALL_DATES,
    reload: bool = False,
) -> dict[str, int]:
    """Load multiple dates in one job and return the number of rows written per date.

    Dates already complete in Silver are skipped unless ``reload`` is set, so an interrupted
    backfill resumes with only the remaining dates.
    """
    pending_dates = (
        dates
        if reload
        else dates.without(silver_table.finished_dates(records.sparkSession))
    )
    return load_silver(
        records.filter(pending_dates.condition(col("run_date"))), silver_table
    )
