"""Silver to Gold: aggregate brewery counts by date, country, state and type."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopyard.functions.dates import DateLike, date_text
from hopyard.operators.counting import compute_gold_counts
from hopyard.operators.snapshots import ALL_DATES, Dates
from hopyard.sources.lake import Lake
from hopyard.sources.snapshot_table import SnapshotTable

log = logging.getLogger(__name__)


def load_gold(
    silver_df: DataFrame,
    gold_table: SnapshotTable,
    dates_to_replace: Collection[str] | None = None,
) -> dict[str, int]:
    """Aggregate Silver rows into Gold and return the number of rows written per date.

    By default only partitions that receive rows are overwritten, so a state no longer in Silver
    keeps its stale counts. If ``dates_to_replace`` is given, exactly those dates are aggregated and
    fully overwritten. Other dates are never modified.
    """
    counts = compute_gold_counts(silver_df)
    if dates_to_replace is None:
        rows_written = gold_table.overwrite_partitions(counts)
    else:
        rows_written = gold_table.replace_dates(counts, dates_to_replace)
    log.info("Gold rows written: %s", rows_written)
    return rows_written


def build_gold(
    spark: SparkSession,
    lake: Lake,
    date: DateLike | None = None,
    replace_date: bool = False,
) -> dict[str, int]:
    """Run the daily aggregation for one Silver date (default: latest); return ``{date: rows}``."""
    target_date = lake.silver.latest_date(spark) if date is None else date_text(date)
    if target_date not in lake.silver.dates(spark):
        return {target_date: 0}
    silver_df = lake.silver.read(spark, Dates([target_date]))
    return {target_date: 0} | load_gold(
        silver_df, lake.gold, [target_date] if replace_date else None
    )


def backfill_gold(
    silver_df: DataFrame,
    gold_table: SnapshotTable,
    dates: Dates = ALL_DATES,
    reload: bool = True,
) -> dict[str, int]:
    """Aggregate multiple dates in one job and return the number of rows written per date.

    All selected dates are recomputed. If ``reload`` is false, dates complete in Gold are skipped.
    """
    pending_dates = (
        dates
        if reload
        else dates.without(gold_table.finished_dates(silver_df.sparkSession))
    )
    return load_gold(
        silver_df.filter(pending_dates.condition(col("ingestion_date"))), gold_table
    )
