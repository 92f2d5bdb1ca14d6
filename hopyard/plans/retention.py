"""Expire old Silver snapshots, each a full copy, while preserving their counts in Gold.

An expired date is moved to the table's hidden ``_expired`` folder, where a storage lifecycle rule
can purge it. Its archive folder is created only after Gold reconciles with Silver. If a restart
finds an incomplete archive folder, it finishes the move without re-aggregating the remaining rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hopyard.functions.dates import DateLike, date_text
from hopyard.operators.counting import GOLD_DIMENSIONS, compute_gold_counts
from hopyard.operators.snapshots import Dates
from hopyard.plans.gold import load_gold
from hopyard.schemas import PARTITION_KEYS, build_schema
from hopyard.session import create_local_df
from hopyard.sources import folders
from hopyard.sources.lake import FIRST_SERVED_DATE, Lake

log = logging.getLogger(__name__)

RECENT_DAYS = 7

_COUNTED_MARKER = "_COUNTED"


def classify_retention_dates(
    dates: Sequence[str], days: int, first: DateLike
) -> dict[str, str]:
    """Classify each date as recent (less than ``days`` days before the latest), else monthly (the
    last snapshot of its month, on or after ``first``), else expired."""
    if days < 1:
        raise ValueError("At least the latest day must be kept")
    month_ends = set({date[:7]: date for date in sorted(dates)}.values())

    def classify_date(date: str) -> str:
        if (
            dt.date.fromisoformat(max(dates)) - dt.date.fromisoformat(date)
        ).days < days:
            return "recent"
        return (
            "monthly" if date in month_ends and date >= date_text(first) else "expired"
        )

    return {date: classify_date(date) for date in dates}


def expire_snapshots(
    spark: SparkSession,
    lake: Lake,
    days: int = RECENT_DAYS,
    first: DateLike = FIRST_SERVED_DATE,
) -> DataFrame:
    """Aggregate expired dates into Gold and remove them from Silver, leaving other files unchanged.

    Returns one row per partition of the dates originally in Silver, with its ``verdict`` and the
    ``silver_rows`` and ``gold_total`` stored after expiration.
    """
    status_by_date = classify_retention_dates(lake.silver.dates(spark), days, first)
    _remove_counted_dates(spark, lake)
    expired_dates = [
        date for date in lake.silver.dates(spark) if status_by_date[date] == "expired"
    ]
    load_gold(lake.silver.read(spark, Dates(expired_dates)), lake.gold, expired_dates)
    expired_totals = _read_stored_totals(spark, lake, expired_dates, GOLD_DIMENSIONS)
    if mismatch := expired_totals.filter("silver_rows != gold_total").first():
        raise RuntimeError(
            f"Gold does not agree with Silver, so nothing expires: {mismatch}"
        )
    for date in expired_dates:
        archive_path = f"{lake.silver.path}/_expired/{date}.{uuid.uuid4().hex}"
        folders.write_text(spark, f"{archive_path}/{_COUNTED_MARKER}")
    _remove_counted_dates(spark, lake)

    status_df = create_local_df(
        spark, status_by_date.items(), build_schema(["ingestion_date", "verdict"])
    )
    totals = _read_stored_totals(spark, lake, list(status_by_date), PARTITION_KEYS)
    columns = [*PARTITION_KEYS, "verdict", "silver_rows", "gold_total"]
    return totals.join(status_df, "ingestion_date").select(*columns)


def _remove_counted_dates(spark: SparkSession, lake: Lake) -> None:
    for name in folders.list_names(spark, f"{lake.silver.path}/_expired"):
        archive_path = f"{lake.silver.path}/_expired/{name}"
        date = name.partition(".")[0]
        if folders.exists(
            spark, f"{archive_path}/{_COUNTED_MARKER}"
        ) and not folders.is_write_complete(spark, archive_path):
            if folders.exists(spark, lake.silver.folder_of(date)):
                folders.move(
                    spark,
                    lake.silver.folder_of(date),
                    f"{archive_path}/{uuid.uuid4().hex}",
                )
            folders.mark_write_complete(spark, archive_path)
            log.info("Expired the Silver snapshot of %s into %s", date, archive_path)


def _read_stored_totals(
    spark: SparkSession, lake: Lake, dates: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    silver_counts = compute_gold_counts(
        lake.silver.read(spark, Dates(dates))
    ).withColumn("gold", lit(False))
    combined_counts = silver_counts.union(
        lake.gold.read(spark, Dates(dates)).withColumn("gold", lit(True))
    )
    return combined_counts.groupBy(*keys).agg(
        expr("sum(IF(gold, 0, breweries_count)) AS silver_rows"),
        expr("sum(IF(gold, breweries_count, 0)) AS gold_total"),
    )
