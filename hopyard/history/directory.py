"""A persisted directory of every brewery ever listed, with its latest values."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when
from pyspark.sql.types import BooleanType, LongType, StructType

from hopyard.operators.snapshots import (
    ALL_DATES,
    get_distinct_dates,
    filter_partition,
    listings,
)
from hopyard.schemas import ATTRIBUTE_COLUMNS, SILVER_SCHEMA, build_schema
from hopyard.session import create_local_df
from hopyard.sources import folders

log = logging.getLogger(__name__)

_MERGED = "_MERGED"
_TRACKING_SCHEMA = build_schema(
    ("first_seen", "last_seen", "snapshots_seen", "active"),
    snapshots_seen=LongType(),
    active=BooleanType(),
)
DIRECTORY_SCHEMA = StructType(
    [*(SILVER_SCHEMA[name] for name in ("id", *ATTRIBUTE_COLUMNS)), *_TRACKING_SCHEMA]
)


def merge_snapshot(
    directory: DataFrame, snapshot: DataFrame, latest_date: str
) -> DataFrame:
    """Upsert a snapshot by id, overwriting all attributes unless the existing record is newer.

    Ids not seen on ``latest_date`` are marked inactive. Snapshots can be merged in any order.
    """
    updates = listings(snapshot).select(
        "id", struct("ingestion_date", *ATTRIBUTE_COLUMNS).alias("new")
    )
    is_listed = col("new").isNotNull()
    snapshot_date = col("new.ingestion_date")
    last_seen = greatest(snapshot_date, "last_seen")
    is_latest = snapshot_date == last_seen
    return directory.join(updates, "id", "full").select(
        "id",
        *(
            when(is_latest, col("new")[c]).otherwise(col(c)).alias(c)
            for c in ATTRIBUTE_COLUMNS
        ),
        least("first_seen", snapshot_date).alias("first_seen"),
        last_seen.alias("last_seen"),
        (coalesce("snapshots_seen", lit(0)) + is_listed.cast("long")).alias(
            "snapshots_seen"
        ),
        (last_seen == latest_date).alias("active"),
    )


@dataclass(frozen=True)
class CurrentDirectory:
    """Versioned directory storage: folder ``as_of=D.N`` holds the state after N snapshots up to D.

    Each merge reads one version, writes the next, and then commits it by writing a manifest of the
    merged dates. Readers therefore never see a partial merge, and an interruption only loses the
    merge in progress. Older versions can be expired.
    """

    path: str

    def merged_dates(self, spark: SparkSession) -> list[str]:
        """Return the dates of all fully merged snapshots."""
        folder = self._current(spark)
        return folders.read_text(spark, f"{folder}/{_MERGED}").split() if folder else []

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        if folder := self._current(spark):
            return spark.read.schema(DIRECTORY_SCHEMA).parquet(folder)
        return create_local_df(spark, [], DIRECTORY_SCHEMA)

    def catch_up(self, silver: DataFrame) -> list[str]:
        """Merge pending snapshots, including backfills, oldest first, and return their dates."""
        spark = silver.sparkSession
        merged_dates = self.merged_dates(spark)
        is_pending = ALL_DATES.without(merged_dates).condition(col("ingestion_date"))
        pending_dates = get_distinct_dates(silver.filter(is_pending))
        for date in pending_dates:
            merged_dates = sorted([*merged_dates, date])
            folder = f"{self.path}/as_of={merged_dates[-1]}.{len(merged_dates):06d}"
            updated_directory = merge_snapshot(
                self.read(spark), filter_partition(silver, date), merged_dates[-1]
            )
            updated_directory.write.mode("overwrite").parquet(folder)
            folders.write_text(
                spark, f"{folder}/{_MERGED}.new", "\n".join(merged_dates)
            )
            folders.move(spark, f"{folder}/{_MERGED}.new", f"{folder}/{_MERGED}")
            log.info("Merged the snapshot of %s into %s", date, self.path)
        return pending_dates

    def _current(self, spark: SparkSession) -> str | None:
        for version in reversed(folders.list_names(spark, self.path, "as_of=")):
            if folders.exists(spark, f"{self.path}/as_of={version}/{_MERGED}"):
                return f"{self.path}/as_of={version}"
        return None
