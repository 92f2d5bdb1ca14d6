"""Storage layout of a dataset's Bronze, Silver and Gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hopyard.functions.dates import DateLike, today
from hopyard.operators.snapshots import Dates
from hopyard.schemas import GOLD_SCHEMA, PARTITION_KEYS, SILVER_SCHEMA
from hopyard.session import new_scratch_path
from hopyard.sources.bronze import Bronze
from hopyard.sources.snapshot_table import SnapshotTable

TABLE_FORMATS = ("parquet", "delta")

# Earliest date for which the brewery directory is served; anything older is test data.
FIRST_SERVED_DATE = "2024-01-01"


def check_table_format(table_format: str) -> str:
    """Validate that the format is supported for Silver or Gold, and return it."""
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"The table format must be one of {TABLE_FORMATS}, got {table_format!r}"
        )
    return table_format


@dataclass(frozen=True)
class Lake:
    """Root paths and dataset names for each layer. A root is any path or URI that Spark supports."""

    bronze_root: str
    silver_root: str
    gold_root: str
    dataset: str = "breweries"
    gold_dataset: str = "brewery_counts"
    gold_format: str = "parquet"

    def __post_init__(self) -> None:
        check_table_format(self.gold_format)

    @classmethod
    def under(cls, root: str, **kwargs: str) -> Lake:
        """Create a lake with ``bronze``, ``silver`` and ``gold`` directories under ``root``."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", **kwargs)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory."""
        return cls.under(new_scratch_path(spark, "lake"))

    @property
    def bronze(self) -> Bronze:
        """The raw pages."""
        return Bronze(f"{self.bronze_root}/{self.dataset}")

    @property
    def silver(self) -> SnapshotTable:
        """The cleaned records, one per id and date."""
        return SnapshotTable(
            f"{self.silver_root}/{self.dataset}", SILVER_SCHEMA, PARTITION_KEYS
        )

    @property
    def gold(self) -> SnapshotTable:
        """The counts per date, country, state and type."""
        path = f"{self.gold_root}/{self.gold_dataset}"
        return SnapshotTable(path, GOLD_SCHEMA, PARTITION_KEYS, self.gold_format)


def scan_range(
    spark: SparkSession,
    table: SnapshotTable,
    first: DateLike | None = FIRST_SERVED_DATE,
    last: DateLike | None = None,
    country: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Read Silver or Gold directly from storage, bypassing potentially stale catalog metadata.

    ``last`` defaults to today in UTC; any other filter set to None is ignored. Only files in
    matching partitions are listed.
    """
    location_filters = {
        "country": None if country is None else [country],
        "state": states,
    }
    partition_filters = {
        key: values for key, values in location_filters.items() if values is not None
    }
    return table.read(
        spark, Dates(first=first, last=last or today()), **partition_filters
    )
