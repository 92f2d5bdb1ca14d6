"""Select dates, partitions and listings from tables that hold one full snapshot per date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, lit, to_json

from hopyard.functions.dates import DateLike, date_text, matches_date_pattern
from hopyard.operators.ranking import top_n_per_group
from hopyard.schemas import LOCATION


@dataclass(frozen=True)
class Dates:
    """Snapshot date filter: a list, an inclusive range, or both. Selects all dates by default."""

    only: Sequence[DateLike] | None = None
    first: DateLike | None = None
    last: DateLike | None = None
    skipped: frozenset[str] = frozenset()

    def without(self, dates: Iterable[DateLike]) -> Dates:
        """Return a copy of this selection that excludes ``dates``."""
        return replace(self, skipped=self.skipped.union(map(date_text, dates)))

    def condition(self, date_col: Column) -> Column:
        """Build the filter predicate for a string date column."""
        predicate = (
            lit(True)
            if self.only is None
            else date_col.isin(*map(date_text, self.only))
        )
        if self.first is not None:
            predicate &= date_col >= date_text(self.first)
        if self.last is not None:
            predicate &= date_col <= date_text(self.last)
        if self.skipped:
            predicate &= ~date_col.isin(*self.skipped)
        return predicate

    def among(self, dates: Iterable[str]) -> list[str]:
        """Return the ``dates`` that match this selection."""
        allowed_dates = None if self.only is None else set(map(date_text, self.only))
        return [
            date
            for date in dates
            if (allowed_dates is None or date in allowed_dates)
            and (self.first is None or date >= date_text(self.first))
            and (self.last is None or date <= date_text(self.last))
            and date not in self.skipped
        ]


ALL_DATES = Dates()


def get_distinct_dates(df: DataFrame, date_key: str = "ingestion_date") -> list[str]:
    """Return a column's distinct dates, oldest first. Low cardinality makes collecting safe."""
    flagged_dates = df.groupBy(date_key).agg(matches_date_pattern(col(date_key)))
    return sorted(date for date, is_date in flagged_dates.collect() if is_date)


def get_latest_snapshot(df: DataFrame, date_key: str = "ingestion_date") -> DataFrame:
    """Return the rows for the latest date, filtering on a literal to enable partition pruning."""
    return df.filter(col(date_key).isin(get_distinct_dates(df, date_key)[-1:]))


def with_snapshot_date(
    df: DataFrame, date: DateLike, date_key: str = "ingestion_date"
) -> DataFrame:
    """Add the snapshot date as a literal string column."""
    return df.withColumn(date_key, lit(date_text(date)))


def filter_partition(
    df: DataFrame, date: DateLike, country: str | None = None, state: str | None = None
) -> DataFrame:
    """Filter Silver or Gold rows by date and, optionally, by exact country and state."""
    filtered = df.filter(col("ingestion_date") == date_text(date))
    for key, value in zip(LOCATION, (country, state), strict=True):
        if value is not None:
            filtered = filtered.filter(col(key) == value)
    return filtered


def filter_matching_partitions(
    df: DataFrame, target_partitions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose partition appears in ``target_partitions``, including null keys.

    The first key must be the date, which is filtered statically. If ``target_partitions`` is small
    enough to broadcast, dynamic partition pruning also skips unmatched partitions within each date.
    """
    date_filter = col(keys[0]).isin(get_distinct_dates(target_partitions, keys[0]))
    # Dynamic partition pruning requires plain equality; it does not support null-safe equality.
    join_key = to_json(array(*keys))
    target_keys = target_partitions.filter(date_filter).select(
        join_key.alias("_partition")
    )
    return df.filter(date_filter).join(
        target_keys, join_key == col("_partition"), "left_semi"
    )


def listings(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a Silver snapshot by id and any ``within`` columns, dropping null ids.

    A rerun can leave a stale row in an id's old partition. The row whose location sorts first is
    kept, with nulls last.
    """
    return top_n_per_group(
        silver.filter(col("id").isNotNull()),
        ["id", *within],
        [asc_nulls_last(key) for key in LOCATION],
    )


def get_latest_listings(silver: DataFrame) -> DataFrame:
    """Return one row per id from the latest snapshot."""
    return listings(get_latest_snapshot(silver))
