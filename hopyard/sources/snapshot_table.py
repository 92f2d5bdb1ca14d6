"""A snapshot table partitioned by date, with nested partition folders under each date."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from hopyard.functions.dates import DATE_PATTERN, DateLike, date_text, today
from hopyard.operators.snapshots import ALL_DATES, Dates
from hopyard.session import create_local_df, session_defaults
from hopyard.sources import folders

# approx_top_k is exact as long as its sketch can track every distinct value: 270 years of dates.
_MAX_DATES = 100_000
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# On local or mounted disks, Hadoop's default checksum files would double the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark's partition folder naming: the null placeholder and the characters escaped as %XX (3 bytes).
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_MAX_FOLDER_NAME_BYTES = 255


class NoSnapshotError(LookupError):
    """Raised when a job requires a snapshot and none exists."""


@dataclass(frozen=True)
class SnapshotTable:
    """The location, schema and storage layout of a date-partitioned table.

    Attributes:
        partition_keys: the partition columns. The first is the snapshot date.
        rebalance: shuffle by partition key before writing, so that a small partition gets one
            file and a skewed one is split across tasks. Disable it when each task already
            produces well-sized files.
        rows_per_file: the maximum number of rows per output file.
    """

    path: str
    schema: StructType
    partition_keys: tuple[str, ...]
    format: str = "parquet"
    rebalance: bool = True
    rows_per_file: int = 500_000

    @property
    def date_key(self) -> str:
        """The name of the date partition column."""
        return self.partition_keys[0]

    def folder_of(self, date: DateLike) -> str:
        """Return the path of a date partition."""
        return f"{self.path}/{self.date_key}={date_text(date)}"

    def dates(self, spark: SparkSession) -> list[str]:
        """Return the stored dates, oldest first, from one listing. Non-date folders are ignored."""
        names = folders.list_names(spark, self.path, f"{self.date_key}=")
        return [name for name in names if re.fullmatch(DATE_PATTERN, name)]

    def latest_date(self, spark: SparkSession) -> str:
        """Return the latest snapshot date without scanning any data."""
        if dates := self.dates(spark):
            return dates[-1]
        invalid_names = folders.list_names(spark, self.path, f"{self.date_key}=")
        detail = (
            f"; these are not dates: {', '.join(invalid_names)}"
            if invalid_names
            else ""
        )
        raise NoSnapshotError(
            f"{self.path} has no folder {self.date_key}=yyyy-MM-dd{detail}"
        )

    def finished_dates(self, spark: SparkSession) -> list[str]:
        """Return the dates whose write is marked complete."""
        return [
            date
            for date in self.dates(spark)
            if folders.is_write_complete(spark, self.folder_of(date))
        ]

    def read(
        self,
        spark: SparkSession,
        dates: Dates = ALL_DATES,
        **partition_filters: Collection[str],
    ) -> DataFrame:
        """Read the selected dates, restricting other partition keys to ``partition_filters``.

        The contents of pruned partitions are never listed.
        """
        reader = spark.read.format(self.format)
        if self.format == "delta":
            df = reader.load(self.path).filter(dates.condition(col(self.date_key)))
            for key, allowed_values in partition_filters.items():
                df = df.filter(col(key).isin(list(allowed_values)))
        elif paths := self._folders(spark, dates, partition_filters):
            with folders.batched_listing(spark):
                df = (
                    reader.schema(self.schema).option("basePath", self.path).load(paths)
                )
        else:
            df = create_local_df(spark, [], self.schema)
        return df.select(*self.schema.names)

    def overwrite_partitions(self, df: DataFrame) -> dict[str, int]:
        """Overwrite the partitions present in ``df`` and return the row count written per date."""
        row_counts = self._write(df, self.path, "dynamic")
        for date in row_counts:
            if re.fullmatch(DATE_PATTERN, date):
                folders.mark_write_complete(df.sparkSession, self.folder_of(date))
        return row_counts

    def replace_dates(self, df: DataFrame, dates: Collection[str]) -> dict[str, int]:
        """Replace each of ``dates`` with its rows from ``df``, leaving no stale partitions.

        The dates are written to a staging folder and swapped in once all of them are complete, so
        a failed write leaves the table unchanged. The previous data is archived under ``_retired``.
        """
        spark = df.sparkSession
        row_counts = dict.fromkeys(sorted(map(date_text, dates)), 0)
        df = df.filter(col(self.date_key).isin(list(row_counts)))
        if not row_counts:
            return row_counts
        if self.format == "delta":
            predicate = f"{self.date_key} IN ({', '.join(map(repr, row_counts))})"
            return row_counts | self._write(
                df, self.path, "static", replaceWhere=predicate
            )
        with folders.staging_folder(spark, f"{self.path}/_staging") as staging_path:
            row_counts |= self._write(df, staging_path, "static")
            for date, count in row_counts.items():
                existed = self.retire(spark, date)
                if count:
                    folders.move(
                        spark,
                        f"{staging_path}/{self.date_key}={date}",
                        self.folder_of(date),
                    )
                if count or existed:
                    folders.mark_write_complete(spark, self.folder_of(date))
        return row_counts

    def retire(self, spark: SparkSession, date: str, **partition: str | None) -> bool:
        """Remove a date, or one of its partitions, from the table and return whether it existed.

        No files are deleted. The folder is archived under ``_retired``, which readers ignore.
        """
        if self.format == "delta":
            partition_spec = {self.date_key: date, **partition}
            predicate = " AND ".join(f"{key} <=> :{key}" for key in partition_spec)
            result_df = spark.sql(
                f"DELETE FROM delta.`{self.path}` WHERE {predicate}", partition_spec
            )
            return result_df.first().num_affected_rows != 0
        paths = self._folders(
            spark, Dates([date]), {key: [partition[key]] for key in partition}
        )
        archive_path = f"{self.path}/_retired/{today()}-{uuid.uuid4().hex}"
        for path in paths:
            folders.move(spark, path, archive_path + path.removeprefix(self.path))
        return bool(paths)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a dynamic partition overwrite writer for ``df``, without repartitioning it."""
        return (
            df.write.format(self.format)
            .mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=self.rows_per_file
            )
            .options(**_NO_CHECKSUM_OPTIONS)
            .partitionBy(*self.partition_keys)
        )

    def _folders(
        self,
        spark: SparkSession,
        dates: Dates,
        partition_filters: Mapping[str, Collection[str | None]],
    ) -> list[str]:
        """List the matching partition paths for ``dates``, down to the deepest filtered key."""
        paths = [self.folder_of(date) for date in dates.among(self.dates(spark))]
        depth = max(map(self.partition_keys.index, partition_filters), default=0)
        for key in self.partition_keys[1 : depth + 1]:
            paths = [
                f"{path}/{key}={name}"
                for path in paths
                for name in folders.list_names(spark, path, f"{key}=")
                if key not in partition_filters
                or _decode_partition_value(name) in partition_filters[key]
            ]
        return paths

    def _write(
        self, df: DataFrame, path: str, overwrite_mode: str, **options: str
    ) -> dict[str, int]:
        """Write ``df`` and return its row count per date, computed in the same pass."""
        observation = Observation()
        date_counts = expr(f"approx_top_k({self.date_key}, {_MAX_DATES}, {_MAX_DATES})")
        subpartition_keys = self.partition_keys[1:]
        df = df.withColumns(
            {key: _validate_partition_value(df, key) for key in subpartition_keys}
        )
        output_df = df.hint("rebalance", *self.partition_keys) if self.rebalance else df
        writer = self.writer(output_df.observe(observation, date_counts.alias("dates")))
        # Writing many small partitions is slow regardless of data volume, so use every core.
        with session_defaults(df.sparkSession, {_MIN_PARTITION_SIZE_CONF: "1"}):
            writer.options(partitionOverwriteMode=overwrite_mode, **options).save(path)
        return dict(sorted(map(tuple, observation.get["dates"] or [])))


def _decode_partition_value(folder_name: str) -> str | None:
    return None if folder_name == _NULL_PARTITION_NAME else unquote(folder_name)


def _validate_partition_value(df: DataFrame, key: str) -> Column:
    """Return the ``key`` column, failing with the offending record if a folder name is too long."""
    value = col(key).cast("string")
    max_bytes = _MAX_FOLDER_NAME_BYTES - len(f"{key}=")
    size = octet_length(value)
    too_long = (3 * size > max_bytes) & (
        size + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN)) > max_bytes
    )
    message = lit(f"The {key} of this record is too long to name a folder: ")
    error = raise_error(concat(message, to_json(struct(*df.columns))))
    return when(too_long, error).otherwise(col(key))
