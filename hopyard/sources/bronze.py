"""Bronze layer: raw source pages, stored as one JSON file each, with a manifest per date.

::

    <dataset>/run_date=2025-08-16/page=0001/<file>
    <dataset>/run_date=2025-08-16/manifest.json
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from hopyard.functions.dates import DateLike, matches_date_pattern
from hopyard.functions.json import (
    restore_number_fields,
    keep_number_text,
    parse_objects,
)
from hopyard.operators.snapshots import ALL_DATES, Dates
from hopyard.schemas import MANIFEST_SCHEMA, PAGE_SCHEMA, RECORD_SCHEMA, build_schema
from hopyard.session import (
    create_local_df,
    materialize,
    ensure_min_parallelism,
    session_defaults,
)
from hopyard.sources import folders
from hopyard.sources.snapshot_table import SnapshotTable
from hopyard.sources.tables import create_file_stream_reader

_MANIFEST_FILE = "manifest.json"
_PAGE_FILE_PATTERN = r"/run_date=([^/]+)/page=(-?[0-9]+)/[^/]+\z"
# Manifests are stored one level above the page files, which rules out partition discovery.
_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}
_CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}


def page_folder(page: Column) -> Column:
    """Format a page number as its partition value, zero-padded to at least four digits."""
    return format_string("%04d", page)


def malformed_page_error() -> Column:
    """Return an expression that fails the job, reporting the row's ``run_date`` and ``page``."""
    return raise_error(
        format_string("Malformed page %d of run_date=%s", "page", "run_date")
    )


def parse_pages(
    pages_df: DataFrame, schema: StructType = RECORD_SCHEMA, strict: bool = False
) -> DataFrame:
    """Parse pages into one row per record: ``run_date``, ``page``, the fields and ``corrupt``.

    A page that is neither a JSON object nor an array of objects yields one row of nulls flagged
    ``corrupt``, or fails the job if ``strict``. Pages with a malformed ``run_date`` are skipped.
    """
    fallback = malformed_page_error() if strict else array(lit(None).cast(schema))
    records = coalesce(parse_objects(col("body"), schema), fallback)
    fields = restore_number_fields("record", schema)
    return (
        pages_df.filter(matches_date_pattern(col("run_date")))
        .withColumn("body", keep_number_text(col("body")))
        .select("run_date", "page", explode(records).alias("record"))
        .select("run_date", "page", *fields, col("record").isNull().alias("corrupt"))
    )


def _pages_to_files(pages_df: DataFrame) -> DataFrame:
    return ensure_min_parallelism(
        pages_df.select("body", "run_date", page_folder(col("page")).alias("page"))
    )


def _files_to_pages(files_df: DataFrame) -> DataFrame:
    """Filter to page files and extract ``run_date`` and ``page`` from their paths."""
    path = col("_metadata.file_path")
    return files_df.filter(path.rlike(_PAGE_FILE_PATTERN)).select(
        regexp_extract(path, _PAGE_FILE_PATTERN, 1).alias("run_date"),
        regexp_extract(path, _PAGE_FILE_PATTERN, 2).try_cast("long").alias("page"),
        col("value").alias("body"),
    )


def _deduplicate_field_names(data_type: DataType) -> DataType:
    """Recursively append underscores to field names that collide case-insensitively.

    The lowercase variant keeps its original name.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    name_map, seen = {}, set()
    for name in sorted(data_type.names, reverse=True):
        name_map[name] = name
        while name_map[name].lower() in seen:
            name_map[name] += "_"
        seen.add(name_map[name].lower())
    return StructType(
        [
            StructField(name_map[f.name], _deduplicate_field_names(f.dataType))
            for f in data_type
        ]
    )


@dataclass(frozen=True)
class Bronze:
    """Reader and writer for a dataset's Bronze layer."""

    path: str

    @property
    def _files(self) -> SnapshotTable:
        # Each page is its own partition, so rebalancing would not reduce the number of files.
        partition_keys = ("run_date", "page")
        return SnapshotTable(
            self.path,
            build_schema(PAGE_SCHEMA.names),
            partition_keys,
            "text",
            rebalance=False,
        )

    def dates(self, spark: SparkSession) -> list[str]:
        """List the ingested dates, oldest first."""
        return self._files.dates(spark)

    def latest_date(self, spark: SparkSession) -> str:
        """Return the latest ingested date, or raise an error if there is none."""
        return self._files.latest_date(spark)

    def write_pages(self, pages_df: DataFrame) -> None:
        """Write pages, overwriting any existing ones with the same date and page number."""
        self._files.overwrite_partitions(_pages_to_files(pages_df))

    def replace_dates(self, pages_df: DataFrame, dates: Collection[str]) -> None:
        """Replace the entire partitions for ``dates``, including manifests, with these pages."""
        self._files.replace_dates(_pages_to_files(pages_df), dates)

    def write_manifest(self, spark: SparkSession, totals: Mapping[str, object]) -> None:
        """Write the manifest that marks a date as fully ingested and records its totals."""
        manifest = {field: totals[field] for field in MANIFEST_SCHEMA.names}
        folders.write_text(
            spark, self._manifest_of(manifest["run_date"]), json.dumps(manifest)
        )

    def read_manifests(self, spark: SparkSession) -> DataFrame:
        """Read the manifests, returning one row per date that has one."""
        paths = map(self._manifest_of, self.dates(spark))
        if existing_paths := [path for path in paths if folders.exists(spark, path)]:
            return spark.read.json(existing_paths, MANIFEST_SCHEMA, multiLine=True)
        return create_local_df(spark, [], MANIFEST_SCHEMA)

    def read_pages(self, spark: SparkSession, dates: Dates = ALL_DATES) -> DataFrame:
        """Read the selected dates as one row per page file: ``run_date``, ``page`` and ``body``."""
        paths = [self._files.folder_of(date) for date in dates.among(self.dates(spark))]
        if not paths:
            return create_local_df(spark, [], PAGE_SCHEMA)
        with folders.batched_listing(spark):
            return _files_to_pages(spark.read.text(paths, **_WHOLE_FILE_OPTIONS))

    def stream_pages(
        self, spark: SparkSession, pages_per_batch: int = 500_000
    ) -> DataFrame:
        """Stream pages as they are written. A page overwritten by a rerun is emitted again."""
        reader = create_file_stream_reader(spark).options(
            maxFilesPerTrigger=pages_per_batch, ignoreMissingFiles=True
        )
        return _files_to_pages(reader.text(self.path, **_WHOLE_FILE_OPTIONS))

    def read_records(
        self, spark: SparkSession, dates: Dates = ALL_DATES, strict: bool = False
    ) -> DataFrame:
        """Read the selected dates' records as raw strings; see :func:`parse_pages`."""
        return parse_pages(self.read_pages(spark, dates), strict=strict)

    def read_inferred(self, spark: SparkSession, date: DateLike) -> DataFrame:
        """Read all fields of one date's records, using an extra pass to infer the schema.

        When field names differ only in case, all but one get underscores appended.
        """
        partition_path = self._files.folder_of(date)
        if not folders.list_names(spark, partition_path, "page="):
            return spark.range(0).select()
        with folders.batched_listing(spark), session_defaults(
            spark, _CASE_SENSITIVE_SETTINGS
        ):
            records_df = spark.read.json(
                f"{partition_path}/page=*", multiLine=True, recursiveFileLookup=True
            )
            deduped_schema = _deduplicate_field_names(records_df.schema)
            if deduped_schema == records_df.schema:
                return records_df
            # Materialize now: these files can only be scanned while the session is case-sensitive.
            renamed_df = records_df.select(
                struct("*").cast(deduped_schema).alias("record")
            )
            return materialize(renamed_df.select("record.*"), "inferred")

    def _manifest_of(self, date: DateLike) -> str:
        return f"{self._files.folder_of(date)}/{_MANIFEST_FILE}"
