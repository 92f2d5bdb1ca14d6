"""Queries that run the readers and writers on a directory of extracts, using a scratch lake.

Each query is paired with equivalent DuckDB SQL, which the tests use as the reference result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hopyard.functions.json import array_length
from hopyard.operators.counting import compute_gold_counts
from hopyard.operators.snapshots import Dates
from hopyard.schemas import RECORD_FIELDS
from hopyard.session import new_scratch_path
from hopyard.sources.catalog import publish_table
from hopyard.sources.exports import export_query
from hopyard.sources.lake import Lake, scan_range
from hopyard.sources.paged import RecordedSource, read_records, summarise_runs
from hopyard.sources.snapshot_table import SnapshotTable
from hopyard.sources.tables import read_table

_RECORD_COLUMNS = ", ".join(
    f"record ->> '{field}' AS {field}" for field in RECORD_FIELDS
)


def recorded_source(spark: SparkSession, folder: str) -> RecordedSource:
    """Return a source that replays recorded responses in place of the live endpoint."""
    return RecordedSource(read_table(spark, folder, "source_responses"))


def build_bronze_lake(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake and write the extracted pages to Bronze."""
    lake = Lake.scratch(spark)
    lake.bronze.write_pages(read_table(spark, folder, "bronze_pages"))
    return lake


def build_silver_lake(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake and write the extracted snapshots as Silver partitions."""
    lake = Lake.scratch(spark)
    lake.silver.overwrite_partitions(read_table(spark, folder, "silver_snapshots"))
    return lake


def publish_scratch_table(spark: SparkSession, table: SnapshotTable, layer: str) -> str:
    """Publish a table in a new database, leaving existing ones untouched, and return its name."""
    table_name = f"{layer}_{uuid.uuid4().hex}.{table.path.rpartition('/')[2]}"
    publish_table(
        spark, table, table_name, database_location=new_scratch_path(spark, "database")
    )
    return table_name


ACCEPTED_PAGES_SQL = """
SELECT run_date, attempt, page, try_cast(body AS JSON) AS document,
       json_array_length(document)::BIGINT AS records
FROM source_responses
WHERE http_status = 200 AND page >= 1 AND records > 0
QUALIFY page = row_number() OVER (PARTITION BY run_date, attempt ORDER BY page)
"""

RUNS_SQL = f"""
SELECT run_date, attempt, pages, records, NOT EXISTS (
    FROM source_responses stop
    WHERE (stop.run_date, stop.attempt, stop.page) = (run.run_date, run.attempt, run.pages + 1)
      AND (http_status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY') IS NOT TRUE) AS ok
FROM (
    SELECT run_date, attempt, count(page) AS pages, coalesce(sum(records), 0)::BIGINT AS records
    FROM (SELECT DISTINCT run_date, attempt FROM source_responses)
    LEFT JOIN ({ACCEPTED_PAGES_SQL}) USING (run_date, attempt)
    GROUP BY ALL) run
"""


def source_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recorded run's totals and failed page, without writing to Bronze."""
    return summarise_runs(read_table(spark, folder, "source_responses"))


RUN_SUMMARIES_SQL = f"""
SELECT run_date, attempt, ok, pages, records, if(ok, NULL, pages + 1) AS failed_page
FROM ({RUNS_SQL})
"""


def paged_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source records of each successful run, without writing to Bronze."""
    return read_records(spark, recorded_source(spark, folder))


SOURCE_RECORDS_SQL = f"""
SELECT run_date, attempt, page, pos, {_RECORD_COLUMNS}
FROM (
    SELECT run_date, attempt, page, unnest(range(taken.records)) AS pos,
           unnest(document -> '$[*]') AS record
    FROM ({ACCEPTED_PAGES_SQL}) taken JOIN ({RUNS_SQL}) USING (run_date, attempt)
    WHERE ok)
"""


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through Bronze, stripping each file's trailing newline."""
    pages_df = build_bronze_lake(spark, folder).bronze.read_pages(spark)
    return pages_df.withColumn("body", expr("left(body, length(body) - 1)"))


LANDED_PAGES_SQL = r"""
SELECT * FROM bronze_pages WHERE regexp_full_match(run_date, '\d{4}-\d{2}-\d{2}')
"""


def latest_bronze_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return record counts per page for the latest Bronze date, found by listing partitions."""
    bronze = build_bronze_lake(spark, folder).bronze
    pages_df = bronze.read_pages(spark, Dates([bronze.latest_date(spark)]))
    return pages_df.select(
        "run_date", "page", array_length(col("body")).alias("records")
    )


LATEST_PAGE_SIZES_SQL = f"""
SELECT run_date, page,
       if(json_type(document) = 'ARRAY', json_array_length(document)::BIGINT, NULL) AS records
FROM (SELECT *, try_cast(body AS JSON) AS document FROM ({LANDED_PAGES_SQL}))
QUALIFY run_date = max(run_date) OVER ()
"""


def bronze_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw Bronze records for all dates. A malformed file yields one row flagged ``corrupt``."""
    return build_bronze_lake(spark, folder).bronze.read_records(spark)


LANDED_RECORDS_SQL = f"""
SELECT run_date, page, {_RECORD_COLUMNS}, record IS NULL AS corrupt
FROM (
    SELECT run_date, page, unnest(CASE
        WHEN json_type(document) = 'OBJECT' THEN [document]
        WHEN json_type(document) = 'ARRAY' AND json_type(document, '$[*]') <@ ['OBJECT']
            THEN document -> '$[*]'
        ELSE [NULL::JSON] END) AS record
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM ({LANDED_PAGES_SQL})))
"""


def bronze_inferred_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest Bronze date with an inferred schema, including any unknown fields."""
    bronze = build_bronze_lake(spark, folder).bronze
    return bronze.read_inferred(spark, bronze.latest_date(spark))


def stored_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the snapshots through the partitioned Silver table."""
    return build_silver_lake(spark, folder).silver.read(spark)


ALL_SILVER_SQL = "SELECT * FROM silver_snapshots"


def latest_silver_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Find the latest Silver date by listing partitions, and read only that partition."""
    silver = build_silver_lake(spark, folder).silver
    return silver.read(spark, Dates([silver.latest_date(spark)]))


LATEST_SILVER_SQL = """
SELECT * FROM silver_snapshots QUALIFY ingestion_date = max(ingestion_date) OVER ()
"""


def silver_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register Silver as an external table and read it through the catalog."""
    silver = build_silver_lake(spark, folder).silver
    return spark.table(publish_scratch_table(spark, silver, "silver"))


def gold_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register Gold as an external table and read it through the catalog."""
    gold = Lake.scratch(spark).gold
    gold.overwrite_partitions(
        compute_gold_counts(read_table(spark, folder, "silver_snapshots"))
    )
    return spark.table(publish_scratch_table(spark, gold, "gold"))


ALL_GOLD_SQL = """
SELECT brewery_type, count(*) AS breweries_count, ingestion_date, country, state
FROM silver_snapshots GROUP BY ALL
"""


def silver_date_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the California and Texas partitions from ``FIRST_SERVED_DATE`` through 2025-08-15."""
    silver = build_silver_lake(spark, folder).silver
    return scan_range(
        spark,
        silver,
        last="2025-08-15",
        country="United States",
        states=["California", "Texas"],
    )


STATES_IN_DATE_RANGE_SQL = """
SELECT * FROM silver_snapshots
WHERE ingestion_date BETWEEN '2024-01-01' AND '2025-08-15'
  AND country = 'United States' AND state IN ('California', 'Texas')
"""


def query_result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one Silver date to CSV with a SQL query and read it back."""
    export = export_query(
        spark,
        "SELECT * FROM {silver} WHERE ingestion_date = :date",
        new_scratch_path(spark, "results"),
        {"date": "2025-08-16"},
        silver=read_table(spark, folder, "silver_snapshots"),
    )
    return export.read(spark)


ONE_SILVER_DATE_SQL = (
    "SELECT * FROM silver_snapshots WHERE ingestion_date = '2025-08-16'"
)
