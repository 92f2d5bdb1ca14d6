"""Data quality checks and profiling queries over a folder of extracts.

The ``*_SQL`` constants are the DuckDB reference queries that tests compare Spark results against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopyard.operators.cleaning import COUNTING_RULES
from hopyard.operators.queries import TRIMMED_RECORDS_SQL, gold_history
from hopyard.operators.snapshots import get_distinct_dates
from hopyard.plans.ingest import ingest
from hopyard.operators.snapshots import get_distinct_dates
from hopyard.plans.queries import (
    SILVER_FROM_RECORDS_SQL,
    STORED_MANIFESTS_SQL,
    STORED_PAGES_SQL,
)
from hopyard.plans.silver import silver_rows
from hopyard.quality import gold, pages, records, silver
from hopyard.session import new_scratch_path
from hopyard.sources.lake import Lake
from hopyard.sources.queries import LANDED_PAGES_SQL, recorded_source
from hopyard.sources.tables import read_table

_VALID_PAGES_SQL = f"""
SELECT run_date, page, document -> '$[*]' AS elements
FROM (SELECT *, try_cast(body AS JSON) AS document FROM ({LANDED_PAGES_SQL}))
WHERE json_type(document) = 'ARRAY' AND json_type(document, '$[*]') <@ ['OBJECT']
"""


def bronze_page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each Bronze page and write malformed pages to a quarantine table."""
    quarantine = pages.quarantine_table(new_scratch_path(spark, "quarantine"))
    return pages.validate_pages(read_table(spark, folder, "bronze_pages"), quarantine)


PAGE_VALIDATION_SQL = f"""
SELECT run_date, page,
       CASE WHEN run_date NOT IN (SELECT run_date FROM ({LANDED_PAGES_SQL})) THEN 'stray_folder'
            WHEN elements IS NULL THEN 'malformed' ELSE 'ok' END AS verdict,
       len(elements) AS records,
       len(list_filter(elements, lambda record: NOT json_keys(record)
           @> ['id', 'name', 'country', 'state', 'latitude', 'longitude'])) AS incomplete_records
FROM bronze_pages LEFT JOIN ({_VALID_PAGES_SQL}) USING (run_date, page)
"""


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run date's fields and JSON types with those of the previous run date."""
    return pages.schema_drift(read_table(spark, folder, "bronze_pages"))


SCHEMA_DRIFT_SQL = f"""
WITH sound AS ({_VALID_PAGES_SQL}),
members AS (
    SELECT run_date, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM (SELECT run_date, unnest(elements) AS record FROM sound)),
counts AS (
    SELECT run_date, field, count(*) AS n,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
                ELSE 'number' END AS json_type
    FROM members GROUP BY ALL)
SELECT run_date, field, json_type, coalesce(n, 0) AS records,
       lag(coalesce(n, 0)) OVER (PARTITION BY field, json_type ORDER BY run_date)
           AS previous_records
FROM (SELECT DISTINCT field, json_type, unnest((SELECT list(run_date) FROM sound)) AS run_date
      FROM counts)
LEFT JOIN counts USING (run_date, field, json_type)
QUALIFY records > 0 OR previous_records > 0
"""


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all recorded runs, then reconcile each date's manifest with its stored pages."""
    bronze = Lake.scratch(spark).bronze
    runs = ingest(spark, recorded_source(spark, folder), bronze)
    return pages.audit_manifests(spark, bronze, get_distinct_dates(runs, "run_date"))


MANIFEST_AUDIT_SQL = f"""
WITH stored AS (
    SELECT run_date, count(records) AS stored_pages,
           coalesce(sum(records), 0)::BIGINT AS stored_records
    FROM (SELECT DISTINCT run_date FROM source_responses)
    LEFT JOIN ({STORED_PAGES_SQL}) USING (run_date)
    GROUP BY ALL)
SELECT run_date, pages AS manifest_pages, records AS manifest_records, stored_pages, stored_records,
       CASE WHEN pages IS NULL THEN 'no_manifest'
            WHEN (pages, records) = (stored_pages, stored_records) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM stored LEFT JOIN ({STORED_MANIFESTS_SQL}) USING (run_date)
"""


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze, Silver and Gold row counts for each run date."""
    return records.stage_row_counts(read_table(spark, folder, "bronze_records"))


STAGE_ROW_COUNTS_SQL = f"""
SELECT run_date, pages, bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped_rows,
       silver_partitions, gold_rows, silver_rows AS gold_total
FROM (SELECT run_date, count(DISTINCT page) AS pages, count(*) AS bronze_rows
      FROM bronze_records GROUP BY ALL)
JOIN (SELECT ingestion_date AS run_date, count(*) AS silver_rows,
             count(DISTINCT [country, state]) AS silver_partitions,
             count(DISTINCT [country, state, brewery_type]) AS gold_rows
      FROM ({SILVER_FROM_RECORDS_SQL}) GROUP BY ALL) USING (run_date)
"""


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each calendar date is loaded in Silver, pending in Bronze or missing."""
    return records.snapshot_coverage(
        read_table(spark, folder, "bronze_records"),
        read_table(spark, folder, "silver_snapshots"),
    )


SNAPSHOT_COVERAGE_SQL = """
WITH days AS (
    SELECT strftime(unnest(generate_series(DATE '2024-01-01', max(day)::DATE, INTERVAL 1 DAY)),
                    '%Y-%m-%d') AS calendar_date
    FROM (SELECT run_date AS day FROM bronze_records
          UNION SELECT ingestion_date FROM silver_snapshots)),
counted AS (
    SELECT calendar_date,
           (SELECT count(*) FROM bronze_records WHERE run_date = calendar_date) AS bronze_rows,
           (SELECT count(*) FROM silver_snapshots WHERE ingestion_date = calendar_date)
               AS silver_rows
    FROM days)
SELECT *, CASE WHEN silver_rows > 0 THEN 'loaded' WHEN bronze_rows > 0 THEN 'pending'
               ELSE 'missing' END AS status,
       max(calendar_date) FILTER (silver_rows > 0) OVER (ORDER BY calendar_date) AS served_date
FROM counted
"""


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw field per run date."""
    return records.column_profile(read_table(spark, folder, "bronze_records"))


COLUMN_PROFILE_SQL = """
SELECT run_date, field, count(*) AS records,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_values,
       count(*) FILTER (regexp_matches(value, '[^ ]') AND (value LIKE ' %' OR value LIKE '% '))
           AS padded_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM bronze_records UNPIVOT INCLUDE NULLS (value FOR field IN (* EXCLUDE (run_date, page, pos)))
GROUP BY ALL
"""


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate ids within each run date and how their records differ."""
    return records.dedup_audit(read_table(spark, folder, "bronze_records"))


DEDUP_AUDIT_SQL = f"""
WITH tidy AS (
    SELECT * REPLACE (trim(latitude, ' ') AS latitude, trim(longitude, ' ') AS longitude,
                      coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state)
    FROM ({TRIMMED_RECORDS_SQL})),
ranked AS (
    SELECT *, list_value(*COLUMNS(* EXCLUDE (run_date, page, pos))) AS variant,
           rank() OVER (PARTITION BY run_date, id
                        ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST) AS place
    FROM tidy)
SELECT run_date, id, count(*) AS records, count(DISTINCT page) AS pages,
       count(DISTINCT variant) AS variants, count(DISTINCT [country, state]) AS locations,
       max(updated_at) AS newest_updated_at,
       count(DISTINCT variant) FILTER (place = 1) AS tied_variants
FROM ranked GROUP BY ALL HAVING records > 1
"""


def snapshot_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag dates on which a country's Bronze record count deviates sharply from its baseline."""
    return records.volume_anomalies(read_table(spark, folder, "bronze_records"))


VOLUME_ANOMALIES_SQL = """
WITH counts AS (
    SELECT run_date, coalesce(trim(country, ' '), 'Unknown') AS country, count(*) AS n
    FROM bronze_records GROUP BY ALL),
complete AS (
    SELECT run_date, country, coalesce(n, 0) AS records
    FROM (SELECT DISTINCT country, unnest((SELECT list(run_date) FROM counts)) AS run_date
          FROM counts)
    LEFT JOIN counts USING (run_date, country))
SELECT *, coalesce(abs(records - baseline) > baseline / 2, false) AS anomalous
FROM (SELECT *, median(records) OVER (PARTITION BY country ORDER BY run_date
                                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline
      FROM complete)
"""


def silver_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count Silver violations per date and check, and write failing rows to a review table."""
    review_sink = silver.review_table(new_scratch_path(spark, "review"))
    return silver.check_silver(
        read_table(spark, folder, "silver_snapshots"), review_sink
    )


QUALITY_CHECKS_SQL = """
WITH judged AS (
    SELECT ingestion_date,
           coalesce(id, '') = '' AS missing_id,
           coalesce(name, '') = '' AS missing_name,
           coalesce(brewery_type, '') = '' AS missing_type,
           count(id) OVER (PARTITION BY ingestion_date, id) > 1 AS repeated_id,
           (country <> 'Unknown' AND state <> 'Unknown') IS NOT TRUE AS unknown_location,
           latitude IS NULL OR longitude IS NULL AS missing_coordinates,
           NOT missing_coordinates AND (abs(latitude) > 90 OR abs(longitude) > 180
                                        OR (latitude = 0 AND longitude = 0)) AS bad_coordinates
    FROM silver_snapshots)
SELECT ingestion_date, check_name, count(*) FILTER (violated) AS violations, count(*) AS row_count,
       violations / row_count AS violation_rate
FROM judged UNPIVOT (violated FOR check_name IN (* EXCLUDE (ingestion_date)))
GROUP BY ingestion_date, check_name
"""


def location_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find states that are split across partitions by inconsistent spelling."""
    return silver.spelling_variants(read_table(spark, folder, "silver_snapshots"))


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report Gold discrepancies after loading Bronze dates into Silver without refreshing Gold."""
    bronze_records = read_table(spark, folder, "bronze_records")
    is_reloaded = col("ingestion_date").isin(
        get_distinct_dates(bronze_records, "run_date")
    )
    unchanged_silver = read_table(spark, folder, "silver_snapshots").filter(
        ~is_reloaded
    )
    current_silver = unchanged_silver.unionByName(
        silver_rows(bronze_records, COUNTING_RULES), allowMissingColumns=True
    )
    return gold.reconcile_gold(gold_history(spark, folder), current_silver)


GOLD_RECONCILIATION_SQL = f"""
SELECT ingestion_date, country, state, brewery_type, count(*) FILTER (stored) AS stored_count,
       count(*) FILTER (NOT stored) AS silver_count,
       CASE WHEN ingestion_date NOT IN (SELECT ingestion_date FROM silver_snapshots)
                THEN 'date_not_counted'
            WHEN stored_count = 0 THEN 'group_missing'
            WHEN silver_count = 0 THEN 'group_stale' ELSE 'count_differs' END AS finding
FROM (SELECT *, true AS stored FROM silver_snapshots
      WHERE ingestion_date IN (SELECT run_date FROM bronze_records)
      UNION ALL
      SELECT *, false FROM ({SILVER_FROM_RECORDS_SQL}))
GROUP BY ingestion_date, country, state, brewery_type HAVING stored_count <> silver_count
"""
