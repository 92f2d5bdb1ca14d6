"""Batch jobs over a folder of extracts. Each populates a scratch lake and returns what it stored.

Each query is paired with equivalent DuckDB SQL, which the tests use as the reference result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hopyard.operators.queries import cleaned_sql, gold_sql
from hopyard.plans.gate import held_snapshots_table, publish_if_complete
from hopyard.plans.gold import backfill_gold, build_gold
from hopyard.plans.ingest import ingest, build_page_inventory
from hopyard.plans.refresh import refresh, reload_dates
from hopyard.plans.retention import expire_snapshots
from hopyard.plans.silver import backfill_silver, build_silver, load_silver
from hopyard.session import new_scratch_path
from hopyard.sources.lake import Lake
from hopyard.sources.paged import RUN_KEYS, RecordedSource
from hopyard.sources.queries import (
    LANDED_PAGES_SQL,
    LANDED_RECORDS_SQL,
    LATEST_SILVER_SQL,
    ACCEPTED_PAGES_SQL,
    RUNS_SQL,
    SOURCE_RECORDS_SQL,
    build_bronze_lake,
    build_silver_lake,
    recorded_source,
)
from hopyard.sources.tables import read_table


def silver_sql(relation: str) -> str:
    """Return DuckDB SQL that transforms a relation of raw records into Silver rows."""
    return f"""
    SELECT * EXCLUDE (run_date, country, state), run_date AS ingestion_date,
           nullif(country, '') AS country, nullif(state, '') AS state
    FROM ({cleaned_sql(relation)})
    """


def build_ingested_lake(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake and ingest every recorded run into it."""
    lake = Lake.scratch(spark)
    ingest(spark, recorded_source(spark, folder), lake.bronze)
    return lake


def ingest_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages and manifests of every recorded run to Bronze and return per-run totals."""
    return ingest(spark, recorded_source(spark, folder), Lake.scratch(spark).bronze)


RUN_TOTALS_SQL = f"""
SELECT run_date, attempt, ok, 200::BIGINT AS per_page, pages, records FROM ({RUNS_SQL})
"""


def stored_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all runs and return the Bronze manifests, one per date's last successful run."""
    return build_ingested_lake(spark, folder).bronze.read_manifests(spark)


STORED_MANIFESTS_SQL = f"""
SELECT run_date, per_page, pages, records FROM ({RUN_TOTALS_SQL})
WHERE ok QUALIFY attempt = max(attempt) OVER (PARTITION BY run_date)
"""


def ingest_same_day_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze page inventory after reruns have overwritten some pages in place."""
    return build_page_inventory(
        build_ingested_lake(spark, folder).bronze.read_pages(spark)
    )


STORED_PAGES_SQL = f"""
SELECT run_date, printf('%04d', page) AS page_folder, records,
       document ->> '$[0].id' AS first_id, document ->> '$[#-1].id' AS last_id
FROM ({ACCEPTED_PAGES_SQL}) QUALIFY attempt = max(attempt) OVER (PARTITION BY run_date, page)
"""


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver snapshot that the daily job builds from the latest Bronze date."""
    lake = build_bronze_lake(spark, folder)
    build_silver(spark, lake)
    return lake.silver.read(spark)


SILVER_FROM_LATEST_PAGES_SQL = f"""
SELECT * FROM ({silver_sql(f"({LANDED_RECORDS_SQL})")})
WHERE ingestion_date = (SELECT max(run_date) FROM ({LANDED_PAGES_SQL}))
"""


def bronze_to_silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver after backfilling every Bronze date in one job."""
    silver_table = Lake.scratch(spark).silver
    backfill_silver(read_table(spark, folder, "bronze_records"), silver_table)
    return silver_table.read(spark)


SILVER_FROM_RECORDS_SQL = silver_sql("bronze_records")


def silver_rerun_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing Silver table after a rerun overwrites only partitions it has rows for."""
    silver_table = build_silver_lake(spark, folder).silver
    load_silver(read_table(spark, folder, "bronze_records"), silver_table)
    return silver_table.read(spark)


SILVER_AFTER_PARTITION_RERUN_SQL = f"""
WITH loaded AS ({SILVER_FROM_RECORDS_SQL})
FROM loaded
UNION ALL
FROM silver_snapshots kept WHERE NOT EXISTS (
    FROM loaded
    WHERE loaded.ingestion_date = kept.ingestion_date
      AND loaded.country IS NOT DISTINCT FROM kept.country
      AND loaded.state IS NOT DISTINCT FROM kept.state)
"""


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Gold counts that the daily job builds from the latest Silver date."""
    lake = build_silver_lake(spark, folder)
    build_gold(spark, lake)
    return lake.gold.read(spark)


LATEST_GOLD_SQL = gold_sql(f"({LATEST_SILVER_SQL})")


def silver_to_gold_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold after aggregating the full Silver history in one job."""
    gold_table = Lake.scratch(spark).gold
    backfill_gold(read_table(spark, folder, "silver_snapshots"), gold_table)
    return gold_table.read(spark)


GOLD_FROM_SNAPSHOTS_SQL = gold_sql("silver_snapshots")


def rerun_replace_whole_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing Gold table after fully overwriting each Bronze date (one is a rerun)."""
    lake = build_silver_lake(spark, folder)
    backfill_gold(read_table(spark, folder, "silver_snapshots"), lake.gold)
    reload_dates(read_table(spark, folder, "bronze_records"), lake)
    return lake.gold.read(spark)


GOLD_AFTER_WHOLE_DATE_RERUN_SQL = gold_sql(f"""(
    FROM ({SILVER_FROM_RECORDS_SQL})
    UNION ALL
    FROM silver_snapshots WHERE ingestion_date NOT IN (SELECT run_date FROM bronze_records))
""")


def refresh_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold after processing the most recent recorded run through all three layers."""
    responses = read_table(spark, folder, "source_responses")
    date, attempt = responses.agg(F.max(struct(*RUN_KEYS))).first()[0] or (None, None)
    last_run = responses.filter((col("run_date") == date) & (col("attempt") == attempt))
    lake = Lake.scratch(spark)
    refresh(spark, RecordedSource(last_run), lake)
    return lake.gold.read(spark)


_LAST_RUN_RECORDS_SQL = f"""(
    FROM ({SOURCE_RECORDS_SQL})
    WHERE (run_date, attempt) = (SELECT max((run_date, attempt)) FROM source_responses))
"""
GOLD_FROM_LAST_RUN_SQL = gold_sql(f"({silver_sql(_LAST_RUN_RECORDS_SQL)})")


def refresh_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every date, retrying after a failed fetch, and return each run's outcome."""
    return refresh(spark, recorded_source(spark, folder), Lake.scratch(spark))


REFRESH_OUTCOMES_SQL = f"""
WITH runs AS ({RUNS_SQL}),
ids AS (
    SELECT run_date, attempt, count(DISTINCT [trim(id, ' ')]) AS ids
    FROM ({SOURCE_RECORDS_SQL}) GROUP BY ALL)
SELECT run_date, attempt,
       CASE WHEN NOT ok THEN 'failed' WHEN pages = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
       pages, records, coalesce(ids, 0) AS silver_rows, coalesce(ids, 0) AS gold_total
FROM runs LEFT JOIN ids USING (run_date, attempt)
WHERE NOT EXISTS (
    FROM runs earlier
    WHERE earlier.run_date = runs.run_date AND earlier.attempt < runs.attempt AND earlier.ok)
"""


def gated_snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sufficiently complete dates to existing Silver and Gold and return the decisions."""
    lake = build_silver_lake(spark, folder)
    backfill_gold(read_table(spark, folder, "silver_snapshots"), lake.gold)
    held_table = held_snapshots_table(new_scratch_path(spark, "held"))
    return publish_if_complete(
        read_table(spark, folder, "bronze_records"), lake, held_table
    )


PUBLISH_DECISIONS_SQL = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT ingestion_date AS day, false AS landed, id FROM silver_snapshots
    UNION ALL
    SELECT DISTINCT run_date, true, trim(id, ' ') FROM bronze_records),
runs AS (
    SELECT day AS run_date, count(*) AS candidate_rows, row_number() OVER (ORDER BY day) AS turn,
           (SELECT max(ingestion_date) FROM silver_snapshots WHERE ingestion_date <= day) AS stored
    FROM ids WHERE landed GROUP BY day),
losses AS (
    SELECT run_date, base.day, base.landed, count(*) AS baseline_ids,
           count(*) FILTER (kept.day IS NULL) AS lost_ids
    FROM runs JOIN ids base ON base.day <= run_date
    LEFT JOIN ids kept
        ON kept.landed AND kept.day = run_date AND kept.id IS NOT DISTINCT FROM base.id
    GROUP BY ALL),
verdicts(turn, baseline_date, baseline_ids, lost_ids, last_published) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, ''
    UNION ALL
    SELECT runs.turn, losses.day, coalesce(losses.baseline_ids, 0), coalesce(losses.lost_ids, 0),
           if(5 * losses.lost_ids > losses.baseline_ids, last_published, runs.run_date)
    FROM verdicts JOIN runs ON runs.turn = verdicts.turn + 1
    LEFT JOIN losses ON losses.run_date = runs.run_date
        AND losses.day = greatest(stored, last_published)
        AND losses.landed = (losses.day = last_published))
SELECT run_date, candidate_rows, baseline_date, baseline_ids, lost_ids,
       last_published = run_date AS published,
       if(last_published = run_date, candidate_rows, coalesce(old_rows, 0)) AS silver_rows,
       silver_rows AS gold_total
FROM runs JOIN verdicts USING (turn)
LEFT JOIN (SELECT ingestion_date AS run_date, count(*) AS old_rows
           FROM silver_snapshots GROUP BY ALL) USING (run_date)
"""


def snapshot_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver and Gold totals after retention. Gold starts with only the latest date."""
    lake = build_silver_lake(spark, folder)
    if lake.silver.dates(spark):
        build_gold(spark, lake)
    return expire_snapshots(spark, lake)


RETAINED_PARTITIONS_SQL = """
WITH sizes AS (
    SELECT ingestion_date, country, state, count(*) AS stored FROM silver_snapshots GROUP BY ALL),
judged AS (
    SELECT *, max(ingestion_date::DATE) OVER () - ingestion_date::DATE AS age,
           ingestion_date = max(ingestion_date) OVER (PARTITION BY ingestion_date[:7]) AS ends_month
    FROM sizes)
SELECT ingestion_date, country, state,
       CASE WHEN age < 7 THEN 'recent'
            WHEN ends_month AND ingestion_date >= '2024-01-01' THEN 'monthly'
            ELSE 'expired' END AS verdict,
       if(verdict = 'expired', 0, stored) AS silver_rows,
       if(verdict = 'expired' OR age = 0, stored, 0) AS gold_total
FROM judged
"""
