"""History queries that run on a folder of extracts.

The accompanying DuckDB SQL is the reference implementation that tests compare results against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopyard.history import changes
from hopyard.history.directory import CurrentDirectory
from hopyard.history.renames import write_restatement
from hopyard.history.versions import write_version_history
from hopyard.schemas import ATTRIBUTE_COLUMNS
from hopyard.session import new_scratch_path
from hopyard.sources.tables import read_table

LISTINGS_SQL = """
SELECT * FROM silver_snapshots WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingestion_date, id ORDER BY country, state) = 1
"""

LATEST_LISTINGS_SQL = f"""
FROM ({LISTINGS_SQL}) WHERE ingestion_date = (SELECT max(ingestion_date) FROM silver_snapshots)
"""

_ATTRIBUTES_SQL = ", ".join(ATTRIBUTE_COLUMNS)
_HISTORY_CTE = f"""
WITH snapshots AS (
    SELECT ingestion_date, row_number() OVER dates AS n,
           lag(ingestion_date) OVER dates AS previous_date,
           lead(ingestion_date) OVER dates AS next_date
    FROM (SELECT DISTINCT ingestion_date FROM silver_snapshots)
    WINDOW dates AS (ORDER BY ingestion_date)),
listed AS (
    SELECT id, n, struct_pack({_ATTRIBUTES_SQL}) AS details
    FROM ({LISTINGS_SQL}) JOIN snapshots USING (ingestion_date)),
steps AS (
    FROM (SELECT id, n + 1 AS n, details AS earlier FROM listed)
    FULL JOIN (SELECT id, n, details AS later FROM listed) USING (id, n)
    JOIN snapshots USING (n)
    WHERE previous_date IS NOT NULL)
"""


def _read_silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_snapshots")


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the breweries added, removed or changed in each snapshot."""
    return changes.change_feed(_read_silver(spark, folder))


_CHANGED_ATTRIBUTES_SQL = ", ".join(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
    for name in ATTRIBUTE_COLUMNS
)
CHANGE_FEED_SQL = f"""{_HISTORY_CTE}
SELECT ingestion_date, previous_date, id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', concat_ws(',', {_CHANGED_ATTRIBUTES_SQL}), NULL) AS changed_columns
FROM steps WHERE earlier IS DISTINCT FROM later
"""


def brewery_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 table of brewery versions and their validity periods."""
    return write_version_history(
        _read_silver(spark, folder), new_scratch_path(spark, "versions")
    )


VERSION_HISTORY_SQL = f"""{_HISTORY_CTE},
stretches AS (
    SELECT id, details, min(n) AS first_n, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY id, details ORDER BY n) AS gap FROM listed)
    GROUP BY id, details, gap)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY first_n)::INT AS version_no,
       opening.ingestion_date AS valid_from, closing.next_date AS valid_to, details.*
FROM stretches
JOIN snapshots opening ON opening.n = first_n
JOIN snapshots closing ON closing.n = last_n
"""


def current_directory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all snapshots into the persisted directory one at a time and return the result."""
    directory = CurrentDirectory(new_scratch_path(spark, "directory"))
    directory.catch_up(_read_silver(spark, folder))
    return directory.read(spark)


CURRENT_DIRECTORY_SQL = f"""
SELECT id, {_ATTRIBUTES_SQL}, min(ingestion_date) OVER brewery AS first_seen,
       ingestion_date AS last_seen, count(*) OVER brewery AS snapshots_seen,
       ingestion_date = (SELECT max(ingestion_date) FROM silver_snapshots) AS active
FROM ({LISTINGS_SQL})
WINDOW brewery AS (PARTITION BY id)
QUALIFY ingestion_date = max(ingestion_date) OVER brewery
"""


def listing_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention over time for the cohort of ids first seen in each snapshot."""
    return changes.cohort_retention(_read_silver(spark, folder))


COHORT_RETENTION_SQL = f"""
WITH listed AS ({LISTINGS_SQL}),
expected AS (
    FROM (SELECT id, min(ingestion_date) AS cohort_date FROM listed GROUP BY ALL)
    JOIN (SELECT DISTINCT ingestion_date FROM silver_snapshots) ON ingestion_date >= cohort_date)
SELECT cohort_date, ingestion_date, count(*) AS cohort_size, count(listed.id) AS still_listed,
       still_listed / cohort_size AS retention
FROM expected LEFT JOIN listed USING (id, ingestion_date)
GROUP BY cohort_date, ingestion_date
"""


def type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count brewery type transitions between consecutive snapshots."""
    return changes.type_transitions(_read_silver(spark, folder))


TYPE_TRANSITIONS_SQL = f"""{_HISTORY_CTE}
SELECT *, breweries / sum(breweries) OVER (PARTITION BY ingestion_date, from_type) AS share
FROM (SELECT ingestion_date, earlier.brewery_type AS from_type, later.brewery_type AS to_type,
             count(*) AS breweries
      FROM steps WHERE earlier IS NOT NULL AND later IS NOT NULL GROUP BY ALL)
"""


def state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each state's growth between snapshots into additions, removals and relocations."""
    return changes.state_growth(_read_silver(spark, folder))


STATE_GROWTH_SQL = f"""{_HISTORY_CTE},
sides AS (
    SELECT ingestion_date, false AS now, earlier AS here, later AS there FROM steps
    UNION ALL
    SELECT ingestion_date, true, later, earlier FROM steps),
judged AS (
    SELECT *, there IS NOT NULL
              AND [here.country, here.state] IS DISTINCT FROM [there.country, there.state] AS moved
    FROM sides WHERE here IS NOT NULL)
SELECT ingestion_date, here.country AS country, here.state AS state,
       count(*) FILTER (NOT now) AS previous_breweries, count(*) FILTER (now) AS breweries,
       count(*) FILTER (now AND there IS NULL) AS added,
       count(*) FILTER (NOT now AND there IS NULL) AS removed,
       count(*) FILTER (now AND moved) AS moved_in, count(*) FILTER (NOT now AND moved) AS moved_out
FROM judged GROUP BY ALL
"""


def renamed_state_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the Gold history using each state's current name."""
    silver = read_table(spark, folder, "silver_snapshots")
    return write_restatement(silver, new_scratch_path(spark, "restatement"))


RESTATED_COUNTS_SQL = """
WITH RECURSIVE calendar AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM (SELECT DISTINCT ingestion_date FROM silver_snapshots)),
placed AS (
    SELECT ingestion_date, previous_date, country, state, id,
           count(id) OVER (PARTITION BY ingestion_date, country, state) AS ids,
           min(ingestion_date) OVER (PARTITION BY country, state) AS first_date
    FROM silver_snapshots JOIN calendar USING (ingestion_date) WHERE state <> 'Unknown'),
renames AS (
    SELECT a.country, a.state AS former, b.state AS renamed
    FROM placed a JOIN placed b
        ON a.id = b.id AND a.country IS NOT DISTINCT FROM b.country
        AND a.ingestion_date = b.previous_date AND b.ingestion_date = b.first_date
    GROUP BY a.country, a.state, b.state, b.first_date, a.ids
    HAVING count(*) >= 2 AND 2 * count(*) > a.ids
    QUALIFY row_number() OVER (PARTITION BY a.country, a.state ORDER BY b.first_date, b.state) = 1),
chains(country, former, renamed, steps) AS (
    SELECT *, 1 FROM renames
    UNION ALL
    SELECT c.country, c.former, r.renamed, steps + 1
    FROM chains c
    JOIN renames r ON r.former = c.renamed AND r.country IS NOT DISTINCT FROM c.country),
ends AS (SELECT country, former, arg_max(renamed, steps) AS renamed FROM chains GROUP BY ALL)
SELECT ingestion_date, country, state, brewery_type, count(*) AS breweries_count,
       count(*) FILTER (restated) AS restated_count
FROM (SELECT ingestion_date, s.country, coalesce(renamed, s.state) AS state, brewery_type, id,
             bool_and(renamed IS NOT NULL) AS restated
      FROM silver_snapshots s
      LEFT JOIN ends ON former = s.state AND ends.country IS NOT DISTINCT FROM s.country
      GROUP BY ALL)
GROUP BY ALL
"""
