"""Report queries over a folder of extracts, with example defaults that callers can override.

The ``*_SQL`` constants are the DuckDB reference queries that tests compare Spark results against.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopyard.functions.dates import DateLike
from hopyard.operators.queries import GOLD_HISTORY_SQL, gold_history
from hopyard.operators.snapshots import filter_partition
from hopyard.reports import directory, estimates, sampling
from hopyard.session import new_scratch_path
from hopyard.sources.tables import read_table

DATE = dt.date(2025, 8, 16)
COUNTRY = "United States"
STATE = "California"
STATES = ("California", "Texas", "New York", "Florida", "Colorado")

_DATE_COUNTRY_FILTER = f"ingestion_date = '{DATE}' AND country = '{COUNTRY}'"


def _read_silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_snapshots")


def snapshot_preview(
    spark: SparkSession, folder: str, date: DateLike = DATE, rows: int = 20
) -> DataFrame:
    """Return up to ``rows`` arbitrary Silver rows for a date."""
    return directory.preview(_read_silver(spark, folder), date, rows=rows)


def state_preview(
    spark: SparkSession,
    folder: str,
    date: DateLike = DATE,
    country: str = COUNTRY,
    state: str = STATE,
    rows: int = 10,
) -> DataFrame:
    """Return up to ``rows`` arbitrary Silver rows for a state and date."""
    return directory.preview(_read_silver(spark, folder), date, country, state, rows)


def state_listing(
    spark: SparkSession,
    folder: str,
    date: DateLike = DATE,
    country: str = COUNTRY,
    state: str = STATE,
) -> DataFrame:
    """Return all Silver rows for a state and date."""
    return filter_partition(_read_silver(spark, folder), date, country, state)


STATE_LISTING_SQL = (
    f"SELECT * FROM silver_snapshots WHERE {_DATE_COUNTRY_FILTER} AND state = '{STATE}'"
)


def gold_of_date(spark: SparkSession, folder: str, date: DateLike = DATE) -> DataFrame:
    """Return all Gold rows for a date. Accepts a date object even though the key is a string."""
    return filter_partition(gold_history(spark, folder), date)


GOLD_FOR_DATE_SQL = (
    f"FROM ({GOLD_HISTORY_SQL}) WHERE ingestion_date::DATE = DATE '{DATE}'"
)


def gold_of_listed_states(
    spark: SparkSession, folder: str, states: Sequence[str] = STATES
) -> DataFrame:
    """Return the Gold history for the given states, matching by name across all countries."""
    return directory.join_listed_states(gold_history(spark, folder), states)


GOLD_FOR_LISTED_STATES_SQL = f"""
SELECT state, * EXCLUDE (state) FROM ({GOLD_HISTORY_SQL}) WHERE state IN {STATES}
"""


def largest_groups(
    spark: SparkSession, folder: str, date: DateLike = DATE, rows: int = 20
) -> DataFrame:
    """Return the largest Gold groups for a date."""
    return directory.largest_groups(gold_history(spark, folder), date, rows)


LARGEST_GROUPS_SQL = f"""
SELECT * EXCLUDE (ingestion_date) FROM ({GOLD_HISTORY_SQL}) WHERE ingestion_date = '{DATE}'
ORDER BY breweries_count DESC, country, state, brewery_type LIMIT 20
"""


def top_listed_states(
    spark: SparkSession,
    folder: str,
    date: DateLike = DATE,
    country: str = COUNTRY,
    states: Sequence[str] = STATES,
    rows: int = 10,
) -> DataFrame:
    """Rank the given states by brewery count."""
    return directory.top_listed_states(
        gold_history(spark, folder), date, country, states, rows
    )


TOP_LISTED_STATES_SQL = f"""
SELECT state, count(*) AS total_breweries FROM silver_snapshots
WHERE {_DATE_COUNTRY_FILTER} AND state IN {STATES}
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""


def top_cities(
    spark: SparkSession,
    folder: str,
    date: DateLike = DATE,
    country: str = COUNTRY,
    state: str = STATE,
    at_least: int = 3,
    rows: int = 20,
) -> DataFrame:
    """Return a state's top cities by brewery count."""
    return directory.top_cities(
        _read_silver(spark, folder), date, country, state, at_least, rows
    )


TOP_CITIES_SQL = f"""
SELECT city, count(*) AS breweries FROM ({STATE_LISTING_SQL})
GROUP BY ALL HAVING breweries >= 3 ORDER BY 2 DESC, 1 LIMIT 20
"""


def types_per_state(
    spark: SparkSession, folder: str, date: DateLike = DATE, country: str = COUNTRY
) -> DataFrame:
    """Count a country's breweries by state and type."""
    return directory.types_per_state(gold_history(spark, folder), date, country)


TYPES_PER_STATE_SQL = f"""
SELECT state, brewery_type, count(*) AS total FROM silver_snapshots WHERE {_DATE_COUNTRY_FILTER}
GROUP BY ALL ORDER BY 1, 3 DESC, 2
"""


def state_list_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return brewery totals per date for each state in the analysts' lists."""
    state_lists = read_table(spark, folder, "state_lists")
    return directory.state_list_totals(gold_history(spark, folder), state_lists)


STATE_LIST_TOTALS_SQL = """
SELECT list_name, ingestion_date, country, state,
       count(DISTINCT entry) AS entries, count(*) AS total_breweries
FROM (SELECT *, row_number() OVER () AS entry FROM state_lists)
JOIN silver_snapshots USING (country, state)
GROUP BY ALL
"""


def top_types_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three brewery types for each state and date."""
    return directory.top_types_per_state(gold_history(spark, folder))


TOP_TYPES_PER_STATE_SQL = f"""
SELECT *, row_number() OVER (place ORDER BY breweries_count DESC, brewery_type)::INT AS type_rank,
       breweries_count / sum(breweries_count) OVER place AS share
FROM ({GOLD_HISTORY_SQL})
WINDOW place AS (PARTITION BY ingestion_date, country, state)
QUALIFY type_rank <= 3
"""


def top_cities_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top cities by brewery count for each state and date."""
    return directory.top_cities_per_state(_read_silver(spark, folder))


TOP_CITIES_PER_STATE_SQL = """
SELECT ingestion_date, country, state, city, count(*) AS breweries,
       row_number() OVER (
           PARTITION BY ingestion_date, country, state ORDER BY count(*) DESC, city
       )::INT AS city_rank
FROM silver_snapshots
GROUP BY ingestion_date, country, state, city HAVING breweries >= 3
QUALIFY city_rank <= 20
"""


def gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each date's totals by state, country, type and overall."""
    return directory.gold_rollup(gold_history(spark, folder))


GOLD_ROLLUP_SQL = """
SELECT ingestion_date, level,
       if(level IN ('state', 'country_type', 'country'), country, NULL) AS country,
       if(level = 'state', state, NULL) AS state,
       if(level IN ('country_type', 'type'), brewery_type, NULL) AS brewery_type,
       count(*) AS total
FROM (SELECT *, unnest(['state', 'country_type', 'country', 'type', 'all']) AS level
      FROM silver_snapshots)
GROUP BY ALL
"""


def stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to ten listings per state and date for manual review."""
    return sampling.stratified_sample(_read_silver(spark, folder))


STRATIFIED_SAMPLE_SQL = """
SELECT ingestion_date, country, state, id, name, brewery_type, city,
       count(*) OVER place / least(count(*) OVER place, 10) AS weight
FROM silver_snapshots WHERE id IS NOT NULL
WINDOW place AS (PARTITION BY ingestion_date, country, state)
QUALIFY row_number() OVER (place ORDER BY sha256(id)) <= 10
"""


def approx_distinct_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """Write id sketches, then estimate distinct breweries per location across all dates."""
    sketch_table = estimates.id_sketch_table(new_scratch_path(spark, "id-summaries"))
    estimates.write_id_sketches(_read_silver(spark, folder), sketch_table)
    return estimates.estimate_distinct_breweries(spark, sketch_table)


def approx_frequent_websites(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which websites make up at least 0.2% of raw URLs, such as chains and placeholders."""
    return estimates.frequent_values(
        read_table(spark, folder, "bronze_records"), "website_url"
    )
