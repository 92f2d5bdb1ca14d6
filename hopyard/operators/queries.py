"""Queries that run individual cleaning and aggregation steps on an extract folder for inspection.

Each query is followed by equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopyard.functions.dates import today
from hopyard.operators import cleaning
from hopyard.operators.cleaning import BREWERY_RULES
from hopyard.operators.counting import count_by, compute_gold_counts, sum_counts
from hopyard.operators.snapshots import (
    get_distinct_dates,
    filter_partition,
    with_snapshot_date,
)
from hopyard.schemas import LOCATION, PARTITION_KEYS
from hopyard.sources.tables import read_table

# Deduplication sort order, listed explicitly to keep the reference SQL independent of the rules.
_DEDUP_ORDER_COLUMNS = (
    "updated_at name brewery_type street city state postal_code country longitude latitude phone "
    "website_url"
).split()


def _read_bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_records")


def dedup_clause_sql(columns: Sequence[str]) -> str:
    """Build a DuckDB clause that keeps the top record per date and id by descending ``columns``."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in columns)
    return (
        f"QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY {order_by}) = 1"
    )


def cleaned_sql(records: str) -> str:
    """Build DuckDB SQL that cleans and deduplicates a relation of raw records."""
    return f"""
    SELECT * EXCLUDE (updated_at) FROM (
        SELECT run_date, trim(id, ' ') AS id, trim(name, ' ') AS name,
               trim(brewery_type, ' ') AS brewery_type, trim(street, ' ') AS street,
               trim(city, ' ') AS city, coalesce(trim(state, ' '), 'Unknown') AS state,
               trim(postal_code, ' ') AS postal_code,
               coalesce(trim(country, ' '), 'Unknown') AS country,
               try_cast(longitude AS DOUBLE) AS longitude, try_cast(latitude AS DOUBLE) AS latitude,
               trim(phone, ' ') AS phone, trim(website_url, ' ') AS website_url, updated_at
        FROM {records})
    {dedup_clause_sql(_DEDUP_ORDER_COLUMNS)}
    """


def gold_sql(silver: str) -> str:
    """Build DuckDB SQL that computes Gold counts from a relation of Silver rows."""
    return f"""
    SELECT ingestion_date, country, state, brewery_type, count(*) AS breweries_count
    FROM {silver} GROUP BY ALL
    """


def trimmed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records with string columns trimmed."""
    return cleaning.trim_strings(
        _read_bronze_records(spark, folder), BREWERY_RULES.trimmed
    )


TRIMMED_RECORDS_SQL = f"""
SELECT * REPLACE ({", ".join(f"trim({name}, ' ') AS {name}" for name in BREWERY_RULES.trimmed)})
FROM bronze_records
"""


def records_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records with coordinates cast to numbers."""
    return cleaning.cast_numbers(
        _read_bronze_records(spark, folder), BREWERY_RULES.numeric
    )


RECORDS_WITH_COORDINATES_SQL = """
SELECT * REPLACE (try_cast(latitude AS DOUBLE) AS latitude,
                  try_cast(longitude AS DOUBLE) AS longitude)
FROM bronze_records
"""


def records_with_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records with a default value for a null country or state."""
    return cleaning.fill_defaults(
        _read_bronze_records(spark, folder), BREWERY_RULES.defaults
    )


RECORDS_WITH_LOCATION_SQL = """
SELECT * REPLACE (coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state)
FROM bronze_records
"""


def kept_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select ``run_date`` and the Silver output columns from the raw records."""
    return cleaning.select_present(
        _read_bronze_records(spark, folder), ["run_date", *BREWERY_RULES.output]
    )


SELECTED_COLUMNS_SQL = """
SELECT run_date, id, name, brewery_type, street, city, state, postal_code, country, longitude,
       latitude, phone, website_url
FROM bronze_records
"""


def newest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per date and id, with its source page and position."""
    precedence = [*BREWERY_RULES.precedence, "page", "pos"]
    normalised = cleaning.normalise(_read_bronze_records(spark, folder))
    deduplicated = cleaning.keep_best(normalised, ["id", "run_date"], precedence)
    return deduplicated.select("run_date", "id", "updated_at", "name", "page", "pos")


DEDUPLICATED_RECORDS_SQL = f"""
WITH tidy AS (
    SELECT * REPLACE (try_cast(latitude AS DOUBLE) AS latitude,
                      try_cast(longitude AS DOUBLE) AS longitude,
                      coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state)
    FROM ({TRIMMED_RECORDS_SQL}))
SELECT run_date, id, updated_at, name, page, pos FROM tidy
{dedup_clause_sql([*BREWERY_RULES.precedence, "page", "pos"])}
"""


def cleaned_records(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all cleaning steps to every ingested date without writing the result."""
    return cleaning.clean_records(
        _read_bronze_records(spark, folder), within=["run_date"]
    )


CLEANED_RECORDS_SQL = cleaned_sql("bronze_records")


def gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Gold counts for every Silver snapshot date without writing them."""
    return compute_gold_counts(read_table(spark, folder, "silver_snapshots"))


GOLD_HISTORY_SQL = gold_sql("silver_snapshots")


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the latest snapshot by location and type, then add the snapshot date column."""
    silver = read_table(spark, folder, "silver_snapshots")
    latest_date = max(get_distinct_dates(silver), default=today())
    counts = count_by(
        filter_partition(silver, latest_date),
        [*LOCATION, "brewery_type"],
        "breweries_count",
    )
    return with_snapshot_date(counts, latest_date)


LATEST_COUNTS_SQL = f"""
SELECT * EXCLUDE (ingestion_date), ingestion_date FROM ({GOLD_HISTORY_SQL})
QUALIFY ingestion_date = max(ingestion_date) OVER ()
"""


def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up Gold counts to one total per date and state."""
    return sum_counts(gold_history(spark, folder), PARTITION_KEYS, "total")


STATE_TOTALS_SQL = """
SELECT ingestion_date, country, state, count(*) AS total FROM silver_snapshots GROUP BY ALL
"""


def brewing_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Count breweries per date and city, keeping cities with at least three."""
    silver = read_table(spark, folder, "silver_snapshots")
    return count_by(silver, [*PARTITION_KEYS, "city"], "breweries", at_least=3)


CITY_COUNTS_SQL = """
SELECT ingestion_date, country, state, city, count(*) AS breweries
FROM silver_snapshots GROUP BY ALL HAVING breweries >= 3
"""
