"""Queries that run the matching jobs on a folder of extracts.

Each query is paired with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopyard.history.queries import LATEST_LISTINGS_SQL
from hopyard.matching.duplicates import duplicate_pairs, linked_groups
from hopyard.matching.entities import entity_members, resolve_entities
from hopyard.operators.snapshots import get_latest_listings
from hopyard.sources.tables import read_table


def duplicate_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of current listings with near-duplicate names in the same city."""
    return duplicate_pairs(
        get_latest_listings(read_table(spark, folder, "silver_snapshots"))
    )


def linked_listing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group current listings by operator, inferred from shared phone numbers and websites."""
    return linked_groups(
        get_latest_listings(read_table(spark, folder, "silver_snapshots"))
    )


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE listed AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           regexp_extract(lower(website_url), '^(https?://)?(www[.])?([^/?#]*)', 3) AS host
    FROM ({LATEST_LISTINGS_SQL})),
contacts AS (
    SELECT id, 'phone ' || digits AS contact FROM listed WHERE length(digits) >= 7
    UNION ALL
    SELECT id, 'host ' || host FROM listed WHERE host <> ''),
spokes AS (SELECT id, min(id) OVER (PARTITION BY contact) AS other FROM contacts),
links AS (FROM spokes UNION SELECT other, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM listed
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""


def brewery_entity_members(spark: SparkSession, folder: str) -> DataFrame:
    """Map every id in any snapshot to its resolved brewery entity."""
    return entity_members(read_table(spark, folder, "silver_snapshots"))


def brewery_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Build one master record per brewery from its listings across all ids and dates."""
    return resolve_entities(read_table(spark, folder, "silver_snapshots"))
