"""Geospatial queries that run on a folder of extracts.

The accompanying DuckDB SQL is the reference implementation that tests compare results against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopyard.geo import neighbours
from hopyard.geo.positions import density_grid
from hopyard.geo.territories import territories
from hopyard.history.queries import LATEST_LISTINGS_SQL
from hopyard.operators.snapshots import get_latest_listings
from hopyard.sources.tables import read_table

_HAS_VALID_POSITION_SQL = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""
_POINTS_CTE = (
    f"points AS (FROM ({LATEST_LISTINGS_SQL}) WHERE {_HAS_VALID_POSITION_SQL})"
)
_NEARBY_PAIRS_CTE = f"""near AS (
    SELECT a.id, b.id AS other, a.brewery_type = b.brewery_type AS same_type
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE a.id <> b.id AND {_HAVERSINE_KM} <= 1)"""


def _read_latest_listings(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_listings(read_table(spark, folder, "silver_snapshots"))


def brewery_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count breweries per quarter-degree grid cell and snapshot date."""
    return density_grid(read_table(spark, folder, "silver_snapshots"))


DENSITY_GRID_SQL = f"""
SELECT ingestion_date, lat_cell, lon_cell, sum(n)::BIGINT AS breweries,
       first(brewery_type ORDER BY n DESC, brewery_type) FILTER (brewery_type IS NOT NULL)
           AS leading_type
FROM (SELECT ingestion_date, floor(latitude * 4)::INT AS lat_cell,
             floor(longitude * 4)::INT AS lon_cell, brewery_type, count(*) AS n
      FROM silver_snapshots WHERE {_HAS_VALID_POSITION_SQL} GROUP BY ALL)
GROUP BY ALL
"""


def nearest_brewery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current brewery's nearest neighbour and the distance to it."""
    return neighbours.nearest_brewery(_read_latest_listings(spark, folder))


NEAREST_BREWERY_SQL = f"""
WITH {_POINTS_CTE}
SELECT id, min(other) AS nearest_id, min(km) AS distance_km
FROM (SELECT a.id, b.id AS other, if(b.id IS NULL, NULL, {_HAVERSINE_KM}) AS km
      FROM points a LEFT JOIN points b ON a.id <> b.id
      QUALIFY km IS NULL OR km <= min(km) OVER (PARTITION BY a.id) + 1e-6)
GROUP BY ALL
"""


def neighbours_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Count all neighbours and same-type neighbours within 1 km of each current brewery."""
    return neighbours.neighbours_within(_read_latest_listings(spark, folder))


NEIGHBOUR_COUNTS_SQL = f"""
WITH {_POINTS_CTE}, {_NEARBY_PAIRS_CTE}
SELECT id, count(other) AS neighbours, count(*) FILTER (same_type) AS same_type_neighbours
FROM points LEFT JOIN near USING (id) GROUP BY ALL
"""


def brewery_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current brewery's district (density-based cluster), if it has one."""
    return neighbours.districts(_read_latest_listings(spark, folder))


DISTRICTS_SQL = f"""
WITH RECURSIVE {_POINTS_CTE}, {_NEARBY_PAIRS_CTE},
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 3),
chained AS (FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)),
reached(id, origin) AS (
    SELECT id, id FROM cores
    UNION
    SELECT other, origin FROM reached JOIN chained USING (id) WHERE origin < other),
districts AS (SELECT id, min(origin) AS district_id FROM reached GROUP BY ALL),
borders AS (
    SELECT near.id, min(district_id) AS nearby_district
    FROM near JOIN districts ON districts.id = other GROUP BY ALL)
SELECT id, CASE WHEN district_id IS NOT NULL THEN 'core'
                WHEN nearby_district IS NOT NULL THEN 'border' ELSE 'isolated' END AS kind,
       coalesce(district_id, nearby_district) AS district_id
FROM points LEFT JOIN districts USING (id) LEFT JOIN borders USING (id)
"""


def territory_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the current breweries into twelve compact territories."""
    return territories(_read_latest_listings(spark, folder))
