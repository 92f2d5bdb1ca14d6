"""Nearest-neighbour search, radius counts and density-based clustering of breweries.

The input has one row per id, as returned by ``get_latest_listings``. Distances are great-circle
distances and all results are exact, including across borders and the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from hopyard.functions.sphere import AXES
from hopyard.geo.positions import materialise_points
from hopyard.operators.components import connected_components
from hopyard.operators.counting import count_by
from hopyard.operators.joins import salted_join
from hopyard.operators.nearest import find_nearest_neighbours
from hopyard.operators.proximity import Neighbourhoods
from hopyard.session import frees_scratch, materialize


@frees_scratch
def nearest_brewery(listings: DataFrame) -> DataFrame:
    """Find the nearest neighbour of each brewery with valid coordinates, at any distance.

    Ties within a millimetre are broken by the lowest id.
    """
    return find_nearest_neighbours(materialise_points(listings))


@frees_scratch
def neighbours_within(listings: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Count each brewery's neighbours within ``radius_km``, in total and of the same type."""
    points = materialise_points(listings, "brewery_type")
    # Each brewery is counted in two classes: all breweries, and those of its own type.
    classes = array_compact(array(lit("all"), concat(lit("type "), "brewery_type")))
    points_by_class = points.withColumn("class", explode(classes))
    site_key = [*AXES, "class"]
    sites = materialize(count_by(points_by_class, site_key, "weight"), "sites")

    is_all_class = col("class") == "all"
    neighbourhoods = Neighbourhoods.of(sites.filter(is_all_class), radius_km)
    nearby_counts = neighbourhoods.sum_nearby(sites.drop("weight"), sites, on=["class"])

    def count_neighbours(class_filter: Column) -> Column:
        return F.sum(when(class_filter, col("weight") - 1).otherwise(0))

    return (
        salted_join(points_by_class, nearby_counts, site_key, sizes=sites)
        .groupBy("id")
        .agg(
            count_neighbours(is_all_class).alias("neighbours"),
            count_neighbours(~is_all_class).alias("same_type_neighbours"),
        )
    )


@frees_scratch
def districts(
    listings: DataFrame, radius_km: float = 1.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster breweries into districts using DBSCAN.

    A brewery with at least ``min_neighbours`` others within the radius has ``kind`` core. Connected
    core points form a district, identified by its lowest core id. Non-core neighbours of a core
    point are border points of the adjacent district with the lowest id. The rest are isolated.
    """
    points = materialise_points(listings)
    per_site = points.groupBy(*AXES).agg(
        F.min("id").alias("id"), count("*").alias("weight")
    )
    sites = materialize(per_site, "sites")
    neighbourhoods = Neighbourhoods.of(sites, radius_km, enough=min_neighbours + 1)
    nearby_counts = neighbourhoods.sum_nearby(sites.drop("weight"), sites.drop("id"))
    core_points = materialize(
        nearby_counts.filter(col("weight") > min_neighbours), "cores"
    )

    # Core points in a clique are mutual neighbours, so one leader represents them in the graph.
    cores_with_clique = core_points.withColumn("clique", neighbourhoods.clique())
    leaders = materialize(
        cores_with_clique.groupBy("clique").agg(F.min("id").alias("leader")), "leaders"
    )
    cores_with_leader = materialize(
        cores_with_clique.join(leaders, "clique").select(*AXES, "leader"), "led"
    )
    query_points = sites.select(*AXES).join(
        cores_with_leader.toDF(*AXES, "own_leader"), list(AXES), "left"
    )
    nearby_leaders = neighbourhoods.sum_nearby(
        query_points, cores_with_leader.withColumn("weight", lit(1))
    )
    site_leader_pairs = materialize(nearby_leaders, "leaders-nearby")

    components = connected_components(
        site_leader_pairs.select("own_leader", "leader").dropna()
    )
    labels = (
        site_leader_pairs.join(components.toDF("leader", "district"), "leader", "left")
        .groupBy(*AXES)
        .agg(
            when(count("own_leader") > 0, "core").otherwise("border").alias("kind"),
            F.min(coalesce("district", "leader")).alias("district_id"),
        )
    )
    return salted_join(points, labels, AXES, "left", sizes=sites.drop("id")).select(
        "id", coalesce("kind", lit("isolated")).alias("kind"), "district_id"
    )
