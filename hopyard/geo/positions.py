"""Filter listings to those with valid coordinates and count them per grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from hopyard.functions.sphere import AXES, is_plausible_position, to_cartesian
from hopyard.operators.counting import count_by
from hopyard.session import materialize


def placed(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates."""
    return df.filter(is_plausible_position(col("latitude"), col("longitude")))


def materialise_points(listings: DataFrame, *columns: str) -> DataFrame:
    """Materialise ``id``, ``x``, ``y``, ``z`` and ``columns`` for rows with valid coordinates."""
    points = placed(listings).withColumns(
        to_cartesian(col("latitude"), col("longitude"))
    )
    return materialize(points.select("id", *AXES, *columns), "points")


def density_grid(silver: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Return the brewery count and most frequent type per date and non-empty grid cell."""
    cell_key = ["ingestion_date", "lat_cell", "lon_cell"]
    binned_listings = placed(silver).withColumns(
        {
            "lat_cell": floor(col("latitude") * cells_per_degree).cast("int"),
            "lon_cell": floor(col("longitude") * cells_per_degree).cast("int"),
        }
    )
    sort_key = when(
        col("brewery_type").isNotNull(), struct(-col("rows"), "brewery_type")
    )
    return (
        count_by(binned_listings, [*cell_key, "brewery_type"], "rows")
        .groupBy(*cell_key)
        .agg(
            F.sum("rows").alias("breweries"),
            F.min(sort_key)["brewery_type"].alias("leading_type"),
        )
    )
