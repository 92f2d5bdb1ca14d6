"""Exact nearest-neighbour search for all points in a fixed number of shuffles.

1. Bound each point's nearest-neighbour distance using its Z-order predecessor and successor.
2. Search the few cells around the point in the finest grid whose cell size covers that bound.

A point with a large bound is the only point in a large Z-order cell, so each grid cell is queried
by a bounded number of points regardless of their distribution. Points in dense clusters query small
cells and isolated points query large ones, so dense clusters never need an all-pairs comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hopyard.functions.sphere import AXES, EARTH_RADIUS_KM, arc_km, chord_distance_to
from hopyard.operators.joins import salted_join
from hopyard.operators.ranking import top_n_per_group, partition_by_range
from hopyard.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# The Earth fits in a cube of side 2^14 km. With 2^32 steps per axis, the resolution is about 4 mm.
_QUANTIZATION_BITS = 32
_STEPS_PER_KM = 2.0**18
# Cell width grows by a factor of 2^3 from one grid to the next.
_GRID_BITS = 3
# Number of hash slots for the queried cells in each of the dozen grids.
_SLOTS_PER_GRID = 1 << 16
# (shift, mask) pairs that insert two zero bits between the bits of a 16-bit value.
_BIT_INTERLEAVE_MASKS = (
    (16, 0xFF0000FF),
    (8, 0xF00F00F00F),
    (4, 0xC30C30C30C3),
    (2, 0x249249249249),
)


def _quantize_coordinate(coordinate_km: Column) -> Column:
    quantized = floor(coordinate_km * _STEPS_PER_KM) + 2 ** (_QUANTIZATION_BITS - 1)
    return least(greatest(quantized, lit(0)), lit(2**_QUANTIZATION_BITS - 1))


def _z_order(dropped_bits: int) -> Column:
    """Compute a Z-order (Morton) code by interleaving 16 bits from each axis."""

    def spread_bits(axis: str) -> Column:
        bits = shiftright(_quantize_coordinate(col(axis)), dropped_bits).bitwiseAND(
            0xFFFF
        )
        for shift, mask in _BIT_INTERLEAVE_MASKS:
            bits = (bits * (2**shift + 1)).bitwiseAND(mask)
        return bits

    return reduce(lambda code, axis: code * 2 + spread_bits(axis), AXES, lit(0))


def _with_search_bounds(points: DataFrame, tolerance_km: float) -> DataFrame:
    """Add ``reach``, a bound on the nearest-neighbour chord distance, and the ``grid`` to query."""
    z_order_cols = ("coarse", "fine")
    window = Window.partitionBy("slice").orderBy(*z_order_cols)
    position = struct(*AXES)
    upper_bound = least(
        chord_distance_to(lag(position).over(window)),
        chord_distance_to(lead(position).over(window)),
        lit(2 * EARTH_RADIUS_KM),
    )
    width_bits = log2(2 * col("reach") * _STEPS_PER_KM + 1)
    encoded_points = points.withColumns({"coarse": _z_order(16), "fine": _z_order(0)})
    return (
        partition_by_range(
            encoded_points, z_order_cols, get_shuffle_partitions(points.sparkSession)
        )
        .select("id", *AXES, (upper_bound + tolerance_km + 1e-9).alias("reach"))
        .withColumn("grid", (ceil(width_bits / _GRID_BITS) * _GRID_BITS).cast("int"))
    )


def _find_candidates(points: DataFrame, tolerance_km: float) -> DataFrame:
    """Return the ``other`` points within each point's search radius, with their ``distance``."""
    query_points, metrics = materialize_with_metrics(
        _with_search_bounds(points, tolerance_km), "bounds", grids=collect_set("grid")
    )

    def get_cell_index(axis: str, offset: Column | int = 0) -> Column:
        return call_function(
            "shiftright", _quantize_coordinate(col(axis) + offset), col("grid")
        )

    grids = lit(metrics["grids"]).cast("array<int>")
    indexed_points = query_points.withColumn("grid", explode(grids)).select(
        "grid",
        xxhash64("grid", *map(get_cell_index, AXES)).alias("cell"),
        struct("id", *AXES).alias("other"),
    )
    search_radius = col("reach")
    for axis in AXES:
        overlapping_cells = sequence(
            get_cell_index(axis, -search_radius), get_cell_index(axis, search_radius)
        )
        query_points = query_points.withColumn(
            f"cell_{axis}", explode(overlapping_cells)
        )
    cell = xxhash64("grid", *(f"cell_{axis}" for axis in AXES)).alias("cell")
    cell_queries = query_points.select("id", *AXES, "reach", "grid", cell)
    # Most grids have few query points, so many replicated points fall in cells that are never
    # queried. A semi join against a bounded-size broadcast table drops them before the shuffle.
    slot = col("grid") * _SLOTS_PER_GRID + pmod("cell", lit(_SLOTS_PER_GRID))
    queried_slots = broadcast(cell_queries.select(slot.alias("slot")).distinct())
    indexed_points = indexed_points.withColumn("slot", slot).join(
        queried_slots, "slot", "left_semi"
    )
    chord_distance = chord_distance_to(col("other"))
    # Each cell has few queries, so only the indexed side can be skewed, which Spark can split.
    return (
        indexed_points.join(cell_queries, "cell")
        .filter((chord_distance <= search_radius) & (col("id") != col("other.id")))
        .select(
            "id",
            *AXES,
            col("other.id").alias("other"),
            arc_km(chord_distance).alias("distance"),
        )
    )


def find_nearest_neighbours(points: DataFrame, tolerance_km: float = 1e-6) -> DataFrame:
    """Return ``id``, ``nearest_id`` and ``distance_km`` for each point.

    ``points`` is a materialized table of ``id``, ``x``, ``y``, ``z``. Ties within ``tolerance_km``
    of the minimum distance go to the smallest id. Both results are null if there is no other point.
    """
    # Keep two representative ids per position; any further ids share the result of the second.
    representatives = materialize(
        top_n_per_group(points, AXES, [asc("id")], n=2), "stand-ins"
    )
    candidates = materialize(
        _find_candidates(representatives, tolerance_km), "candidates"
    )
    min_distances = candidates.groupBy("id").agg(F.min("distance").alias("distance_km"))
    result_struct = struct("id", "nearest_id", "distance_km")
    nearest_by_position = (
        salted_join(candidates, min_distances, ["id"])
        .filter(col("distance") <= col("distance_km") + tolerance_km)
        .groupBy("id", *AXES, "distance_km")
        .agg(F.min("other").alias("nearest_id"))
        .groupBy(*AXES)
        .agg(F.min(result_struct).alias("first"), F.max(result_struct).alias("second"))
    )
    nearest = when(col("id") == col("first.id"), col("first")).otherwise(col("second"))
    return salted_join(points, nearest_by_position, AXES, "left").select(
        "id",
        nearest["nearest_id"].alias("nearest_id"),
        nearest["distance_km"].alias("distance_km"),
    )
