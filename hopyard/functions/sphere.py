"""Spherical geometry in Earth-centred Cartesian coordinates.

The columns ``x``, ``y`` and ``z`` are in kilometres from the Earth's centre. Chord (straight-line)
distance increases monotonically with great-circle distance, so spatial searches can use a uniform
cubic grid without special handling for the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_plausible_position(latitude: Column, longitude: Column) -> Column:
    """Check whether coordinates are in range and are not the placeholder (0, 0)."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` columns. Equivalent coordinates give identical values."""
    longitude_rad = radians(
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    xy_radius = cos(radians(latitude)) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(longitude_rad),
        "y": xy_radius * sin(longitude_rad),
        "z": sin(radians(latitude)) * EARTH_RADIUS_KM,
    }


def squared_length(offsets: Iterable[Column]) -> Column:
    """Return the sum of the squares of ``offsets``."""
    return reduce(add, (offset * offset for offset in offsets))


def chord_distance_to(other: Column) -> Column:
    """Return the chord distance from the row's ``x``, ``y`` and ``z`` to the struct ``other``."""
    return sqrt(squared_length(col(axis) - other[axis] for axis in AXES))


def arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in kilometres."""
    return asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0))) * (2 * EARTH_RADIUS_KM)


def chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))


def grid_cell(cell_size_km: float, offset: float = 0.0) -> Column:
    """Return the cell containing the row's point, in a cubic grid shifted by ``offset`` cells."""
    return struct(
        *(floor(col(axis) / cell_size_km + offset).alias(axis) for axis in AXES)
    )
