"""Cluster breweries into compact territories using spherical k-means on their coordinates.

Each k-means iteration scans all breweries, and poor initial centres produce poor clusters. Centres
are therefore initialised from the best of many trials on a coarse grid of bounded size, so that
few full scans are needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    least,
    lit,
)

from hopyard.functions.sphere import AXES, EARTH_RADIUS_KM, grid_cell
from hopyard.geo.positions import materialise_points
from hopyard.session import frees_scratch

# About 20,000 cells of this size cover the globe. The grid is only refined while few are occupied.
_GRID_CELL_KM = 200.0
_GRID_REFINEMENT_FACTOR = 16
_GRID_CELLS_PER_TERRITORY = 8
_MIN_GRID_CELL_KM = 1e-12
_TRIALS = 20
_ITERATIONS_PER_TRIAL = 100


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


@frees_scratch
def territories(
    listings: DataFrame,
    count: int = 12,
    unsettled_share: float = 0.005,
    seed: int = 0,
    most_passes: int = 500,
) -> DataFrame:
    """Assign each brewery with valid coordinates a ``territory`` and its centre in degrees.

    Produces ``count`` territories, or one per distinct position if there are fewer positions. Each
    centre is the mean of its members. ``unsettled_share`` is the convergence tolerance: the maximum
    fraction of breweries that may be closer to another territory's centre.
    Raises ``ConvergenceError`` if the tolerance is not met within ``most_passes`` iterations.
    """
    points = materialise_points(listings)
    cells, weights = _aggregate_to_grid(points, count)
    if len(cells):
        initial_centres = _initialise_centres(
            cells, weights, min(count, len(cells)), np.random.default_rng(seed)
        )
        assignment_centres, centres = _settle(
            points, initial_centres, unsettled_share, most_passes
        )
    else:
        assignment_centres = centres = np.ones((1, len(AXES)))

    x, y, z = centres.T
    centre_radians = {
        "latitude": np.arctan2(z, np.hypot(x, y)),
        "longitude": np.arctan2(y, x),
    }
    return points.select(
        "id", _nearest_centre_index(assignment_centres).alias("territory")
    ).withColumns(
        {
            f"centre_{name}": lit(np.degrees(angles).tolist())[col("territory")]
            for name, angles in centre_radians.items()
        }
    )


def _squared_distances(centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow({axis} - ({coord!r}D), 2)" for axis, coord in zip(AXES, centre)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centres.tolist()))})")


def _nearest_centre_index(centres: np.ndarray) -> Column:
    """Return the zero-based index of the centre nearest to the row's point."""
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _project_onto_sphere(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale each vector to the Earth's radius, using ``fallback`` for zero-length vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors * EARTH_RADIUS_KM, norms, out=fallback.copy(), where=norms > 0
    )


def _settle(
    points: DataFrame,
    assignment_centres: np.ndarray,
    unsettled_share: float,
    most_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means on all points; return the centres used for assignment and the cluster means."""
    centres = assignment_centres
    for _ in range(most_passes):
        is_reassigned = col("territory") != _nearest_centre_index(assignment_centres)
        cluster_stats = (
            points.withColumn("territory", _nearest_centre_index(centres))
            .groupBy("territory")
            .agg(F.count("*"), count_if(is_reassigned), *map(F.sum, AXES))
            .collect()
        )
        totals = np.zeros((len(centres), 2 + len(AXES)))
        totals[[row[0] for row in cluster_stats]] = [row[1:] for row in cluster_stats]
        cluster_sizes = totals[:, 0]
        reassigned_counts = totals[:, 1]
        sums = totals[:, 2:]
        if (
            centres is not assignment_centres
            and reassigned_counts.sum() <= unsettled_share * cluster_sizes.sum()
        ):
            return assignment_centres, centres
        assignment_centres = centres
        centres = _project_onto_sphere(sums, centres)
        if not cluster_sizes.all():
            # Reinitialise an empty cluster at the point farthest from its nearest centre.
            farthest_point = points.orderBy(
                array_min(_squared_distances(centres)).desc()
            ).first()
            centres[cluster_sizes.argmin()] = [farthest_point[axis] for axis in AXES]
            assignment_centres = centres
    raise ConvergenceError(
        f"The territories have not settled after {most_passes} passes"
    )


def _aggregate_to_grid(points: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each occupied grid cell."""
    cell_size_km = _GRID_CELL_KM
    has_single_position = least(*(F.min(axis) == F.max(axis) for axis in AXES))
    while True:
        summary = points.groupBy(grid_cell(cell_size_km)).agg(
            *map(avg, AXES), F.count("*"), has_single_position
        )
        cells = np.array([row[1:] for row in summary.collect()]).reshape(
            -1, len(AXES) + 2
        )
        has_enough_cells = len(cells) >= count * _GRID_CELLS_PER_TERRITORY
        if has_enough_cells or cells[:, -1].all() or cell_size_km < _MIN_GRID_CELL_KM:
            cells = cells[np.lexsort(cells.T)]
            return cells[:, : len(AXES)], cells[:, len(AXES)]
        cell_size_km /= _GRID_REFINEMENT_FACTOR


def _initialise_centres(
    cells: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ trials on the grid and return the centres with the lowest inertia."""

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centres[None]).sum(axis=2)

    def run_trial() -> np.ndarray:
        centres = np.empty((0, len(AXES)))
        sampling_weights = weights
        while len(centres) < count and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_squared_distances(centres).min(axis=1)
        for _ in range(_ITERATIONS_PER_TRIAL):
            sums = np.zeros_like(centres)
            np.add.at(
                sums,
                compute_squared_distances(centres).argmin(axis=1),
                cells * weights[:, None],
            )
            centres, previous_centres = _project_onto_sphere(sums, centres), centres
            if np.array_equal(centres, previous_centres):
                break
        return centres

    trials = (run_trial() for _ in range(_TRIALS))
    return min(
        trials,
        key=lambda centres: weights @ compute_squared_distances(centres).min(axis=1),
    )
