"""Tests comparing geospatial jobs with brute-force results on spatial grid edge cases."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from hopyard.geo.neighbours import districts, nearest_brewery, neighbours_within
from hopyard.geo.queries import territory_clusters
from hopyard.geo.territories import ConvergenceError, territories
from hopyard.operators.proximity import Neighbourhoods
from hopyard.operators.snapshots import get_latest_listings
from hopyard.sources.tables import read_table
from tests.building import listing, silver
from tests.comparing import assert_rows_equal, find_connected_components


def make_listings_at_coordinates(coordinates, types=("micro",)) -> list[dict]:
    return [
        listing(
            f"b{n:04}", latitude=lat, longitude=lon, brewery_type=types[n % len(types)]
        )
        for n, (lat, lon) in enumerate(coordinates)
    ]


@pytest.fixture(scope="module")
def troublesome() -> list[dict]:
    rng = np.random.default_rng(5)
    antimeridian_points = rng.normal((-17, 180), 0.02, (60, 2))
    antimeridian_points[:, 1] = (antimeridian_points[:, 1] + 180) % 360 - 180
    coordinates = np.vstack(
        [
            rng.normal((48, 11), 0.004, (500, 2)),
            rng.normal((48.02, 11), 0.00001, (100, 2)),
            rng.normal((48, 11), 0.05, (200, 2)),
            np.tile((48.01, 11.01), (40, 1)),
            antimeridian_points,
            np.c_[rng.uniform(89.98, 90, 40), rng.uniform(-180, 180, 40)],
            np.c_[np.linspace(20, 20.3, 80), np.full(80, 30.0)],
            rng.uniform((-90, -180), (90, 180), (30, 2)),
            [
                (90, 0),
                (90, 77),
                (5, 180),
                (5, -180),
                (-48, -169),
                (1, 1),
                (1, 1 + 4e-9),
                (1, 1),
            ],
        ]
    )
    return make_listings_at_coordinates(
        rng.permutation(coordinates).tolist(), ("micro", "micro", "Micro", "", None)
    )


def pairwise_distances_km(rows: list[dict]) -> np.ndarray:
    """Return the pairwise haversine distance matrix, with infinity on the diagonal."""
    lat, lon = (
        np.radians([[row[key]] for row in rows]) for key in ("latitude", "longitude")
    )
    lon_term = np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    distances_km = (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat - lat.T) / 2) ** 2 + lon_term, 1)))
    )
    np.fill_diagonal(distances_km, np.inf)
    return distances_km


@pytest.fixture(params=[4096, 30], ids=["usual", "eager"])
def halving(request, monkeypatch) -> None:
    """Run with the default comparison threshold and a low one that forces frequent cell splits."""
    build_neighbourhoods = partial(Neighbourhoods.of, compare_below=request.param)
    monkeypatch.setattr(Neighbourhoods, "of", build_neighbourhoods)


def test_nearest_brewery_matches_brute_force(spark, troublesome):
    distances_km = pairwise_distances_km(troublesome)
    min_distances_km = distances_km.min(axis=1)
    nearest_indices = (distances_km <= min_distances_km[:, None] + 1e-6).argmax(axis=1)
    expected = [
        (row["id"], troublesome[nearest_index]["id"], distance)
        for row, nearest_index, distance in zip(
            troublesome, nearest_indices, min_distances_km.tolist(), strict=True
        )
    ]
    assert_rows_equal(nearest_brewery(silver(spark, troublesome)), expected)


def test_nearest_brewery_handles_antipodal_or_missing_neighbour(spark):
    rows = make_listings_at_coordinates([(10.0, 20.0), (-10.0, -160.0), (0.0, 0.0)])
    actual = nearest_brewery(silver(spark, rows)).orderBy("id").collect()
    assert [row.nearest_id for row in actual] == ["b0001", "b0000"]
    assert actual[0].distance_km == pytest.approx(np.pi * 6371, abs=1e-6)
    assert_rows_equal(nearest_brewery(silver(spark, rows[:1])), [("b0000", None, None)])


def test_neighbour_counts_match_brute_force(spark, troublesome, halving):
    is_neighbour = pairwise_distances_km(troublesome) <= 1
    types = np.array([row["brewery_type"] for row in troublesome])
    is_same_type = (types[:, None] == types) & np.not_equal(types, None)
    counts = zip(
        is_neighbour.sum(axis=1).tolist(),
        (is_neighbour & is_same_type).sum(axis=1).tolist(),
        strict=True,
    )
    expected = [
        (row["id"], *count) for row, count in zip(troublesome, counts, strict=True)
    ]
    assert_rows_equal(neighbours_within(silver(spark, troublesome)), expected)


def test_districts_match_brute_force_dbscan(spark, troublesome, halving):
    is_neighbour = pairwise_distances_km(troublesome) <= 1
    is_core = is_neighbour.sum(axis=1) >= 3
    components = find_connected_components(
        np.argwhere(is_neighbour & is_core & is_core[:, None]).tolist()
    )
    expected = []
    for i, row in enumerate(troublesome):
        core_indices = (
            [i] if is_core[i] else np.flatnonzero(is_neighbour[i] & is_core).tolist()
        )
        point_type = "core" if is_core[i] else "border" if core_indices else "isolated"
        cluster_ids = [troublesome[components.get(j, j)]["id"] for j in core_indices]
        expected.append((row["id"], point_type, min(cluster_ids, default=None)))
    assert {point_type for _, point_type, _ in expected} == {
        "core",
        "border",
        "isolated",
    }
    assert_rows_equal(districts(silver(spark, troublesome)), expected)


def to_unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]


def test_territories_are_compact_and_centred_on_their_members(spark, sample_extracts):
    listings_df = get_latest_listings(
        read_table(spark, sample_extracts, "silver_snapshots")
    )
    result_pdf = (
        territory_clusters(spark, sample_extracts).join(listings_df, "id").toPandas()
    )
    points = to_unit_vectors(result_pdf.latitude, result_pdf.longitude)
    centroids = to_unit_vectors(result_pdf.centre_latitude, result_pdf.centre_longitude)

    def compute_centroid(members: np.ndarray) -> np.ndarray:
        return members.sum(axis=0) / np.linalg.norm(members.sum(axis=0))

    assert set(result_pdf.territory) == set(range(12))
    for territory in range(12):
        is_member = result_pdf.territory == territory
        assert np.allclose(
            centroids[is_member], compute_centroid(points[is_member]), atol=1e-9
        )
    squared_distances = np.square(points - centroids).sum(axis=1)
    min_squared_distances = (
        np.square(points[:, None] - np.unique(centroids, axis=0))
        .sum(axis=2)
        .min(axis=1)
    )
    assert np.mean(squared_distances <= min_squared_distances + 1e-12) >= 0.98
    assert (
        squared_distances.sum()
        <= 0.03 * np.square(points - compute_centroid(points)).sum()
    )


@pytest.mark.parametrize("positions", [0, 1, 5, 12, 14])
def test_nearby_distinct_points_get_separate_territories_up_to_cluster_limit(
    spark, positions
):
    rows = make_listings_at_coordinates(
        [(40 + n * 1e-5, 180.0) for n in range(positions)] * 3
    )
    actual = territories(silver(spark, rows)).collect()
    assert len(actual) == 3 * positions
    assert {row.territory for row in actual} == set(range(min(positions, 12)))


def test_territories_raises_when_clustering_does_not_converge(spark, troublesome):
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        territories(silver(spark, troublesome), most_passes=1)
