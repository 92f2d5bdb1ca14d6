"""p-stable LSH (Datar et al., 2004) with query-directed multi-probing (Lv et al., 2007).

Each hash function quantizes a Gaussian projection into slots, and a bucket is the tuple of a
table's hash values. A neighbour outside the query's bucket most likely lies across the slot
boundaries nearest the query, so those buckets are probed next, in order of squared distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SLOT_WIDTH = 3.0


@dataclass(frozen=True)
class HashTable:
    """The hash functions of one LSH table, for points on the unit sphere."""

    directions: np.ndarray
    shifts: np.ndarray
    # A bucket key is the dot product of the slot indices and these strides, modulo 2**64.
    strides: np.ndarray

    @classmethod
    def draw(cls, dim: int, n_hashes: int, rng: np.random.Generator) -> HashTable:
        """Sample ``n_hashes`` independent hash functions; with 0, all points share one bucket."""
        directions = rng.standard_normal((dim, n_hashes)) / _SLOT_WIDTH
        return cls(
            directions, rng.random(n_hashes), rng.integers(1 << 63, size=n_hashes)
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point."""
        return np.floor(self._project(points)).astype(np.int64) @ self.strides

    def probes(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each point's top ``n_probes`` bucket keys by cost, starting with its own."""
        slot_offsets = self._project(points) % 1
        keys = self.buckets(points)[:, None]
        costs = np.zeros((len(points), 1))
        # Costs are additive across hashes, so the best perturbations extend the best partial ones.
        for stride, offset in zip(
            self.strides, slot_offsets.T[:, :, None], strict=True
        ):
            keys = np.hstack([keys, keys - stride, keys + stride])
            costs = np.hstack([costs, costs + offset**2, costs + (1 - offset) ** 2])
            best = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys

    def _project(self, points: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum rounds a row identically regardless of its batch.
        return np.einsum("pd,dh->ph", points, self.directions) + self.shifts


def choose_hash_count(n_rows: int, bucket_size: int) -> int:
    """Return the hash count at which a point collides with about ``bucket_size`` unrelated ones."""
    ratio = _SLOT_WIDTH / math.sqrt(2)
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_term
    return math.ceil(math.log(min(bucket_size / max(n_rows, 1), 1), collision_prob))


def lift_data(vectors: np.ndarray, max_squared_norm: float) -> np.ndarray:
    """Lift data to the unit sphere, reducing maximum inner product to nearest-neighbour search."""
    scaled = vectors / math.sqrt(max_squared_norm)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalize and zero-pad queries to match :func:`lift_data`; only their direction matters."""
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack([directions, np.zeros(len(vectors))])
