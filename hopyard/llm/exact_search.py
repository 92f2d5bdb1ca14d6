"""Exact top-k search by integer inner product, with cover trees over both queries and data.

Both trees share a top level of centres that partitions queries and data into regions. Each query
first searches its own region to get a lower bound on its k-th best score. It is then routed only to
regions whose covering radius allows a better match. Within each tile, the traversal continues and
prunes node pairs against the lowest k-th best score of their queries; see ``cover_tree``.

Clustered vectors prune well. If nothing can be pruned, this reduces to block matrix multiplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, size, transform

from hopyard.llm.cover_tree import (
    build_tree,
    inner_product_upper_bound,
    iter_candidate_leaf_pairs,
)
from hopyard.llm.tasks import Batches, map_batches
from hopyard.llm.vectors import (
    TopKMatches,
    to_matrix,
    sample_by_hash,
    run_tiled_search,
    rank_matches,
    squared_norm,
    filter_valid_vectors,
)
from hopyard.session import frees_scratch, materialize, materialize_with_metrics

_NO_LOWER_BOUND = -(2**63) + 1
_SAMPLE_PER_REGION = 8
_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ExactSearch:
    """Exact top-``k`` search on vectors with each component x quantised to floor(scale * x).

    Up to ``most_regions`` centres are chosen from a sample, which only affects performance. Each
    task holds about ``block_rows`` rows per side, in trees with a leaf size of ``leaf_rows``.
    """

    k: int
    scale: float = 1.0
    most_regions: int = 4096
    block_rows: int = 16_384
    leaf_rows: int = 256
    key: str = "vec_id"
    vector: str = "embedding"

    @frees_scratch
    def neighbours(self, data: DataFrame, queries: DataFrame) -> DataFrame:
        """Return neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Each query gets ``k`` rows, or all candidates if there are fewer, excluding its own id. Ties
        go to the smaller id. Rows are skipped if the id or vector is null, or a component is null
        or non-finite. Duplicate ids keep the minimum vector, and shorter vectors are zero-padded.
        Other columns are ignored, and an empty input returns no rows. Raises ``OverflowError`` if
        vector norms are so large that a score might not fit in 64 bits.
        """
        data, data_stats = self._store(data)
        queries, query_stats = self._store(queries)
        if (
            max(data_stats["longest"] or 0, 1) * max(query_stats["longest"] or 0, 1)
            >= 2.0**125
        ):
            raise OverflowError("Scores might exceed 64 bits; choose a smaller scale")
        width = max(data_stats["width"] or 0, query_stats["width"] or 0)
        num_regions = min(
            math.isqrt(data_stats["rows"] // self.leaf_rows) + 1, self.most_regions
        )
        sample = sample_by_hash(data, _SAMPLE_PER_REGION * num_regions, seed=0)
        centres = _sample_farthest_points(
            to_matrix(sample["vector"], width), num_regions
        )

        data, queries = _assign_regions(data, centres), _assign_regions(
            queries, centres
        ).drop("distance")
        radii = np.zeros(len(centres))
        for region, radius in data.groupBy("cell").agg(F.max("distance")).collect():
            radii[region] = radius

        def search(routed_queries: DataFrame) -> DataFrame:
            score_tile = partial(_search_tile, self.k, width, self.leaf_rows)
            return run_tiled_search(
                routed_queries,
                data.drop("distance"),
                score_tile,
                "long",
                self.block_rows,
            )

        local_matches = search(queries.withColumn("floor", lit(_NO_LOWER_BOUND)))
        local_matches = materialize(rank_matches(local_matches, self.k), "found")
        lower_bounds = local_matches.filter(col("rank") == self.k).select(
            "query_id", "score"
        )
        queries_with_bounds = queries.join(
            lower_bounds.toDF("id", "floor"), "id", "left"
        )
        cross_region_matches = search(
            _route_queries(queries_with_bounds, centres, radii)
        )
        return rank_matches(
            local_matches.drop("rank").union(cross_region_matches), self.k
        )

    def _store(self, df: DataFrame) -> tuple[DataFrame, dict]:
        def quantise(x: Column) -> Column:
            return floor(x.cast("double") * self.scale)

        valid_df = filter_valid_vectors(df, self.key, self.vector)
        return materialize_with_metrics(
            valid_df.withColumn("vector", transform("vector", quantise)),
            "vectors",
            rows=count("*"),
            width=F.max(size("vector")),
            longest=F.max(squared_norm("vector")),
        )


def _sample_farthest_points(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` by farthest-point sampling, or the origin for empty input."""
    centres = []
    min_distances = np.full(len(points), np.inf)
    while len(centres) < max_centres and min_distances.any():
        centres.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - centres[-1], axis=1)
        )
    return np.array(centres or [np.zeros(points.shape[1])])


def _assign_regions(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest centre as ``cell``, and the ``distance`` to it."""

    def assign(batches: Batches) -> Batches:
        half_squared_norms = (centres**2).sum(axis=1) / 2
        for batch in _split_batches(batches, len(centres)):
            points = to_matrix(batch["vector"], centres.shape[1])
            nearest = (points @ centres.T - half_squared_norms).argmax(axis=1)
            distance = pa.array(np.linalg.norm(points - centres[nearest], axis=1))
            yield batch.append_column("cell", pa.array(nearest)).append_column(
                "distance", distance
            )

    schema = f"{vectors.schema.toDDL()}, cell long, distance double"
    return materialize(map_batches(vectors, assign, schema), "regions")


def _route_queries(
    queries: DataFrame, centres: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """Replicate each query to every other region not pruned by its lower bound, ``floor``."""

    def route_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches, len(centres)):
            points = to_matrix(batch["vector"], centres.shape[1])
            lower_bounds = batch["floor"].fill_null(_NO_LOWER_BOUND).to_numpy()
            is_candidate = (
                inner_product_upper_bound(points, 0, centres, radii)
                >= lower_bounds[:, None]
            )
            is_candidate[np.arange(len(batch)), batch["cell"].to_numpy()] = False
            query_idx, region_idx = np.nonzero(is_candidate)
            routed = batch.select(["id", "vector"]).take(query_idx)
            routed = routed.append_column("cell", pa.array(region_idx))
            yield routed.append_column("floor", pa.array(lower_bounds[query_idx]))

    return materialize(map_batches(queries, route_batches, queries.schema), "visits")


def _split_batches(batches: Batches, num_centres: int) -> Batches:
    step = max(_PAIR_BATCH_SIZE // num_centres, 1)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _search_tile(
    k: int, width: int, leaf_rows: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    top_k = TopKMatches(queries["id"].to_numpy(), k, queries["floor"].to_numpy())
    if len(queries) and len(data):
        query_vectors, vectors = (
            to_matrix(side["vector"], width, np.int64) for side in (queries, data)
        )
        trees = (
            build_tree(side.astype(float), leaf_rows)
            for side in (query_vectors, vectors)
        )
        ids = data["id"].to_numpy()
        for query_leaf, data_leaf in iter_candidate_leaf_pairs(*trees, top_k.floors):
            score_fn = partial(
                _inner_products, query_vectors, vectors[data_leaf.members]
            )
            top_k.offer(query_leaf.members, ids[data_leaf.members], score_fn)
    return top_k.table()


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Compute exact integer inner products, using faster doubles when all sums are below 2**53."""
    left = queries[chosen].astype(float)
    right = vectors.astype(float)
    if abs(left).max(initial=0) * abs(right).max(initial=0) * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    return queries[chosen] @ vectors.T
