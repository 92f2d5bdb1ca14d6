"""Shared utilities for inner product search: input validation, tiling and top-k selection."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hopyard.llm.tasks import run_bounds, ship_package
from hopyard.operators.ranking import top_n_per_group, build_ranking_order
from hopyard.session import materialize

_MAX_SCORES_PER_BATCH = 1 << 20


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return non-null ``id`` and finite ``vector`` pairs, keeping the minimum vector per id."""
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    valid_df = df.filter(col(id_col).isNotNull() & is_finite).select(
        col(id_col).cast("long"), vector_col
    )
    return (
        valid_df.toDF("id", "vector").groupBy("id").agg(F.min("vector").alias("vector"))
    )


def squared_norm(vector_col: str) -> Column:
    """Return the squared L2 norm in double precision."""
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def sample_by_hash(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample up to ``max_rows`` vectors deterministically, regardless of partitioning."""
    return vectors.orderBy(xxhash64(lit(seed), "id"), "id").limit(max_rows).toArrow()


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = float
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim), dtype)
    mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def run_tiled_search(
    queries: DataFrame,
    data: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run ``search`` so that each query is paired once with each data row in the same ``cell``.

    Large cells are split on both sides into blocks of about ``block_rows`` rows, and each pair of
    blocks forms a tile. Both inputs are read twice, so they should be materialized.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_rows).alias(f"{block_col}s")
        )

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        tile_cols = {
            block_col: pmod(xxhash64("id", "cell"), f"{block_col}s"),
            other_block_col: explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
        }
        tiled_df = (
            df.join(grid, "cell")
            .withColumns(tile_cols)
            .select(*df.columns, block_col, other_block_col)
        )
        # Both sides derive from the same grid; re-alias to avoid ambiguous grouping columns.
        return tiled_df.toDF(*tiled_df.columns).groupBy(
            "cell", "query_block", "data_block"
        )

    # Spark picks the calling convention from the argument count, which rules out a bare partial.
    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return search(query_table, data_table)

    ship_package(data.sparkSession)
    grid = count_blocks(queries, "query_block").join(
        count_blocks(data, "data_block"), "cell"
    )
    grid = materialize(grid, "grid")
    tiles = group_by_tile(queries, "query_block", "data_block").cogroup(
        group_by_tile(data, "data_block", "query_block")
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query with a 1-based ``rank``; ties go to the smaller id."""
    top_k = top_n_per_group(
        matches, ["query_id"], build_ranking_order("score", "vec_id"), k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class TopKMatches:
    """Accumulates the top ``k`` candidates for each query in a tile, excluding self-matches.

    ``floors`` holds each query's score threshold, below which a candidate cannot enter the top k.
    """

    def __init__(self, query_ids: np.ndarray, k: int, thresholds: np.ndarray) -> None:
        self.floors = thresholds.copy()
        self._query_ids = query_ids
        self._k = k
        self._pending = 0
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), thresholds[:0])]

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        score_fn: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """Add new candidates for the queries at ``query_idx``; ``score_fn`` returns their rows."""
        batch_size = max(_MAX_SCORES_PER_BATCH // max(len(ids), 1), 1)
        for batch in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            scores = score_fn(batch)
            meets_threshold = scores >= self.floors[batch, None]
            if np.count_nonzero(meets_threshold) > 2 * self._k * len(batch):
                # Keep k + 1 candidates, because one may be a self-match.
                thresholds = np.partition(scores, -self._k - 1, axis=1)[:, -self._k - 1]
                self.floors[batch] = np.maximum(self.floors[batch], thresholds)
                meets_threshold = scores >= self.floors[batch, None]
            row, column = np.nonzero(meets_threshold)
            self._found.append((batch[row], ids[column], scores[row, column]))
            self._pending += len(row)
            if self._pending > self._k * len(self.floors):
                self._settle()

    def table(self) -> pa.Table:
        """Return the ``query_id``, ``vec_id`` and ``score`` of the top-k candidates."""
        query_idx, ids, scores = self._settle()
        return pa.table(
            {"query_id": self._query_ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, ids, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != self._query_ids[query_idx[order]]]
        bounds = run_bounds(query_idx[order])
        rank = np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds))
        kth = order[rank == self._k - 1]
        top_k = order[rank < self._k]
        self.floors[query_idx[kth]] = scores[kth]
        self._found, self._pending = [(query_idx[top_k], ids[top_k], scores[top_k])], 0
        return self._found[0]
