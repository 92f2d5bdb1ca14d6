"""Approximate maximum inner product search using multiprobe p-stable LSH.

Each row is assigned to one bucket per hash table, and the buckets are partitioned into cells. A
query is routed to the cells containing the buckets it probes, where candidates are scored exactly
on the original vectors. Candidates from all tables are then merged and ranked.

The probe count is calibrated empirically: brute-force search on a bounded sample of the queries
provides the ground truth, and the smallest count that reaches the target recall is used.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, posexplode, size

from hopyard.llm.multiprobe import HashTable, choose_hash_count, lift_data, lift_queries
from hopyard.llm.tasks import Batches, map_batches, run_bounds
from hopyard.llm.vectors import (
    TopKMatches,
    to_matrix,
    sample_by_hash,
    run_tiled_search,
    rank_matches,
    squared_norm,
    filter_valid_vectors,
)
from hopyard.session import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
    ensure_min_parallelism,
)

log = logging.getLogger(__name__)

_PROBE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class _IndexLayout:
    """Index parameters sent to executor tasks."""

    width: int
    longest_squared: float
    cells_per_table: int
    tables: int
    hashes: int
    probes: int
    seed: int

    def hash_tables(self) -> list[HashTable]:
        rng = np.random.default_rng(self.seed)
        return [
            HashTable.draw(self.width + 1, self.hashes, rng) for _ in range(self.tables)
        ]

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        return lift_data(to_matrix(vectors, self.width), self.longest_squared)

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        return lift_queries(to_matrix(vectors, self.width))


@dataclass(frozen=True)
class ApproximateSearch:
    """Approximate top-``k`` search, calibrated to reach ``recall`` on ``sample_queries`` queries.

    Uses ``tables`` hash tables with about ``bucket_rows`` rows per bucket. Buckets are made coarser
    if ``most_probes`` probes per table are not enough. Each task holds about ``block_rows`` rows.
    """

    k: int
    recall: float = 0.96
    sample_queries: int = 256
    tables: int = 8
    bucket_rows: int = 128
    most_probes: int = 256
    block_rows: int = 65_536
    seed: int = 0
    key: str = "vec_id"
    vector: str = "embedding"

    @frees_scratch
    def neighbours(self, data: DataFrame, queries: DataFrame) -> DataFrame:
        """Return neighbours as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

        Each query gets ``k`` rows, or all candidates if there are fewer, excluding its own id. Ties
        go to the smaller id. Rows are skipped if the id or vector is null, or the vector is zero or
        has a null or non-finite component. Duplicate ids keep the minimum vector, and shorter
        vectors are zero-padded. Other columns are ignored, and an empty input returns no rows.
        """
        data, data_stats = self._store(data)
        queries, query_stats = self._store(queries)
        layout = _IndexLayout(
            width=max(data_stats["width"] or 0, query_stats["width"] or 0),
            longest_squared=data_stats["longest"] or 1.0,
            cells_per_table=max(math.ceil(data_stats["rows"] / self.block_rows), 1),
            tables=self.tables,
            hashes=choose_hash_count(data_stats["rows"], self.bucket_rows),
            probes=self.most_probes,
            seed=self.seed,
        )
        return self._search(data, queries, self._calibrate(data, queries, layout))

    def _store(self, df: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            filter_valid_vectors(df, self.key, self.vector).filter(
                squared_norm("vector") > 0
            ),
            "vectors",
            rows=count("*"),
            width=F.max(size("vector")),
            longest=F.max(squared_norm("vector")),
        )

    def _calibrate(
        self, data: DataFrame, queries: DataFrame, layout: _IndexLayout
    ) -> _IndexLayout:
        """Choose the finest buckets, then the fewest probes, that reach the recall on a sample."""
        sample = sample_by_hash(queries, self.sample_queries, self.seed).sort_by("id")
        ground_truth = _brute_force(data, sample, self.k, layout.width)
        ground_truth = ground_truth.join(
            data.toDF("vec_id", "vector"), "vec_id"
        ).toArrow()
        query_idx = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        query_points = layout.query_points(sample["vector"])
        targets = layout.data_points(ground_truth["vector"])
        while len(targets):
            depth = np.full(len(targets), np.inf)
            for table in layout.hash_tables():
                hits = (
                    table.probes(query_points, layout.probes)[query_idx]
                    == table.buckets(targets)[:, None]
                )
                depth = np.minimum(
                    depth, np.where(hits.any(1), hits.argmax(1) + 1, np.inf)
                )
            min_probes = np.sort(depth)[math.ceil(self.recall * len(depth)) - 1]
            if min_probes < np.inf:
                sample_recall = np.mean(depth <= min_probes)
                log.info(
                    "%d hashes, %d probes: sample recall %.3f",
                    layout.hashes,
                    min_probes,
                    sample_recall,
                )
                return replace(layout, probes=int(min_probes))
            layout = replace(layout, hashes=layout.hashes - 1)
        return layout

    def _search(
        self, data: DataFrame, queries: DataFrame, layout: _IndexLayout
    ) -> DataFrame:
        score_tile = partial(_score_buckets, self.k, layout.width)
        probes = _generate_probes(queries, layout)
        index = _build_index(data, layout)
        matches = run_tiled_search(probes, index, score_tile, "double", self.block_rows)
        grouped = matches.repartition("query_id").groupBy("query_id", "vec_id")
        top_k = materialize(
            rank_matches(grouped.agg(F.max("score").alias("score")), self.k), "found"
        )
        if not layout.hashes:
            return top_k

        # Outlier queries may probe empty buckets. Retry incomplete queries with coarser buckets.
        completed_ids = top_k.filter(col("rank") == self.k).select(
            col("query_id").alias("id")
        )
        retry_queries, retry_stats = materialize_with_metrics(
            queries.join(completed_ids, "id", "left_anti"), "short", rows=count("*")
        )
        if not retry_stats["rows"]:
            return top_k
        retry_matches = self._search(
            data, retry_queries, replace(layout, hashes=layout.hashes // 2)
        )
        return top_k.join(
            completed_ids.toDF("query_id"), "query_id", "left_semi"
        ).union(retry_matches)


def _build_index(data: DataFrame, layout: _IndexLayout) -> DataFrame:
    """Return one row per vector and hash table, with its ``bucket`` and ``cell``."""

    def assign_buckets(batches: Batches) -> Batches:
        tables = layout.hash_tables()
        for batch in batches:
            points = layout.data_points(batch["vector"])
            keys = np.column_stack([table.buckets(points) for table in tables])
            offsets = np.arange(0, keys.size + 1, len(tables), dtype=np.int32)
            yield batch.append_column(
                "keys", pa.ListArray.from_arrays(offsets, keys.ravel())
            )

    hashed = map_batches(
        data, assign_buckets, f"{data.schema.toDDL()}, keys array<long>"
    )
    entries = materialize(hashed, "index").select(
        "*", posexplode("keys").alias("table", "bucket")
    )
    cell = col("table") + pmod("bucket", lit(layout.cells_per_table)) * layout.tables
    return entries.select("id", "vector", "bucket", cell.alias("cell"))


def _generate_probes(queries: DataFrame, layout: _IndexLayout) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``buckets`` to probe in that cell."""

    def route_batch(batch: pa.RecordBatch) -> Batches:
        points = layout.query_points(batch["vector"])
        for table_idx, table in enumerate(layout.hash_tables()):
            keys = table.probes(points, layout.probes)
            routing_keys = np.arange(len(batch))[
                :, None
            ] + keys % layout.cells_per_table * len(batch)
            order = np.argsort(routing_keys, axis=None, kind="stable")
            offsets = run_bounds(routing_keys.ravel()[order]).astype(np.int32)
            cell_idx, query_idx = np.divmod(
                routing_keys.ravel()[order[offsets[:-1]]], len(batch)
            )
            cells = pa.array(table_idx + cell_idx * layout.tables)
            buckets = pa.ListArray.from_arrays(offsets, keys.flat[order])
            yield batch.take(query_idx).append_column("cell", cells).append_column(
                "buckets", buckets
            )

    def route_batches(batches: Batches) -> Batches:
        batch_size = max(_PROBE_BATCH_SIZE // layout.probes, 1)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield from route_batch(batch.slice(start, batch_size))

    schema = f"{queries.schema.toDDL()}, cell long, buckets array<long>"
    return materialize(
        map_batches(ensure_min_parallelism(queries), route_batches, schema), "probes"
    )


def _score_buckets(k: int, width: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    """Return each query's top ``k`` matches from the buckets it probes in one tile."""
    data = data.sort_by("bucket")
    ids = data["id"].to_numpy()
    data_buckets = data["bucket"].to_numpy()
    query_vectors = to_matrix(queries["vector"], width)
    vectors = to_matrix(data["vector"], width)
    probes = queries["buckets"].combine_chunks()
    keys = probes.flatten().to_numpy()
    query_idx = probes.value_parent_indices().to_numpy()
    order = np.argsort(keys)
    nonempty_idx = order[np.isin(keys[order], data_buckets)]
    keys = keys[nonempty_idx]
    query_idx = query_idx[nonempty_idx]

    top_k = TopKMatches(queries["id"].to_numpy(), k, np.full(len(queries), -np.inf))
    for start, stop in pairwise(run_bounds(keys)):
        rows = slice(
            data_buckets.searchsorted(keys[start]),
            data_buckets.searchsorted(keys[start], "right"),
        )
        top_k.offer(
            query_idx[start:stop],
            ids[rows],
            partial(_inner_products, query_vectors, vectors[rows]),
        )
    return top_k.table()


def _brute_force(data: DataFrame, sample: pa.Table, k: int, width: int) -> DataFrame:
    """Find the exact neighbours of a small query sample in one pass over the data."""
    query_ids = sample["id"].to_numpy()
    query_vectors = to_matrix(sample["vector"], width)

    def scan_partition(batches: Batches) -> Batches:
        top_k = TopKMatches(query_ids, k, np.full(len(query_vectors), -np.inf))
        for batch in batches:
            score_fn = partial(
                _inner_products, query_vectors, to_matrix(batch["vector"], width)
            )
            top_k.offer(np.arange(len(query_vectors)), batch["id"].to_numpy(), score_fn)
        yield from top_k.table().to_batches()

    return rank_matches(
        map_batches(data, scan_partition, "query_id long, vec_id long, score double"), k
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    # Unlike a BLAS product, einsum gives identical vectors identical scores, which preserves ties.
    return np.einsum("qd,vd->qv", queries[chosen], vectors)
