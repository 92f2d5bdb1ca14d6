"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash sketch positions per branch. A set's tokens at those positions
determine its child node, so similar sets tend to hash to the same child. Small nodes become leaves,
where sketches are compared pairwise, and large nodes are split recursively. Near duplicates would
never separate, so sets close to the node's pivot are first removed from the recursion as a
candidate cluster. The search uses enough independent trees to reach the target recall.

Only ids and sketches are processed. Large nodes are handled with joins and are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    substring,
    xxhash64,
)

from hopyard.llm.frames import filter_by_ids
from hopyard.llm.shingles import SKETCH_TOKENS, TOKEN_DTYPE, sketch_matrix
from hopyard.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch_by_key
from hopyard.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_TOKENS_PER_STEP = 3
# Expected number of children shared by two sets at the threshold. Above 1, their probability of
# reaching the same leaf stays high at any depth.
_SHARED_CHILDREN = 1.5
_PLANNED_DEPTH = 4


@dataclass(frozen=True)
class ForestConfig:
    """Forest dimensions and the minimum matching sketch tokens for candidates and core members."""

    trees: int
    branches: int
    least_for_candidate: int
    least_for_core: int
    seed: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, seed: int = 0) -> ForestConfig:
        """Choose the fewest trees that find a pair at the threshold with probability ``recall``,
        even at depth four. Most pairs need one level, and more similar pairs have higher recall.
        """
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1 and the recall between 0 and 1"
            )
        match_counts = np.arange(SKETCH_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_TOKENS, k)) for k in match_counts]
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SKETCH_TOKENS - match_counts)
        )
        # Allow the sketch comparison 1% of the false negative budget.
        cutoff = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))
        branches = math.ceil(_SHARED_CHILDREN / threshold**_TOKENS_PER_STEP)
        collision_prob = (match_counts >= cutoff).astype(float)
        for _ in range(_PLANNED_DEPTH):
            collision_prob = (
                1
                - (
                    1
                    - (match_counts / SKETCH_TOKENS) ** _TOKENS_PER_STEP
                    * collision_prob
                )
                ** branches
            )
        trees = 1
        while pmf @ (1 - collision_prob) ** trees > 1 - recall:
            trees += 1
        return cls(
            trees,
            branches,
            cutoff,
            (cutoff + round(threshold * SKETCH_TOKENS)) // 2,
            seed,
        )

    def search(
        self, sets: DataFrame, max_leaf_load: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Build the trees over a materialized table of ``id``, ``load`` and ``sketch``.

        Returns groups of sets with similar sketches (``group``, ``id``), each with a load of at
        most ``max_leaf_load``, and candidate clusters (``pivot``, ``id``, ``load``, ``core``) or
        ``None`` if there are none. Non-core members only need to be compared with core members.
        """
        roots = array(
            *(xxhash64(lit(self.seed), lit(tree)) for tree in range(self.trees))
        )
        frontier = sets.withColumn("node", explode(roots))
        leaves, clusters = [], []
        while True:
            members, max_node_load = _drop_singleton_nodes(self._branch(frontier))
            if not leaves:
                # Most sets are singletons after one level; avoid shuffling their sketches again.
                sets = materialize(filter_by_ids(sets, members), "accompanied")
            leaves.append(members.filter(col("node_load") <= max_leaf_load))
            if max_node_load <= max_leaf_load:
                break
            oversized = _compare_with_pivots(
                members.filter(col("node_load") > max_leaf_load), sets
            )
            is_core = col("agreeing") >= self.least_for_core
            # By the triangle inequality, sets with fewer matches cannot pair with a core member.
            min_matches = self.least_for_core + self.least_for_candidate - SKETCH_TOKENS
            clusters.append(
                oversized.filter(col("agreeing") >= min_matches).withColumn(
                    "core", is_core
                )
            )
            frontier = oversized.filter(~is_core).join(
                sets.select("id", "sketch"), "id"
            )

        groups = self._compare_sketches(reduce(DataFrame.union, leaves), sets)
        if not clusters:
            return groups, None
        # Trees usually pick the same pivot for the same near duplicates, so merging saves work.
        grouped = reduce(DataFrame.union, clusters).groupBy("pivot", "id")
        return groups, grouped.agg(
            F.max("load").alias("load"), F.max("core").alias("core")
        )

    def _branch(self, members: DataFrame) -> DataFrame:
        def sample_token(step: int) -> Column:
            position = pmod(F.hash("node", "branch", lit(step)), lit(SKETCH_TOKENS))
            return substring(
                "sketch", position * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
            )

        child = xxhash64("node", "branch", *map(sample_token, range(_TOKENS_PER_STEP)))
        branches = explode(sequence(lit(1), lit(self.branches)))
        return members.withColumn("branch", branches).select(
            child.alias("node"), "id", "load"
        )

    def _compare_sketches(self, leaves: DataFrame, sets: DataFrame) -> DataFrame:
        """Split each leaf into connected components by sketch similarity."""

        def split_leaves(batches: Batches) -> Batches:
            components: list[np.ndarray] = []
            for leaf in rebatch_by_key(batches, "group"):
                ids, tokens = leaf["id"].to_numpy(), sketch_matrix(leaf["sketch"])
                match_counts = np.stack([(tokens == row).sum(axis=1) for row in tokens])
                labels = label_connected_components(
                    match_counts >= self.least_for_candidate
                )
                components += (
                    ids[labels == root]
                    for root in np.flatnonzero(np.bincount(labels) > 1)
                )
                if len(components) >= 1000:
                    yield pa.record_batch(
                        {"ids": pa.array(components, pa.list_(pa.int64()))}
                    )
                    components = []
            yield pa.record_batch({"ids": pa.array(components, pa.list_(pa.int64()))})

        id_lists = leaves.groupBy("node").agg(collect_set("id").alias("ids"))
        with_sketches = _deduplicate_groups(id_lists).join(
            sets.select("id", "sketch"), "id"
        )
        return _deduplicate_groups(
            map_batches(
                partition_by_group(with_sketches), split_leaves, "ids array<long>"
            )
        )


def partition_by_group(members: DataFrame) -> DataFrame:
    """Partition and sort by ``group``, preventing coalescing because comparisons are expensive."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    return members.repartition(num_partitions, "group").sortWithinPartitions("group")


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _drop_singleton_nodes(members: DataFrame) -> tuple[DataFrame, int]:
    """Return non-singleton members with their node's load and pivot, and the maximum node load."""
    # Partial aggregation does not help singleton nodes, but it keeps very large nodes cheap.
    summary = members.groupBy("node").agg(
        F.sum("load").alias("node_load"),
        F.min("id").alias("pivot"),
        count("*").alias("size"),
    )
    non_singletons = summary.filter("size > 1").drop("size")
    nodes, stats = materialize_with_metrics(
        non_singletons, "nodes", heaviest=F.max("node_load")
    )
    return materialize(members.join(nodes, "node"), "members"), stats["heaviest"] or 0


def _compare_with_pivots(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each member's sketch tokens that match its node's pivot, as ``agreeing``."""

    def count_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for member_sketches, pivot_sketches in batches:
            yield pa.array(
                (sketch_matrix(member_sketches) == sketch_matrix(pivot_sketches)).sum(
                    axis=1
                )
            )

    sketches = sets.select("id", "sketch")
    match_count = make_arrow_udf(sets.sparkSession, count_matches, "long")(
        "sketch", "pivot_sketch"
    )
    joined = members.join(sketches, "id").join(
        sketches.toDF("pivot", "pivot_sketch"), "pivot"
    )
    columns = ["node", "pivot", "id", "load", match_count.alias("agreeing")]
    return materialize(joined.select(*columns), "crowded")


def _deduplicate_groups(id_lists: DataFrame) -> DataFrame:
    """Deduplicate ``ids`` lists across trees and explode them into ``group``, ``id`` rows."""
    distinct = id_lists.select(sort_array("ids").alias("ids")).distinct()
    groups = distinct.withColumn("group", xxhash64("ids"))
    return groups.select("group", explode("ids").alias("id"))
