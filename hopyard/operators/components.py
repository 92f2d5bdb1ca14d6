"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its first neighbour under a new random order. This removes a
constant fraction of the nodes, so even the longest chain takes O(log n) iterations. The neighbour
is chosen by a plain minimum, which is aggregated map-side, so high-degree nodes cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from hopyard.operators.joins import salted_join
from hopyard.session import (
    drop_scratch_tables,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)


def build_star_edges(members: DataFrame) -> DataFrame:
    """Connect every ``node`` with the same ``key``, using one edge per node rather than per pair.

    ``members`` is read twice, so it should be materialized.
    """
    groups = members.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("members")
    )
    hubs = materialize(groups.filter(col("members") > 1), "hubs")
    return salted_join(members, hubs, ["key"], sizes=hubs.drop("hub")).select(
        "hub", "node"
    )


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its minimum reachable node) for a two-column edge list.

    Nodes with no edge to another node are excluded.
    """
    merge_history: list[DataFrame] = []
    current_edges, edge_count = _materialize_edges(edges)
    while edge_count:
        merge_history.append(
            materialize(_choose_merges(current_edges, len(merge_history)), "merges")
        )
        previous_edges = current_edges
        current_edges, edge_count = _materialize_edges(
            _contract_edges(previous_edges, merge_history[-1])
        )
        drop_scratch_tables(previous_edges)
    labels = (merge_history.pop() if merge_history else current_edges).toDF(
        "node", "component"
    )
    if not merge_history:
        return labels

    for merges in reversed(merge_history):
        expanded = merges.join(labels.toDF("into", "component"), "into", "left")
        labels = expanded.select(
            "node", coalesce("component", "into").alias("component")
        )
    # Only the first iteration prefers smaller nodes, so relabel each component with its minimum.
    labels = materialize(labels, "labels")
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("least")), "least"
    )
    return labels.join(min_nodes, "component").selectExpr("node", "least AS component")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.toDF("a", "b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized, metrics = materialize_with_metrics(
        canonical_edges.filter("a < b").distinct(), "edges", n=count("*")
    )
    return materialized, metrics["n"]


def _choose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        # The first iteration orders by node value, which contracts a whole star in one step.
        random_order = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(random_order.alias("order"), col(node_col).alias("node"))

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    representative = F.min(least(build_sort_key("node"), build_sort_key("other")))
    return symmetric_edges.groupBy("node").agg(representative["node"].alias("into"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge. Spark's skew join handling covers high-degree nodes."""
    return (
        edges.join(merges.toDF("a", "new_a"), "a")
        .join(merges.toDF("b", "new_b"), "b")
        .select("new_a", "new_b")
    )
