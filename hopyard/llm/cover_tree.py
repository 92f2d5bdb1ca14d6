"""Cover trees and dual-tree traversal over one tile's queries and data (Curtin and Ram, 2014).

A node's children form an epsilon-net of its points at the next smaller scale: the first keeps the
node's centre, each covers the points within that scale, and their centres are further apart than
that. Points not covered by a large enough child go into one extra leaf and are scored as a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

_SCALE_STEP = 1.3
# After this many consecutive centres cover too few points, treat the remaining points as outliers.
_PATIENCE = 16
# Relative tolerance added to upper bounds so that floating-point error never makes them too low.
_ROUNDING_TOLERANCE = 1e-9


@dataclass
class Node:
    """A tree node whose points, indexed by ``members``, lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(points: np.ndarray, leaf_rows: int) -> Node:
    """Build a cover tree of one or more points. Nodes of up to ``leaf_rows`` are not split."""

    def compute_distances(members: np.ndarray, centre_idx: int) -> np.ndarray:
        offsets = points[members] - points[centre_idx]
        return np.sqrt(np.einsum("pd,pd->p", offsets, offsets))

    def make_node(centre_idx: int, members: np.ndarray) -> Node:
        return Node(
            points[centre_idx], compute_distances(members, centre_idx).max(), members
        )

    def build_subtree(members: np.ndarray) -> Node:
        node = make_node(members[0], members)
        if len(members) <= leaf_rows or not node.radius:
            return node
        remaining, outliers, misses = members, [], 0
        while len(remaining) and misses < _PATIENCE:
            covered = (
                compute_distances(remaining, remaining[0]) <= node.radius / _SCALE_STEP
            )
            if 4 * covered.sum() >= leaf_rows:
                node.children.append(build_subtree(remaining[covered]))
                misses = 0
            else:
                outliers.append(remaining[covered])
                misses += 1
            remaining = remaining[~covered]
        if node.children and len(unassigned := np.concatenate([*outliers, remaining])):
            node.children.append(make_node(members[0], unassigned))
        return node

    return build_subtree(np.arange(len(points)))


def inner_product_upper_bound(query, query_radius, data, data_radius):
    """Return an upper bound on inner products between two balls, given their centres and radii.

    If both sides are matrices with one centre per row, return the matrix of pairwise bounds.
    """
    query_norm = np.linalg.norm(query, axis=-1)
    data_norm = np.linalg.norm(data, axis=-1)
    max_norm_product = np.multiply.outer(
        query_norm + query_radius, data_norm + data_radius
    )
    return (
        query @ data.T
        + max_norm_product * (1 + _ROUNDING_TOLERANCE)
        - np.multiply.outer(query_norm, data_norm)
    )


def iter_candidate_leaf_pairs(
    queries: Node, data: Node, lower_bounds: np.ndarray
) -> Iterator[tuple[Node, Node]]:
    """Yield the leaf pairs that may still contain a top-k match, most promising first.

    A node pair is pruned if its upper bound is below the minimum of its queries' ``lower_bounds``.
    These are the current k-th best scores, which the caller updates in place as it scores leaves.
    """

    def upper_bound(pair: tuple[Node, Node]) -> float:
        return inner_product_upper_bound(
            pair[0].centre, pair[0].radius, pair[1].centre, pair[1].radius
        )

    stack = [(queries, data)]
    while stack:
        query_node, data_node = pair = stack.pop()
        if upper_bound(pair) < lower_bounds[query_node.members].min():
            continue
        if data_node.children and (
            data_node.radius >= query_node.radius or not query_node.children
        ):
            stack += sorted(
                ((query_node, child) for child in data_node.children), key=upper_bound
            )
        elif query_node.children:
            stack += ((child, data_node) for child in query_node.children)
        else:
            yield pair
