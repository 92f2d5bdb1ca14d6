"""Test approximate and exact vector search against a brute-force reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from hopyard.llm.approximate_search import ApproximateSearch
from hopyard.llm.cover_tree import build_tree, iter_candidate_leaf_pairs
from hopyard.llm.exact_search import ExactSearch
from hopyard.llm.multiprobe import HashTable
from hopyard.llm.vectors import TopKMatches
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import reference_top_k_matches, recall
from tests.llm.corpus import create_df, with_extra_columns

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def make_clustered_vectors(
    num_rows: int, clusters: int = 12, spread: float = 0.1
) -> np.ndarray:
    rng = np.random.default_rng(num_rows)
    centres = rng.normal(size=(clusters, 12))
    return centres[rng.integers(clusters, size=num_rows)] + spread * rng.normal(
        size=(num_rows, 12)
    )


def make_vector_datasets() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    gaussian = rng.normal(size=(900, 24))
    skewed = make_clustered_vectors(900, spread=0.5)
    skewed[::3] = skewed[0]
    rescaled = gaussian * rng.lognormal(size=(900, 1))
    return {"scattered": gaussian, "uneven lengths": rescaled, "a third equal": skewed}


def search(operator, spark, rows, query_filter: str):
    df = with_extra_columns(
        create_df(spark, SCHEMA, rows), "id", "vector", "score", "cell"
    )
    return operator.neighbours(df, df.filter(query_filter)).collect()


def test_probes_are_ordered_by_distance_to_slot_boundaries():
    table = HashTable(np.eye(2), np.zeros(2), np.array([1, 100]))
    [keys] = table.probes(np.array([[5.1, 7.7]]), 20).tolist()
    assert keys == [705, 704, 805, 804, 605, 604, 706, 806, 606]


@pytest.mark.parametrize("shape", make_vector_datasets())
def test_approximate_search_meets_target_recall_on_unsampled_queries(spark, shape):
    vectors = dict(enumerate(make_vector_datasets()[shape].tolist()))
    operator = ApproximateSearch(10, sample_queries=40, bucket_rows=8, block_rows=250)
    matches = search(operator, spark, vectors.items(), "vec_id % 5 = 0")
    assert (
        recall(matches, reference_top_k_matches(vectors, range(0, 900, 5), 10)) >= 0.9
    )
    assert Counter(row.query_id for row in matches) == dict.fromkeys(
        range(0, 900, 5), 10
    )
    assert sorted(matches) == sorted(
        matches, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in matches:
        assert vec_id != query_id and score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id])
        )


def test_query_with_empty_buckets_still_returns_k_neighbours(spark):
    rows = [(n, [1.0, n / 1e4]) for n in range(300)] + [(300, [-1.0, 0.0])]
    operator = ApproximateSearch(3, recall=0.5, tables=1, bucket_rows=1)
    matches = search(operator, spark, rows, "vec_id % 10 = 0")
    assert Counter(row.query_id for row in matches) == dict.fromkeys(
        range(0, 301, 10), 3
    )


def test_approximate_search_excludes_zero_and_invalid_vectors(spark):
    vectors = {0: [1.0, 2.0], 1: [3.0], 2: [-1.0, 0.5, 9.0], 3: [3.0, 0.0]}
    rows = [
        *vectors.items(),
        (0, [1.0, 2.0]),
        (1, [4.0]),
        (4, [0.0, -0.0]),
        (5, []),
        *INVALID_VECTOR_ROWS,
    ]
    matches = search(ApproximateSearch(20), spark, rows, "true")
    assert_rows_equal(matches, reference_top_k_matches(vectors, vectors, 20))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(600)
    nodes = [build_tree(points, leaf_rows=4)]
    for node in nodes:
        nodes += node.children
        max_distance = np.linalg.norm(points[node.members] - node.centre, axis=1).max()
        assert max_distance == pytest.approx(node.radius)
        if node.children:
            assert (node.children[0].centre == node.centre).all()
            child_members = np.concatenate([child.members for child in node.children])
            assert sorted(child_members) == sorted(node.members)
            centres = np.array([child.centre for child in node.children])
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert distances[distances > 0].min() > max(
                child.radius for child in node.children
            )
    assert len(nodes) > 150


def test_traversal_prunes_most_pairs_of_clustered_points():
    data = make_clustered_vectors(4000, clusters=40, spread=0.02)
    queries, num_scored_pairs = data[::20], 0
    top_k = TopKMatches(np.arange(0, 4000, 20), 5, np.full(200, -np.inf))
    for query_leaf, data_leaf in iter_candidate_leaf_pairs(
        build_tree(queries, 4), build_tree(data, 32), top_k.floors
    ):
        vectors = data[data_leaf.members]
        top_k.offer(
            query_leaf.members,
            data_leaf.members,
            lambda indices, v=vectors: queries[indices] @ v.T,
        )
        num_scored_pairs += len(query_leaf.members) * len(data_leaf.members)
    ground_truth = reference_top_k_matches(
        dict(enumerate(data.tolist())), range(0, 4000, 20), 5
    )
    assert top_k.table()["vec_id"].to_pylist() == [row[2] for row in ground_truth]
    assert num_scored_pairs < 0.15 * len(queries) * len(data)


@pytest.mark.parametrize(
    ("shape", "scale"),
    [("scattered", 1), ("uneven lengths", 2**24), ("a third equal", 64)],
)
def test_exact_search_matches_brute_force_with_ties_and_large_scores(
    spark, shape, scale
):
    rows = list(enumerate(make_vector_datasets()[shape].tolist()))
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector] for vec_id, vector in rows
    }
    operator = ExactSearch(7, scale, block_rows=60, leaf_rows=8)
    matches = search(operator, spark, rows, "vec_id % 4 = 0")
    assert_rows_equal(matches, reference_top_k_matches(quantized, range(0, 900, 4), 7))


def test_exact_search_keeps_zero_vectors_and_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.5, -0.1]),
        (0, [1.5, -0.1]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [2.0]),
        *INVALID_VECTOR_ROWS,
    ]
    quantized = {0: [1, -1], 1: [0, 0], 2: [], 3: [2]}
    assert_rows_equal(
        search(ExactSearch(20), spark, rows, "true"),
        reference_top_k_matches(quantized, quantized, 20),
    )
    with pytest.raises(OverflowError):
        search(ExactSearch(20), spark, [(0, [1e30])], "true")


@pytest.mark.parametrize(
    "operator", [ApproximateSearch(3), ExactSearch(3)], ids=["lsh", "tree"]
)
@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]], ids=len)
def test_search_returns_no_rows_without_data_candidates_or_queries(
    spark, operator, rows
):
    assert search(operator, spark, rows, "vec_id = 0") == []
