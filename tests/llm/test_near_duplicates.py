"""Classes of near duplicates, against a comparison of all pairs on the shingles themselves."""

from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from hopyard.llm import frames
from hopyard.llm.chosen_path import ForestConfig
from hopyard.llm.crowds import CandidateClusters
from hopyard.llm.near_duplicates import NearDuplicateDetector
from hopyard.llm.shingles import intersection_sizes, minwise_sketches, shingle_sets
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import reference_duplicate_clusters, reference_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_texts,
    create_df,
    generate_random_texts,
    with_extra_columns,
)


def generate_unique_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        generate_unique_words(rng, 1)[0] if n in positions else word
        for n, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashed_shingle_intersections_match_brute_force(size):
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_random_texts(150)
        + ["A B", "a\tb", "É", "é"]
    )
    texts += ["abcdefgh12345678", "12345678abcdefgh", "a\x00", "\x00a"]
    reference_sets = [reference_shingles(text, size) for text in texts]
    actual = intersection_sizes(list(shingle_sets(pa.array(texts), size)))
    assert actual.tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_minhash_agreement_approximates_jaccard_similarity():
    rng, agreement = random.Random(0), []
    for _ in range(200):
        words = generate_unique_words(rng, 100)
        texts = pa.array([" ".join(words[:90]), " ".join(words[10:])])
        sketch_a, sketch_b = minwise_sketches(list(shingle_sets(texts, 1)), seed=0)
        agreement.append(np.mean(sketch_a == sketch_b))
    assert (
        np.mean(agreement) == pytest.approx(0.8, abs=0.01) and np.std(agreement) < 0.042
    )


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig.for_recall(0.8, 0.9).trees
        < ForestConfig.for_recall(0.8, 0.9999).trees
    )
    assert ForestConfig.for_recall(1.0, 0.999).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ForestConfig.for_recall(0.8, 1.0)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(1), []
    for shared_shingles in [85, 84] * 150:
        words = generate_unique_words(rng, 102)
        texts += [" ".join(words), " ".join(words[: shared_shingles + 2])]
    clusters_df = NearDuplicateDetector(3, 0.85).classes(documents(spark, texts))
    expected = [(n + 1, n) for n in range(0, len(texts), 4)]
    assert_rows_equal(
        clusters_df.filter("NOT kept").select("doc_id", "component_id"), expected
    )


@pytest.mark.parametrize("group_size", [12, 500])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_KEYS", group_size)
    rng = random.Random(2)
    original = generate_unique_words(rng, 150)
    passage = generate_unique_words(rng, 90)
    chain_words = generate_unique_words(rng, 400)
    word_lists = [
        replace_random_words(rng, original, rng.randrange(7)) for _ in range(160)
    ]
    word_lists += [replace_random_words(rng, words, 2) for words in word_lists[:60]]
    word_lists += [
        passage + generate_unique_words(rng, rng.randrange(8, 40)) for _ in range(80)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts = [" ".join(words) for words in word_lists] + ["Same text"] * 100
    rng.shuffle(texts)
    clusters_df = NearDuplicateDetector(group_size=group_size).classes(
        documents(spark, texts)
    )
    assert_rows_equal(clusters_df, reference_duplicate_clusters(texts, 5, 80))


def test_unlinked_document_is_compared_with_whole_cluster_unless_threshold_is_unreachable(
    spark,
):
    rng = random.Random(3)
    original = generate_unique_words(rng, 90)
    # Similarity to the original is exactly at the threshold after 10 edits and below it after 11.
    texts = [
        " ".join(replace_random_words(rng, original, num_edits))
        for num_edits in [0] + [1] * 29 + [10, 11]
    ]
    schema = "pivot long, id long, load long, core boolean, n_shingles long"
    members = create_df(spark, schema, [(0, n, 1, True, 90) for n in range(32)])
    clusters = CandidateClusters(
        members, documents(spark, texts).toDF("id", "text"), 1, Fraction(4, 5), 10
    )
    assignments = clusters.around_stragglers(
        spark.range(30).selectExpr("id", "0")
    ).collect()
    groups = [
        {row.id for row in assignments if row.group == group}
        for group, _ in assignments
    ]
    assert set().union(*groups) == set(range(31))
    assert all(len(group) < 15 and 30 in group for group in groups)


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_long_texts()[0]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        long_text,
        long_text[:-999],
        long_text[999:],
        long_text[:99_999],
    ]
    detector = NearDuplicateDetector(3, 0.85, group_shingles=50_000)
    docs = with_extra_columns(
        documents(spark, texts), "id", "kept", "n_shingles", "set", "pick"
    )
    assert_rows_equal(
        detector.classes(docs), reference_duplicate_clusters(texts, 3, 85)
    )


def test_keeps_one_row_per_cluster_even_with_identical_rows(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (3, "c"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    docs = with_extra_columns(
        create_df(spark, "key long, text string", rows), "other", "place", "kept"
    )
    deduplicated_df = replace(NearDuplicateDetector(), key="key").drop(docs)
    assert_rows_equal(
        deduplicated_df, [(*row, "clutter", "clutter", "clutter") for row in rows[2:]]
    )


@pytest.mark.parametrize("texts", [[], [None], ["one", "two"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert_rows_equal(
        NearDuplicateDetector().drop(documents(spark, texts)), enumerate(texts)
    )
