"""Tests for the CRF (against brute-force enumeration) and quality scoring. Junk text is synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from hopyard.llm.crf import LinearChainCRF
from hopyard.llm.line_features import FEATURES, extract_line_features
from hopyard.llm.quality import fit_quality_model
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_texts,
    generate_words,
    prose,
    create_df,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
CONTINUATION_MASK = np.array([1, 1, 1, 0, 0, 1, 0], bool)
CHAIN_SLICES = [slice(0, 4), slice(4, 5), slice(5, 7)]


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    return LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(7, 3)
    )


def compute_labelling_probabilities(
    model: LinearChainCRF, features: np.ndarray
) -> dict:
    def compute_potential(labels: tuple) -> float:
        transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
        return np.exp(features @ model.weights @ labels + transition_score)

    potentials = {
        labels: compute_potential(labels)
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: value / sum(potentials.values()) for labels, value in potentials.items()
    }


def test_marginals_and_likelihood_match_brute_force(field):
    model, features = field
    labels = np.array([1, 0, 0, 1, 1, 0, 1])
    chain_probs = [
        compute_labelling_probabilities(model, features[chain])
        for chain in CHAIN_SLICES
    ]
    marginals = [
        sum(np.array(labelling) * p for labelling, p in probs.items())
        for probs in chain_probs
    ]
    assert model.marginals(features, CONTINUATION_MASK) == pytest.approx(
        np.concatenate(marginals)
    )
    likelihoods = [
        probs[tuple(labels[chain])]
        for probs, chain in zip(chain_probs, CHAIN_SLICES, strict=True)
    ]
    assert model.loss(features, labels, CONTINUATION_MASK)[0] == pytest.approx(
        -np.log(likelihoods).sum()
    )


def test_gradient_matches_finite_differences(field):
    model, features = field
    labels = np.array([1, 1, 0, 1, 0, 0, 1])
    loss, gradient = model.loss(features, labels, CONTINUATION_MASK)
    for derivative, step in zip(gradient, np.eye(7) * 1e-6, strict=True):
        perturbed = LinearChainCRF(
            model.weights + step[:3], model.transitions + step[3:].reshape(2, 2)
        )
        loss_delta = perturbed.loss(features, labels, CONTINUATION_MASK)[0] - loss
        assert loss_delta / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_extracts_line_features():
    lines = extract_line_features(pa.array(["", "\n Ét go go 42 #。\r\n\n", "x"]))
    assert (lines.document.tolist(), lines.characters.tolist()) == ([1, 2], [14, 1])
    ratios = [0.1, 0.2, 0.1, 0.1, 0.6, 0.4, 0.2, 0.2, 0, 1, 1]
    assert len(FEATURES) == lines.features.shape[1]
    assert lines.features[0] == pytest.approx([np.log(11), np.log(3), *ratios])


def junk(draw: random.Random, lines: int) -> str:
    separator = draw.choice(("$$$ ", " | ", "!! "))
    return "\n".join(
        separator.join(generate_words(draw, 25)).upper() for _ in range(lines)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(1, 6)) for n in range(300)]
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    return documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


def test_score_is_good_text_fraction_regardless_of_junk_position(model):
    rng = random.Random(1)
    good, bad = prose(rng, 3000), junk(rng, 1000)
    texts = [good, bad, f"{good}\n{bad}", f"{bad}\n\n{good}"]
    good_fraction = len(good) / (len(good) + len(bad))
    scores = model.score_texts(pa.array(texts)).to_pylist()
    assert scores == pytest.approx([1, 0, good_fraction, good_fraction], abs=0.02)


def test_returns_one_score_per_non_blank_line(spark, model):
    rng = random.Random(4)
    text = "\n\n".join([prose(rng, 4), junk(rng, 3), prose(rng, 4)])
    line_scores = dict(
        model.score_lines(documents(spark, [text, None])).drop("text").collect()
    )
    assert [round(score) for score in line_scores[0]] == [1] * 4 + [0] * 3 + [1] * 4
    assert line_scores[1] == []


def test_ambiguous_line_score_depends_on_adjacent_lines(model):
    rng = random.Random(2)
    clean_line = prose(rng, 1, words=1500)
    junk_words = junk(rng, 60).split()
    mixed_lines = [
        " ".join([clean_line, *junk_words[:count]])
        for count in range(10, len(junk_words), 10)
    ]
    ambiguous_line = mixed_lines[
        abs(model.score_texts(pa.array(mixed_lines)).to_numpy() - 0.5).argmin()
    ]
    texts = [
        f"{generate(rng, 1)}\n{ambiguous_line}\n{generate(rng, 1)}"
        for generate in (prose, junk)
    ]
    score_in_prose, score_in_junk = model.score_texts(pa.array(texts)).to_pylist()
    assert score_in_prose - score_in_junk > 0.3


def test_edge_case_rows_are_scored_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, *generate_long_texts(), "Short line.\n" * 20_000]
    docs = with_extra_columns(documents(spark, texts), "score", "label")
    expected_scores = [
        model.score_texts(pa.array([text or ""]))[0].as_py() for text in texts
    ]
    assert expected_scores[:4] == [0.0] * 4 and all(
        0 <= score <= 1 for score in expected_scores
    )
    assert_rows_equal(
        model.score(docs.union(docs)).select("doc_id", "score"),
        [*enumerate(expected_scores)] * 2,
    )
    expected_rows = [
        (n, "clutter", "clutter")
        for n, score in enumerate(expected_scores)
        if score >= 0.3
    ]
    assert_rows_equal(model.keep_good(docs, 0.3).drop("text"), expected_rows)


def test_training_ignores_null_conflicting_and_duplicate_labels(spark, labelled, model):
    docs, labels = labelled
    extra_rows = [(300, "a"), (301, "b"), (302, None), (None, "c")]
    docs = docs.union(docs).union(
        create_df(spark, "doc_id long, text string", extra_rows)
    )
    invalid_labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(300, None), (301, 0), (301, 1), (302, 1), (None, 1), (999, 0)],
    )
    retrained = fit_quality_model(
        with_extra_columns(docs, "id", "label"),
        labels.union(labels).union(invalid_labels),
    )
    assert retrained.chain.weights == pytest.approx(model.chain.weights)


def test_small_sample_separates_classes_and_empty_sample_gives_neutral_scores(
    spark, labelled
):
    docs, labels = labelled
    texts = pa.array([prose(random.Random(3), 3), junk(random.Random(3), 3)])
    prose_score, junk_score = (
        fit_quality_model(docs, labels, 60, max_lines=150)
        .score_texts(texts)
        .to_pylist()
    )
    assert prose_score > 0.9 and junk_score < 0.3
    untrained = fit_quality_model(documents(spark, []), labels)
    assert untrained.score_texts(texts).to_pylist() == pytest.approx([0.5, 0.5])
    assert untrained.score(documents(spark, [])).collect() == []
