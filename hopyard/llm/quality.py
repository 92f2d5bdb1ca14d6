"""Document quality scoring with a conditional random field (CRF) over each document's lines.

Each line is labelled good or bad based on its own features and those of the previous and next
lines, and adjacent labels are coupled. A document's score is the length-weighted mean of its lines'
forward-backward marginals, i.e. its expected fraction of good text.

The model is fitted on a bounded sample and has a few dozen parameters. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, xxhash64

from hopyard.llm.crf import LinearChainCRF
from hopyard.llm.frames import as_lookup
from hopyard.llm.line_features import FEATURES, LineFeatures, extract_line_features
from hopyard.llm.tasks import make_text_udf
from hopyard.session import drop_scratch_tables, materialize

# Floor on the scale, so a feature with low variance in the sample cannot dominate at scoring time.
_MIN_FEATURE_SCALE = 0.1
# Ratios measured on far fewer characters than this are noisy, so they are down-weighted.
_FULL_WEIGHT_CHARACTERS = 300
# A pass takes one step per line of the longest chain, so longer chains are split for training.
_TRAINING_CHAIN_LENGTH = 200


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the centre and spread used to standardise its features."""

    chain: LinearChainCRF
    centre: np.ndarray
    spread: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, a value from 0 to 1 that depends only on the row's full text.

        Blank lines are skipped, and null, empty or blank text scores 0. All rows and columns are
        preserved.
        """
        return docs.withColumn("score", self._score(docs, text_col))

    def keep_good(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving them unchanged."""
        return docs.filter(self._score(docs, text_col) >= threshold)

    def score_lines(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``line_scores``, the probability that each non-blank line is good."""

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            return _lists_by_text(self._marginals(lines)[:, None], lines, len(texts))

        line_scores_udf = make_text_udf(docs.sparkSession, score_batch, "array<double>")
        return docs.withColumn("line_scores", line_scores_udf(text_col))

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each text in a batch."""
        lines = extract_line_features(texts)
        good_chars = self._marginals(lines) * lines.characters
        total_chars = np.bincount(lines.document, lines.characters, len(texts))
        return pa.array(
            np.bincount(lines.document, good_chars, len(texts))
            / np.maximum(total_chars, 1)
        )

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        has_next = _same_as_next(lines.document)
        features = _add_context_features(
            _weighted_deviations(lines.features, self.centre, self.spread), has_next
        )
        return self.chain.marginals(features, has_next)

    def _score(self, docs: DataFrame, text_col: str) -> Column:
        return make_text_udf(docs.sparkSession, self.score_texts, "double")(text_col)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on labelled documents. Lines inherit their document's label: 1 good, 0 bad.

    Documents are sampled by a hash of the id, up to ``max_documents`` documents and ``max_lines``
    lines. Their features are collected to the driver, but their text is not. Null ids, null labels
    and ids with conflicting labels are ignored, and rows are deduplicated. With no labelled lines,
    the model assigns every line a probability of 0.5.
    """
    labels_by_id = labels.filter(col(label_col).isin(0, 1)).groupBy(
        col(id_col).alias("id")
    )
    labels_by_id = labels_by_id.agg(avg(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("id"), "id").limit(max_documents)
    features_udf = make_text_udf(docs.sparkSession, _features_by_text, "array<double>")
    sample_df = materialize(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .join(as_lookup(sampled_labels, max_documents), "id")
        .select(
            xxhash64("id", "text").alias("draw"),
            "label",
            features_udf("text").alias("lines"),
        )
        .distinct()
        .withColumn("count", expr(f"size(lines) DIV {len(FEATURES)}")),
        "quality-sample",
    )
    sample = _collect_bounded_sample(sample_df, max_documents, max_lines)
    drop_scratch_tables(sample_df)

    line_counts = sample["count"].to_numpy()
    raw_features = (
        sample["lines"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    observations = raw_features if len(raw_features) else np.zeros((1, len(FEATURES)))
    centre = np.median(observations, axis=0)
    spread = observations.std(axis=0).clip(_MIN_FEATURE_SCALE)
    # Labels are constant within a document, so chain documents in pairs to learn label transitions.
    has_next = _same_as_next(np.repeat(np.arange(len(line_counts)) // 2, line_counts))
    targets = np.repeat(sample["label"].to_numpy().astype(np.int64), line_counts)
    features = _add_context_features(
        _weighted_deviations(raw_features, centre, spread), has_next
    )
    has_next[_TRAINING_CHAIN_LENGTH::_TRAINING_CHAIN_LENGTH] = False
    return QualityModel(
        LinearChainCRF.fit(features, targets, has_next, penalty), centre, spread
    )


def _collect_bounded_sample(
    sample_df: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect documents in ascending hash order, up to the document and line limits."""
    eligible_df = sample_df.filter(col("count").between(1, max_lines)).orderBy("draw")
    line_counts = (
        eligible_df.select("count").limit(max_documents).toArrow()["count"].to_numpy()
    )
    return eligible_df.limit(
        int(np.searchsorted(np.cumsum(line_counts), max_lines, "right"))
    ).toArrow()


def _features_by_text(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    return _lists_by_text(lines.features, lines, len(texts))


def _lists_by_text(
    line_values: np.ndarray, lines: LineFeatures, texts: int
) -> pa.Array:
    """Flatten the per-line values into one list per text."""
    offsets = (
        np.searchsorted(lines.document, np.arange(texts + 1)) * line_values.shape[1]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), line_values.ravel())


def _same_as_next(chain_ids: np.ndarray) -> np.ndarray:
    return np.diff(chain_ids, append=-1) == 0


def _weighted_deviations(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Standardise each line's features, shrinking those of short lines towards zero."""
    char_counts = np.exp(features[:, [FEATURES.index("log characters")]])
    return (
        (features - centre)
        / spread
        * np.sqrt(char_counts / (char_counts + _FULL_WEIGHT_CHARACTERS))
    )


def _add_context_features(features: np.ndarray, has_next: np.ndarray) -> np.ndarray:
    """Add a bias term and append the features of the previous and next lines."""
    features = np.column_stack([np.ones(len(features)), features])
    prev_features = np.roll(features * has_next[:, None], 1, axis=0)
    next_features = np.roll(features, -1, axis=0) * has_next[:, None]
    return np.hstack([features, prev_features, next_features])
