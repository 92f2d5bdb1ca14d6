"""Deterministic train/test splitting of listings and model evaluation on the test set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, substring, when

from hopyard.session import materialize_with_metrics

log = logging.getLogger(__name__)

# Ids end in a hexadecimal digit, so this holds out about 3/16 of the labelled listings.
_TEST_ID_SUFFIXES = ("0", "1", "2")


@dataclass(frozen=True)
class Predictions:
    """A model's prediction for each listing, with its evaluation metrics.

    ``accuracy`` is the fraction of test listings predicted correctly. ``baseline`` is the accuracy
    of always predicting the most frequent training label. Both are None if the test set is empty.
    """

    rows: DataFrame
    accuracy: float | None
    baseline: float | None


def assign_split(label: Column) -> Column:
    """Assign train, test or unlabelled. Splitting by id keeps the split stable across snapshots."""
    is_held_out = substring("id", -1, 1).isin(*_TEST_ID_SUFFIXES)
    return (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def score(
    rows: DataFrame, label: Column, predicted_label: Column, majority_label: Column
) -> Predictions:
    """Materialize ``rows`` and compute test accuracy in the same pass."""

    def compute_accuracy(prediction: Column) -> Column:
        return avg(
            when(col("split") == "test", label.eqNullSafe(prediction).cast("double"))
        )

    materialized_rows, metrics = materialize_with_metrics(
        rows,
        "predictions",
        accuracy=compute_accuracy(predicted_label),
        baseline=compute_accuracy(majority_label),
    )
    log.info("Test accuracy %(accuracy)s against a baseline of %(baseline)s", metrics)
    return Predictions(materialized_rows, **metrics)
