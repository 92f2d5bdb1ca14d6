"""Predict country and state from coordinates.

The model is a hierarchical grid. Each cell predicts the most frequent location among its training
listings, falling back to the smallest parent cell (2, 4, 8, ... cells wide) that contains any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
)

from hopyard.geo.positions import placed
from hopyard.learning.holdout import Predictions, score, assign_split
from hopyard.operators.counting import count_by
from hopyard.operators.joins import salted_join
from hopyard.quality.silver import has_unknown_location
from hopyard.schemas import LOCATION
from hopyard.session import materialize, materialize_with_metrics

_CELL_KEY = ("row", "column")


def predict_locations(listings: DataFrame, cells_per_degree: int = 8) -> Predictions:
    """Return the predicted and stored country and state for each listing with coordinates."""
    label = when(~has_unknown_location(), array(*LOCATION))
    features = placed(listings).select(
        "id",
        assign_split(label).alias("split"),
        *LOCATION,
        floor((col("latitude") + 90) * cells_per_degree).alias("row"),
        floor(pmod("longitude", lit(360)) * cells_per_degree).alias("column"),
    )
    examples = materialize(features, "examples")
    # Aggregate first so that training scales with the number of grid cells rather than listings.
    with_train_labels = examples.withColumn(
        "label", when(col("split") == "train", label)
    )
    cell_votes = materialize(
        count_by(with_train_labels, [*_CELL_KEY, "label"], "votes"), "cells"
    )

    root_level = (360 * cells_per_degree).bit_length()
    parent_cells = explode(array(*map(_parent_cell, range(root_level + 1)))).alias(
        "square"
    )
    parent_labels, metrics = materialize_with_metrics(
        _select_majority_labels(
            cell_votes.filter(col("label").isNotNull()).select(
                parent_cells, "label", "votes"
            )
        ),
        "squares",
        commonest=F.max(when(col("square.size") == root_level, col("winner"))),
    )
    model = (
        cell_votes.select(*_CELL_KEY)
        .distinct()
        .select(*_CELL_KEY, parent_cells)
        .join(parent_labels, "square")
        .groupBy(*_CELL_KEY)
        .agg(min_by("winner", "square.size").alias("winner"))
    )
    prediction_columns = {
        f"predicted_{key}": col("winner")[index] for index, key in enumerate(LOCATION)
    }
    prediction_rows = salted_join(examples, model, _CELL_KEY, "left").withColumns(
        prediction_columns
    )
    majority_label = lit(metrics["commonest"]).cast("array<string>")
    return score(
        prediction_rows.drop(*_CELL_KEY, "winner"),
        label,
        array(*prediction_columns),
        majority_label,
    )


def _parent_cell(size: int) -> Column:
    """Return the parent cell, ``2 ** size`` cells wide, that contains the row's grid cell."""
    parent_indices = (shiftright(axis, size).alias(axis) for axis in _CELL_KEY)
    return struct(lit(size).alias("size"), *parent_indices)


def _select_majority_labels(votes: DataFrame) -> DataFrame:
    """Select the label with the most votes per parent cell, breaking ties by the smallest label."""
    vote_totals = votes.groupBy("square", "label").agg(F.sum("votes").alias("votes"))
    majority_label = F.min(struct(-col("votes"), "label"))["label"]
    return vote_totals.groupBy("square").agg(majority_label.alias("winner"))
