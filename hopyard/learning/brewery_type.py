"""Predict a brewery's type with naive Bayes on name tokens and missing-value indicators.

The model is a table with one row per observed (type, token) pair and is applied with a join, so it
scales to any number of types and tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    size,
    struct,
    try_element_at,
    when,
)

from hopyard.functions.text import blank_to_null, words
from hopyard.learning.holdout import Predictions, score, assign_split
from hopyard.operators.counting import count_by
from hopyard.session import (
    drop_scratch_tables,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

_SMOOTHING = 0.1
_NULL_INDICATOR_COLUMNS = ("street", "phone", "website_url", "latitude")


def _extract_feature_tokens() -> Column:
    """Build feature tokens from the name's words, its last one and two words, and null columns."""
    name_words = col("name_words")
    last_word, second_last_word = (
        try_element_at(name_words, lit(index)) for index in (-1, -2)
    )
    suffix_tokens = (
        concat_ws(" ", lit("ends in"), last_word),
        concat_ws(" ", lit("ends in both"), second_last_word, last_word),
    )
    null_indicators = (
        when(col(column).isNull(), f"has no {column}")
        for column in _NULL_INDICATOR_COLUMNS
    )
    return array_union(
        name_words, array_compact(array(*suffix_tokens, *null_indicators))
    )


def predict_types(listings: DataFrame) -> Predictions:
    """Return a ``predicted_type`` for each listing, along with its ``split`` and ``known_type``.

    The model is fitted on the training split only. It chooses among the types that share a token
    with the listing and falls back to the most frequent type if there are none.
    """
    known_type = col("known_type")
    predicted_type = col("predicted_type")
    features = listings.withColumns(
        {
            "known_type": blank_to_null(lower("brewery_type")),
            "name_words": words(coalesce("name", lit(""))),
        }
    ).select(
        "id",
        assign_split(known_type).alias("split"),
        known_type,
        _extract_feature_tokens().alias("tokens"),
    )
    examples = materialize(features, "examples")
    training = examples.filter(col("split") == "train").withColumnRenamed(
        "known_type", "type"
    )
    aggregations = (
        count("*").alias("listings"),
        F.sum(size("tokens")).alias("type_tokens"),
    )
    types, metrics = materialize_with_metrics(
        training.groupBy("type").agg(*aggregations),
        "types",
        commonest=F.min(struct(-col("listings"), "type"))["type"],
    )
    most_likely_types = _likeliest_types(examples, training, types)
    majority_label = lit(metrics["commonest"]).cast("string")
    type_with_fallback = coalesce("type", majority_label).alias("predicted_type")
    prediction_rows = examples.join(most_likely_types, "id", "left").select(
        "id", "split", known_type, type_with_fallback
    )
    predictions = score(prediction_rows, known_type, predicted_type, majority_label)
    drop_scratch_tables(examples, types, most_likely_types)
    return predictions


@frees_scratch
def _likeliest_types(
    examples: DataFrame, training: DataFrame, types: DataFrame
) -> DataFrame:
    """Return ``id`` and the most likely ``type`` for examples with an in-vocabulary token."""
    token = explode("tokens").alias("token")
    token_counts = materialize(
        count_by(training.select("type", token), ["type", "token"], "n"), "counts"
    )
    vocabulary, metrics = materialize_with_metrics(
        token_counts.select("token").distinct(), "vocabulary", size=count("*")
    )
    known_tokens = materialize(
        examples.select("id", token).join(vocabulary, "token"), "present"
    )

    # Each token contributes the smoothed log probability of an unseen token, plus a gain for the
    # types it occurred with in training.
    log_gain = F.sum(log1p(col("n") / _SMOOTHING).cast("decimal(18, 12)")).alias("gain")
    unseen_log_prob = log(
        _SMOOTHING / (col("type_tokens") + _SMOOTHING * metrics["size"])
    )
    log_score = log("listings") + col("known_tokens") * unseen_log_prob + col("gain")
    return (
        known_tokens.join(token_counts, "token")
        .groupBy("id", "type")
        .agg(log_gain)
        .join(types, "type")
        .join(count_by(known_tokens, ["id"], "known_tokens"), "id")
        .groupBy("id")
        .agg(F.min(struct(-log_score, "type"))["type"].alias("type"))
    )
