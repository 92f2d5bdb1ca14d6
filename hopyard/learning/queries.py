"""Train and apply the models on a folder of extracts, logging their test accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopyard.learning.brewery_type import predict_types
from hopyard.learning.location import predict_locations
from hopyard.operators.snapshots import get_latest_listings
from hopyard.sources.tables import read_table


def brewery_type_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the brewery type for every current listing."""
    return predict_types(
        get_latest_listings(read_table(spark, folder, "silver_snapshots"))
    ).rows


def missing_state_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the country and state for every current listing that has coordinates."""
    return predict_locations(
        get_latest_listings(read_table(spark, folder, "silver_snapshots"))
    ).rows
