"""Tests that evaluate the prediction models on held-out listings."""

from __future__ import annotations

from statistics import mean, mode

import pytest
from pyspark.sql.functions import col, when

from hopyard.learning.brewery_type import predict_types
from hopyard.learning.location import predict_locations
from hopyard.learning.queries import brewery_type_prediction, missing_state_prediction
from hopyard.operators.snapshots import get_latest_listings
from hopyard.sources.tables import read_table
from tests.building import listing, silver
from tests.comparing import assert_rows_equal


@pytest.fixture
def listings(spark, sample_extracts):
    return get_latest_listings(read_table(spark, sample_extracts, "silver_snapshots"))


def replace_test_set_labels(listings_df, column: str):
    is_test_row = col("id").rlike("[012]$")
    return listings_df.withColumn(
        column, when(is_test_row, "other").otherwise(col(column))
    )


def test_type_prediction_beats_baseline_without_label_leakage(listings):
    result = predict_types(listings)
    rows = result.rows.collect()
    test_rows = [row for row in rows if row.split == "test"]
    majority_class = mode(row.known_type for row in rows if row.split == "train")
    assert len(rows) == listings.count() and len(test_rows) >= 100
    assert result.accuracy == pytest.approx(
        mean(r.predicted_type == r.known_type for r in test_rows)
    )
    assert result.baseline == pytest.approx(
        mean(r.known_type == majority_class for r in test_rows)
    )
    assert result.accuracy >= result.baseline + 0.1

    masked_df = predict_types(replace_test_set_labels(listings, "brewery_type")).rows
    assert_rows_equal(
        masked_df.select("id", "predicted_type"),
        [(r.id, r.predicted_type) for r in rows],
    )


def test_location_prediction_is_accurate_without_label_leakage(listings):
    result = predict_locations(listings)
    rows = result.rows.collect()
    is_correct = [row[2:4] == row[4:] for row in rows if row.split == "test"]
    assert len(is_correct) >= 100
    assert (
        result.accuracy == pytest.approx(mean(is_correct)) and result.accuracy >= 0.85
    )

    masked_rows = predict_locations(
        replace_test_set_labels(listings, "state")
    ).rows.collect()
    assert_rows_equal(
        [(r.id, *r[4:]) for r in masked_rows], [(r.id, *r[4:]) for r in rows]
    )


def test_every_prediction_is_a_training_label(spark, extracts):
    rows = brewery_type_prediction(spark, extracts).collect()
    assert {r.predicted_type for r in rows} <= {
        r.known_type for r in rows if r.split == "train"
    }
    rows = missing_state_prediction(spark, extracts).collect()
    assert {row[4:] for row in rows} <= {
        row[2:4] for row in rows if row.split == "train"
    }


def test_type_prediction_handles_many_separable_classes(spark):
    rows = [
        listing(f"{n}-{suffix}", name=f"Style{n} Brewing", brewery_type=f"type {n}")
        for n in range(250)
        for suffix in "0abc"
    ]
    assert predict_types(silver(spark, rows)).accuracy == 1


@pytest.mark.parametrize("taught", [[], ["Nano"], ["Nano", "large"]])
def test_type_prediction_handles_little_or_no_training_data(spark, taught):
    rows = [
        listing(f"{n}x", name=None, brewery_type=label)
        for n, label in enumerate(taught)
    ]
    rows += [listing("b0"), listing("", brewery_type="")]
    predictions_by_id = {
        row.id: row for row in predict_types(silver(spark, rows)).rows.collect()
    }
    assert (predictions_by_id["b0"].split, predictions_by_id[""].split) == (
        "test",
        "unlabelled",
    )
    allowed_labels = {label.lower() for label in taught} or {None}
    assert {row.predicted_type for row in predictions_by_id.values()} <= allowed_labels


def test_distant_listing_gets_predicted_location_unless_training_set_is_empty(spark):
    distant_listing = listing("b0", latitude=-90.0, longitude=-180.0, state="Unknown")
    predictions_df = predict_locations(
        silver(spark, [distant_listing, listing("b9", latitude=90.0)])
    ).rows
    expected = [("unlabelled", "North"), ("train", "North")]
    assert_rows_equal(predictions_df.select("split", "predicted_state"), expected)
    untrained_result = predict_locations(silver(spark, [distant_listing]))
    assert_rows_equal(
        untrained_result.rows.select("predicted_country", "predicted_state"),
        [(None, None)],
    )
    assert untrained_result.accuracy is None
