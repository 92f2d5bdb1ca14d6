"""Tests for scratch storage and temporary session configuration."""

from __future__ import annotations

from pathlib import Path

import pytest

from hopyard.session import (
    CHECKPOINT_DIR_CONF,
    SHUFFLE_PARTITIONS_CONF,
    drop_scratch_tables,
    frees_scratch,
    materialize,
    new_scratch_path,
    session_defaults,
)
from tests.comparing import assert_rows_equal


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_cleanup_drops_intermediates_but_keeps_result_and_external_data(
    spark, tmp_path
):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    paths_before = set(scratch_dir.iterdir())
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))

    @frees_scratch
    def double_ids(df, iterations: int):
        materialized_df = materialize(df.selectExpr("2 * id AS id"), "step")
        return (
            double_ids(materialized_df, iterations - 1).filter("id > 0")
            if iterations > 1
            else materialized_df
        )

    assert_rows_equal(double_ids(input_df, 3), [(8,), (16,)])
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1
    drop_scratch_tables(input_df)
    assert input_df.count() == 3


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(spark, "anything")


def test_session_defaults_respect_explicit_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    with pytest.raises(InterruptedError):
        with session_defaults(spark, {unset_key: "3", SHUFFLE_PARTITIONS_CONF: "3"}):
            assert (
                spark.conf.get(unset_key),
                spark.conf.get(SHUFFLE_PARTITIONS_CONF),
            ) == ("3", "8")
            raise InterruptedError
    assert (
        spark.conf.get(unset_key, None),
        spark.conf.get(SHUFFLE_PARTITIONS_CONF),
    ) == (None, "8")
