"""Detect states renamed in the source and restate historical counts under their current names."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, every
from pyspark.sql.types import StructType

from hopyard.operators.counting import GOLD_DIMENSIONS, count_by
from hopyard.operators.joins import null_safe_join
from hopyard.operators.ranking import top_n_per_group
from hopyard.operators.snapshots import Dates, get_distinct_dates
from hopyard.schemas import GOLD_SCHEMA, LOCATION, PARTITION_KEYS, UNKNOWN, build_schema
from hopyard.session import (
    drop_scratch_tables,
    frees_scratch,
    create_local_df,
    materialize,
    materialize_with_metrics,
)
from hopyard.sources.snapshot_table import SnapshotTable


@frees_scratch
def find_renames(silver: DataFrame) -> DataFrame:
    """Return ``country``, ``former_name``, ``new_name`` and ``renamed_on`` for each renamed state.

    A state counts as renamed if more than half, and at least two, of its ids move to a previously
    unseen state of the same country in the next snapshot. Only the earliest rename is kept for each
    former name.
    """
    known_state_rows = silver.filter(col("state") != UNKNOWN).select(
        "id", *PARTITION_KEYS
    )
    state_counts = materialize(
        known_state_rows.groupBy(*PARTITION_KEYS).agg(count("id").alias("ids")), "sizes"
    )
    date_pairs = pairwise(get_distinct_dates(silver))
    calendar = create_local_df(
        silver.sparkSession, date_pairs, build_schema(["before", "ingestion_date"])
    )
    new_states = state_counts.groupBy(*LOCATION).agg(
        F.min("ingestion_date").alias("ingestion_date")
    )
    new_states = materialize(new_states.join(calendar, "ingestion_date"), "debuts")
    new_state_rows = null_safe_join(
        known_state_rows.dropna(subset="id"), new_states, PARTITION_KEYS
    ).selectExpr(
        "id",
        "country",
        "before AS ingestion_date",
        "state AS new_name",
        "ingestion_date AS renamed_on",
    )
    transitions = null_safe_join(
        known_state_rows, new_state_rows, ["id", "ingestion_date", "country"]
    )
    transition_counts = count_by(
        transitions, [*PARTITION_KEYS, "new_name", "renamed_on"], "moved"
    )
    candidates = null_safe_join(transition_counts, state_counts, PARTITION_KEYS).filter(
        "moved >= 2 AND 2 * moved > ids"
    )
    earliest_renames = top_n_per_group(
        candidates, LOCATION, [asc("renamed_on"), asc("new_name")]
    )
    return earliest_renames.selectExpr(
        "country", "state AS former_name", "new_name", "renamed_on"
    )


@frees_scratch
def restated_counts(silver: DataFrame, renames: DataFrame) -> DataFrame:
    """Count distinct ids per date, current state name and type, treating null as one id.

    ``restated_count`` is the number of those ids that were stored only under former names.
    """
    current_name = col("current_name")
    return (
        null_safe_join(silver, _resolve_rename_chains(renames), LOCATION, "left")
        .withColumn("state", coalesce(current_name, "state"))
        .groupBy(*GOLD_DIMENSIONS, "id")
        .agg(every(current_name.isNotNull()).alias("restated"))
        .groupBy(*GOLD_DIMENSIONS)
        .agg(
            count("*").alias("breweries_count"),
            count_if("restated").alias("restated_count"),
        )
    )


def write_restatement(silver: DataFrame, path: str) -> DataFrame:
    """Write the ``renames`` and ``counts`` tables under ``path`` and return the stored counts."""
    renames = find_renames(silver)
    dates = get_distinct_dates(silver)
    renames.write.mode("overwrite").parquet(f"{path}/renames")
    counts = restated_counts(silver, renames)
    schema = StructType([*GOLD_SCHEMA]).add("restated_count", "long")
    table = SnapshotTable(f"{path}/counts", schema, ("ingestion_date",))
    table.replace_dates(counts, dates)
    drop_scratch_tables(renames, counts)
    return table.read(silver.sparkSession, Dates(dates))


def _resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Map each former state name to its ``current_name``, doubling the hops followed per iteration.

    A new name always first appears after the one it replaces, so chains cannot contain cycles.
    """
    name_mapping = renames.selectExpr(
        "country", "former_name AS state", "new_name AS current_name"
    )
    while True:
        next_names = name_mapping.toDF("country", "current_name", "next_name")
        joined, metrics = materialize_with_metrics(
            null_safe_join(
                name_mapping, next_names, ["country", "current_name"], "left"
            ),
            "names",
            steps=count("next_name"),
        )
        latest_name = coalesce("next_name", "current_name").alias("current_name")
        name_mapping = joined.select(*LOCATION, latest_name)
        if not metrics["steps"]:
            return name_mapping
