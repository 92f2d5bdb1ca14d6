"""Completeness gate: publish an ingested date only if it retains most ids of the previous snapshot.

A truncated fetch looks like a success. Loading it would drop breweries from every report, so each
date is cleaned in scratch storage and validated before Silver or Gold is modified.
"""

from __future__ import annotations

import logging
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import BooleanType, LongType, StructType

from hopyard.operators.counting import count_by, sum_counts
from hopyard.operators.snapshots import Dates, get_distinct_dates, filter_partition
from hopyard.plans.gold import load_gold
from hopyard.plans.silver import silver_rows
from hopyard.schemas import SILVER_SCHEMA, build_schema
from hopyard.session import drop_scratch_tables, create_local_df, materialize
from hopyard.sources.lake import Lake
from hopyard.sources.snapshot_table import SnapshotTable

log = logging.getLogger(__name__)

MAX_LOSS_RATIO = Fraction(1, 5)


class _PublishDecision(NamedTuple):
    ingestion_date: str
    candidate_rows: int
    baseline_date: str | None
    baseline_ids: int
    lost_ids: int
    published: bool


_COUNT_TYPES = dict.fromkeys(("candidate_rows", "baseline_ids", "lost_ids"), LongType())
_DECISION_SCHEMA = build_schema(
    _PublishDecision._fields, published=BooleanType(), **_COUNT_TYPES
)


def held_snapshots_table(path: str) -> SnapshotTable:
    """Return the table that stores the rows of held snapshots with their completeness metrics."""
    return SnapshotTable(
        path,
        StructType([*SILVER_SCHEMA, *_DECISION_SCHEMA.fields[1:-1]]),
        ("ingestion_date",),
    )


def publish_if_complete(
    records: DataFrame,
    lake: Lake,
    held_table: SnapshotTable,
    max_loss_ratio: Fraction = MAX_LOSS_RATIO,
) -> DataFrame:
    """Validate each date in the raw ``records``, oldest first, and return one report row per date.

    A date's baseline is the latest Silver snapshot on or before it, including any accepted earlier
    in this call. A date missing more than ``max_loss_ratio`` of the baseline ids is written to
    ``held_table``. Otherwise it overwrites that date in Silver and then in Gold. ``silver_rows``
    and ``gold_total`` are read back from storage.
    """
    spark = records.sparkSession
    date_key = ["ingestion_date"]
    candidates = materialize(
        silver_rows(records).sortWithinPartitions(*date_key), "candidates"
    )
    snapshots = dict.fromkeys(lake.silver.dates(spark))
    decisions = []
    for date in get_distinct_dates(candidates):
        baseline_dates = sorted(Dates(last=date).among(snapshots))[-1:]
        baseline_date = max(baseline_dates, default=None)
        candidate = filter_partition(candidates, date)
        baseline = snapshots.get(baseline_date) or lake.silver.read(
            spark, Dates(baseline_dates)
        )
        row_count, baseline_count, lost_count = _compute_id_overlap(candidate, baseline)
        decisions.append(
            _PublishDecision(
                date,
                row_count,
                baseline_date,
                baseline_count,
                lost_count,
                lost_count <= max_loss_ratio * baseline_count,
            )
        )
        if decisions[-1].published:
            snapshots[date] = candidate
        else:
            log.warning(
                "Holding %s: it lacks %d of the %d ids of %s",
                date,
                lost_count,
                baseline_count,
                baseline_date,
            )

    dates = [decision.ingestion_date for decision in decisions]
    published_dates = [
        decision.ingestion_date for decision in decisions if decision.published
    ]
    decisions_df = create_local_df(spark, decisions, _DECISION_SCHEMA)
    lake.silver.replace_dates(candidates, published_dates)
    load_gold(
        lake.silver.read(spark, Dates(published_dates)), lake.gold, published_dates
    )
    held_df = candidates.filter(~col(*date_key).isin(published_dates)).join(
        decisions_df, date_key
    )
    held_table.replace_dates(held_df.select(*held_table.schema.names), dates)
    drop_scratch_tables(candidates)

    silver_counts = count_by(
        lake.silver.read(spark, Dates(dates)), date_key, "silver_rows"
    )
    gold_totals = sum_counts(
        lake.gold.read(spark, Dates(dates)), date_key, "gold_total"
    )
    report_df = (
        decisions_df.join(silver_counts, date_key, "left")
        .join(gold_totals, date_key, "left")
        .fillna(0)
    )
    return report_df.withColumnRenamed("ingestion_date", "run_date")


def _compute_id_overlap(
    candidate: DataFrame, baseline: DataFrame
) -> tuple[int, int, int]:
    """Return distinct id counts as (candidate, baseline, baseline only). Null counts as one id."""
    tagged_ids = candidate.selectExpr("id", "true AS new").union(
        baseline.selectExpr("id", "false")
    )
    id_flags = tagged_ids.groupBy("id").agg(
        F.max("new").alias("new"), (~F.min("new")).alias("old")
    )
    return tuple(
        id_flags.agg(count_if("new"), count_if("old"), count_if(~col("new"))).first()
    )
