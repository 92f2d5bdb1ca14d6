"""Sampling of listings for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, least, lit, sha2

from hopyard.operators.counting import count_by
from hopyard.operators.joins import null_safe_join
from hopyard.operators.ranking import top_n_per_group
from hopyard.schemas import PARTITION_KEYS

_OUTPUT_COLUMNS = (*PARTITION_KEYS, "id", "name", "brewery_type", "city")


def stratified_sample(silver: DataFrame, per_state: int = 10) -> DataFrame:
    """Sample up to ``per_state`` listings per state and date, so small states are represented.

    Listings are selected by id hash, so the sample is deterministic and the same breweries recur
    across dates. ``weight`` is the number of listings that each sampled row represents.
    """
    rows_with_id = silver.filter(col("id").isNotNull()).select(*_OUTPUT_COLUMNS)
    hashed = rows_with_id.withColumn("digest", sha2("id", 256))
    sampled = top_n_per_group(hashed, PARTITION_KEYS, [asc("digest")], per_state)
    stratum_sizes = count_by(rows_with_id, PARTITION_KEYS, "size")
    weight = col("size") / least("size", lit(per_state))
    return null_safe_join(sampled, stratum_sizes, PARTITION_KEYS).select(
        *_OUTPUT_COLUMNS, weight.alias("weight")
    )
