"""Split near-duplicate clusters of any size into groups small enough for one task to compare.

A first pass links close duplicates by comparing each block of a cluster with its pivot. Members
left outside the cluster's largest connected component are unresolved ("stragglers"). Most have too
many unique shingles to match anything and are pruned. Only the rest are compared with all blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hopyard.llm.frames import filter_by_ids
from hopyard.llm.shingles import shingle_sets
from hopyard.llm.tasks import (
    BATCH_BYTES,
    Batches,
    balanced_ranges,
    byte_lengths,
    map_batches,
)
from hopyard.session import frees_scratch, materialize


@dataclass(frozen=True)
class CandidateClusters:
    """Materialized ``members`` (``pivot``, ``id``, ``load``, ``core``, ``n_shingles``) and their
    ``texts``. Methods return ``group``, ``id`` rows, with a load of about ``group_load`` per group.
    """

    members: DataFrame
    texts: DataFrame
    words: int
    threshold: Fraction
    group_load: int

    def around_pivots(self) -> DataFrame:
        """Group each block of a cluster's core members with the cluster's pivot."""
        members = self._in_blocks(self.members.filter("core"), ["pivot"])
        pivots = members.select("block", "pivot").distinct()
        return members.select("block", "id").union(pivots).toDF("group", "id")

    @frees_scratch
    def around_stragglers(self, components: DataFrame) -> DataFrame:
        """Return a group for each block pair that could link two of the known ``components``."""
        labelled = self.members.join(components.toDF("id", "component"), "id", "left")
        sizes = labelled.groupBy("pivot", "component").agg(
            count("component").alias("members"), F.min("n_shingles").alias("smallest")
        )
        largest = F.max(struct("members", "component"))["component"].alias("largest")
        summary = sizes.groupBy("pivot").agg(
            largest, F.min("smallest").alias("smallest")
        )
        in_largest_component = coalesce(col("component") == col("largest"), lit(False))

        # Jaccard upper bound: assume a match has all shared shingles and as few others as possible.
        max_overlap = col("n_shingles") - coalesce("private", lit(0))
        min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
        candidates = (
            labelled.join(self._private_shingles(), "id", "left")
            .join(materialize(summary, "crowd-summary"), "pivot")
            .filter(
                max_overlap * self.threshold.denominator
                >= min_union * self.threshold.numerator
            )
            .select(
                "pivot", "id", "load", "core", in_largest_component.alias("settled")
            )
        )
        members = self._in_blocks(
            materialize(candidates, "hopeful"), ["pivot", "core", "settled"]
        )

        blocks = members.select("pivot", "block", "core", "settled").distinct()
        pairs = blocks.filter("NOT settled").alias("a").join(blocks.alias("b"), "pivot")
        candidate_pairs = pairs.filter(
            "(a.core OR b.core) AND (b.settled OR a.block <= b.block)"
        )
        tiles = candidate_pairs.selectExpr(
            "xxhash64(a.block, b.block) AS group",
            "explode(array_distinct(array(a.block, b.block))) AS block",
        )
        return tiles.join(members, "block").select("group", "id")

    def _private_shingles(self) -> DataFrame:
        """Count shingles unique to each ``id`` across all cluster members, as ``private``."""
        shingle_size = self.words

        def count_shingles(batches: Batches) -> Batches:
            for batch in batches:
                for start, stop in balanced_ranges(
                    byte_lengths(batch["text"]), BATCH_BYTES
                ):
                    sets = list(shingle_sets(batch["text"][start:stop], shingle_size))
                    doc_ids = np.repeat(
                        batch["id"][start:stop].to_numpy(), list(map(len, sets))
                    )
                    shingles, first_idx, _, doc_counts = np.unique_all(
                        np.concatenate(sets)
                    )
                    columns = [shingles.view(np.int64), doc_ids[first_idx], doc_counts]
                    yield pa.record_batch(columns, ["shingle", "id", "holders"])

        texts = filter_by_ids(self.texts, self.members)
        return (
            map_batches(texts, count_shingles, "shingle long, id long, holders long")
            .groupBy("shingle")
            .agg(F.min("id").alias("id"), F.sum("holders").alias("holders"))
            .filter("holders = 1")
            .groupBy("id")
            .agg(count("*").alias("private"))
        )

    def _in_blocks(self, members: DataFrame, keys: list[str]) -> DataFrame:
        """Hash-partition the members of each key into blocks of about half of ``group_load``."""
        num_blocks = ceil(2 * F.sum("load") / self.group_load).alias("blocks")
        block_counts = materialize(
            members.groupBy(*keys).agg(num_blocks), "block-counts"
        )
        block_id = xxhash64(*keys, pmod(xxhash64("pivot", "id"), "blocks"))
        return materialize(
            members.join(block_counts, keys).withColumn("block", block_id), "blocks"
        )
