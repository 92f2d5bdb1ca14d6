"""Near-duplicate detection: Chosen Path search on MinHash sketches, verified on full shingle sets.

1. Compute a fingerprint and a sketch of each text's shingle set, and deduplicate identical sets.
2. Generate small groups and large clusters of candidates with the ``chosen_path`` trees.
3. Verify each group in one task by intersecting its full sets, emitting a spanning forest rather
   than all matching pairs. The ``crowds`` module splits large clusters into such groups.
4. Take the connected components of those edges as the clusters of near duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    xxhash64,
)

from hopyard.llm.chosen_path import (
    ForestConfig,
    partition_by_group,
    label_connected_components,
)
from hopyard.llm.crowds import CandidateClusters
from hopyard.llm.frames import as_lookup, filter_by_ids, unique_column_name
from hopyard.llm.shingles import intersection_sizes, minwise_sketches, shingle_sets
from hopyard.llm.tasks import (
    Batches,
    map_batches,
    make_text_udf,
    rebatch_by_key,
    sanitise_text,
)
from hopyard.operators.components import connected_components
from hopyard.operators.ranking import top_n_per_group
from hopyard.session import (
    drop_scratch_tables,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. Matches are verified exactly; each is found with probability at least ``recall``.

    A task compares about ``group_size`` documents or ``group_shingles`` shingles at a time.

    Rows with a null id, a null text or no words never match. Rows that share an id are treated as
    one document, represented by one of their texts, chosen deterministically. Empty input produces
    empty output.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    seed: int = 0
    group_size: int = 500
    group_shingles: int = 2_000_000
    key: str = "doc_id"
    text: str = "text"

    @frees_scratch
    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component)
        and ``kept`` (whether that is its own id). Other columns are ignored."""
        sketches = materialize(self._sketch(docs), "sketches")
        deduplicated = top_n_per_group(
            sketches.filter("id IS NOT NULL"), ["id"], [asc("pick")]
        )
        non_empty = deduplicated.filter("n_shingles > 0")
        min_aggs = (F.min(name).alias(name) for name in ("id", "n_shingles", "sketch"))
        load = greatest("n_shingles", lit(self.group_shingles // self.group_size))
        sets = materialize(non_empty.groupBy("fingerprint").agg(*min_aggs), "sets")
        joined = non_empty.join(
            sets.select("fingerprint", col("id").alias("first")), "fingerprint"
        )
        exact_edges = joined.filter("id != first").select("first", "id")
        near_edges = self._links(
            sets.drop("fingerprint").withColumn("load", load), docs
        )
        components = connected_components(near_edges.union(exact_edges)).toDF(
            "id", "component"
        )
        component = coalesce("component", "id")
        return sketches.join(components, "id", "left").select(
            col("id").alias(self.key),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping each component's minimum-id row with all its columns."""
        components = self.classes(docs)
        id_counts = (
            components.filter(col(self.key).isNotNull())
            .groupBy(self.key, "kept")
            .count()
        )
        duplicate_ids, metrics = materialize_with_metrics(
            id_counts.filter("NOT kept OR count > 1"),
            "duplicates",
            ids=count("*"),
            repeated=count_if("kept"),
        )
        drop_scratch_tables(components)

        def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
            join_key = unique_column_name(docs, "other")
            lookup = as_lookup(
                ids.select(col(self.key).alias(join_key)), metrics["ids"]
            )
            return docs.join(lookup, col(self.key) == col(join_key), how)

        unique_docs = join_on_ids(duplicate_ids, "left_anti")
        if not metrics["repeated"]:
            return unique_docs
        rank_col = unique_column_name(docs, "place")
        repeated_docs = join_on_ids(duplicate_ids.filter("kept"), "left_semi")
        deduplicated = top_n_per_group(
            repeated_docs, [self.key], [xxhash64(self.text)], rank=rank_col
        )
        return unique_docs.union(deduplicated.drop(rank_col))

    def _sketch(self, docs: DataFrame) -> DataFrame:
        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = list(shingle_sets(texts, self.words))
            columns = {
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "sketch": [row.tobytes() for row in minwise_sketches(sets, self.seed)],
            }
            return pa.record_batch(columns).to_struct_array()

        return_type = "struct<n_shingles: long, fingerprint: binary, sketch: binary>"
        sketch_struct = make_text_udf(docs.sparkSession, sketch_batch, return_type)(
            "text"
        ).alias("set")
        sketches = self._plain(docs).select(
            "id", xxhash64("text").alias("pick"), sketch_struct
        )
        return sketches.select("id", "pick", "set.*")

    def _plain(self, docs: DataFrame) -> DataFrame:
        return docs.select(col(self.key).cast("long"), self.text).toDF("id", "text")

    @frees_scratch
    def _links(self, sets: DataFrame, docs: DataFrame) -> DataFrame:
        """Return verified edges that give the same components as verifying all candidate pairs."""
        forest = ForestConfig.for_recall(self.threshold, self.recall, self.seed)
        groups, oversized = forest.search(sets, self.group_shingles)
        groups = materialize(groups, "groups")
        if oversized is None:
            return self._confirm(groups, self._texts(docs, groups))

        members = materialize(
            oversized.join(sets.select("id", "n_shingles"), "id"), "crowds"
        )
        texts = self._texts(docs, groups.select("id").union(members.select("id")))
        clusters = CandidateClusters(
            members, texts, self.words, self._bar, self.group_shingles
        )
        components = connected_components(
            self._confirm(groups.union(clusters.around_pivots()), texts)
        )
        tiles = clusters.around_stragglers(components)
        return components.union(self._confirm(tiles, filter_by_ids(texts, tiles)))

    @property
    def _bar(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot exclude pairs that exactly meet it."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def _texts(self, docs: DataFrame, ids: DataFrame) -> DataFrame:
        texts = top_n_per_group(
            filter_by_ids(self._plain(docs), ids), ["id"], [xxhash64("text")]
        )
        return materialize(texts.withColumn("text", sanitise_text("text")), "texts")

    def _confirm(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify each group, linking every matched member to its local component's minimum id."""
        threshold = self._bar

        def verify_groups(batches: Batches) -> Batches:
            edges = [np.empty((0, 2), np.int64)]
            for group in rebatch_by_key(batches, "group"):
                group = group.sort_by("id")
                overlap = intersection_sizes(
                    list(shingle_sets(group["text"], self.words))
                )
                sizes = overlap.diagonal()
                union = sizes[:, None] + sizes - overlap
                adjacency = (overlap > 0) & (
                    overlap * threshold.denominator >= union * threshold.numerator
                )
                ids = group["id"].to_numpy()
                edges.append(
                    np.column_stack([ids[label_connected_components(adjacency)], ids])
                )
                if len(edges) >= 1000:
                    yield _edge_batch(edges)
                    del edges[1:]
            yield _edge_batch(edges)

        return map_batches(
            partition_by_group(groups.join(texts, "id")),
            verify_groups,
            "first long, id long",
        )


def _edge_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    min_ids, ids = np.concatenate(edges).T
    return pa.record_batch(
        {"first": min_ids[min_ids != ids], "id": ids[min_ids != ids]}
    )
