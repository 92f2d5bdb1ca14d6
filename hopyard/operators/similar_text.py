"""Edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are therefore only
compared within buckets that share a segment. A common segment, such as "brewing co", produces an
oversized bucket. Matching strings are still within ``k`` edits once that segment is removed, so the
remainders are segmented recursively until every bucket is small. A skewed bucket, with few strings
on one side and many on the other, is split across tasks instead. Results are exact and uncapped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hopyard.session import materialize, materialize_with_metrics


def find_similar_texts(
    texts: DataFrame,
    max_edits: int,
    crowded_above: int = 64,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Return ``block``, ``text``, ``other_text`` and ``edits`` once per matching pair in a block.

    ``texts`` is a materialized table of distinct ``block`` and ``text`` values. A pair matches if
    it is within ``max_edits`` insertions, deletions or substitutions of a single code point.
    """
    # ``excess`` is the length difference between a string and its match. Each string is emitted
    # once per possible difference, and once with null to act as the shorter side of a pair.
    length_diffs = array(lit(None).cast("int"), *map(lit, range(max_edits + 1)))
    entries = texts.select(
        "block",
        "text",
        col("text").alias("rest"),
        xxhash64("block").alias("bucket"),
        explode(length_diffs).alias("excess"),
    )
    final_entries = []
    while True:
        entries = _split_buckets_by_segment(entries, max_edits)
        oversized_buckets, metrics = materialize_with_metrics(
            _find_oversized_buckets(entries, max_edits, crowded_above, rows_per_task),
            "large-buckets",
            large=count("*"),
            crowded=count_if("crowded"),
        )
        if metrics["large"]:
            flagged_entries = materialize(
                entries.join(oversized_buckets, "bucket", "left"), "pieces"
            )
            final_entries.append(
                _split_buckets_into_tiles(
                    flagged_entries.filter("crowded IS NOT TRUE")
                ).select(*entries.columns)
            )
            entries = flagged_entries.filter("crowded").select(*entries.columns)
        else:
            final_entries.append(entries)
        if not metrics["crowded"]:
            return _compare(reduce(DataFrame.unionByName, final_entries), max_edits)


def _split_buckets_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one entry per segment of ``rest`` and candidate position, bucketed by that segment."""
    num_segments = max_edits + 1
    segment_shifts = array(
        *(
            struct(lit(segment_index).alias("piece"), lit(shift).alias("shift"))
            for segment_index in range(num_segments)
            for shift in range(-segment_index, segment_index + 1)
        )
    )
    segment_index, shift, length_diff, length = map(
        col, ("piece", "shift", "excess", "length")
    )
    # At least one intact segment has no more edits than segments on each side of it.
    is_valid_shift = coalesce(
        F.abs(length_diff - shift) <= max_edits - segment_index, shift == 0
    )
    start, end = (
        floor(length * n / num_segments).cast("int") + shift
        for n in (segment_index, segment_index + 1)
    )
    segment = col("rest").substr(start + 1, end - start)
    return (
        entries.withColumn("length", F.length("rest") - coalesce(length_diff, lit(0)))
        .select("*", inline(segment_shifts))
        .filter(
            is_valid_shift
            & (start >= 0)
            & (end <= length + coalesce(length_diff, lit(0)))
        )
        .select(
            "block",
            "text",
            overlay("rest", lit(""), start + 1, end - start).alias("rest"),
            xxhash64("bucket", length, segment_index, segment).alias("bucket"),
            length_diff,
        )
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, crowded_above: int, rows_per_task: int
) -> DataFrame:
    """Return buckets too large for one task, with the number of slices for each join side.

    A bucket is ``crowded`` if both sides have many strings and enough text remains to split again.
    """
    is_shorter = col("excess").isNull()
    splittable_count = count_if(is_shorter & (F.length("rest") > max_edits))
    needs_segmenting = least(splittable_count, count_if(~is_shorter)) > crowded_above
    bucket_stats = entries.groupBy("bucket").agg(
        needs_segmenting.alias("crowded"),
        ceil(count_if(is_shorter) / rows_per_task).alias("shorter_slices"),
        ceil(count_if(~is_shorter) / rows_per_task).alias("longer_slices"),
    )
    return bucket_stats.filter("crowded OR greatest(shorter_slices, longer_slices) > 1")


def _split_buckets_into_tiles(flagged_entries: DataFrame) -> DataFrame:
    """Create one sub-bucket per pair of slices, so each candidate pair is still compared once."""

    def assign_slices(slice_count_col: str, is_salted_side: Column) -> Column:
        num_slices = greatest(slice_count_col, lit(1))
        hashed_slice = array(pmod(xxhash64("text"), num_slices))
        return explode(
            when(is_salted_side, hashed_slice).otherwise(
                sequence(lit(0), num_slices - 1)
            )
        )

    is_shorter = col("excess").isNull()
    return (
        flagged_entries.withColumn(
            "shorter_slice", assign_slices("shorter_slices", is_shorter)
        )
        .withColumn("longer_slice", assign_slices("longer_slices", ~is_shorter))
        .withColumn("bucket", xxhash64("bucket", "shorter_slice", "longer_slice"))
    )


def _compare(entries: DataFrame, max_edits: int) -> DataFrame:
    shorter = entries.filter("excess IS NULL").select("bucket", "block", "text")
    longer = entries.filter("excess IS NOT NULL").withColumnRenamed(
        "text", "other_text"
    )
    return (
        shorter.join(longer, ["bucket", "block"])
        .filter((col("excess") > 0) | (col("text") < col("other_text")))
        .withColumn("edits", levenshtein("text", "other_text", max_edits))
        .filter(col("edits") > 0)
        .select("block", "text", "other_text", "edits")
        .distinct()
    )
