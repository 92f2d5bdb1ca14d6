"""Test that shards are balanced, have contiguous slots and are shuffled deterministically."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hopyard.llm.sharding import fisher_yates, write_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_texts,
    create_df,
    with_extra_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shuffle_is_deterministic_and_distributes_duplicates_across_shards(
    spark, tmp_path
):
    docs = documents(spark, ["copy" if n < 700 else f"text {n}" for n in range(2003)])
    rows = write_shards(docs, str(tmp_path / "one"), 5, bucket_bytes=2000).collect()
    assert_rows_equal([row[:2] for row in rows], docs.collect())
    assert_shards_balanced_and_contiguous(rows, 5)
    shuffled_ids = [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(shuffled_ids[:-1], shuffled_ids[1:])[0, 1]) < 0.1
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) < 180

    files = sorted((tmp_path / "one" / "shard=2").glob("part-*"))
    stored_slots = [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ]
    assert len(files) > 1 and stored_slots == sorted(stored_slots)
    repartitioned = write_shards(
        docs.repartition(3), str(tmp_path / "two"), 5, bucket_bytes=2000
    )
    assert_rows_equal(repartitioned, rows)
    reseeded = write_shards(docs, str(tmp_path / "three"), 5, seed=1, bucket_bytes=2000)
    assert len(set(reseeded.collect()) & set(rows)) < 20


def test_heavily_duplicated_row_does_not_skew_buckets(spark, tmp_path):
    rows = [(n, "text") if n % 3 else (None, "again") for n in range(3000)]
    docs = create_df(spark, "doc_id long, text string", rows)
    stored = write_shards(
        docs, str(tmp_path / "shards"), 4, bucket_bytes=2000
    ).collect()
    assert_rows_equal([row[:2] for row in stored], rows)
    assert_shards_balanced_and_contiguous(stored, 4)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*")) < 250
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, shards):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *generate_long_texts()]),
        (None, None),
        (4, "a"),
        (4, "a"),
    ]
    docs = create_df(spark, "doc_id long, text string", rows)
    docs = with_extra_columns(
        docs, "row", "draw", "size", "bucket", "first", "shard", "slot"
    )
    stored = write_shards(docs, str(tmp_path / "shards"), shards)
    assert_rows_equal(
        stored.drop("shard", "slot"), docs.drop("shard", "slot").collect()
    )
    assert_shards_balanced_and_contiguous(stored.collect(), shards)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 3).collect() == []
    )


def test_task_limit_preserves_order_and_writes_fewer_files(spark, tmp_path):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 50)) AS text"
    )
    expected = write_shards(
        docs, str(tmp_path / "many"), 2, bucket_bytes=1000
    ).collect()
    actual = write_shards(
        docs, str(tmp_path / "few"), 2, bucket_bytes=1000, most_tasks=3
    )
    assert_rows_equal(actual, expected)
    default_files, limited_files = (
        list((tmp_path / name).glob("*/*.parquet")) for name in ("many", "few")
    )
    assert len(limited_files) <= 4 and len(default_files) >= 20
