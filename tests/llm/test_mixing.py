"""Tests for weighted source mixing: target allocation and rounding of document copy counts."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql.functions import col, desc

from hopyard.llm.frames import with_offsets
from hopyard.llm.mixing import SourceMixer, cycling_weights, named_weights
from hopyard.llm.presets import SOURCE_MIX
from hopyard.session import session_defaults
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_texts,
    create_df,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id long, source string, text string"


def make_sized_documents(spark, sizes):
    rows = [(n, source, "w " * size) for n, (source, size) in enumerate(sizes)]
    return create_df(spark, SCHEMA, rows)


def test_offsets_accumulate_across_range_partitions(spark):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        offsets_df = with_offsets(spark.range(200), desc("id"), col("id"), "before")
    assert_rows_equal(offsets_df, [(n, sum(range(n + 1, 200))) for n in range(200)])


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The weights are 3, 1, 2, 3 and 1. "é" exceeds its cap only after receiving excess from "B".
    sizes = [("B", 10), ("a", 500), ("é", 160), ("￮", 30), (None, 300)]
    plan = SOURCE_MIX.plan(make_sized_documents(spark, sizes))
    targets = [20.0, 550.0, 320.0, 60.0, 550.0]
    assert_rows_equal(
        plan.select("source", "source_size", "target"),
        [(*size, target) for size, target in zip(sizes, targets, strict=True)],
    )
    assert_rows_equal(plan.filter("target < 500").select("copies"), [(2,)] * 3)


def test_oversized_budget_fills_every_weighted_source_to_its_cap(spark):
    mixer = SourceMixer(named_weights({"a": 1, None: 7}), volume=9, most_repeats=3)
    plan = mixer.plan(
        make_sized_documents(spark, [("a", 11), (None, 13), ("left out", 5)])
    )
    assert_rows_equal(
        plan.select("target", "taken"), [(33.0, 33), (39.0, 39), (0.0, 0)]
    )


def test_each_source_is_within_one_document_of_its_target(spark):
    rng = random.Random(0)
    docs = make_sized_documents(
        spark, [(rng.choice("aaabcd"), rng.randrange(40)) for _ in range(3000)]
    )
    mixer = replace(SOURCE_MIX, volume=1.1, fan_in=8)
    plan = mixer.plan(docs).collect()
    by_source = defaultdict(list)
    for row in plan:
        assert abs(row.copies - row.target / row.source_size) < 1
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) < 39
    assert_rows_equal(mixer.plan(docs.repartition(5)), plan)


def test_samples_at_source_rate_regardless_of_document_size(spark):
    sizes = [
        (str(source), size) for source in range(1500) for size in (0, 1, 3, 10, 40)
    ]
    plan = (
        SourceMixer(cycling_weights([1]), volume=0.3, fan_in=2)
        .plan(make_sized_documents(spark, sizes))
        .collect()
    )
    for size in (0, 1, 3, 10, 40):
        assert mean(row.copies for row in plan if row.size == size) == pytest.approx(
            0.3, abs=0.04
        )


def test_mixing_edge_case_rows_matches_plan_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_long_texts()]
    rows = [(n, (None, "a")[n % 2], text) for n, text in enumerate(texts)]
    rows += [
        (None, "a", "no id"),
        (3, "a", "twice"),
        (3, "a", "twice"),
        (99, "wordless", None),
    ]
    docs = with_extra_columns(
        create_df(spark, SCHEMA, rows), "size", "unit", "origin", "copies"
    )
    plan = SOURCE_MIX.plan(docs)
    assert_rows_equal(
        plan.select("doc_id", "size"),
        [(doc_id, len(split_words(t))) for doc_id, _, t in rows],
    )
    assert_rows_equal(plan.filter("doc_id = 99").select("target", "taken"), [(0.0, 0)])

    mixed_df = SOURCE_MIX.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows_equal(
        [
            (row.doc_id, len(split_words(row.text)), row.copies)
            for row in mixed_df.collect()
        ],
        [
            (row.doc_id, row.size, "clutter")
            for row in plan.collect()
            for _ in range(row.copies)
        ],
    )


def test_empty_input_returns_empty_plan(spark):
    assert SOURCE_MIX.plan(make_sized_documents(spark, [])).isEmpty()
