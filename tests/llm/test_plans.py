"""Tests for the query plan properties that determine the cost of the corpus operators."""

from __future__ import annotations

import pytest

from hopyard.llm import presets
from hopyard.llm.boilerplate import drop_boilerplate
from hopyard.llm.pieces import round_trip
from hopyard.llm.token_counts import count_tokens
from hopyard.llm.tokenizer import TokenizerFile
from hopyard.session import session_defaults
from tests.test_plans import get_query_plan, count_shuffles


@pytest.fixture
def docs(spark, sample_extracts):
    return presets.read_corpus_table(spark, sample_extracts, "documents")


def test_scoring_counting_and_encoding_use_one_udf_pass_without_shuffle(
    spark, docs, sample_extracts
):
    tokenizer_file = TokenizerFile.read(presets.PIECE_MODEL)
    for result in (
        presets.train_corpus_quality_model(spark, docs, sample_extracts)
        .keep_good(docs, 0.3)
        .select("text"),
        count_tokens(docs, tokenizer_file).selectExpr("n_tokens", "n_tokens > 9"),
        round_trip(docs, tokenizer_file).select(*presets.encoding_digests()),
    ):
        plan = get_query_plan(result)
        assert count_shuffles(plan) == 0 and plan.count("ArrowEvalPython") == 1
        assert "ReadSchema: struct<text:string>" in plan


def test_mixing_and_boilerplate_removal_avoid_sorts_and_python_udfs(
    spark, docs, monkeypatch
):
    monkeypatch.setattr("hopyard.llm.boilerplate.MOST_BROADCAST_KEYS", 0)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_query_plan(presets.SOURCE_MIX.apply(docs)),
            get_query_plan(drop_boilerplate(docs, "source")),
        ]
    for plan in plans:
        assert count_shuffles(plan) == 2 and "Sort" not in plan and "Python" not in plan


def test_boilerplate_removal_avoids_shuffle_when_keys_fit_in_broadcast(spark, docs):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(drop_boilerplate(docs, "source"))
    assert count_shuffles(plan) == 0 and plan.count("split(") == 1
