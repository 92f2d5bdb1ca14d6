"""Test corpus queries and the pipeline on the sample tables against reference results."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, cycle
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hopyard.llm import queries
from hopyard.llm.markup import extract_host, extract_visible_text
from hopyard.llm.presets import BYTE_MODEL, PIECE_MODEL, read_corpus_table
from hopyard.session import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.brute_force import (
    reference_top_k_matches,
    reference_duplicate_clusters,
    library,
    recall,
    reference_remove_boilerplate,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_texts,
    create_df,
    with_extra_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def columns(data_dir: str, table: str, *names: str) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(names)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def compute_token_digests(text: str | None) -> tuple:
    model = library(PIECE_MODEL).model
    ids = model.encode(text or "")
    contents = (",".join(map(str, ids)), model.decode(ids))
    return len(ids), *(sha256(content.encode()).hexdigest() for content in contents)


@pytest.fixture(scope="module")
def texts(sample_extracts) -> dict[int, str]:
    return dict(columns(sample_extracts, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_neighbours, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
    ],
    ids=["exact neighbours", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_extracts, query, sql):
    assert_matches_sql(query(spark, sample_extracts), sql, sample_extracts)


def test_source_mix(spark, sample_extracts, texts):
    rows = queries.source_mix(spark, sample_extracts).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, len(split_words(t))) for doc_id, t in texts.items()],
    )
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    scale = max(
        target / weight for (*_, target), weight in zip(sources, cycle((3, 1, 2)))
    )
    for (source, size, target), weight in zip(sources, cycle((3, 1, 2))):
        source_rows = [row for row in rows if row.source == source]
        assert target == pytest.approx(min(scale * weight, 2 * size))
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_token_counts(spark, sample_extracts, texts):
    counts = map(len, library(PIECE_MODEL).encode(list(texts.values())))
    expected = [
        (doc_id, len(t.encode()), n, n > 4096)
        for (doc_id, t), n in zip(texts.items(), counts)
    ]
    assert_rows_equal(queries.token_counts(spark, sample_extracts), expected)


def test_token_files(spark, sample_extracts, texts):
    ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in library(BYTE_MODEL).encode(list(texts.values()))
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows_equal(queries.token_files(spark, sample_extracts), expected)


def test_piece_round_trip(spark, sample_extracts, texts):
    expected = [
        (doc_id, *compute_token_digests(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.piece_round_trip(spark, sample_extracts), expected)


def test_approximate_neighbours(spark, sample_extracts):
    vectors = dict(columns(sample_extracts, "embeddings", "vec_id", "embedding"))
    ground_truth = reference_top_k_matches(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    matches = queries.approximate_neighbours(spark, sample_extracts).collect()
    assert len(matches) == len(ground_truth) and recall(matches, ground_truth) >= 0.9


def test_quality_is_predicted_on_held_out_documents(spark, sample_extracts, texts):
    labels = dict(columns(sample_extracts, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_extracts).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts
    ]
    assert_rows_equal([row[:2] for row in rows], expected_split)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, sample_extracts, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_extracts}/documents.parquet")
    flipped_label_expr = (
        "IF(crc32(CAST(doc_id AS string)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = read_corpus_table(spark, sample_extracts, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    expected = queries.quality_scores(spark, sample_extracts).collect()
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), expected)


def test_shuffled_shards(spark, sample_extracts, texts):
    rows = queries.shuffled_shards(spark, sample_extracts).collect()
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_pages_without_boilerplate(spark, sample_extracts):
    # The default sample has too few pages per host for any line to count as boilerplate.
    data_dir = str(Path(sample_extracts).with_name("sf0.1"))
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_pages = pages.select(
        "page_id", extract_host("url"), extract_visible_text("html")
    ).collect()
    expected = reference_remove_boilerplate(extracted_pages, 0.02, 5)
    assert any(dropped for *_, dropped in expected)
    assert_rows_equal(queries.pages_without_boilerplate(spark, data_dir), expected)


def run_pipeline_stages(spark, docs, data_dir: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes or name == "encode"
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id or 0))
    return results


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_extracts, texts
):
    docs = read_corpus_table(spark, sample_extracts, "documents")
    filtered, cleaned, deduplicated, mixed, encoded = run_pipeline_stages(
        spark, docs, sample_extracts
    )
    accepted = (
        queries.quality_scores(spark, sample_extracts).filter("predicted = 1").collect()
    )
    assert_rows_equal(
        [row[:2] for row in filtered],
        [(row.doc_id, texts[row.doc_id]) for row in accepted],
    )

    pages = [(row.doc_id, row.source, row.text) for row in filtered]
    reference_pages = reference_remove_boilerplate(pages, 0.02, 5, copies_as_one=True)
    assert any(dropped for *_, dropped in reference_pages)
    expected = [
        (doc_id, text, len(text))
        for doc_id, _, text, _ in reference_pages
        if text.strip()
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_chars) for row in cleaned], expected
    )

    clusters = reference_duplicate_clusters([row.text for row in cleaned], 5, 80)
    assert (
        deduplicated
        == [cleaned[n] for n, *_, is_kept in clusters if is_kept]
        != cleaned
    )

    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)

    assert_rows_equal(
        [row[:4] for row in encoded],
        [(row.doc_id, *compute_token_digests(row.text)) for row in mixed],
    )
    assert_rows_equal(corpus_pipeline.run(spark, sample_extracts), encoded)


def test_line_and_document_deduplication_keep_one_of_many_duplicates(
    spark, sample_extracts
):
    texts = ["Menu\nA story that is told again and again.\nIt has a second line."] * 40
    texts += [f"Menu\nPost {n}" for n in range(60)]
    rows = [(n, text, "en", "blog", len(text)) for n, text in enumerate(texts)]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, docs, sample_extracts)
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, cleaned, sample_extracts)
    expected = [(n, texts[n].removeprefix("Menu\n")) for n in (0, *range(40, 100))]
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_extracts, empty
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *generate_long_texts()])
    ]
    rows += [rows[9], (None, "No id at all.", "en", "a", 13)]
    docs = create_df(spark, DOCUMENTS_SCHEMA, [] if empty else rows)
    docs = with_extra_columns(
        docs, "score", "dropped", "lines_dropped", "kept", "copies", "ids"
    )
    input_rows = docs.collect()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_extracts)
        output_rows = result.collect()
        assert (
            result.dtypes == docs.dtypes
            and set(output_rows) <= set(input_rows)
            and bool(output_rows) != empty
        )
    encoded = corpus_pipeline.encode(spark, docs, sample_extracts).collect()
    assert_rows_equal(
        [row[:4] for row in encoded],
        [(row.doc_id, *compute_token_digests(row.text)) for row in input_rows],
    )
