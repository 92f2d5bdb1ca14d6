"""Test token counts, SentencePiece ids and token files against library encodings of full texts."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from hopyard.llm.pieces import PrefixEncoder, decode_pieces, encode_pieces, round_trip
from hopyard.llm.planes import PlaneReader, PlaneWriter
from hopyard.llm.presets import BYTE_MODEL, PIECE_MODEL
from hopyard.llm.tasks import balanced_ranges
from hopyard.llm.token_counts import count_tokens
from hopyard.llm.token_files import TokenFiles
from hopyard.llm.tokenizer import (
    CALL_BYTES,
    TokenizerFile,
    CachingWordEncoder,
    split_at_spaces,
    load,
)
from hopyard.session import session_defaults
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import library
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_texts,
    create_df,
    generate_random_texts,
    with_extra_columns,
)

MODELS = [PIECE_MODEL, BYTE_MODEL, "word_bpe_49k.json"]
# Synthetic test data: over 200 kB of text with no spaces.
TEXT_WITHOUT_SPACES = "".join(
    f"第{n}個の文，語語🍺x{n % 7}<|endoftext|>。\n" for n in range(5000)
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(300),
    *generate_long_texts(),
    TEXT_WITHOUT_SPACES,
]
NULL_FILLED_TEXTS = [text or "" for text in TEXTS]


def test_batches_are_balanced_by_bytes_and_isolate_oversized_items():
    sizes = np.array([4, 4, 0, 3, 20, 8])
    assert list(balanced_ranges(sizes, 8)) == [(0, 3), (3, 4), (4, 5), (5, 6)]
    assert list(balanced_ranges(sizes[:0], 8)) == []


@pytest.mark.parametrize("name", MODELS)
def test_long_text_is_split_into_chunks_near_target_size(name):
    chunks, offsets = split_at_spaces(
        pa.array(["short", generate_long_texts()[0]]), library(name).space, 1000
    )
    assert offsets.tolist() == [0, 1, len(chunks)]
    assert all(950 < len(chunk.encode()) < 1050 for chunk in chunks.to_pylist()[1:-1])


@pytest.mark.parametrize("name", MODELS)
def test_word_encoder_matches_library_despite_cache_eviction(name):
    tokenizer = library(name)
    encoder = CachingWordEncoder(tokenizer, memory_bytes=2000)
    batches = (
        pa.array(NULL_FILLED_TEXTS)[start : start + 40]
        for start in range(0, len(NULL_FILLED_TEXTS), 40)
    )
    encoded = [ids for batch in batches for ids in encoder(batch).to_pylist()]
    assert encoded == tokenizer.encode(NULL_FILLED_TEXTS)


@pytest.mark.parametrize("name", MODELS)
def test_splitting_at_every_boundary_preserves_token_ids(name):
    tokenizer = library(name)
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    texts = [
        *edge_cases,
        "".join(edge_cases).replace(" ", ""),
        TEXT_WITHOUT_SPACES[:999],
        *generate_random_texts(1500, seed=2),
    ]
    parts = (tokenizer.encode_stretch(text, characters=1) for text in texts)
    assert [
        pa.chunked_array(p, pa.int32()).to_pylist() for p in parts
    ] == tokenizer.encode(texts)


@pytest.mark.parametrize("name", [PIECE_MODEL, BYTE_MODEL])
def test_long_text_without_spaces_is_encoded_in_size_limited_calls(name):
    tokenizer, call_sizes = library(name), []

    def encode_words_spy(words: pa.Array) -> pa.ListArray:
        call_sizes.append(words.nbytes)
        return tokenizer.encode_words(words)

    encoded = CachingWordEncoder(tokenizer, encode_words_spy)(
        pa.array([TEXT_WITHOUT_SPACES])
    )
    assert encoded.to_pylist() == tokenizer.encode([TEXT_WITHOUT_SPACES])
    assert max(call_sizes) < CALL_BYTES


def test_text_is_not_split_when_tokens_span_spaces():
    content = library(BYTE_MODEL).model.to_str().replace("<|endoftext|>", "end of text")
    tokenizer = load(TokenizerFile("spanning.json", content.encode()))
    assert tokenizer.space is None
    texts = ["the end of text is near"]
    encoded = CachingWordEncoder(tokenizer)(pa.array(texts))
    assert encoded.to_pylist() == tokenizer.encode(texts)


@pytest.mark.parametrize("name", MODELS)
def test_token_counts_match_full_text_encoding(spark, name):
    docs = with_extra_columns(documents(spark, TEXTS), "n_tokens", "other")
    tokenizer_file = TokenizerFile.read(name)
    counts = count_tokens(
        docs.union(docs), tokenizer_file, piece_bytes=7, batch_bytes=999
    )
    expected = [
        (n, len(ids), "clutter")
        for n, ids in enumerate(library(name).encode(NULL_FILLED_TEXTS))
    ]
    assert_rows_equal(counts.drop("text"), expected * 2)


@pytest.fixture(scope="module")
def prefix_encoder():
    return PrefixEncoder(library(PIECE_MODEL).model)


def test_prefix_encoder_matches_library_on_full_vocabulary_and_ties(prefix_encoder):
    model = library(PIECE_MODEL).model
    pieces = model.id_to_piece(list(range(len(model))))
    id_groups = np.random.default_rng(0).permutation(len(pieces)).reshape(-1, 4)
    texts = [*pieces, *("".join(pieces[i] for i in group) for group in id_groups)]
    texts += [*generate_random_texts(5000, seed=1), *(" " * n + "x" for n in range(70))]
    assert prefix_encoder.encode(texts) == model.encode(texts)


@given(st.lists(st.text(), min_size=200, max_size=200))
def test_prefix_encoder_matches_library_on_arbitrary_text(prefix_encoder, texts):
    assert prefix_encoder.encode(texts) == library(PIECE_MODEL).encode(texts)


def test_sentencepiece_encoding_and_decoding_match_library(spark):
    tokenizer_file = TokenizerFile.read(PIECE_MODEL)
    model = library(PIECE_MODEL).model
    docs = with_extra_columns(documents(spark, TEXTS), "ids", "decoded", "both")
    docs = docs.union(docs.filter("doc_id = 4").replace(4, None, "doc_id"))
    encoded = model.encode(NULL_FILLED_TEXTS)
    expected = [(n, ids, model.decode(ids), "clutter") for n, ids in enumerate(encoded)]
    expected.append((None, *expected[4][1:]))
    assert_rows_equal(round_trip(docs, tokenizer_file).drop("text"), expected)
    assert_rows_equal(
        decode_pieces(encode_pieces(docs, tokenizer_file), tokenizer_file).drop("text"),
        expected,
    )


def test_decodes_edge_case_id_lists(spark):
    model = library(PIECE_MODEL).model
    id_lists = [None, [], [1, 272, 2], [None], [-1, 99_999], [200]]
    texts = ["", "", "the", model.decode([0]), model.decode([0, 0]), "�"]
    encoded = create_df(spark, "ids array<int>", zip(id_lists))
    decoded = decode_pieces(encoded, TokenizerFile.read(PIECE_MODEL))
    assert_rows_equal(decoded, zip(id_lists, texts, strict=True))


def serialize_token_ids(ids: np.ndarray, num_planes: int, block_ids: int) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, num_planes, block_ids)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(("planes", "count"), [(1, 0), (2, 64), (3, 1000), (4, 65)])
def test_plane_reader_reads_arbitrary_ranges(planes, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(256**planes, size=count)
    reader = PlaneReader(
        pa.BufferReader(serialize_token_ids(ids, planes, block_ids=32))
    )
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(30, 2))).tolist(),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_byte_planes_compress_better_than_interleaved_ids():
    ids = np.random.default_rng(0).geometric(1 / 600, 100_000).astype("<u2")
    assert serialize_token_ids(ids, 2, 1 << 16).size < 0.9 * len(
        zstandard.compress(ids.tobytes(), 1)
    )


def test_rejects_truncated_file_and_out_of_range_id():
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(serialize_token_ids(np.arange(99), 1, 32)[:-1]))
    with pytest.raises(ValueError, match="does not fit"):
        serialize_token_ids(np.arange(257), 1, 32)


def test_token_files_store_all_documents_ordered_by_id(spark, tmp_path):
    rows = [(7 * n % len(TEXTS) - 5, text) for n, text in enumerate(TEXTS)]
    rows += [(3, "same id"), (3, "same id"), (None, "no id")]
    docs = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "start", "file", "offset"
    )
    files = TokenFiles(str(tmp_path / "token 100%"))
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files.write(docs, TokenizerFile.read(BYTE_MODEL), end_id=0, block_ids=500)
    assert len(list(Path(files.path, "ids").iterdir())) > 1
    # Simulate a partial file left by an executor that was lost mid-task.
    Path(files.path, "ids", "part-00000000-lost.planes").write_bytes(b"cut off")

    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode()))
    ids = [
        [*tokens, 0]
        for tokens in library(BYTE_MODEL).encode([text or "" for _, text in rows])
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), tokens, start in zip(rows, ids, starts)
    ]
    index = files.index(spark)
    assert_rows_equal(files.read(index).drop("file", "offset"), expected)
    expected_checksums = [
        (row[1], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected
        if row[1] % 3 == 0
    ]
    assert_rows_equal(
        files.checksums(index.filter("start % 3 = 0")).select("start", "ids_crc32"),
        expected_checksums,
    )
    with pytest.raises(FileExistsError):
        files.write(docs, TokenizerFile.read(BYTE_MODEL), end_id=0)


def test_rows_with_same_id_are_distributed_across_write_and_read_tasks(spark, tmp_path):
    texts = sorted(f"text {n}" for n in range(800))
    docs = create_df(
        spark, "doc_id long, text string", [(None, text) for text in texts[::-1]]
    )
    files = TokenFiles(str(tmp_path))
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files.write(docs, TokenizerFile.read(BYTE_MODEL), end_id=0)
    stored = files.read(files.index(spark))
    rows = sorted(
        stored.selectExpr("start", "ids", "file", "spark_partition_id()").collect()
    )
    _, ids, file_names, partition_ids = zip(*rows, strict=True)
    assert list(ids) == [[*tokens, 0] for tokens in library(BYTE_MODEL).encode(texts)]
    assert len(set(file_names)) == len(set(partition_ids)) == 8


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_file = TokenizerFile.read(PIECE_MODEL)
    files = TokenFiles(str(tmp_path))
    files.write(empty_df, tokenizer_file, end_id=2)
    assert files.read(files.index(spark)).collect() == []
    assert (
        count_tokens(empty_df, tokenizer_file).collect()
        == round_trip(empty_df, tokenizer_file).collect()
        == []
    )
