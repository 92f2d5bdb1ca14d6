"""Prefix-table encoding, plus decoding, for SentencePiece BPE models.

A piece sequence is a text's encoding if and only if every adjacent pair is compatible: running BPE
on their concatenation yields the same two pieces. Each prefix therefore has a unique last piece. An
Aho-Corasick automaton finds the pieces ending at each position, the table stores the one compatible
with the preceding piece, and backtracking recovers the token ids. This takes linear time, even for
text without spaces. Each task encodes each distinct word once, and no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from hopyard.llm.frames import unique_column_name
from hopyard.llm.tasks import make_arrow_udf, make_text_udf
from hopyard.llm.tokenizer import (
    ID_LIST_TYPE,
    PieceTokenizer,
    TokenizerFile,
    CachingWordEncoder,
    load,
)

_ENCODE_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 1 << 17
_NO_MERGE = -math.inf


class _MergeState(NamedTuple):
    """A partially merged piece: its first and last symbols and the score of its next merge."""

    first: str
    last: str
    next_score: float


class PrefixEncoder:
    """Produces the same token ids as SentencePiece for a BPE model with byte fallback."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        self._model = model
        self._ids = {model.id_to_piece(i): i for i in normal_ids}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._steps = cache(self._merge_steps)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

        # Probe the start of the vocabulary, which holds any user-defined (unmergeable) symbols.
        probe = ["".join(list(self._ids)[:2000]) + "\U0010fffd"]
        if self.encode(probe) != model.encode(probe):
            raise ValueError("The model must be plain BPE with byte fallback")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        normalized = (self._model.normalize(text) for text in texts)
        return [self._read_backwards(self._prefix_table(text)) for text in normalized]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Run :meth:`encode` with Arrow input and output."""
        return pa.array(self.encode(words.to_pylist()), ID_LIST_TYPE)

    def _prefix_table(self, text: str) -> list[str]:
        """Return each prefix's last piece by end position; index -1 is "" for the empty prefix."""
        # Default to the character itself when no longer piece is compatible.
        table = [*text, ""]
        resolved_end = -1
        is_compatible = self._compatible
        for end, (piece, length) in self._automaton.iter(text):
            if end != resolved_end and is_compatible(table[end - length], piece):
                table[end], resolved_end = piece, end
        return table

    def _read_backwards(self, table: list[str]) -> list[int]:
        ids, end = [], len(table) - 2
        while piece := table[end]:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges, best score first, and check that none spans the boundary."""
        left_steps = self._steps(left)
        right_steps = self._steps(right)
        if right_steps[-1].first != right:
            return False
        i = j = 0
        while left:
            left_score = left_steps[i].next_score
            right_score = right_steps[j].next_score
            boundary_score = self._scores.get(
                left_steps[i].last + right_steps[j].first, _NO_MERGE
            )
            # Ties are broken in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return True

    def _merge_steps(self, piece: str) -> list[_MergeState]:
        symbols, steps = list(piece) or [""], []
        while True:
            scores = [self._scores.get(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
            best_score = max(scores, default=_NO_MERGE)
            steps.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def encode_pieces(
    docs: DataFrame, model: TokenizerFile, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without BOS or EOS tokens.

    Null or empty text yields no ids, and out-of-vocabulary characters fall back to byte tokens.
    All rows and columns are preserved, except that an existing ``ids`` column is replaced.
    """
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _load_encoder(model)(texts),
        "array<int>",
        _ENCODE_BYTES,
    )
    return docs.withColumn("ids", encode_udf(text_col))


def decode_pieces(
    encoded: DataFrame, model: TokenizerFile, ids_col: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any existing one.

    A null list is treated as empty. Null or out-of-range ids decode as the unknown token.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(load(model).model, batch) for batch in batches)

    decode_udf = make_arrow_udf(encoded.sparkSession, decode, "string")
    return encoded.withColumn(
        "decoded", decode_udf(coalesce(ids_col, array()).cast("array<long>"))
    )


def round_trip(
    docs: DataFrame, model: TokenizerFile, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in a single Python UDF pass."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _load_encoder(model)(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(load(model).model, ids)], ["ids", "text"]
        )

    return_type = "struct<ids: array<int>, text: string>"
    round_trip_udf = make_text_udf(
        docs.sparkSession, encode_and_decode, return_type, _ENCODE_BYTES
    )
    temp_col = unique_column_name(docs, "both")
    results = {"ids": col(temp_col)["ids"], "decoded": col(temp_col)["text"]}
    return (
        docs.withColumn(temp_col, round_trip_udf(text_col))
        .withColumns(results)
        .drop(temp_col)
    )


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> CachingWordEncoder:
    tokenizer = load(file)
    if not isinstance(tokenizer, PieceTokenizer):
        raise ValueError(f"{file.name} is no SentencePiece model")
    return CachingWordEncoder(tokenizer, PrefixEncoder(tokenizer.model).encode_words)


def _decode(model: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    in_vocab = pc.and_(pc.greater_equal(ids.values, 0), pc.less(ids.values, len(model)))
    unk_id = pa.scalar(model.unk_id(), ids.values.type)
    values = pc.if_else(in_vocab.fill_null(False), ids.values, unk_id).to_numpy()
    bounds = pairwise(ids.offsets.to_pylist())
    return pa.array(
        [model.decode(values[a:b].tolist()) for a, b in bounds], pa.string()
    )
