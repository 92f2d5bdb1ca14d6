"""Pretrained tokenizers inside tasks, and the places where a text may be cut without effect.

Subword vocabularies have no token that runs from a word on into the next space. A text cut there
encodes to the same ids piece by piece, which bounds the input of one call to the library and lets
a task encode each distinct word only once. A long stretch without spaces, such as Chinese prose or
encoded data, is cut at borders instead: between two characters that no token can hold together.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from hopyard.llm.tasks import balanced_ranges, byte_lengths
from hopyard.llm.utf8 import flatten_to_bytes

ID_LIST_TYPE = pa.list_(pa.int32())

_PROBE_TEXT = "Cut  here, né 12 times;\n it's 語 (safe) "
# The libraries take some hundred bytes of memory per byte of input.
CALL_BYTES = 64 << 10
# A normaliser joins no more characters than this into one.
_NORMALISER_CONTEXT_SIZE = 4

EncodeWords = Callable[[pa.Array], pa.ListArray]


class SpaceHandling(Enum):
    """What becomes of the space at a cut."""

    KEPT = auto()
    IMPLIED = (
        auto()
    )  # The tokenizer puts a space before any text, so the real one must go.


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.json`` or ``.model`` tokenizer file, which travels with the tasks."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a file; a relative name is looked up in ``folder``, by default TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model"
            )
        return cls(path.name, path.read_bytes())


class Tokenizer(ABC):
    """Encodes without begin, end or padding ids, without truncation and on one thread."""

    @abstractmethod
    def __len__(self) -> int:
        """The number of ids."""

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""

    @abstractmethod
    def joins_words(self) -> bool:
        """Whether any token can reach from a word into the space after it."""

    @abstractmethod
    def is_border(self, text: str, place: int) -> bool:
        """Whether a token must end at ``place``, with no effect of either side on the other."""

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """As :meth:`encode`, for many very short texts."""
        return pa.array(self.encode(words.to_pylist()), ID_LIST_TYPE)

    def encode_stretch(
        self,
        text: str,
        encode_words: EncodeWords | None = None,
        characters: int = CALL_BYTES // 4,
    ) -> Iterator[pa.Array]:
        """The ids of one text in parts, each up to the first border after so many ``characters``.

        A part is encoded behind the character before it, whose ids are then left out. On its own
        it would be taken for the start of a text, where some tokenizers add a space.
        """
        encode = encode_words or self.encode_words
        start = 0
        while start < len(text):
            places = range(start + characters, len(text))
            stop = next(
                (place for place in places if self.is_border(text, place)), len(text)
            )
            lead = text[start - 1] if start else ""
            skipped, ids = encode(
                pa.array([lead, lead + text[start:stop]], pa.large_string())
            )
            yield ids.values[len(skipped) :]
            start = stop

    @cached_property
    def space(self) -> SpaceHandling | None:
        """How to cut for this tokenizer, or None if its texts must stay whole."""
        if self.joins_words():
            return None
        for space in SpaceHandling:
            pieces, _ = split_at_spaces(pa.array([_PROBE_TEXT]), space)
            if (
                list(chain(*self.encode(pieces.to_pylist())))
                == self.encode([_PROBE_TEXT])[0]
            ):
                return space
        return None


class JsonTokenizer(Tokenizer):
    """A tokenizer of the ``tokenizers`` library."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = tokenizers.Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()

    def __len__(self) -> int:
        return self.model.get_vocab_size()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            one.ids
            for one in self.model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """A call costs more than a word, so words are joined wherever a cut would be safe.

        That takes tokens which spell out the text byte for byte, for their lengths to part them.
        """
        if self.model.normalizer is None and self.space is SpaceHandling.KEPT:
            data, offsets = flatten_to_bytes(words)
            breaks = np.setdiff1d(
                offsets,
                _find_safe_split_points(data, offsets[[0, -1]]),
                assume_unique=True,
            )
            ids = np.fromiter(
                chain(*self.encode(_to_string_array(data, breaks).to_pylist())),
                np.int32,
            )
            starts = np.concatenate([[0], np.cumsum(self._token_lengths[ids])])
            if starts[-1] == len(data):
                return pa.ListArray.from_arrays(
                    starts.searchsorted(offsets).astype(np.int32), ids
                )
        return super().encode_words(words)

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.array(
            [len(self.model.id_to_token(i) or "") for i in range(len(self))]
        )

    def joins_words(self) -> bool:
        splitter = self.model.pre_tokenizer
        added = self.model.get_added_tokens_decoder().values()
        if splitter is None or len(splitter.pre_tokenize_str("a b")) < 2:
            return True
        return any(token.rstrip or " " in token.content for token in added)

    def is_border(self, text: str, place: int) -> bool:
        """The byte-level splitter ends a word where its letters or its digits end."""
        last, first = pair = text[place - 1 : place + 1]
        if (
            not (self._splits_raw_text and last.isalnum())
            or last.isalpha()
            and first.isalpha()
        ):
            return False
        return len(self.model.pre_tokenizer.pre_tokenize_str(pair)) == 2 and not any(
            token in text[max(place - len(token), 0) : place + len(token)]
            for token in self._added
        )

    @cached_property
    def _splits_raw_text(self) -> bool:
        byte_level = isinstance(
            self.model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
        )
        return byte_level and self.model.normalizer is None

    @cached_property
    def _added(self) -> list[str]:
        return [
            token.content for token in self.model.get_added_tokens_decoder().values()
        ]


class PieceTokenizer(Tokenizer):
    """A tokenizer of the ``sentencepiece`` library."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=content, num_threads=1
        )

    def __len__(self) -> int:
        return len(self.model)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts)

    def joins_words(self) -> bool:
        return any(first == "▁" != last for last, first in self._pairs_in_pieces)

    def is_border(self, text: str, place: int) -> bool:
        """No piece holds the two characters, both are known, and none around them is rewritten."""
        pair = text[place - 1 : place + 1]
        if tuple(pair) in self._pairs_in_pieces:
            return False
        around = text[
            max(place - _NORMALISER_CONTEXT_SIZE, 0) : place + _NORMALISER_CONTEXT_SIZE
        ]
        unchanged = (
            "▁" not in around
            and self.model.normalize(around).removeprefix("▁") == around
        )
        return unchanged and self.model.unk_id() not in self.model.encode(pair)

    @cached_property
    def _pairs_in_pieces(self) -> set[tuple[str, str]]:
        pieces = self.model.id_to_piece(list(range(len(self))))
        return set(chain.from_iterable(map(pairwise, pieces)))


@lru_cache(maxsize=2)
def load(file: TokenizerFile) -> Tokenizer:
    """The file's tokenizer, built once per process."""
    return (JsonTokenizer if file.name.endswith(".json") else PieceTokenizer)(
        file.content
    )


def split_at_spaces(
    texts: pa.Array, space: SpaceHandling | None, piece_bytes: int = 0
) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, and the positions between which each text's pieces lie.

    Texts are cut at every safe space, or else at the first one after each ``piece_bytes``.
    """
    data, offsets = flatten_to_bytes(texts)
    cuts = _find_safe_split_points(data, offsets) if space else np.empty(0, np.int64)
    if piece_bytes:
        text_start = offsets[np.searchsorted(offsets, cuts, "right") - 1]
        stretch_start = cuts - (cuts - text_start) % piece_bytes
        cuts = cuts[
            (stretch_start > text_start) & (np.diff(stretch_start, prepend=-1) > 0)
        ]
    bounds = np.sort(np.concatenate([offsets, cuts]), kind="stable")
    first_piece = np.arange(len(offsets)) + np.searchsorted(cuts, offsets)
    if space is SpaceHandling.IMPLIED:
        is_cut = np.ones(len(bounds), bool)
        is_cut[first_piece] = False
        data = np.delete(data, cuts)
        bounds = bounds - np.cumsum(is_cut) + is_cut
    return _to_string_array(data, bounds), first_piece


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The spaces inside a text that follow a character which no tokenizer takes for a space."""
    inner = np.append(data == 0x20, False)
    inner[offsets] = inner[offsets - 1] = False
    spaces = np.flatnonzero(inner)
    one, two, three = (data.take(spaces - back, mode="clip") for back in (1, 2, 3))
    # Unicode's other spaces, and the mark "▁", start with the byte C2, E1, E2, E3 or EF.
    solid = (
        ((one > 0x20) & (one < 0x7F))
        | (two >= 0xC3)
        | ((three >= 0xE4) & (three <= 0xED))
    )
    return spaces[solid]


class CachingWordEncoder:
    """Encodes batches of texts by their distinct words, and remembers the commonest of them.

    The tokenizer says where to cut. It also gives the ids, unless ``encode_words`` does.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode_words: EncodeWords | None = None,
        memory_bytes: int = 16 << 20,
    ) -> None:
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._encode_words = encode_words or tokenizer.encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, first_word = split_at_spaces(texts, self._tokenizer.space)
        known = len(self._words)
        # Entries are numbered by first appearance, so the known words keep their places.
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._learn(coded.dictionary[known:])
        entries = coded.indices[known:]
        self._uses += np.bincount(entries.to_numpy(), minlength=len(self._uses))
        ids = self._ids.take(entries)
        self._forget_rare_words()
        # Arrow's allocator would otherwise hold on to the hash tables of earlier batches.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(first_word), ids.values)

    def _learn(self, words: pa.Array) -> None:
        calls = balanced_ranges(byte_lengths(words), CALL_BYTES)
        encoded = [self._encode(words[start:stop]) for start, stop in calls]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int64)])

    def _encode(self, words: pa.Array) -> pa.ListArray:
        # A word too long for one call always comes alone.
        if len(words) > 1:
            return self._encode_words(words)
        parts = self._tokenizer.encode_stretch(words[0].as_py(), self._encode_words)
        ids = pa.chunked_array(parts, pa.int32()).combine_chunks()
        return pa.ListArray.from_arrays([0, len(ids)], ids)

    def _forget_rare_words(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            keep = np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            self._words, self._ids = self._words.take(keep), self._ids.take(keep)
            self._uses = self._uses[keep]
