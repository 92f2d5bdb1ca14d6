"""Per-line features for the quality model: character, word and repetition statistics.

No feature depends on a vocabulary, so one model works for all space-delimited languages.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from hopyard.llm.tasks import run_bounds
from hopyard.llm.utf8 import flatten_to_bytes, hash_spans, mix64, find_word_spans

FEATURES = (
    "log characters",
    "log mean word length",
    "capital letters",
    "digits",
    "sentence punctuation",
    "other symbols",
    "short words",
    "words without a letter",
    "words that start with a capital",
    "words equal to the one before",
    "words of three-word runs that recur in the document",
    "starts with a capital",
    "ends like a sentence",
)

_CHARACTER_CLASSES = _SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _UNSEEN = range(
    7
)
# Sentence-ending punctuation and mid-sentence punctuation, respectively.
_STOPS = ".!?…。！？"
_PAUSES = ",;:'\"()-–—‘’“”„«»¿¡、，"
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class LineFeatures:
    """Document index, character count and feature vector of each non-blank line, in order."""

    document: np.ndarray
    characters: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute the features of every non-blank line in a batch of texts."""
    data, offsets = flatten_to_bytes(texts)
    starts, ends = find_word_spans(data, offsets)
    line_breaks = np.union1d(offsets, np.flatnonzero(data == ord("\n")))
    first_word = np.unique(np.searchsorted(starts, line_breaks))
    n_words, last_word, first_word = (
        np.diff(first_word),
        first_word[1:] - 1,
        first_word[:-1],
    )
    line_starts = starts[first_word]
    doc_index = np.searchsorted(offsets, line_starts, "right") - 1

    char_classes = _classify_characters(data)
    byte_to_line = np.repeat(
        np.arange(len(n_words)), np.diff(line_starts, append=len(data))
    )
    bins = (
        byte_to_line * len(_CHARACTER_CLASSES)
        + char_classes[len(data) - len(byte_to_line) :]
    )
    counts = (
        np.bincount(bins, minlength=len(n_words) * len(_CHARACTER_CLASSES))
        .reshape(-1, len(_CHARACTER_CLASSES))
        .T
    )
    n_chars = counts[:_UNSEEN].sum(axis=0)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_word, dtype=np.int64) / n_words

    hashes = hash_spans(data, starts, ends) + mix64(
        np.repeat(doc_index, n_words).view(np.uint64)
    )
    has_letter = np.minimum.reduceat(char_classes, starts) <= _CAPITAL
    equals_previous = np.ones(len(hashes) + 1, bool)
    equals_previous[run_bounds(hashes)] = False
    columns = [
        np.log1p(n_chars),
        np.log1p(n_chars / n_words),
        counts[_CAPITAL] / n_chars,
        counts[_DIGIT] / n_chars,
        (counts[_STOP] + counts[_PAUSE]) / n_chars,
        counts[_SYMBOL] / n_chars,
        word_fraction(has_letter & (ends - starts <= _SHORT_WORD_BYTES)),
        word_fraction(~has_letter),
        word_fraction(char_classes[starts] == _CAPITAL),
        word_fraction(equals_previous[:-1]),
        word_fraction(_starts_repeated_trigram(hashes)),
        char_classes[line_starts] == _CAPITAL,
        char_classes[_character_start(data, ends[last_word] - 1)] == _STOP,
    ]
    return LineFeatures(doc_index, n_chars + n_words - 1, np.stack(columns, axis=1))


def _starts_repeated_trigram(hashes: np.ndarray) -> np.ndarray:
    """Flag words that start a repeated trigram. Hashes must be salted per document."""
    trigrams = mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    order = np.argsort(trigrams)
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
    return is_repeated


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Classify each character at its lead byte; spaces and continuation bytes are ``_UNSEEN``."""
    table = _build_character_class_table()
    by_first_byte = np.concatenate([table[:0x80], [_UNSEEN] * 0x40, [_SYMBOL] * 0x40])
    char_classes = by_first_byte.astype(np.uint8)[data]
    positions = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    lead, second, third = (
        data.take(positions + i, mode="clip").astype(np.int32) for i in range(3)
    )
    two_bytes = (lead & 0x1F) << 6 | second & 0x3F
    char_classes[positions] = table[
        np.where(lead < 0xE0, two_bytes, two_bytes << 6 | third & 0x3F)
    ]
    return char_classes


def _character_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        positions = positions - (data[positions] & 0xC0 == 0x80)
    return positions


@cache
def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _SMALL
        if character in _STOPS + _PAUSES:
            return _STOP if character in _STOPS else _PAUSE
        if character in " \t\n\x0b\x0c\r":
            return _UNSEEN
        return _DIGIT if category[0] == "N" else _SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )
