"""Word shingle sets, their MinHash sketches, and exact pairwise intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopyard.llm.tasks import balanced_ranges, byte_lengths, run_bounds
from hopyard.llm.utf8 import flatten_to_bytes, hash_spans, mix64, find_word_spans

SKETCH_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_BATCH_BYTES = 256 << 10
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A shorter text is a single shingle; a text without words has none.
    """
    for start, stop in balanced_ranges(byte_lengths(texts), _BATCH_BYTES):
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts[start:stop]))
        word_starts, word_ends = find_word_spans(data, offsets)
        ngram_hashes = [hash_spans(data, word_starts, word_ends)]
        for length in range(1, shingle_size):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:])
        for doc_start, doc_stop in pairwise(
            np.searchsorted(word_starts, offsets).tolist()
        ):
            extra_words = max(min(shingle_size, doc_stop - doc_start) - 1, 0)
            shingles = np.sort(
                ngram_hashes[extra_words][doc_start : doc_stop - extra_words]
            )
            yield shingles[run_bounds(shingles)[:-1]]


def minwise_sketches(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Return one MinHash sketch per set. The token match rate estimates Jaccard similarity."""
    rng = np.random.default_rng(seed)
    multipliers, increments = rng.integers(
        1 << 32, size=(2, SKETCH_TOKENS), dtype=np.uint32
    )
    multipliers |= 1
    min_hashes = np.full((len(sets), SKETCH_TOKENS), np.iinfo(np.uint32).max, np.uint32)
    for sketch, shingles in zip(min_hashes, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * multipliers
            )
            permuted += increments
            np.minimum(sketch, permuted.min(axis=0), out=sketch)
    return min_hashes.astype(TOKEN_DTYPE)


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Decode a binary column of sketches into a matrix with one row of tokens per sketch."""
    return flatten_to_bytes(sketches)[0].view(TOKEN_DTYPE).reshape(-1, SKETCH_TOKENS)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    sizes = [len(shingles) for shingles in sets]
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles, kind="stable")
    doc_freq = np.diff(run_bounds(all_shingles[order]))
    # Shingles that occur in only one set, or in every set, need no incidence column.
    needs_column = (doc_freq > 1) & (doc_freq < len(sets))
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(needs_column, doc_freq)]
    ]
    columns = np.repeat(np.arange(needs_column.sum()), doc_freq[needs_column])
    intersections = np.full((len(sets), len(sets)), (doc_freq == len(sets)).sum())
    for start, stop in pairwise(run_bounds(columns // _SHINGLE_BATCH_SIZE)):
        batch_columns = columns[start:stop] % _SHINGLE_BATCH_SIZE
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
