"""Vectorised word splitting and hashing that operate directly on Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words, splitting each text on ASCII whitespace."""
    non_space = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = non_space[:-1] & non_space[1:]
    mid_word[offsets] = False
    return (
        np.flatnonzero(non_space & ~mid_word[:-1]),
        np.flatnonzero(non_space & ~mid_word[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    first_block = np.cumsum(block_counts) - block_counts
    span_ids = np.repeat(np.arange(len(starts)), block_counts)
    byte_offsets = 8 * (np.arange(len(span_ids)) - first_block[span_ids])
    excess_bits = 8 * np.maximum(byte_offsets + 8 - lengths[span_ids], 0)
    blocks = uint64_windows[starts[span_ids] + byte_offsets] << excess_bits.view(
        np.uint64
    )
    block_hashes = mix64(blocks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA)
    return (
        np.add.reduceat(block_hashes, first_block)
        + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
