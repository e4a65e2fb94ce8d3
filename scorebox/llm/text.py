"""Vectorized word, line and shingle extraction on a batch's UTF-8 bytes, without creating Python strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorebox.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Spans(NamedTuple):
    """Half-open byte ranges within a batch. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return data & 0xC0 != 0x80


def split_words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the spans that match `WORD_PATTERN` in each text."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[start_indices]
    return Spans(
        starts, boundaries[start_indices + 1], np.searchsorted(starts, offsets)
    )


def split_lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the line spans of each text, excluding line feeds. An empty text has one empty line."""
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([offsets[1:], newlines]))
    return Spans(
        starts, ends, np.searchsorted(newlines, offsets) + np.arange(len(offsets))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span, ignoring ASCII case and reading eight bytes at a time."""
    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data | (((data >= 0x41) & (data <= 0x5A)).view(np.uint8) << 5)
    chunk_view = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))
    chunk_bounds = lengths_to_bounds((spans.ends - spans.starts + 7) >> 3)
    span_indices = parent_indices(chunk_bounds)
    positions = (spans.starts - 8 * chunk_bounds[:-1])[span_indices] + 8 * np.arange(
        len(span_indices)
    )
    bytes_left = (spans.ends[span_indices] - positions).view(np.uint64)
    chunks = chunk_view[positions] << 8 * (8 - np.minimum(bytes_left, 8))
    return segment_sums(mix64(mix64(chunks) + bytes_left), chunk_bounds)


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and bounds of all n-grams of length `size`. A shorter list yields one, and an empty list none."""
    lengths = np.diff(bounds)
    padded_bounds = lengths_to_bounds(lengths + size - 1)
    padded = np.zeros(padded_bounds[-1] + size, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = hashes
    rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return mix64(
        rolling_hashes[concat_ranges(padded_bounds[:-1], counts)]
    ), lengths_to_bounds(counts)


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and bounds of each text's `size`-word shingles, preserving order and duplicates."""
    data, offsets = utf8_bytes(texts)
    words = split_words(data, offsets)
    return hash_ngrams(hash_spans(data, words), words.bounds, size)
