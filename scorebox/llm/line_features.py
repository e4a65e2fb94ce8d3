"""Line-level text features that need no vocabulary, so they work for any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from scorebox.llm.ragged import (
    run_start_mask,
    parent_indices,
    duplicate_mask,
    segment_sums,
)
from scorebox.llm.text import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    split_lines,
    split_words,
    utf8_bytes,
)

FEATURE_COUNT = 16

_LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _SPACE, _CONTINUATION = (
    _KINDS
) = range(8)


def _build_byte_class_table() -> np.ndarray:
    """Build a lookup table from byte to character class. All non-ASCII characters count as letters."""
    table = np.full(256, _LETTER, np.uint8)
    table[:0x80] = _SYMBOL
    table[0x80:0xC0] = _CONTINUATION
    characters_by_class = {
        _LETTER: string.ascii_lowercase,
        _CAPITAL: string.ascii_uppercase,
        _DIGIT: string.digits,
        _STOP: ".!?",
        _PUNCTUATION: ",;:'\"()-",
        _SPACE: string.whitespace,
    }
    for byte_class, characters in characters_by_class.items():
        table[list(characters.encode())] = byte_class
    return table


_BYTE_CLASS_TABLE = _build_byte_class_table()


def _salt_hashes_by_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with their group id so that they only match within a group."""
    return hashes + mix64(group_ids.view(np.uint64))


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's `FEATURE_COUNT` features, its non-whitespace character count, and each text's line bounds."""
    data, offsets = utf8_bytes(texts)
    lines = split_lines(data, offsets)
    words = split_words(data, offsets)
    byte_classes = _BYTE_CLASS_TABLE[data]
    byte_bounds = np.append(lines.starts, len(data))
    bin_indices = parent_indices(byte_bounds) * len(_KINDS) + byte_classes
    class_counts = np.bincount(
        bin_indices, minlength=len(lines.starts) * len(_KINDS)
    ).reshape(-1, len(_KINDS))
    lengths = class_counts[:, :_SPACE].sum(axis=1)

    word_bounds = np.searchsorted(words.starts, byte_bounds)
    word_counts = np.diff(word_bounds)
    word_to_line = parent_indices(word_bounds)
    hashes = hash_spans(data, words)
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.ends - 1]
    is_line_start = run_start_mask(word_to_line)
    bigrams = np.where(is_line_start, 0, np.roll(hashes, 1)) * GOLDEN_GAMMA + hashes

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, word_bounds) / np.maximum(word_counts, 1)

    features = np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(lengths / np.maximum(word_counts, 1)),
            class_counts[:, _CAPITAL:_SPACE] / np.maximum(lengths, 1)[:, None],
            compute_word_fraction(
                (words.ends - words.starts <= 3) & (first_class <= _CAPITAL)
            ),
            compute_word_fraction(first_class > _DIGIT),
            compute_word_fraction(last_class == _SYMBOL),
            compute_word_fraction(last_class == _STOP),
            compute_word_fraction(~run_start_mask(hashes, word_to_line)),
            compute_word_fraction(
                duplicate_mask(_salt_hashes_by_group(bigrams, word_to_line))
            ),
            segment_sums(is_line_start & (first_class == _CAPITAL), word_bounds),
            segment_sums(
                np.roll(is_line_start, -1) & (last_class == _STOP), word_bounds
            ),
            duplicate_mask(
                _salt_hashes_by_group(
                    segment_sums(mix64(bigrams), word_bounds),
                    parent_indices(lines.bounds),
                )
            ),
        ]
    )
    return features, lengths, lines.bounds
