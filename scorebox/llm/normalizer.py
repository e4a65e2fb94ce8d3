"""SentencePiece text normalization that tracks the source offset of every output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from scorebox.llm.text import is_code_point_start

# U+2581, which represents a space inside pieces.
SPACE_MARK = "▁".encode()

# Maps a byte offset in the text to (match length, replacement).
Matches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's compiled replacement rules: a double-array trie of patterns, then null-terminated replacements.

    A trie unit stores its label in bits 0-7, an end-of-rule flag in bit 8, and the offset to its children from bit 10
    up. Bit 9 scales that offset by 256. A unit with bit 31 set stores the offset of a replacement instead.
    """

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._children = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._targets = compiled[4 + trie_size :]

    def longest_matches(self, data: np.ndarray) -> Matches:
        """Return the longest match at each position where a rule applies.

        Trie traversal is vectorized across all start positions and advances one byte at a time.
        """
        matches = {}
        if not len(self._units):
            return matches
        starts = np.flatnonzero(is_code_point_start(data))
        depth = 0
        nodes = np.full(len(starts), self._children[0])
        while len(starts):
            in_bounds = starts + depth < len(data)
            labels = data[starts[in_bounds] + depth]
            nodes = nodes[in_bounds] ^ labels
            has_transition = self._units[nodes] & 0x800000FF == labels
            starts = starts[in_bounds][has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._units[nodes] & 0x100 != 0
            nodes = nodes ^ self._children[nodes]
            target_offsets = self._units[nodes[is_terminal]] & 0x7FFFFFFF
            for start, offset in zip(
                starts[is_terminal].tolist(), target_offsets.tolist(), strict=True
            ):
                matches[start] = (
                    depth,
                    self._targets[offset : self._targets.index(0, offset)],
                )
        return matches


def _replace(text: bytes, matches: Matches, cursor: int) -> tuple[bytes, np.ndarray]:
    """Replace matches left to right in `text[cursor:]`, returning the result and its source offsets."""
    data = np.frombuffer(text + b"\0", np.uint8)
    offsets = np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * is_code_point_start(data)
    )
    text_parts, offset_parts = [], []
    for start, (length, replacement) in sorted(matches.items()):
        if start >= cursor:
            text_parts += text[cursor:start], replacement
            offset_parts += offsets[cursor:start], np.full(
                len(replacement), start, np.int32
            )
            cursor = start + length
    return b"".join([*text_parts, text[cursor:]]), np.concatenate(
        [*offset_parts, offsets[cursor:]]
    )


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization settings. `protected` holds user-defined pieces, which are exempt from the rules."""

    rules: CharacterMap
    protected: Sequence[bytes]
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, plus a final end offset.

        All bytes of a character or replacement map to the start of its source span.
        """
        matches, start = self._matches(text), 0
        while (
            self.squeezes_spaces
            and (match := matches.get(start, (1, text[start : start + 1])))[1] == b" "
        ):
            start += match[0]
        if start == len(text):
            return b"", np.zeros(1, np.int32)
        text, offsets = _replace(text, matches, start)
        if self.squeezes_spaces:
            text, offsets = self._squeeze(text, offsets)
        if self.adds_space and self.space_is_suffix:
            text = text + b" "
            offsets = np.concatenate([offsets, offsets[-1:]])
        elif self.adds_space and (text or not self.squeezes_spaces):
            text = b" " + text
            offsets = np.concatenate([[start], offsets], dtype=np.int32)
        if self.marks_spaces:
            widths = np.where(
                np.frombuffer(text + b"\0", np.uint8) == 0x20, len(SPACE_MARK), 1
            )
            text = text.replace(b" ", SPACE_MARK)
            offsets = np.repeat(offsets, widths)
        return text, offsets

    def _matches(self, text: bytes) -> Matches:
        matches = self.rules.longest_matches(np.frombuffer(text, np.uint8))
        if self.protected:
            pattern = b"|".join(
                map(re.escape, sorted(self.protected, key=len, reverse=True))
            )
            matches |= {
                match.start(): (len(match[1]), match[1])
                for match in re.finditer(b"(?=(%b))" % pattern, text)
            }
        return matches

    def _squeeze(self, text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Strip leading and trailing spaces, and collapse each run to the spaces from its first source character."""
        data = np.frombuffer(text + b"\0", np.uint8)
        is_space = data == 0x20
        run_start = np.maximum.accumulate(np.arange(len(data)) * ~np.roll(is_space, 1))
        keep_mask = ~is_space | ((run_start > 0) & (offsets[run_start] == offsets))
        text = data[keep_mask][:-1].tobytes()
        offsets = offsets[keep_mask]
        text = text.decode().rstrip(" ▁" if self.marks_spaces else " ").encode()
        return text, offsets[: len(text) + 1]
