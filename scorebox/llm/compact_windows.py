"""Compact windows: all passages of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, the node at `centre` spans the tokens `left` to `right`. Every passage
that starts in `left..centre` and ends in `centre..right` has that token's hash as its min-hash. One window therefore
represents quadratically many passages, and those of at least `width` tokens need only about `2 / width` windows per
token.
"""

from typing import NamedTuple

import numpy as np

from scorebox.llm.ragged import run_start_mask, concat_ranges
from scorebox.llm.text import mix64

# A sort key (a hash or group id, in the high bits) and a position (in the low bits) are packed into one 64-bit integer.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


class Windows(NamedTuple):
    """Parallel arrays of each window's text index, min-hash, and left, centre and right token positions in the text."""

    text: np.ndarray
    signature: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def _sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys


def _subtree_bounds(nodes: list[int], n_tokens: int) -> tuple[list[int], list[int]]:
    """Return the exclusive bounds of each node's Cartesian subtree, using a monotonic stack for the right spine."""
    left_bounds = [-1] * len(nodes)
    right_bounds = [n_tokens] * len(nodes)
    stack = []
    for i, key in enumerate(nodes):
        while stack and nodes[stack[-1]] > key:
            right_bounds[stack.pop()] = key & POSITION_MASK
        if stack:
            left_bounds[i] = nodes[stack[-1]] & POSITION_MASK
        stack.append(i)
    return left_bounds, right_bounds


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> Windows:
    """Return the windows of at least `width` tokens for hash seed `seed`. Hash ties go to the earlier position.

    A node spans that many tokens if and only if it is the minimum of some `width` consecutive tokens, in which case
    its ancestors do too. The tree is therefore built only from the sliding-window minima.
    """
    hashes = mix64(tokens + np.uint64(seed))
    keys = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(tokens), dtype=np.uint64
    )
    minima = _sliding_minimum(keys, width)[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    ]
    nodes = minima[run_start_mask(minima)]
    left_bounds, right_bounds = (
        np.array(bounds, np.int64)
        for bounds in _subtree_bounds(nodes.tolist(), len(tokens))
    )
    centre = (nodes & POSITION_MASK).view(np.int64)
    text_idx = np.searchsorted(offsets, centre, "right") - 1
    left = np.maximum(left_bounds + 1, offsets[text_idx])
    right = np.minimum(right_bounds, offsets[text_idx + 1]) - 1
    return Windows(
        text_idx,
        hashes[centre],
        left - offsets[text_idx],
        centre - offsets[text_idx],
        right - offsets[text_idx],
    )


class Intervals(NamedTuple):
    """Closed intervals of positions. Only intervals in the same group can overlap."""

    group: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def _packed(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.group << POSITION_BITS | self.first,
            self.group << POSITION_BITS | self.last,
        )

    def where(self, mask: np.ndarray) -> "Intervals":
        return Intervals(*(column[mask] for column in self))

    def covered(self, min_count: int = 1) -> "Intervals":
        """Return the sorted maximal ranges covered by at least `min_count` intervals of a group (the interval join)."""
        starts, ends = map(np.sort, self._packed())
        starts = starts[min_count - 1 :]
        ends = ends[: len(starts)]
        starts, ends = starts[starts <= ends], ends[starts <= ends]
        is_range_start = np.ones(len(starts), bool)
        is_range_start[1:] = starts[1:] > ends[:-1] + 1
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]
        return Intervals(
            starts >> POSITION_BITS, starts & POSITION_MASK, ends & POSITION_MASK
        )

    def meets(self, other: "Intervals") -> np.ndarray:
        """Return whether each interval overlaps any interval in `other`, which must be sorted and disjoint."""
        (starts, ends), (other_starts, other_ends) = self._packed(), other._packed()
        return np.searchsorted(other_starts, ends, "right") > np.searchsorted(
            other_ends, starts
        )
