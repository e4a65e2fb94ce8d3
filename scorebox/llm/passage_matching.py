"""Per-task logic for duplicate passage detection: window generation, the interval join and verification."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorebox.llm.compact_windows import (
    POSITION_BITS,
    POSITION_MASK,
    Intervals,
    Windows,
    compact_windows,
)
from scorebox.llm.lots import (
    AggregationSpec,
    pack_records,
    pack_by_key,
    to_records,
    unpack_records,
)
from scorebox.llm.ragged import (
    lengths_to_bounds,
    run_start_mask,
    from_lists,
    parent_indices,
    concat_ranges,
    prefix_sums,
    to_lists,
    to_structs,
)
from scorebox.llm.text import hash_shingles, mix64

CHECKS_SCHEMA = "doc_id long, first long, last long, source_id long, shift long"
TOKENS_SCHEMA = "source_id long, tokens array<int>"
FINDINGS_SCHEMA = (
    "doc_id long, passages array<struct<first_word: long, end_word: long, source_id: long>>,"
    " unsettled array<struct<first_word: long, digest: long>>"
)
CONTEXTS_SCHEMA = "doc_id long, position int, token long, first int, last int, offset int, tokens binary"
PASSAGES_SCHEMA = "doc_id long, first_word long, end_word long, source_id long"

# Record dtypes, packed by document. The `key` is the signature for a window and the token for an occurrence.
_KEY = [("key", "i8")]
_RANGE = [("first", "i4"), ("last", "i4")]
_POSITION = [("position", "i4")]
_SHARED_WINDOW_DTYPE = np.dtype([*_KEY, ("source_id", "i8"), ("shift", "i4"), *_RANGE])
_PROBE_WINDOW_DTYPE = np.dtype([*_KEY, *_RANGE, ("is_sought", "?")])
_SPAN_DTYPE = np.dtype(_RANGE)
_OCCURRENCE_DTYPE = np.dtype([*_KEY, *_POSITION])
_SHARED_OCCURRENCE_DTYPE = np.dtype(
    [*_KEY, *_POSITION, ("holders", "u4"), ("is_known", "?")]
)
_PROBE_OCCURRENCE_DTYPE = np.dtype([*_KEY, *_POSITION, *_RANGE, ("is_sought", "?")])
# Safe as a sentinel: a document with the smallest id never probes, because no document precedes it.
_NO_PROBE_DOC_ID = np.iinfo(np.int64).min

# Process runs and context pairs in batches to limit the arrays to a few megabytes.
_BATCH_SIZE = 2_048
_CANDIDATE_BATCH_SIZE = 1 << 18
# The upper bound on token overlap treats all tokens in a hash bucket as equal, which can only add false positives.
_TOKEN_CLASSES = 1 << 12


def _flatten_struct_lists(lists: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten an array-of-structs column into each struct's row index, followed by the named fields."""
    structs, bounds = from_lists(lists)
    return [
        parent_indices(bounds),
        *(structs.field(name).to_numpy().astype(np.int64) for name in names),
    ]


def _extract_int64_fields(records: np.ndarray, *names: str) -> list[np.ndarray]:
    return [records[name].astype(np.int64) for name in names]


def _probed_key_aggregation(
    input_dtype: np.dtype, finalize: Callable = lambda *args: args
) -> AggregationSpec:
    """Build an aggregation that applies `finalize` to records whose key is probed by the same or a later document."""

    def filter_probed(
        ids: np.ndarray, records: np.ndarray, aggregates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probed_idx = np.flatnonzero(ids <= aggregates["last_id"])
        return finalize(ids[probed_idx], records.take(probed_idx))

    return AggregationSpec(
        input_dtype,
        np.dtype([*_KEY, ("last_id", "i8")]),
        lambda ids, records: {
            "last_id": np.where(records["is_sought"], ids, _NO_PROBE_DOC_ID)
        },
        lambda aggregates: aggregates["last_id"] > _NO_PROBE_DOC_ID,
        filter_probed,
    )


def _group_by_row(row: np.ndarray, n_rows: int, **fields: np.ndarray) -> pa.ListArray:
    return to_lists(to_structs(**fields), np.searchsorted(row, np.arange(n_rows + 1)))


def _passage_boundaries(passages: pa.Array) -> list[np.ndarray]:
    """Return merged passage starts and ends, with the row index in the high bits and a leading -1 sentinel."""
    row, first_word, end_word = _flatten_struct_lists(
        passages, "first_word", "end_word"
    )
    return [
        np.append(-1, row << POSITION_BITS | word) for word in (first_word, end_word)
    ]


def _trim_covered_ranges(word_ranges: Intervals, passages: pa.Array) -> Intervals:
    """Trim words covered by the row's merged `passages` from both ends of each range; first > last if none remain."""
    starts, ends = _passage_boundaries(passages)
    row_base = word_ranges.group << POSITION_BITS
    first = row_base + word_ranges.first
    last = row_base + word_ranges.last
    first_idx, last_idx = np.searchsorted(starts, [first, last], "right") - 1
    first = np.maximum(first, ends[first_idx])
    last = np.where(last < ends[last_idx], starts[last_idx] - 1, last)
    return Intervals(word_ranges.group, first - row_base, last - row_base)


class _Contexts(NamedTuple):
    """Tokens around occurrences. Each context starts `offset` tokens into its text and `lead` before its occurrence."""

    row: np.ndarray
    doc_id: np.ndarray
    offset: np.ndarray
    lead: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def filled(self, indices: np.ndarray, radius: int) -> np.ndarray:
        """Return a mask of the positions within `radius` of each selected occurrence that contain a token."""
        positions = np.arange(-radius, radius + 1) + self.lead[indices, None]
        return (positions >= 0) & (
            positions < (self.bounds[indices + 1] - self.bounds[indices])[:, None]
        )

    def aligned(self, indices: np.ndarray, radius: int) -> np.ndarray:
        """Return the zero-padded tokens within `radius` of each selected occurrence. `indices` must be consecutive."""
        tokens = np.zeros((len(indices), 2 * radius + 1), np.uint32)
        tokens[self.filled(indices, radius)] = self.tokens[
            self.bounds[indices[0]] : self.bounds[indices[-1] + 1]
        ]
        return tokens


def _unpack_contexts(lists: pa.Array) -> _Contexts:
    row, doc_id, position, offset = _flatten_struct_lists(
        lists, "doc_id", "position", "offset"
    )
    column = from_lists(lists)[0].field("tokens")
    tokens, bounds = (
        from_lists(column)
        if pa.types.is_list(column.type)
        else unpack_records(column, np.dtype(np.int32))
    )
    return _Contexts(
        row,
        doc_id,
        offset,
        position - offset,
        np.asarray(tokens).view(np.uint32),
        bounds,
    )


def _previous_and_first_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return each token's previous and first position in its row, or the row length if it has not occurred before."""
    size = tokens.shape[1]
    sorted_keys = np.sort(tokens.astype(np.int64) << POSITION_BITS | np.arange(size))
    order = sorted_keys & POSITION_MASK
    is_new = np.ones(tokens.shape, bool)
    is_new[:, 1:] = np.diff(sorted_keys >> POSITION_BITS) != 0
    first = np.take_along_axis(
        order, np.maximum.accumulate(is_new * np.arange(size), 1), 1
    )
    prior_idx = np.empty((2, *tokens.shape), np.int64)
    prior_idx[:, np.arange(len(tokens))[:, None], order] = np.where(
        is_new, size, [np.roll(order, 1, 1), first]
    )
    return prior_idx


def _candidate_match_mask(
    probe_tokens: np.ndarray,
    is_token: np.ndarray,
    prior_idx: np.ndarray,
    source_tokens: np.ndarray,
    has_bucket: np.ndarray,
) -> np.ndarray:
    """Return a (probe, position, source) mask covering every probe token that verification would match.

    A token must equal the aligned source token, or else appear in the source while all its earlier occurrences equal
    their aligned tokens. The mask may contain false positives.
    """
    equal = np.ones(
        (len(probe_tokens), probe_tokens.shape[1] + 1, source_tokens.shape[1]), bool
    )
    np.equal(
        probe_tokens.astype(np.uint8)[:, :, None], source_tokens, out=equal[:, :-1]
    )
    equal[:, :-1][~is_token] = True
    match_mask = has_bucket[probe_tokens % _TOKEN_CLASSES]
    for idx in prior_idx:
        match_mask &= equal[np.arange(len(probe_tokens))[:, None], idx]
    match_mask |= equal[:, :-1]
    match_mask[~is_token] = False
    return match_mask


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum each sliding window of `width` values along axis 1."""
    if width == 1:
        return values
    half_sums = _sliding_sums(values, width // 2)
    sums = half_sums[:, : -(width // 2)] + half_sums[:, width // 2 :]
    return sums[:, :-1] + values[:, width - 1 :] if width % 2 else sums


@dataclass(frozen=True)
class PassageSearch:
    """Similarity thresholds, MinHash settings and processing steps for duplicate passage detection.

    A token is a shingle of `shingle_words` words with A-Z lowercased. A run of `min_words` words is a duplicate if its
    token multiset has a Jaccard similarity of at least `percent` with such a run in another document. A pair is
    verified if it shares `min_votes` of its `n_hashes` min-hashes, regardless of which other documents share them.
    With the defaults, the false negative rate at the threshold is 1 in 150; exact duplicates are never missed.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 5
    min_votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_votes <= self.n_hashes
        ):
            raise ValueError(
                "shingle_words must be from 1 to min_words, and min_votes from 1 to n_hashes"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def width(self) -> int:
        """Minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Number of context tokens on each side of an occurrence."""
        return 2 * self.width - 1

    @property
    def min_shared(self) -> int:
        """Minimum token overlap for two runs of `width` tokens to meet the similarity threshold."""
        return math.ceil(2 * self.width * self.percent / (100 + self.percent))

    @property
    def _window(self) -> np.dtype:
        reach_dtype = np.min_scalar_type(self.width)
        return np.dtype(
            [
                *_KEY,
                ("centre", "i4"),
                ("reach_left", reach_dtype),
                ("reach_right", reach_dtype),
            ]
        )

    def windows(self, batch: pa.RecordBatch) -> dict:
        """Return windows as `PACKED_SCHEMA` rows, clipped to the minimum-length passages that contain their centre."""
        tokens, bounds = hash_shingles(batch["text"], self.shingle_words)
        windows_by_seed = (
            compact_windows(tokens, bounds, self.width, seed)
            for seed in range(self.n_hashes)
        )
        windows = Windows(*map(np.concatenate, zip(*windows_by_seed, strict=True)))
        records = to_records(
            self._window,
            key=windows.signature.view(np.int64),
            centre=windows.centre,
            reach_left=np.minimum(windows.centre - windows.left, self.width - 1),
            reach_right=np.minimum(windows.right - windows.centre, self.width - 1),
        )
        order = np.argsort(windows.text, kind="stable")
        return pack_by_key(
            "doc_id",
            batch["doc_id"].to_numpy()[windows.text[order]],
            records.take(order),
        )

    def shared_windows(self) -> AggregationSpec:
        """Build an aggregation keeping windows with duplicate signatures, with passage starts and earliest source."""

        def finalize(
            ids: np.ndarray, windows: np.ndarray, aggregates: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            centre, left, right = _extract_int64_fields(
                windows, "centre", "reach_left", "reach_right"
            )
            start_range = dict(
                first=centre - left, last=centre + right - self.width + 1
            )
            source = dict(
                source_id=aggregates["source_id"],
                shift=aggregates["source_position"] - centre,
            )
            return ids, to_records(
                _SHARED_WINDOW_DTYPE, key=windows["key"], **source, **start_range
            )

        return AggregationSpec(
            self._window,
            np.dtype(
                [
                    *_KEY,
                    ("source_position", "i4"),
                    ("source_id", "i8"),
                    ("holders", "u1"),
                ]
            ),
            lambda ids, windows: {
                "holders": 1,
                "source_id": ids,
                "source_position": windows["centre"],
            },
            lambda aggregates: aggregates["holders"] > 1,
            finalize,
        )

    def checks(self, batch: pa.RecordBatch) -> dict:
        """Build `CHECKS_SCHEMA` rows from each document's shared windows.

        A hit is a window whose min-hash also occurs earlier. Where enough hits on one source overlap, each of their
        alignments is emitted for verification. Where so many min-hashes occur earlier that a later copy of the passage
        couldn't collect enough votes for this one, the span is emitted with a null source, to be resolved by digest.
        """
        (shared, bounds), ids = (
            unpack_records(batch["records"], _SHARED_WINDOW_DTYPE),
            batch["doc_id"].to_numpy(),
        )
        row = parent_indices(bounds)
        hits = np.flatnonzero(
            (shared["source_id"] != ids[row]) | (shared["shift"] != 0)
        )
        row, source, shift, first, last = row[hits], *_extract_int64_fields(
            shared.take(hits), "source_id", "shift", "first", "last"
        )
        unresolved = Intervals(row, first, last).covered(
            self.n_hashes - self.min_votes + 1
        )

        order = np.lexsort((shift, source, row))
        order = order[source[order] != ids[row[order]]]
        row, source, shift, first, last = (
            column[order] for column in (row, source, shift, first, last)
        )
        by_source = Intervals(np.cumsum(run_start_mask(row, source)), first, last)
        is_new_alignment = run_start_mask(row, source, shift)
        by_alignment = Intervals(np.cumsum(is_new_alignment) - 1, first, last)
        candidates = by_alignment.where(
            by_source.meets(by_source.covered(self.min_votes))
        ).covered()
        hit_idx = np.flatnonzero(is_new_alignment)[candidates.group]
        nulls = pa.nulls(len(unresolved.group), pa.int64())
        return {
            "doc_id": ids[np.concatenate([row[hit_idx], unresolved.group])],
            "first": np.concatenate([candidates.first, unresolved.first]),
            "last": np.concatenate([candidates.last, unresolved.last]),
            "source_id": pa.concat_arrays([pa.array(source[hit_idx]), nulls]),
            "shift": pa.concat_arrays([pa.array(shift[hit_idx]), nulls]),
        }

    def tokens(self, batch: pa.RecordBatch) -> dict:
        """Return `TOKENS_SCHEMA` rows. 32 bits per hash are enough because only aligned passages are compared."""
        tokens, bounds = hash_shingles(batch["text"], self.shingle_words)
        return {
            "source_id": batch["doc_id"],
            "tokens": to_lists(tokens.astype(np.int32), bounds),
        }

    def findings(self, batch: pa.RecordBatch) -> dict:
        """Return `FINDINGS_SCHEMA` rows: verified `proposed` passages and digests of `doubtful` runs.

        Runs already known to be exact duplicates get no digest.
        """
        tokens, bounds = hash_shingles(batch["text"], self.shingle_words)
        row, source, shift, first, last = _flatten_struct_lists(
            batch["proposed"], "source_id", "shift", "first", "last"
        )
        lengths = last - first + self.width
        position = concat_ranges(bounds[row] + first, lengths)
        pair_bounds = lengths_to_bounds(lengths)
        pair = parent_indices(pair_bounds)
        starts = concat_ranges(pair_bounds[:-1], last - first + 1)

        source_tokens, source_bounds = from_lists(
            from_lists(batch["proposed"])[0].field("tokens")
        )
        aligned = concat_ranges(
            pair_bounds[:-1] + np.maximum(-(first + shift), 0), np.diff(source_bounds)
        )
        doc_keys = (
            pair << POSITION_BITS | tokens[position].view(np.int64) & POSITION_MASK
        )
        source_keys = np.full(len(pair), -1)
        source_keys[aligned] = pair[
            aligned
        ] << POSITION_BITS | source_tokens.to_numpy().view(np.uint32)

        similar = self._similar_stretches(doc_keys, source_keys, pair, starts)
        first_word = position[similar.first] - bounds[row[similar.group]]
        end_word = first_word + similar.last - similar.first + self.shingle_words
        passages = dict(
            first_word=first_word, end_word=end_word, source_id=source[similar.group]
        )

        match_cumsum = prefix_sums(doc_keys == source_keys)
        exact_starts = position[
            starts[
                match_cumsum[starts + self.width] - match_cumsum[starts] == self.width
            ]
        ]
        return {
            "doc_id": batch["doc_id"],
            "passages": _group_by_row(row[similar.group], len(batch), **passages),
            "unsettled": self._digests(batch["doubtful"], tokens, bounds, exact_starts),
        }

    def sought_windows(self, batch: pa.RecordBatch) -> dict:
        """Return shared windows as `PACKED_SCHEMA` rows, with probes flagged by `is_sought`.

        A window is a probe if an earlier document has its signature and no single entry in `passages` fully covers it.
        """
        shared, bounds = unpack_records(batch["records"], _SHARED_WINDOW_DTYPE)
        row, (first, last), (starts, ends) = (
            parent_indices(bounds),
            _extract_int64_fields(shared, "first", "last"),
            _passage_boundaries(batch["passages"]),
        )
        ids = batch["doc_id"].to_numpy()[row]
        row_base = row << POSITION_BITS
        is_covered = (
            ends[np.searchsorted(starts, row_base + first, "right") - 1]
            >= row_base + last + self.min_words
        )
        is_probe = (shared["source_id"] < ids) & ~is_covered
        windows = to_records(
            _PROBE_WINDOW_DTYPE,
            key=shared["key"],
            first=first,
            last=last,
            is_sought=is_probe,
        )
        return pack_by_key("doc_id", ids, windows)

    def contested(self) -> AggregationSpec:
        """Build an aggregation of candidate spans: runs starting in at least `min_votes` windows with a probed key."""

        def finalize(
            ids: np.ndarray, windows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            is_new_doc = run_start_mask(ids)
            starts = Intervals(
                np.cumsum(is_new_doc) - 1,
                *_extract_int64_fields(windows, "first", "last"),
            ).covered(self.min_votes)
            row, first, last = starts._replace(
                last=starts.last + self.width - 1
            ).covered()
            return ids[is_new_doc][row], to_records(_SPAN_DTYPE, first=first, last=last)

        return _probed_key_aggregation(_PROBE_WINDOW_DTYPE, finalize)

    def places(self, batch: pa.RecordBatch) -> dict:
        """Return the token occurrences in each document's candidate spans as `PACKED_SCHEMA` rows, in text order."""
        tokens, bounds = hash_shingles(batch["text"], self.shingle_words)
        spans, span_bounds = unpack_records(batch["records"], _SPAN_DTYPE)
        first, last = _extract_int64_fields(spans, "first", "last")
        row = np.repeat(parent_indices(span_bounds), last - first + 1)
        position = concat_ranges(first, last - first + 1)
        occurrences = to_records(
            _OCCURRENCE_DTYPE,
            key=tokens[bounds[row] + position].view(np.int64),
            position=position,
        )
        return pack_by_key("doc_id", batch["doc_id"].to_numpy()[row], occurrences)

    def shared_places(self) -> AggregationSpec:
        """Build an aggregation keeping occurrences of tokens found in multiple documents, with each token's count.

        `is_known` is true if the token also occurs in an earlier document.
        """

        def finalize(
            ids: np.ndarray, occurrences: np.ndarray, aggregates: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            stats = dict(
                holders=aggregates["holders"], is_known=aggregates["source_id"] < ids
            )
            return ids, to_records(
                _SHARED_OCCURRENCE_DTYPE,
                key=occurrences["key"],
                position=occurrences["position"],
                **stats,
            )

        return AggregationSpec(
            _OCCURRENCE_DTYPE,
            np.dtype(
                [*_KEY, ("source_id", "i8"), ("last_id", "i8"), ("holders", "u4")]
            ),
            lambda ids, _: {"holders": 1, "source_id": ids, "last_id": ids},
            lambda aggregates: aggregates["source_id"] < aggregates["last_id"],
            finalize,
        )

    def probes(self, batch: pa.RecordBatch) -> dict:
        """Return shared occurrences as `PACKED_SCHEMA` rows, flagging probes based on the `passages` found so far.

        Probes are selected by prefix filtering. If n tokens of a run occur in earlier documents, a similar run has
        `min_shared` of them, and therefore one of the `n - min_shared + 1` rarest. To extend a single existing passage
        it must also have an uncovered token, so those are used instead if they are rarer. `first` and `last` bound the
        words that a probe's runs could still mark for removal.
        """
        occurrences, bounds = unpack_records(batch["records"], _SHARED_OCCURRENCE_DTYPE)
        parent_row = parent_indices(bounds)
        seen_idx = np.flatnonzero(occurrences["is_known"])
        row, position, token, counts = parent_row[seen_idx], *_extract_int64_fields(
            occurrences.take(seen_idx), "position", "key", "holders"
        )
        starts, ends = self._possible_runs(row, position)
        word_ranges = Intervals(
            row[starts], position[starts], position[ends - 1] + self.shingle_words - 1
        )
        uncovered = _trim_covered_ranges(word_ranges, batch["passages"])
        pending_runs = np.flatnonzero(uncovered.first <= uncovered.last)

        trimmed = _trim_covered_ranges(
            Intervals(row, position, position + self.shingle_words - 1),
            batch["passages"],
        )
        is_covered = trimmed.first > trimmed.last
        rank = np.argsort(np.lexsort((token, counts)))
        offsets = np.arange(self.width)
        first = np.full(len(row), POSITION_MASK)
        last = np.full(len(row), -1)
        for runs in np.array_split(pending_runs, len(pending_runs) // _BATCH_SIZE + 1):
            n_seen = (ends[runs] - starts[runs])[:, None]
            idx = starts[runs, None] + np.minimum(offsets, n_seen - 1)
            is_seen = offsets < n_seen
            ranks = np.where(is_seen, rank[idx], len(row))
            is_uncovered = is_seen & ~is_covered[idx]
            in_prefix = ranks <= np.take_along_axis(
                np.sort(ranks), n_seen - self.min_shared, 1
            )
            passage_ends = np.where(is_covered[idx], trimmed.first[idx], 0)
            spans_gap = (
                is_covered[idx] & (passage_ends < passage_ends.max(1, keepdims=True))
            ).any(1)
            use_uncovered = ~spans_gap & (
                (counts[idx] * is_uncovered).sum(1) < (counts[idx] * in_prefix).sum(1)
            )
            run, offset = np.nonzero(
                np.where(use_uncovered[:, None], is_uncovered, in_prefix)
            )
            selected = idx[run, offset]
            np.minimum.at(first, selected, uncovered.first[runs[run]])
            np.maximum.at(last, selected, uncovered.last[runs[run]])
        probes = to_records(
            _PROBE_OCCURRENCE_DTYPE,
            key=occurrences["key"],
            position=occurrences["position"],
            first=0,
            last=0,
            is_sought=0,
        )
        selected = np.flatnonzero(last >= 0)
        for name, values in {
            "first": first[selected],
            "last": last[selected],
            "is_sought": True,
        }.items():
            probes[name][seen_idx[selected]] = values
        return pack_by_key("doc_id", batch["doc_id"].to_numpy()[parent_row], probes)

    def held_places(self) -> AggregationSpec:
        """Build an aggregation keeping probes and occurrences whose token is probed by the same or a later document."""
        return _probed_key_aggregation(_PROBE_OCCURRENCE_DTYPE)

    def contexts(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield `CONTEXTS_SCHEMA` rows for occurrences of probed tokens. `first` and `last` are null for non-probes.

        `tokens` starts at `offset` and covers every run containing the occurrence, plus the runs that touch those.
        """
        tokens, bounds = hash_shingles(batch["text"], self.shingle_words)
        tokens, (records, record_bounds) = tokens.astype(np.int32), unpack_records(
            batch["records"], _PROBE_OCCURRENCE_DTYPE
        )
        parent_row = parent_indices(record_bounds)
        for start in range(0, len(records), _BATCH_SIZE):
            row = parent_row[start : start + _BATCH_SIZE]
            occurrences = records[start : start + _BATCH_SIZE]
            position = occurrences["position"]
            is_non_probe = ~occurrences["is_sought"]
            offset = np.maximum(position - self.reach, 0)
            lengths = (
                np.minimum(position + self.reach + 1, bounds[row + 1] - bounds[row])
                - offset
            )
            yield {
                "doc_id": batch["doc_id"].take(row),
                "position": position.copy(),
                "token": occurrences["key"].copy(),
                "first": pa.array(occurrences["first"].copy(), mask=is_non_probe),
                "last": pa.array(occurrences["last"].copy(), mask=is_non_probe),
                "offset": offset,
                "tokens": pack_records(
                    tokens[concat_ranges(bounds[row] + offset, lengths)],
                    lengths_to_bounds(lengths),
                ),
            }

    def matches(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield `PASSAGES_SCHEMA` rows by matching each row's `probes` against its `holders`.

        `holders` contains the source contexts for the same token, sorted by id. Each probe is compared with earlier
        sources in rounds of increasing size, until one match covers its whole word range or no sources remain.
        Only pairs that pass a cheap upper bound on token overlap are verified.
        """
        probes = _unpack_contexts(batch["probes"])
        sources = _unpack_contexts(batch["holders"])
        _, first, last = _flatten_struct_lists(batch["probes"], "first", "last")
        source_rounds = np.log2(
            np.arange(len(sources.row)) - np.searchsorted(sources.row, sources.row) + 1
        ).astype(np.int8)
        is_resolved = np.zeros(len(first), bool)
        for probe_idx, source_idx in self._candidates(probes, sources):
            rounds = source_rounds[source_idx]
            for round_id in np.unique(rounds):
                pending = np.flatnonzero((rounds == round_id) & ~is_resolved[probe_idx])
                for start in range(0, len(pending), _BATCH_SIZE):
                    probe, source = (
                        side[pending[start : start + _BATCH_SIZE]]
                        for side in (probe_idx, source_idx)
                    )
                    similar = self._similar_contexts(probes, probe, sources, source)
                    dedup_keys = np.column_stack(
                        [probe[similar.group], similar.first, similar.last]
                    )
                    similar = similar.where(
                        np.unique(dedup_keys, axis=0, return_index=True)[1]
                    )
                    probe = probe[similar.group]
                    end_word = similar.last + self.shingle_words
                    is_resolved[
                        probe[
                            (similar.first <= first[probe]) & (end_word > last[probe])
                        ]
                    ] = True
                    yield {
                        "doc_id": probes.doc_id[probe],
                        "first_word": similar.first,
                        "end_word": end_word,
                        "source_id": sources.doc_id[source[similar.group]],
                    }

    def _candidates(
        self, probes: _Contexts, sources: _Contexts
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of candidate pairs as 2 x n indices: probes, then earlier sources from the same row."""
        pairs, n_pairs = [], 0
        for row in np.unique(probes.row):
            probe_idx, source_idx = (
                np.arange(*np.searchsorted(side.row, [row, row + 1]))
                for side in (probes, sources)
            )
            n_earlier = np.searchsorted(
                sources.doc_id[source_idx], probes.doc_id[probe_idx]
            )
            if not n_earlier.any():
                continue
            source_idx = source_idx[: n_earlier.max()]
            probe_tokens = probes.aligned(probe_idx, self.reach)
            source_tokens = sources.aligned(source_idx, self.reach)
            has_bucket = np.zeros((_TOKEN_CLASSES, len(source_idx)), bool)
            has_bucket[
                source_tokens % _TOKEN_CLASSES, np.arange(len(source_idx))[:, None]
            ] = True
            source_tokens = source_tokens.T.astype(np.uint8, order="C")
            prior_idx = _previous_and_first_occurrences(probe_tokens)
            is_token = probes.filled(probe_idx, self.reach)
            chunk_size = math.ceil(_BATCH_SIZE / len(source_idx))
            for start in range(0, len(probe_idx), chunk_size):
                chunk = slice(start, start + chunk_size)
                n = n_earlier[chunk].max()
                match_mask = _candidate_match_mask(
                    probe_tokens[chunk],
                    is_token[chunk],
                    prior_idx[:, chunk],
                    source_tokens[:, :n],
                    has_bucket[:, :n],
                )
                probe, source = self._with_long_stretch(match_mask)
                pairs.append(
                    np.stack([probe_idx[chunk][probe], source_idx[source]])[
                        :, source < n_earlier[chunk][probe]
                    ]
                )
                n_pairs += pairs[-1].shape[1]
            if n_pairs >= _CANDIDATE_BATCH_SIZE:
                yield np.hstack(pairs)
                pairs, n_pairs = [], 0
        if pairs:
            yield np.hstack(pairs)

    def _with_long_stretch(
        self, match_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and source indices of pairs that may share a long enough span.

        A pair needs a similar run that starts on a matched token, and the same or a later similar run that ends on one.
        """
        is_similar = (
            _sliding_sums(match_mask.astype(np.min_scalar_type(self.width)), self.width)
            >= self.min_shared
        )
        probe, source = np.nonzero(is_similar.any(1))
        is_similar = is_similar[probe, :, source]
        is_match = match_mask[probe, :, source]
        has_started = np.logical_or.accumulate(
            is_similar & is_match[:, : is_similar.shape[1]], 1
        )
        is_long = (has_started & is_similar & is_match[:, self.width - 1 :]).any(1)
        return probe[is_long], source[is_long]

    def _possible_runs(
        self, row: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return half-open index ranges of the runs that would match if one source had all these sorted occurrences."""
        viable = Intervals(
            row, np.maximum(position - self.width + 1, 0), position
        ).covered(self.min_shared)
        start_keys = concat_ranges(
            viable.group << POSITION_BITS | viable.first, viable.last - viable.first + 1
        )
        starts, ends = np.searchsorted(
            row << POSITION_BITS | position, [start_keys, start_keys + self.width]
        )
        trimmed = Intervals(row[starts], position[starts], position[ends - 1])
        merged = trimmed.covered()
        is_long = trimmed.meets(
            merged.where(merged.last - merged.first + 1 >= self.width)
        )
        return starts[is_long], ends[is_long]

    def _similar_contexts(
        self,
        probes: _Contexts,
        probe_idx: np.ndarray,
        sources: _Contexts,
        source_idx: np.ndarray,
    ) -> Intervals:
        """Align each context pair on its shared token and return the similar token spans in the probe's text."""
        lengths = probes.bounds[probe_idx + 1] - probes.bounds[probe_idx]
        pair_bounds = lengths_to_bounds(lengths)
        pair = parent_indices(pair_bounds)
        position = concat_ranges(np.zeros_like(lengths), lengths)
        probe_keys = (
            pair << POSITION_BITS
            | probes.tokens[probes.bounds[probe_idx][pair] + position]
        )
        source_keys = np.full(len(pair), -1)
        starts = sources.bounds[source_idx]
        ends = sources.bounds[source_idx + 1]
        source_position = (starts + sources.lead[source_idx] - probes.lead[probe_idx])[
            pair
        ] + position
        in_bounds = (source_position >= starts[pair]) & (source_position < ends[pair])
        source_keys[in_bounds] = (
            pair[in_bounds] << POSITION_BITS
            | sources.tokens[source_position[in_bounds]]
        )
        similar = self._similar_stretches(
            probe_keys,
            source_keys,
            pair,
            concat_ranges(pair_bounds[:-1], lengths - self.width + 1),
        )
        offset = probes.offset[probe_idx[similar.group]]
        return Intervals(
            similar.group,
            offset + position[similar.first],
            offset + position[similar.last],
        )

    def _similar_stretches(
        self,
        doc_keys: np.ndarray,
        source_keys: np.ndarray,
        pair: np.ndarray,
        starts: np.ndarray,
    ) -> Intervals:
        """Trim the similar runs at `starts` to matched tokens, merge them, and keep spans of at least `width` tokens.

        A token is matched to the aligned source token, or else to an equal unmatched token shifted by an insertion.
        """
        match_idx = np.where(doc_keys == source_keys, np.arange(len(doc_keys)), -1)
        unmatched = np.flatnonzero(match_idx < 0)
        _, doc_idx, source_idx = np.intersect1d(
            doc_keys[unmatched], source_keys[unmatched], return_indices=True
        )
        match_idx[unmatched[doc_idx]] = unmatched[source_idx]
        matched = np.flatnonzero(
            (match_idx >= 0)
            & (np.abs(match_idx - np.arange(len(doc_keys))) < self.width)
        )

        range_starts = np.maximum(
            np.maximum(matched, match_idx[matched]) - self.width + 1, 0
        )
        range_ends = np.minimum(matched, match_idx[matched]) + 1
        size = len(doc_keys) + 1
        overlap = np.cumsum(
            np.bincount(range_starts, minlength=size)
            - np.bincount(range_ends, minlength=size)
        )
        starts = starts[overlap[starts] >= self.min_shared]
        first = matched[np.searchsorted(matched, starts)]
        last = matched[np.searchsorted(matched, starts + self.width) - 1]
        merged = Intervals(pair[starts], first, last).covered()
        return merged.where(merged.last - merged.first + 1 >= self.width)

    def _digests(
        self,
        unresolved: pa.Array,
        tokens: np.ndarray,
        bounds: np.ndarray,
        exact_starts: np.ndarray,
    ) -> pa.ListArray:
        row, first, last = _flatten_struct_lists(unresolved, "first", "last")
        needs_digest = np.zeros(len(tokens), bool)
        needs_digest[concat_ranges(bounds[row] + first, last - first + 1)] = True
        needs_digest[exact_starts] = False
        starts = np.flatnonzero(needs_digest)
        token_cumsum = prefix_sums(tokens)
        row = np.searchsorted(bounds, starts, "right") - 1
        digests = (token_cumsum[starts + self.width] - token_cumsum[starts]).view(
            np.int64
        )
        return _group_by_row(
            row, len(unresolved), first_word=starts - bounds[row], digest=digests
        )
