"""Token counts by section, line or field, from a single tokenization of the full text.

Tokenizing sections separately gives wrong counts, because tokens can cross section boundaries. Instead, each token
is mapped to its character range, and those ranges are joined to the sections. A token that overlaps several
sections is allocated by one of these rules:

- `first`: to the earliest section;
- `majority`: to the section with the largest overlap, with ties going to the earliest;
- `proportional`: to each section in proportion to its overlap, ignoring characters outside all sections.

A token that overlaps no section is unassigned, so section and unassigned counts always sum to the total.
"""

import base64
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    transform,
)

from scorebox.llm.batches import make_text_udf
from scorebox.llm.ragged import (
    lengths_to_bounds,
    run_start_mask,
    from_lists,
    parent_indices,
    prefix_sums,
    to_lists,
    to_structs,
)
from scorebox.llm.text import Spans, split_lines, is_code_point_start, utf8_bytes

AllocationRule = Literal["first", "majority", "proportional"]

# Pre-tokenization pattern for byte-level BPE vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OUTPUT_COLUMN_TYPES = {
    "n_tokens": "long",
    "unassigned_tokens": "long",
    "crossing_tokens": "long",
    "sections": "array<struct<name: string, start: long, end: long, tokens: double>>",
}


class Vocabulary:
    """A byte-level BPE vocabulary, read from a file with a base64 token and its rank on each line."""

    def __init__(self, rank_file: str | Path, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.encoding = tiktoken.Encoding(
            str(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._widths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]

    def token_spans(self, texts: pa.Array, byte_to_char: np.ndarray) -> Spans:
        """Return each token's character span within the batch, including partially covered multi-byte characters."""
        token_ids = [
            self.encoding.encode_to_numpy(text or "", disallowed_special=())
            for text in texts.to_pylist()
        ]
        byte_offsets = lengths_to_bounds(self._widths[np.concatenate(token_ids)])
        return Spans(
            byte_to_char[byte_offsets[:-1] + 1] - 1,
            byte_to_char[byte_offsets[1:]],
            lengths_to_bounds([*map(len, token_ids)]),
        )


def _allocate_tokens(
    tokens: Spans, sections: Spans, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return token counts for sorted, disjoint sections, and the indices of tokens that overlap several sections.

    Binary search finds the token range overlapping each section. Only its first and last tokens can be shared.
    """
    first_token = np.searchsorted(tokens.ends, sections.starts, "right")
    n_overlapping = np.where(
        sections.starts < sections.ends,
        np.searchsorted(tokens.starts, sections.ends) - first_token,
        0,
    )
    section_indices, is_last = np.nonzero(
        np.column_stack([n_overlapping > 0, n_overlapping > 1])
    )
    token_indices = first_token[section_indices] + is_last * (
        n_overlapping[section_indices] - 1
    )
    overlap = np.minimum(tokens.ends[token_indices], sections.ends[section_indices])
    overlap -= np.maximum(
        tokens.starts[token_indices], sections.starts[section_indices]
    )

    is_group_start = run_start_mask(token_indices)
    group_ids = np.cumsum(is_group_start) - 1
    if rule == "proportional":
        shares = overlap / np.bincount(group_ids, overlap)[group_ids]
    elif rule == "majority":
        shares = np.zeros(len(token_indices))
        shares[np.lexsort((-overlap, group_ids))[is_group_start]] = 1
    else:
        shares = is_group_start
    counts = np.maximum(n_overlapping - 2.0, 0) + np.bincount(
        section_indices, shares, len(n_overlapping)
    )
    return counts, np.unique(token_indices[~is_group_start])


def _build_section_counts(
    tokens: Spans,
    sections: Spans,
    names: pa.Array,
    text_starts: np.ndarray,
    rule: AllocationRule,
) -> pa.StructArray:
    counts, crossing_indices = _allocate_tokens(tokens, sections, rule)
    text_indices = parent_indices(sections.bounds)
    totals = np.diff(tokens.bounds)
    starts = sections.starts - text_starts[text_indices]
    ends = sections.ends - text_starts[text_indices]
    return to_structs(
        n_tokens=totals,
        unassigned_tokens=totals
        - np.rint(np.bincount(text_indices, counts, len(totals))).astype(np.int64),
        crossing_tokens=np.diff(np.searchsorted(crossing_indices, tokens.bounds)),
        sections=to_lists(
            to_structs(name=names, start=starts, end=ends, tokens=counts),
            sections.bounds,
        ),
    )


def _resolve_section_overlaps(
    sections: pa.Array, text_bounds: np.ndarray
) -> tuple[Spans, pa.Array]:
    """Return sections as sorted, disjoint character spans within the batch, clipped to their text, and their names."""
    flat_sections, bounds = from_lists(sections)
    text_indices = parent_indices(bounds)
    names, starts, ends = flat_sections.flatten()
    text_lengths = np.diff(text_bounds)[text_indices]
    text_starts = text_bounds[text_indices]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths) + text_starts
    ends = np.maximum(
        np.clip(ends.fill_null(0).to_numpy(), 0, text_lengths) + text_starts, starts
    )
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return Spans(starts, ends, bounds), names.take(order)


def _with_token_counts(
    df: DataFrame,
    count_fn: Callable[..., pa.Array],
    rule: AllocationRule,
    *columns: Column,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"rule must be one of {get_args(AllocationRule)}, not {rule!r}"
        )
    counts = make_text_udf(
        count_fn,
        ", ".join(
            f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMN_TYPES.items()
        ),
    )(*columns)
    return df.withColumns({name: counts[name] for name in _OUTPUT_COLUMN_TYPES})


def count_tokens_by_section(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    rule: AllocationRule = "majority",
    text: Column | str = "text",
) -> DataFrame:
    """Add `n_tokens`, `unassigned_tokens`, `crossing_tokens` and `sections` to every row, including duplicates.

    `sections` is an array of `name, start, end` structs with zero-based, half-open code point ranges. They are
    returned sorted by start, each with its `tokens` count. Sections are clipped to the text, and an overlap goes to
    the section that starts first, with ties broken by array order. Null texts and arrays are treated as empty, and
    null positions as 0. Texts are tokenized in full, regardless of length.
    """

    def count_tokens(texts: pa.Array, section_lists: pa.Array) -> pa.StructArray:
        data, offsets = utf8_bytes(texts)
        byte_to_char = prefix_sums(is_code_point_start(data))
        spans, names = _resolve_section_overlaps(section_lists, byte_to_char[offsets])
        tokens = vocabulary.token_spans(texts, byte_to_char)
        return _build_section_counts(tokens, spans, names, byte_to_char[offsets], rule)

    def cast_section(section: Column) -> Column:
        return struct(
            section["name"].cast("string"),
            section["start"].cast("long"),
            section["end"].cast("long"),
        )

    return _with_token_counts(
        documents, count_tokens, rule, text, transform(sections, cast_section)
    )


def count_tokens_by_line(
    documents: DataFrame, vocabulary: Vocabulary, rule: AllocationRule = "majority"
) -> DataFrame:
    """Like `count_tokens_by_section`, with each line and its line feed as a section named by 1-based line number."""

    def count_tokens(texts: pa.Array) -> pa.StructArray:
        data, offsets = utf8_bytes(texts)
        byte_to_char = prefix_sums(is_code_point_start(data))
        lines = split_lines(data, offsets)
        line_offsets = byte_to_char[np.append(lines.starts, len(data))]
        line_numbers = (
            np.arange(len(lines.starts))
            - lines.bounds[parent_indices(lines.bounds)]
            + 1
        )
        spans = Spans(line_offsets[:-1], line_offsets[1:], lines.bounds)
        names = pa.array(line_numbers).cast(pa.string())
        tokens = vocabulary.token_spans(texts, byte_to_char)
        return _build_section_counts(tokens, spans, names, byte_to_char[offsets], rule)

    return _with_token_counts(documents, count_tokens, rule, col("text"))


def count_tokens_by_field(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Apply `count_tokens_by_section` to `fields` concatenated with `separator`. Null fields are treated as empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return count_tokens_by_section(
        records, vocabulary, array(*sections), rule, concat_ws(separator, *values)
    )
