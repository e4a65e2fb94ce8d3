"""Substring deduplication: remove passages that are exact or near duplicates of text in a document with a smaller id.

1. Compute each text's compact windows under a few hash functions.
2. Match each window with the first window in the corpus that has the same signature. This yields one match no matter
   how many documents share a passage, using a minimum that is pre-aggregated within each shard of documents.
3. Run an interval join over each document's matches to find the spans where enough hashes agree on one source.
4. Fetch the source tokens for each span and verify its passages individually.
5. The min-hashes of a passage made of common phrases may match different earlier documents. Compare such spans
   by the digest of every passage they contain, so that no exact duplicate is missed.
6. The first document with a signature may not be similar to a passage even though a later one is. Search for the
   remaining passages in all documents with their signatures, probing by their rarest tokens, at least one of which
   any similar passage must contain. Identical candidates are verified once, and the pairs for a frequent token are
   split into tiles, where a bound on token overlap prunes most of them before verification.

The first document containing a passage keeps it, and repeats within a document are not removed. Rows with the same id
are treated as one document, using the maximum text. Rows with a null id, and null or short texts, have no repeats.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scorebox.functions.columns import array_sum
from scorebox.functions.joins import lookup
from scorebox.llm.batches import map_slices, slice_batches, make_text_udf
from scorebox.llm.lots import PACKED_SCHEMA, estimate_shard_count, with_key_totals
from scorebox.llm.passage_matching import (
    CHECKS_SCHEMA,
    CONTEXTS_SCHEMA,
    FINDINGS_SCHEMA,
    PASSAGES_SCHEMA,
    TOKENS_SCHEMA,
    PassageSearch,
)
from scorebox.llm.ragged import from_lists, parent_indices, concat_ranges, prefix_sums
from scorebox.llm.steps import (
    join_null_safe,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    stores_result,
    filter_by_ids,
)
from scorebox.llm.text import split_words, utf8_bytes
from scorebox.sources.scratch import materialize

DEFAULT_SEARCH = PassageSearch()
# This many token occurrences, including their context tokens, take less than 400 kB.
PLACES_PER_TILE = 500


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a hash join for a numeric lookup table to avoid sorting the large side of the join."""
    return broadcast_if_small(stored(df), otherwise="shuffle_hash")


def _map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def _find_shared_windows(
    documents: DataFrame, search: PassageSearch, n_lots: int
) -> DataFrame:
    return materialize(
        with_key_totals(
            map_slices(documents, search.windows, PACKED_SCHEMA),
            search.shared_windows(),
            n_lots,
        )
    )


@stores_result
def _checks(shared: DataFrame, search: PassageSearch) -> DataFrame:
    return _map_batches(shared, search.checks, CHECKS_SCHEMA)


def _run_checks(
    documents: DataFrame, checks: DataFrame, search: PassageSearch
) -> DataFrame:
    candidates = checks.where("source_id IS NOT NULL")
    sources = map_slices(
        filter_by_ids(documents, candidates.select("source_id").distinct()),
        search.tokens,
        TOKENS_SCHEMA,
    )
    start = greatest(col("first") + col("shift"), lit(0))
    length = col("last") + col("shift") + search.width - start
    source_tokens = F.slice("tokens", (start + 1).cast("int"), length.cast("int"))
    candidates = candidates.join(sources, "source_id").withColumn(
        "tokens", source_tokens
    )

    has_source = col("source_id").isNotNull()
    checks_by_doc = candidates.unionByName(
        checks.where(~has_source), allowMissingColumns=True
    ).groupBy("doc_id")
    checks_by_doc = checks_by_doc.agg(
        collect_list(
            when(has_source, struct("source_id", "shift", "first", "last", "tokens"))
        ).alias("proposed"),
        collect_list(when(~has_source, struct("first", "last"))).alias("doubtful"),
    )
    candidate_docs = filter_by_ids(documents, checks.select("doc_id").distinct())
    return map_slices(
        candidate_docs.join(checks_by_doc, "doc_id"), search.findings, FINDINGS_SCHEMA
    )


def _find_exact_repeats(findings: DataFrame, search: PassageSearch) -> DataFrame:
    digests = findings.select("doc_id", inline("unsettled"))
    sources = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    sources = _with_hash_join_hint(sources.where("source_id < last_id").drop("last_id"))
    repeats = lookup(digests, sources, ["digest"]).where("source_id < doc_id")
    return repeats.select(
        "doc_id", "first_word", col("first_word") + search.min_words, "source_id"
    )


def _merge_passages(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn(
        "opens",
        when(
            prev_max_end.isNull() | (prev_max_end < col("first_word")),
            col("first_word"),
        ),
    )
    matches = matches.withColumn("first_word", F.max("opens").over(doc_window))
    merged = matches.groupBy("doc_id", "first_word").agg(
        F.max("end_word"), F.min("source_id")
    )
    merged = merged.toDF("doc_id", "first_word", "end_word", "source_id")
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct(merged.columns[1:]))).alias("passages")
    )


@stores_result
def _repeats_of_first_holders(
    documents: DataFrame, shared: DataFrame, search: PassageSearch
) -> DataFrame:
    findings = materialize(_run_checks(documents, _checks(shared, search), search))
    return _merge_passages(
        findings.select("doc_id", inline("passages")).union(
            _find_exact_repeats(findings, search)
        )
    )


@stores_result
def _contested(
    shared: DataFrame, repeats: DataFrame, search: PassageSearch, n_lots: int
) -> DataFrame:
    """Return the spans of repeated windows not fully covered by `repeats`, and of all their earlier occurrences."""
    search_windows = _map_batches(
        shared.join(repeats, "doc_id", "left"), search.sought_windows, PACKED_SCHEMA
    )
    return with_key_totals(search_windows, search.contested(), n_lots)


@stores_result
def _held_places(
    documents: DataFrame,
    shared: DataFrame,
    repeats: DataFrame,
    search: PassageSearch,
    n_lots: int,
) -> DataFrame:
    """Return the probes for the unresolved spans and the earlier occurrences of their tokens."""
    repeats = broadcast_if_small(repeats, 1 + 3 * size("passages"), "shuffle_hash")
    unresolved = _contested(shared, repeats, search, n_lots)
    candidate_docs = documents.join(
        broadcast_if_small(unresolved, 1 + F.length("records") / 4, "shuffle_hash"),
        "doc_id",
    )
    occurrences = materialize(
        with_key_totals(
            map_slices(candidate_docs, search.places, PACKED_SCHEMA),
            search.shared_places(),
            n_lots,
        )
    )
    probes = _map_batches(
        occurrences.join(repeats, "doc_id", "left"), search.probes, PACKED_SCHEMA
    )
    return with_key_totals(probes, search.held_places(), n_lots)


def _extract_contexts(
    documents: DataFrame, occurrences: DataFrame, search: PassageSearch
) -> DataFrame:
    matched_docs = filter_by_ids(documents, occurrences.select("doc_id")).join(
        occurrences, "doc_id"
    )
    return matched_docs.mapInArrow(
        lambda batches: (
            pa.record_batch(contexts)
            for batch in slice_batches(batches)
            for contexts in search.contexts(batch)
        ),
        CONTEXTS_SCHEMA,
    )


def _tile_pairs(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Join tiles of `probes` and `holders` so that each pair with the same token appears in exactly one row."""
    sides = {"probes": probes, "holders": holders}
    n_tiles = ceil(count("*") / PLACES_PER_TILE)
    probe_counts, holder_counts = (
        df.groupBy("token").agg(n_tiles.alias(f"{side}_tiles"))
        for side, df in sides.items()
    )
    tile_counts = _with_hash_join_hint(probe_counts.join(holder_counts, "token"))

    def build_tiles(side: str, other_side: str) -> DataFrame:
        tile = pmod(xxhash64("doc_id", "position"), col(f"{side}_tiles")).alias(
            f"{side}_tile"
        )
        occurrence = struct("doc_id", *sides[side].drop("doc_id", "token").columns)
        groups = lookup(sides[side], tile_counts, ["token"]).groupBy(
            "token", f"{other_side}_tiles", tile
        )
        other_tile = explode(sequence(lit(0), col(f"{other_side}_tiles") - 1))
        return groups.agg(sort_array(collect_list(occurrence)).alias(side)).withColumn(
            f"{other_side}_tile", other_tile
        )

    join_keys = ["token", "probes_tile", "holders_tile"]
    return (
        build_tiles("probes", "holders")
        .join(build_tiles("holders", "probes"), join_keys)
        .select(*sides)
    )


@stores_result
def _repeats_of_other_holders(
    documents: DataFrame,
    shared: DataFrame,
    repeats: DataFrame,
    search: PassageSearch,
    n_lots: int,
) -> DataFrame:
    contexts = materialize(
        _extract_contexts(
            documents, _held_places(documents, shared, repeats, search, n_lots), search
        )
    )
    context_groups = contexts.groupBy(
        "token", "tokens", col("position") - col("offset")
    )
    distinct_contexts = context_groups.agg(
        F.min(struct("doc_id", "position", "offset")).alias("earliest")
    )
    pairs = _tile_pairs(
        contexts.where("first IS NOT NULL"),
        distinct_contexts.select("token", "earliest.*", "tokens"),
    )
    return pairs.mapInArrow(
        lambda batches: (
            pa.record_batch(matches)
            for batch in batches
            for matches in search.matches(batch)
        ),
        PASSAGES_SCHEMA,
    )


@stores_result
def find_repeats(
    documents: DataFrame, search: PassageSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return `doc_id, passages` for each document that partly or fully duplicates an earlier one.

    A passage is `first_word, end_word, source_id`: a zero-based, half-open word range and the smallest document id
    it matched. Overlapping or adjacent passages are merged, and the result is sorted by position.
    """
    documents = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    n_lots = estimate_shard_count(documents)
    shared = _find_shared_windows(documents, search, n_lots)
    repeats = _repeats_of_first_holders(documents, shared, search)
    other_repeats = _repeats_of_other_holders(
        documents, shared, repeats, search, n_lots
    )
    return _merge_passages(
        repeats.select("doc_id", inline("passages")).union(other_repeats)
    )


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove each passage and its trailing whitespace, plus its leading whitespace if it ends the text."""
    data, offsets = utf8_bytes(texts)
    words, (flat_passages, bounds) = split_words(data, offsets), from_lists(passages)
    text_idx = parent_indices(bounds)
    first, end = (
        flat_passages.field(name).to_numpy() + words.bounds[text_idx]
        for name in ("first_word", "end_word")
    )
    is_prefix = first == words.bounds[text_idx]
    is_suffix = end == words.bounds[text_idx + 1]
    starts = np.where(
        is_suffix,
        np.where(is_prefix, offsets[text_idx], words.ends[first - 1]),
        words.starts[first],
    )
    ends = np.where(is_suffix, offsets[text_idx + 1], words.starts[end - is_suffix])
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    buffers = pa.py_buffer(prefix_sums(keep_mask)[offsets]), pa.py_buffer(
        data[keep_mask]
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())


def remove_repeats(
    documents: DataFrame, search: PassageSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Remove repeated passages from `text`, listing them in `passages` and their word count in `removed_words`.

    A text without repeats is unchanged, and a fully duplicated text becomes empty.
    """
    documents = deduplicate_by_id(documents.drop("passages", "removed_words"))
    repeats = broadcast_if_small(
        find_repeats(documents, search), 1 + 3 * size("passages")
    )
    joined = join_null_safe(
        documents, repeats, {"doc_id": col("doc_id")}, "left"
    ).select("row.*", "passages")
    has_repeats = col("passages").isNotNull()
    stripped_text = make_text_udf(_strip_passages, "string")(
        when(has_repeats, col("text")), "passages"
    )
    return joined.withColumns(
        {
            "text": when(has_repeats, stripped_text).otherwise(col("text")),
            "passages": coalesce("passages", array()),
            "removed_words": array_sum(
                "passages", lambda passage: passage["end_word"] - passage["first_word"]
            ),
        }
    )
