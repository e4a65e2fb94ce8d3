"""Index of shingle sets for the Jaccard join, ordered by ascending global frequency and partitioned into fragments.

Only data that can contribute to a match is indexed. A shingle unique to one set adds no overlap, a set with too
many such shingles can't reach the threshold, and identical sets are deduplicated.
"""

import hashlib
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    log2,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from scorebox.functions.joins import lookup
from scorebox.llm.batches import map_slices
from scorebox.llm.ragged import run_start_mask, parent_indices, prefix_sums, to_lists
from scorebox.llm.steps import broadcast_if_small, deduplicate_by_id, stored
from scorebox.llm.text import hash_shingles
from scorebox.sources.scratch import materialize

PARITY_WORDS = 8
# Ratio of the hash range fraction used for prefiltering to the fraction of unshared shingles a matching set may have.
_SCREEN_MARGIN = 1.6


class ShingleIndex(NamedTuple):
    """Index tables for the Jaccard join. A set's `set_id` is the smallest `doc_id` with that set.

    members: `doc_id, n_shingles, set_id` for every document.
    segments: `set_id, size, fragment, runs`, a set's shared shingles within one fragment. Shingles that occur in
        exactly the same sets form a run; `runs` maps a hash of those set ids (`holders`) to the run's length.
    prefixes: `set_id, size, holders, remaining` for the runs that could be the first one shared by a matching pair.
        `remaining` counts the set's shingles from that run onward.
    parities: `set_id, parity`, one bit for each of 512 hash buckets, set if the bucket's shingle count is odd.
    """

    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    parities: DataFrame


def _distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hash_shingles(texts, words)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, parent_indices(bounds))
    return hashes[is_first], prefix_sums(is_first)[bounds]


def _lowest_hash_shingles(words: int, share: float, part: pa.RecordBatch) -> dict:
    hashes, bounds = _distinct_shingles(part["text"], words)
    is_sampled = hashes <= min(int(share * 2**64), 2**64 - 1)
    sampled = to_lists(
        hashes[is_sampled].view(np.int64), prefix_sums(is_sampled)[bounds]
    )
    return {
        "doc_id": part["doc_id"],
        "n_shingles": np.diff(bounds),
        "shingles": sampled,
    }


def _full_shingle_sets(words: int, part: pa.RecordBatch) -> dict:
    hashes, bounds = _distinct_shingles(part["text"], words)
    n_bits = 64 * PARITY_WORDS
    is_odd = (
        np.bincount(
            parent_indices(bounds) * n_bits + (hashes % n_bits).view(np.int64),
            minlength=len(part) * n_bits,
        )
        % 2
    )
    return {
        "doc_id": part["doc_id"],
        "n_shingles": np.diff(bounds),
        "digest": [
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(bounds)
        ],
        "parity": to_lists(
            np.packbits(is_odd).view(np.int64), np.arange(len(bounds)) * PARITY_WORDS
        ),
        "shingles": to_lists(hashes.view(np.int64), bounds),
    }


def _find_isolated_documents(
    documents: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return `doc_id, n_shingles` for documents proven to have no match using only the low end of the hash range.

    These documents have more unshared shingles in that range than a match allows in the whole set. This prefilter
    prunes most of a corpus while shuffling a fraction of its shingles; the rest are processed with their full sets.
    """
    sample_shingles = partial(
        _lowest_hash_shingles, words, _SCREEN_MARGIN * (100 - percent) / 100
    )
    sampled = map_slices(
        documents, sample_shingles, "doc_id long, n_shingles long, shingles array<long>"
    )
    postings = sampled.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    )
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles")]
    unshared = (
        postings.groupBy("shingle")
        .agg(count("*").alias("frequency"), *doc_aggs)
        .where("frequency = 1")
    )
    unshared_counts = unshared.groupBy("doc_id", "n_shingles").count()
    return unshared_counts.where(
        100 * col("count") > (100 - percent) * col("n_shingles")
    ).drop("count")


def _build_segments(sets: DataFrame, percent: int) -> DataFrame:
    """Group each set's shared shingles into one segment per fragment, each with its part of the set's `prefix`.

    Shingles are ordered by `frequency`, then `holders`. A set contains either all of a run or none of it, so only
    the run's length is stored. Fragments are log2 buckets of frequency.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    sort_keys = count("*").alias("frequency"), bit_xor(xxhash64("set_id")).alias(
        "holders"
    )
    shingle_order = postings.groupBy("shingle").agg(*sort_keys).where("frequency > 1")
    shared = lookup(postings, shingle_order, ["shingle"]).repartition("set_id")
    runs = shared.groupBy("set_id", "size", "frequency", "holders").agg(
        count("*").alias("length")
    )

    set_window = Window.partitionBy("set_id")
    suffix_window = set_window.orderBy(desc("frequency"), desc("holders"))
    shingle_count = F.sum("length")
    runs = runs.withColumns(
        {
            "remaining": shingle_count.over(suffix_window),
            "shared": shingle_count.over(set_window),
        }
    )
    runs = runs.where(100 * col("shared") >= percent * col("size"))
    prefix = when(
        100 * col("remaining") >= percent * col("size"), struct("holders", "remaining")
    )
    return runs.groupBy(
        "set_id", "size", floor(log2("frequency")).alias("fragment")
    ).agg(
        map_from_entries(collect_list(struct("holders", "length"))).alias("runs"),
        collect_list(prefix).alias("prefix"),
    )


def build_index(documents: DataFrame, words: int, percent: int) -> ShingleIndex:
    """Index shingles of `words` words to find pairs with a Jaccard similarity of at least `percent` percent."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    documents = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    isolated_docs = stored(_find_isolated_documents(documents, words, percent))
    candidate_docs = documents.join(
        broadcast_if_small(isolated_docs.select("doc_id")), "doc_id", "left_anti"
    )
    schema = "doc_id long, n_shingles long, digest binary, parity array<long>, shingles array<long>"
    doc_shingles = materialize(
        map_slices(candidate_docs, partial(_full_shingle_sets, words), schema)
    )

    set_ids = stored(
        doc_shingles.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    candidate_members = lookup(doc_shingles, set_ids, ["digest"], "left").select(
        "doc_id", "n_shingles", coalesce("set_id", "doc_id")
    )
    members = isolated_docs.withColumn("set_id", col("doc_id")).union(candidate_members)
    sets = doc_shingles.withColumnsRenamed({"doc_id": "set_id", "n_shingles": "size"})
    sets = sets.join(
        broadcast_if_small(set_ids.select("set_id")), "set_id", "left_semi"
    )
    segments = stored(_build_segments(sets, percent))
    prefixes = segments.select("set_id", "size", inline("prefix"))
    return ShingleIndex(
        members, segments.drop("prefix"), prefixes, sets.select("set_id", "parity")
    )
