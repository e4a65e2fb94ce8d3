"""Exact top-k inner product search with term-at-a-time scoring (Turtle and Flood, 1995).

Vectors are sparse rows of `id, terms, weights` with integer weights, so scores and ties are exact. The corpus is
hash-partitioned into shards and the queries into blocks, and each (block, shard) pair is a task of bounded size. The
task builds an inverted index of the shard, accumulates each query's postings into a dense score array, and selects
the top k with a partial sort. The per-shard results are then merged. Nothing is broadcast or collected.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from scorebox.llm.ragged import run_start_mask, from_lists, parent_indices

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors to sparse rows: value `x` at index `i` becomes term `i` with weight `floor(scale * x)`.

    Vectors that are null or contain a null or non-finite component are dropped. Zero weights aren't stored.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    entries = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    sparse = (
        df.where(is_finite)
        .select(id_column, F.filter(entries, lambda x: x["weight"] != 0))
        .toDF("id", "entries")
    )
    return sparse.select(
        "id", col("entries.term").alias("terms"), col("entries.weight").alias("weights")
    )


class _SparseRows:
    """Sparse vectors sorted by id, in coordinate format: entry `i` is `(row[i], terms[i], weights[i])`."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        terms, self.bounds = from_lists(table["terms"])
        weights, weight_bounds = from_lists(table["weights"])
        if not np.array_equal(self.bounds, weight_bounds):
            raise ValueError("A row must have as many weights as terms.")
        self.ids, self.row = table["id"].to_numpy(), parent_indices(self.bounds)
        self.terms = terms.fill_null(0).to_numpy()
        self.weights = weights.fill_null(0).to_numpy() * terms.is_valid().to_numpy(
            zero_copy_only=False
        )

    def largest_sum(self) -> float:
        return np.bincount(self.row, np.abs(self.weights.astype(float)), 1).max()


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in linear time, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]]
    )


def _search_shard(
    k: int, skip_own_id: bool, block: pa.Table, shard: pa.Table
) -> pa.Table:
    if not (len(block) and len(shard)):
        return _HITS_SCHEMA.empty_table()
    queries = _SparseRows(block)
    corpus = _SparseRows(shard)
    if queries.largest_sum() * corpus.largest_sum() >= 2.0**63:
        raise OverflowError(
            "These weights could give scores beyond 64 bits; scale them down."
        )

    order = np.argsort(corpus.terms, kind="stable")
    term_groups = np.split(order, np.flatnonzero(run_start_mask(corpus.terms[order])))[
        1:
    ]
    postings = {
        int(corpus.terms[group[0]]): (corpus.row[group], corpus.weights[group])
        for group in term_groups
    }
    id_starts = np.flatnonzero(run_start_mask(corpus.ids))
    ids, hits = corpus.ids[id_starts], []
    for query_id, start, end in zip(
        queries.ids, queries.bounds[:-1], queries.bounds[1:], strict=True
    ):
        scores = np.zeros(len(corpus.ids), np.int64)
        for term, weight in zip(
            queries.terms[start:end].tolist(), queries.weights[start:end], strict=True
        ):
            if term in postings:
                rows, weights = postings[term]
                np.add.at(scores, rows, weight * weights)
        scores = np.maximum.reduceat(scores, id_starts)
        candidates = (
            np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
        )
        top_indices = candidates[_top_k_indices(scores[candidates], k)]
        hits.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)], _HITS_SCHEMA
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("id").cast("long"),
        *(col(name).cast("array<long>") for name in ("terms", "weights")),
    )
    return typed_df.dropna()


def _partition_and_replicate(
    df: DataFrame, key: str, n_partitions: int, replica_key: str, n_replicas: int
) -> DataFrame:
    """Assign each row a hash partition in column `key`, then replicate it for every value of `replica_key`."""
    partition = pmod(xxhash64(*df.columns), n_partitions).cast("int")
    return df.withColumn(key, partition).withColumn(
        replica_key, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 20_000,
    shard_rows: int = 20_000,
) -> DataFrame:
    """Return `query_id, rank, id, score` for up to `k` highest inner products per query, breaking ties by smaller id.

    Every row is a candidate, including rows that share no term with the query and so score 0. Rows with a null column
    are dropped, null entries count as zero, and other columns are ignored. With duplicate ids, each pair of ids gets
    the maximum score over its rows. If either input is empty, so is the result. Each task handles about `block_rows`
    queries and `shard_rows` candidates. Weights large enough to overflow a score raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_rows(queries)
    corpus = _filter_valid_rows(corpus)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(corpus.count() / shard_rows), math.ceil(2 * parallelism / n_blocks)
    )
    query_blocks = _partition_and_replicate(
        queries.distinct(), "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    corpus_shards = _partition_and_replicate(
        corpus.distinct(), "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    search = partial(_search_shard, k, skip_own_id)
    hits = query_blocks.cogroup(corpus_shards).applyInArrow(
        search, "query_id long, id long, score long"
    )
    merged = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return merged.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )
