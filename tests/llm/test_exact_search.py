"""Test term-at-a-time search against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.errors import PythonException

from scorebox.llm import exact_search, queries
from scorebox.sources.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.comparison import assert_tables_equal
from tests.llm.corpora import query_sql, with_conflicting_columns

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def make_sparse_vectors_df(spark, vectors: dict[int, dict]):
    return create_small_df(
        spark,
        [(key, list(vector), list(vector.values())) for key, vector in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )


@pytest.mark.parametrize(
    ("k", "skip_own_id", "task_rows"),
    [(5, True, 7), (3, False, 1_000), (500, True, 20)],
)
def test_top_k_with_ties_matches_brute_force_for_any_block_size(
    spark, k, skip_own_id, task_rows
):
    rng = random.Random(k)
    corpus = {
        key: {term: rng.randint(-2, 2) for term in rng.sample(range(12), key % 5)}
        for key in range(-20, 60)
    }
    corpus |= dict.fromkeys(range(100, 140), {1: 2, 2: 2})
    query_vectors = {key: corpus[key] for key in corpus if key % 7 == 0} | {
        999: {77: 1}
    }
    expected = []
    for query_id, query in query_vectors.items():
        scores = {
            key: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for key, vector in corpus.items()
        }
        candidate_ids = [key for key in corpus if key != query_id or not skip_own_id]
        ranked_ids = sorted(candidate_ids, key=lambda key: (-scores[key], key))
        expected += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(ranked_ids[:k], 1)
        ]
    result_df = exact_search.top_k(
        make_sparse_vectors_df(spark, query_vectors),
        make_sparse_vectors_df(spark, corpus),
        k,
        skip_own_id,
        task_rows,
        task_rows,
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_top_k_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [0], [1]),
        (2, [0], [5]),
        (3, [None, 0, 0, 0], [9, None, 1, 2]),
    ]
    rows += [(None, [0], [9]), (4, None, [9]), (5, [0], None), (6, [], [])]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, rows, SPARSE_VECTOR_SCHEMA),
        "block",
        "shard",
        "score",
        "rank",
    )
    result_df = exact_search.top_k(
        vectors_df.where("id = 1"), vectors_df, 10, skip_own_id=True
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 2, 10), (1, 2, 3, 6), (1, 3, 6, 0)]


def test_top_k_returns_no_rows_for_empty_input_or_only_self_match(spark):
    empty_df = make_sparse_vectors_df(spark, {})
    single_vector_df = make_sparse_vectors_df(spark, {1: {0: 1}})
    for queries_df, corpus_df in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert (
            exact_search.top_k(queries_df, corpus_df, 3, skip_own_id=True).count() == 0
        )


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    large_weight_df = make_sparse_vectors_df(spark, {1: {0: 2**30 + 1}})
    assert collect_sorted_rows(
        exact_search.top_k(large_weight_df, large_weight_df, 1), "score"
    ) == [((2**30 + 1) ** 2,)]
    with pytest.raises(PythonException, match="64 bits"):
        exact_search.top_k(
            large_weight_df, make_sparse_vectors_df(spark, {1: {0: 2**40}}), 1
        ).collect()


def test_quantization_floors_weights_and_drops_invalid_vectors(spark):
    vectors = [[0.5, 0.001, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    dense_df = create_small_df(
        spark,
        [(*row, 7) for row in enumerate(vectors)],
        "n int, v array<float>, id int",
    )
    assert collect_sorted_rows(exact_search.quantize_vectors(dense_df, "n", "v")) == [
        (0, [0, 2], [128, -1]),
        (1, [], []),
    ]


def test_nearest_embeddings_matches_reference_sql(spark, sample):
    expected = query_sql(
        queries.NEAREST_EMBEDDINGS_SQL, embeddings=sample / "embeddings.parquet"
    )
    assert_tables_equal(queries.nearest_embeddings(spark, sample).toArrow(), expected)
