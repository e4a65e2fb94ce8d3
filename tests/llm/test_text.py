"""Test the array helpers against plain Python on arbitrary text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scorebox.llm import steps
from scorebox.llm.batches import slice_batches
from scorebox.llm.optimize import minimize
from scorebox.llm.text import Spans, hash_shingles, split_lines, split_words, utf8_bytes
from scorebox.sources.filesystem import Location
from scorebox.sources.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    lower_words,
    make_documents_df_from_pairs,
    with_conflicting_columns,
    words_of,
)

TEXTS = st.lists(st.none() | st.text("abAB é\t\n\r\x00 ", max_size=40), max_size=6)


def decode_spans(data: np.ndarray, spans: Spans) -> list[list[str]]:
    parts = [
        data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    return [parts[start:end] for start, end in pairwise(spans.bounds)]


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None)
def test_splits_sliced_column_into_words_and_lines(texts):
    data, offsets = utf8_bytes(pa.array(["skipped", *texts])[1:])
    assert decode_spans(data, split_words(data, offsets)) == [
        words_of(text) for text in texts
    ]
    assert decode_spans(data, split_lines(data, offsets)) == [
        (text or "").split("\n") for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
@example(EDGE_CASE_TEXTS, 4)
@settings(deadline=None, database=None)
def test_hashes_match_iff_shingles_are_equal(texts, size):
    hashes, bounds = hash_shingles(pa.array(texts, pa.string()), size)
    expected = [
        [
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(lower_words, texts)
    ]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes, strict=True)))
    )


def test_slice_batches_preserves_rows_and_isolates_long_text():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 30, "c" * 1_000, "d" * 90]})
    assert [
        len(batch_slice)
        for batch_slice in slice_batches([batch, batch[:0]], slice_bytes=100)
    ] == [3, 1, 1]


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)
    actual = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        8,
        tolerance=1e-14,
    )
    assert np.allclose(actual, optimum, atol=1e-4)


def test_stores_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @steps.stores_result
    def run_job(df):
        intermediate_df = materialize(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert collect_sorted_rows(run_job(spark.range(2))) == [(0,), (1,)]
    assert intermediate_files and not any(
        Location(spark, file).exists() for file in intermediate_files
    )


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(steps, "BROADCAST_VALUES", 3)
    small_df = spark.range(3)
    large_df = spark.range(4)
    assert steps.broadcast_if_small(small_df) is not small_df
    assert steps.broadcast_if_small(large_df) is large_df
    assert steps.broadcast_if_small(small_df, lit(2)) is small_df


def test_deduplicate_by_id_keeps_max_text_and_null_id_rows(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "d"),
        (None, "d"),
    ]
    input_df = with_conflicting_columns(
        make_documents_df_from_pairs(spark, rows), "count"
    )
    deduplicated_df = steps.deduplicate_by_id(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = make_documents_df(spark, map(str, range(50)))
    labels_df = make_labels_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(30, 500)] + [(0, None), (None, 1)],
    )
    sample = collect_sorted_rows(
        steps.sample_labelled_documents(documents_df, labels_df, 12)
    )
    assert len(sample) == 12 and all(doc_id >= 30 for doc_id, *_ in sample)
    assert (
        collect_sorted_rows(
            steps.sample_labelled_documents(
                documents_df.repartition(7), labels_df.repartition(2), 12
            )
        )
        == sample
    )
