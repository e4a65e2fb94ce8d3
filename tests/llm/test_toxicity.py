"""Tests for the toxicity classifier. The insults in these texts are nonsense words, made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scorebox.llm import inputs, queries, toxicity
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_words,
    make_documents_df_from_pairs,
    with_conflicting_columns,
)

INSULTS = ("zyxwit", "qwozzle", "vexjaw")


def text(seed: int, is_toxic: bool, n_words: int = 40) -> str:
    return " ".join(
        [*generate_words(seed, n_words), *[INSULTS[seed % 3]] * is_toxic, "end"]
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df = make_documents_df(
        spark, [text(seed, seed % 4 == 0) for seed in range(240)]
    )
    return toxicity.fit(
        documents_df,
        make_labels_df(spark, [(seed, int(seed % 4 == 0)) for seed in range(240)]),
    )


def test_log_count_ratios_match_naive_bayes(spark):
    labelled_texts = [
        ("you zyx", 1),
        ("ZYX\nzyx é", 1),
        ("you too", 0),
        ("too é", 0),
        (None, 0),
    ]
    counts_by_class = [Counter(), Counter()]
    for body, label in labelled_texts:
        padded = f" {body or ''} ".lower().replace("\n", " ")
        counts_by_class[label].update(
            {
                padded[start : start + n]
                for n in (3, 4, 5, 6)
                for start in range(len(padded) - n + 1)
            }
        )
    vocabulary = counts_by_class[0].keys() | counts_by_class[1].keys()
    likelihoods = [
        {
            ngram: (counts[ngram] + 1) / (counts.total() + len(vocabulary))
            for ngram in vocabulary
        }
        for counts in counts_by_class
    ]
    bodies, labels = zip(*labelled_texts, strict=True)
    fitted_model = toxicity.fit(
        make_documents_df(spark, bodies),
        make_labels_df(spark, enumerate(labels)),
        min_evidence=-1,
    )
    assert np.allclose(
        sorted(fitted_model.ratios),
        sorted(
            math.log(likelihoods[1][ngram] / likelihoods[0][ngram])
            for ngram in vocabulary
        ),
    )


def test_detects_insults_regardless_of_case_inflection_or_position(spark, model):
    toxic_texts = ["QWOZZLE", "such zyxwits", text(1_001, True, n_words=60_000)]
    clean_texts = [
        text(1_002, False),
        text(1_001, False, n_words=60_000),
        "zy",
        "xw",
        "it",
    ]
    scored_df = toxicity.score(
        make_documents_df(spark, toxic_texts + clean_texts)
        .coalesce(1)
        .sortWithinPartitions("doc_id"),
        model,
    )
    assert [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1] * 3 + [0] * 5


def test_distinguishes_toxic_stem_from_clean_words_sharing_its_shorter_ngrams(spark):
    def make_sentence(seed: int) -> str:
        first, second, third = generate_words(seed, 3, "abc")
        return f"zyxw{first} ozyxwi{second} {'zyxwi' * (seed % 2)}{third}"

    documents_df = make_documents_df(
        spark, [make_sentence(seed) for seed in range(220)]
    )
    fitted_model = toxicity.fit(
        documents_df, make_labels_df(spark, [(seed, seed % 2) for seed in range(200)])
    )
    held_out_df = toxicity.score(documents_df.where("doc_id >= 200"), fitted_model)
    assert collect_sorted_rows(held_out_df, "doc_id", "predicted") == [
        (seed, seed % 2) for seed in range(200, 220)
    ]


def test_preserves_columns_for_edge_case_and_duplicate_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "vexjaw"),
        (50, "vexjaw"),
        (50, "vexjaw"),
    ]
    input_df = with_conflicting_columns(
        make_documents_df_from_pairs(spark, rows), "score", "predicted", "label"
    )
    scored_df = toxicity.score(input_df, model)
    assert scored_df.columns == input_df.columns
    assert collect_sorted_rows(
        scored_df.where("predicted = 1 AND score <= 1"), "doc_id"
    ) == [(None,), (50,), (50,)]
    assert len(set(collect_sorted_rows(scored_df.where("doc_id < 2"), "score"))) == 1
    clean_df = toxicity.drop_toxic(input_df, model)
    assert collect_sorted_rows(clean_df, "doc_id", "text", "score") == [
        (*row, "mine") for row in enumerate(EDGE_CASE_TEXTS)
    ]
    assert toxicity.score(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(("label", "side"), [(None, 0), (0, -1), (1, 1)])
def test_single_class_or_null_labels_give_constant_score(spark, label, side):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    fitted_model = toxicity.fit(
        documents_df,
        make_labels_df(
            spark, [(doc_id, label) for doc_id in range(len(EDGE_CASE_TEXTS))] * 2
        ),
    )
    ((score,),) = set(
        collect_sorted_rows(toxicity.score(documents_df, fitted_model), "score")
    )
    assert np.sign(score - 0.5) == side


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    labels_df = inputs.read(spark, sample, "labels")
    scored_df = queries.toxicity_scores(spark, sample)
    confusion_matrix = Counter(
        collect_sorted_rows(
            scored_df.join(labels_df, "doc_id").where("held_out"), "toxic", "predicted"
        )
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
        and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )

    flipped_label = when(inputs.assign_fold(5) == 0, 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    inputs.read(spark, sample, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, tmp_path)
    ) == collect_sorted_rows(scored_df)
