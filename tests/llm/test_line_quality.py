"""Test the line-level conditional random field (CRF). The junk lines are synthetic."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scorebox.llm import inputs, line_quality, queries
from scorebox.llm.line_quality import ChainBatch, chain_loss
from scorebox.llm.optimize import sigmoid
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_words,
    make_documents_df_from_pairs,
    with_conflicting_columns,
    words_of,
)

BOUNDS = np.array([0, 1, 5, 7, 13])


def good_lines(seed: int, count: int) -> list[str]:
    return [
        " ".join(generate_words(1_000 * seed + i, 8 + i % 9)).capitalize() + "."
        for i in range(count)
    ]


def junk_lines(seed: int, count: int) -> list[str]:
    return [
        " | ".join(generate_words(1_000 * seed + i, 8 + i % 9)) for i in range(count)
    ]


def compute_labelling_probabilities(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for one chain."""
    potentials = {
        path: np.exp(
            emissions @ path + sum(transitions[pair] for pair in pairwise(path))
        )
        for path in product((0, 1), repeat=len(emissions))
    }
    return {
        path: value / sum(potentials.values()) for path, value in potentials.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        "\n".join((good_lines if seed % 3 else junk_lines)(seed, 1 + seed % 7))
        for seed in range(150)
    ]
    return line_quality.fit(
        make_documents_df(spark, texts),
        make_labels_df(spark, [(seed, seed % 3) for seed in range(150)]),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=BOUNDS[-1])
    transitions = rng.normal(size=(2, 2))
    forward, backward = ChainBatch(BOUNDS).forward_backward(emissions, transitions)
    expected = [
        sum(
            probability * np.array(path)
            for path, probability in compute_labelling_probabilities(
                emissions[start:end], transitions
            ).items()
        )
        for start, end in pairwise(BOUNDS)
    ]
    assert np.allclose(
        sigmoid(forward + backward - emissions), np.concatenate(expected)
    )


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(BOUNDS[-1], 3))
    labels = rng.integers(2, size=BOUNDS[-1])
    params = rng.normal(size=7)
    loss, gradient = chain_loss(params, ChainBatch(BOUNDS), features, labels)
    likelihoods = [
        compute_labelling_probabilities(
            features[start:end] @ params[:3], params[3:].reshape(2, 2)
        )[tuple(labels[start:end])]
        for start, end in pairwise(BOUNDS)
    ]
    numerical_gradient = [
        (
            chain_loss(params + 1e-7 * axis, ChainBatch(BOUNDS), features, labels)[0]
            - loss
        )
        / 1e-7
        for axis in np.eye(7)
    ]
    assert loss == pytest.approx(-np.log(likelihoods).sum())
    assert np.allclose(gradient, numerical_gradient, atol=1e-4)


def test_junk_lines_are_flagged_and_score_is_weighted_by_line_length(spark, model):
    lines = good_lines(500, 4) + junk_lines(501, 5) + good_lines(502, 4)
    scored_row = line_quality.score(
        make_documents_df(spark, ["\n".join(lines)]), model
    ).first()
    assert [probability > 0.5 for probability in scored_row.line_scores] == [
        True
    ] * 4 + [False] * 5 + [True] * 4
    lengths = [len("".join(words_of(line))) for line in lines]
    assert scored_row.score == pytest.approx(
        np.average(scored_row.line_scores, weights=lengths)
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = "\n".join(good_lines(600, 3_000) + junk_lines(601, 9_000))
    scored_row = line_quality.score(make_documents_df(spark, [text]), model).first()
    assert (len(scored_row.line_scores), scored_row.predicted) == (12_000, 0)


def test_score_handles_edge_cases_and_duplicates_and_preserves_columns(spark, model):
    line = good_lines(700, 1)[0]
    input_df = with_conflicting_columns(
        make_documents_df_from_pairs(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, line)] * 2]
        ),
        "score",
        "predicted",
    )
    scored_df = line_quality.score(input_df, model)
    assert scored_df.columns == [*input_df.columns, "line_scores"]
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS) + 2
    assert (
        collect_sorted_rows(scored_df.where("doc_id < 4"), "score", "predicted")
        == [(0.0, 0)] * 4
    )
    assert collect_sorted_rows(scored_df.where("doc_id IS NULL"), "predicted") == [
        (1,),
        (1,),
    ]
    assert line_quality.score(make_documents_df(spark, []), model).count() == 0
    assert collect_sorted_rows(
        line_quality.score(make_documents_df(spark, [None]), model), "score"
    ) == [(0.0,)]


def test_model_fit_without_labels_predicts_uniform_probabilities(spark):
    documents_df = make_documents_df(spark, ["some words\nand more"])
    untrained_model = line_quality.fit(documents_df, make_labels_df(spark, [(0, None)]))
    assert line_quality.score(documents_df, untrained_model).first().line_scores == [
        0.5,
        0.5,
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    labels_df = inputs.read(spark, sample, "labels")
    scored_df = queries.quality_scores(spark, sample)
    confusion_matrix = Counter(
        collect_sorted_rows(
            scored_df.join(labels_df, "doc_id").where("held_out"),
            "quality",
            "predicted",
        )
    )
    assert (
        confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[1, 0]
    )

    flipped_quality = when(inputs.assign_fold(3) == 1, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    inputs.read(spark, sample, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert np.allclose(
        collect_sorted_rows(queries.quality_scores(spark, tmp_path)),
        collect_sorted_rows(scored_df),
    )
