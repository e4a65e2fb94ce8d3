"""Test domain posteriors and the sampling rates fitted to per-domain token targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from scorebox.llm import domains, inputs, mixing, queries
from scorebox.sources.scratch import materialize, create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_words,
    make_documents_df_from_pairs,
    uses_python_worker,
    with_conflicting_columns,
    words_of,
)

LETTERS = {"north": "abc", "south": "xyz"}
NAMES = ("a", "b", "c")


def make_posteriors_df(spark, token_counts, posteriors):
    rows = [
        (doc_id, int(n), dict(zip(NAMES, map(float, posteriors[doc_id]), strict=True)))
        for doc_id, n in enumerate(token_counts)
    ]
    return materialize(
        create_small_df(
            spark, rows, "doc_id long, n_tokens long, posteriors map<string, double>"
        )
    )


@pytest.fixture(scope="module")
def soft():
    """Return token counts and soft posteriors (rarely near 0 or 1), with most tokens in one domain."""
    rng = np.random.default_rng(0)
    return rng.integers(1, 1_000, 300), rng.dirichlet([2.0, 0.7, 0.5], 300)


@pytest.fixture(scope="module")
def model(spark):
    labels = ["north", "north", "north", "south"] * 10
    documents_df = make_documents_df(
        spark,
        [
            generate_words(seed, 200, LETTERS[label])
            for seed, label in enumerate(labels)
        ],
    )
    return domains.fit(documents_df, make_labels_df(spark, enumerate(labels), "string"))


def test_posteriors_reflect_vocabulary_and_fall_back_to_priors(spark, model):
    north_words = generate_words(100, 300, "abc")
    south_words = generate_words(100, 300, "xyz")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, north_words),
        (21, north_words + south_words * 200),
        (None, "ab"),
        (None, "xy"),
    ]
    actual = domains.memberships(
        with_conflicting_columns(
            make_documents_df_from_pairs(spark, rows), "bucket", "word", "n_tokens"
        ),
        model,
    )
    actual = {row.doc_id: row for row in actual.collect()}
    assert [actual[doc_id].n_tokens for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        len(words_of(text)) for text in EDGE_CASE_TEXTS
    ]
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) for row in actual.values()
    )
    assert (
        actual[0].posteriors
        == actual[1].posteriors
        == pytest.approx({"north": 0.75, "south": 0.25})
    )
    assert (
        actual[20].posteriors["north"] > 0.99 and actual[21].posteriors["south"] > 0.99
    )
    assert actual[None].n_tokens == 2 and 0.1 < actual[None].posteriors["north"] < 0.9


def test_feasible_targets_are_met_under_soft_membership(spark, soft):
    rates_df = mixing.fit_rates(
        with_conflicting_columns(make_posteriors_df(spark, *soft), "rate"),
        {"a": 3, "b": 4, "c": 3},
        token_budget=60_000,
    )
    assert mixing.expected_tokens_by_domain(rates_df, col("rate")) == pytest.approx(
        {"a": 18_000, "b": 24_000, "c": 18_000}, abs=6
    )
    min_rate, max_rate = rates_df.agg(F.min("rate"), F.max("rate")).first()
    assert min_rate == 0 and max_rate <= 4


def test_infeasible_targets_yield_least_squares_solution(spark, soft):
    token_counts, posteriors = soft
    available_tokens, targets, reference_rates = (
        token_counts @ posteriors,
        np.array([0, 20_000, 80_000]),
        np.ones(len(token_counts)),
    )
    for _ in range(20_000):
        reference_rates = np.clip(
            reference_rates
            - posteriors
            @ (
                ((reference_rates * token_counts) @ posteriors - targets)
                / available_tokens
            ),
            0,
            2,
        )
    rates_df = mixing.fit_rates(
        make_posteriors_df(spark, *soft),
        {"b": 1, "c": 4, "absent": 5},
        token_budget=100_000,
        max_rate=2,
    )
    actual_rates = np.array(
        [rate for _, rate in collect_sorted_rows(rates_df, "doc_id", "rate")]
    )
    losses = [
        np.sum(((rates * token_counts) @ posteriors - targets) ** 2 / available_tokens)
        for rates in (actual_rates, reference_rates)
    ]
    assert 0 <= actual_rates.min() and actual_rates.max() <= 2
    assert losses[0] == pytest.approx(losses[1], rel=2e-3)


def test_hard_membership_rate_is_ratio_of_target_to_available_tokens(spark):
    one_hot_df = make_posteriors_df(
        spark, [100, 200, 50, 50], [(1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1)]
    )
    rates_df = mixing.fit_rates(one_hot_df, {"a": 1, "b": 1}, token_budget=300)
    assert [
        rate for _, rate in collect_sorted_rows(rates_df, "doc_id", "rate")
    ] == pytest.approx([0.5, 0.5, 3, 0])


def test_copy_counts_average_to_rate_and_depend_only_on_seed_and_id(spark):
    rates_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(1.3).alias("rate")
    )
    sampled_rows = collect_sorted_rows(mixing.draw_copies(rates_df))
    assert {copies for *_, copies in sampled_rows} == {1, 2}
    assert np.mean([copies for *_, copies in sampled_rows]) == pytest.approx(
        1.3, abs=0.01
    )
    assert (
        collect_sorted_rows(mixing.draw_copies(rates_df.repartition(5)))
        == sampled_rows
        != collect_sorted_rows(mixing.draw_copies(rates_df, seed=1))
    )


def test_resample_replicates_rows_and_preserves_columns(spark):
    rows = [(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "unrated"), (None, "e")]
    input_df = with_conflicting_columns(
        make_documents_df_from_pairs(spark, rows), "copies", "rate"
    )
    rates_df = create_small_df(
        spark, [(1, 0.0), (2, 3.0), (3, 1.0), (None, 1.0)], "doc_id long, rate double"
    )
    resampled_df = mixing.resample(materialize(input_df), materialize(rates_df))
    assert resampled_df.columns == input_df.columns and not uses_python_worker(
        resampled_df
    )
    assert collect_sorted_rows(resampled_df, "doc_id", "copies") == [
        (doc_id, "mine") for doc_id in (None, 2, 2, 2, 3, 3)
    ]


@pytest.mark.parametrize("texts", [[], [None, "no label names a domain"]])
def test_resample_is_noop_without_labels_or_documents(spark, texts):
    input_df = make_documents_df(spark, texts)
    untrained_model = domains.fit(
        input_df, make_labels_df(spark, [(0, None)], "string")
    )
    rates_df = mixing.fit_rates(
        domains.memberships(input_df, untrained_model), {"a": 1}
    )
    assert collect_sorted_rows(mixing.resample(input_df, rates_df)) == list(
        enumerate(texts)
    )


def test_fit_rejects_too_many_distinct_labels(spark):
    labels = [
        str(random.Random(seed).random()) for seed in range(domains.MAX_DOMAINS + 1)
    ]
    with pytest.raises(ValueError, match="domains"):
        domains.fit(
            make_documents_df(spark, labels),
            make_labels_df(spark, enumerate(labels), "string"),
        )


def test_domain_mix_matches_target_weights_and_classifies_unlabelled_documents(
    spark, sample
):
    mix_df = queries.domain_mix(spark, sample)
    tokens_by_domain = mixing.expected_tokens_by_domain(mix_df, col("rate"))
    shares = {
        domain: tokens / sum(tokens_by_domain.values())
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(inputs.MIX_WEIGHTS, abs=1e-3)
    labels_df = inputs.read(spark, sample, "labels")
    unlabelled_df = inputs.read(spark, sample, "documents").join(
        labels_df, "doc_id", "left_anti"
    )
    lang_or_low_quality_prob = (
        col("posteriors")[col("lang")] + col("posteriors")[inputs.LOW_QUALITY]
    )
    assert (
        mix_df.join(unlabelled_df, "doc_id")
        .agg(avg(lang_or_low_quality_prob))
        .first()[0]
        > 0.95
    )
