"""Test text counts against a Python reference, and certified cutoffs against exact fractions and repeated trials."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, product

from scorebox.llm import inputs, quality_rules, queries, text_counts
from scorebox.sources.scratch import materialize, create_small_df
from tests.builders import collect_sorted_rows
from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_words,
    query_sql,
    make_documents_df_from_pairs,
    uses_python_worker,
    with_conflicting_columns,
    words_of,
)

CHECKED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labelled_signals(spark, rows):
    """Build documents that pass the base rules, and their labels, from (stratum, x, y, label) rows."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = create_small_df(
        spark, rows_with_ids, "doc_id long, site string, x double, y double, label int"
    )
    return df.drop("label").withColumn("base_failed", lit(False)), df.select(
        "doc_id", "label"
    )


@pytest.fixture
def rules(spark):
    return {"x": col("x"), "y": col("y")}


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    phrase = generate_words(0, 9)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<|> ", "\n \n"], [9, 4, 2, 1, 1], k=k))
        for k in range(150)
    ]
    texts += [
        generate_words(1, 19),
        generate_words(1, 20),
        phrase + generate_words(2, 42) + phrase,
        phrase + generate_words(2, 41) + phrase,
    ]
    texts.append(phrase + generate_words(3, 60_000) + phrase)
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), (None, "twice"), (None, "twice")]
    counts_df = text_counts.with_text_counts(
        materialize(
            with_conflicting_columns(
                make_documents_df_from_pairs(spark, rows), "n_words", "counts"
            )
        )
    )
    actual = counts_df.select("text", "counts", *CHECKED_COLUMNS).collect()
    assert len(actual) == len(rows) and not uses_python_worker(counts_df)
    for text, *counts in actual:
        assert counts == ["mine", *compute_reference_counts(text)]


def test_max_allowed_failures_match_exact_binomial_tail(spark):
    def compute_max_failures(n: int, risk: Fraction, error: Fraction) -> int | None:
        tail = Fraction(0)
        for k in range(n + 1):
            tail += math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            if tail > error:
                return k - 1 if k else None

    cases = [
        (n, Fraction(risk), Fraction(1, 20))
        for n in (1, 58, 59, 93, 3_000)
        for risk in ("0.01", "0.05", "0.9")
    ]
    rows = [(n, float(risk), float(error)) for n, risk, error in cases] + [
        (10**9, 0.01, 0.05)
    ]
    actual = collect_sorted_rows(
        quality_rules.with_max_allowed_failures(
            create_small_df(spark, rows, "n long, risk double, error double")
        )
    )
    assert [row[-1] for row in actual[:-1]] == [
        compute_max_failures(*case) for case in cases
    ]
    assert actual[-1][-1] == pytest.approx(
        1e7 - 1.644854 * math.sqrt(1e7 * 0.99), abs=2
    )


def test_false_rejection_rate_is_within_risk_in_every_stratum(spark, rules):
    # Both signals are uniform for good documents, so each cutoff's false rejection rate is known. Bad documents
    # cluster at high values, which pushes calibration towards the strictest certified cutoff.
    rng = np.random.default_rng(0)
    rows = [
        (str(site), *map(float, pair), 1)
        for site in range(25)
        for pair in rng.random((400, 2))
    ]
    rows += [
        (str(site), *map(float, pair), 0)
        for site in range(25)
        for pair in rng.uniform(0.7, 1, (400, 2))
    ]
    cutoffs_df = quality_rules.calibrate(
        *make_labelled_signals(spark, rows), "site", rules, risk=0.2, confidence=0.9
    )
    pass_rates = collect_sorted_rows(
        cutoffs_df.groupBy("stratum").agg(product("cutoff"), count("*")).drop("stratum")
    )
    assert len(pass_rates) == 25 and all(
        0.8 <= pass_rate < 0.95 and n_rules == 2 for pass_rate, n_rules in pass_rates
    )


def test_each_stratum_only_gets_cutoffs_certified_by_its_labels(spark, rules):
    def make_stratum(name: str | None, n_good: int, baseline: float) -> list[tuple]:
        return [(name, baseline, baseline, 1)] * n_good + [
            (name, baseline + 0.2, baseline + 0.2, 0)
        ] * 5

    rows = (
        make_stratum("large", 400, 0.1)
        + make_stratum(None, 400, 0.5)
        + make_stratum("small", 100, 0.1)
        + make_stratum("tiny", 9, 0.1)
    )
    rows += [
        ("large", 0.2, None, None),
        ("large", 0.2001, 0.0, None),
        ("unseen", 1.0, 1.0, None),
    ]
    signals_df, labels_df = make_labelled_signals(spark, rows)
    cutoffs_df = quality_rules.calibrate(
        signals_df.union(signals_df), labels_df.union(labels_df), "site", rules
    )
    assert collect_sorted_rows(
        cutoffs_df, "stratum", "rule", "cutoff", "n_good", "bad_rejected"
    ) == [
        *[(None, rule, 0.6, 400, 5) for rule in "xy"],
        *[("large", rule, 0.2, 400, 5) for rule in "xy"],
        ("small", "x", 0.2, 100, 5),
    ]
    input_df = with_conflicting_columns(
        signals_df, "kept", "stratum", "limits", "levels"
    )
    result_df = quality_rules.apply_cutoffs(input_df, cutoffs_df, "site", rules)
    assert sorted(result_df.columns) == sorted(
        [*input_df.columns, "failed_rules"]
    ) and result_df.count() == len(rows)
    expected_rejected = (
        [(None, ["x", "y"])] * 5
        + [("large", ["x"])]
        + [("large", ["x", "y"])] * 5
        + [("small", ["x"])] * 5
    )
    assert (
        collect_sorted_rows(result_df.where("NOT kept"), "site", "failed_rules")
        == expected_rejected
    )


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], []), ([None, generate_words(0, 30)], [(0, False), (1, True)])],
)
def test_only_base_rules_apply_without_labels(spark, texts, kept):
    counts_df = text_counts.with_text_counts(
        make_documents_df(spark, texts).withColumn("lang", lit("en"))
    )
    cutoffs_df = quality_rules.calibrate(counts_df, make_labels_df(spark, []), "lang")
    assert (
        collect_sorted_rows(
            quality_rules.apply_cutoffs(counts_df, cutoffs_df, "lang"), "doc_id", "kept"
        )
        == kept
    )


def test_query_matches_sql_and_rejects_low_quality_with_few_false_rejections(
    spark, sample
):
    result_df = queries.rule_verdicts(spark, sample)
    expected = query_sql(
        queries.TEXT_COUNTS_SQL, documents=sample / "documents.parquet"
    )
    assert_tables_equal(result_df.select(expected.column_names).toArrow(), expected)
    labelled_df = result_df.join(inputs.read(spark, sample, "labels"), "doc_id").where(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
    assert result_df.where("base_failed AND kept").isEmpty()
