"""Quality rules with cutoffs calibrated to bound the false rejection rate (Angelopoulos et al., 2021).

For each stratum and rule, a cutoff is certified if it rejects so few good holdout documents that an exact binomial
test rules out a true rate above the rule's share of the risk. Rejections only grow with stricter cutoffs, so one rule's
cutoffs form a fixed-sequence test and need no correction; a Bonferroni correction covers strata and rules. If the
holdout is a random sample, then with the stated confidence no stratum loses more than `risk` of the good documents
that pass the base rules. Only DataFrame functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    octet_length,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from scorebox.functions.columns import explode_variants, or_zero
from scorebox.functions.joins import lookup
from scorebox.llm.steps import join_null_safe, broadcast_if_small, stored, stores_result

# Cutoffs lie on a grid from 0 to 1, so a stratum of any size aggregates to this many counts per rule.
GRID = 1_000
# Beyond this many standard deviations plus this many counts from the mean, binomial tail mass is below double precision.
_REACH = 15


def default_rules() -> dict[str, Column]:
    """Return signals from 0 to 1 (higher is worse) over the `text_counts.with_text_counts` columns, most useful first."""
    return {
        "symbols": try_divide("n_symbols", "word_chars"),
        "capitals": try_divide("n_capitals", "word_chars"),
        "repeated_words": try_divide("n_repeat_words", "n_words"),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "long_words": 1 - try_divide("n_words", "word_chars"),
    }


def _quantize_signal(signal: Column) -> Column:
    return least(greatest(ceil(signal * GRID), lit(0)), lit(GRID))


def with_max_allowed_failures(tests: DataFrame) -> DataFrame:
    """Add `allowed` to rows of `n, risk, error`: the largest k with P(Binomial(n, risk) <= k) <= error, if any.

    The PMF is computed in log space from the ratios of consecutive terms, so it cannot overflow for any `n`.
    """
    keys, (n, risk, k) = ["n", "risk", "error"], map(col, ("n", "risk", "k"))
    half_width = _REACH * (sqrt(n * risk) + 1)
    k_range = sequence(
        greatest(floor(n * risk - half_width), lit(0)),
        least(ceil(n * risk + half_width), n),
    )
    terms = tests.select(keys).distinct().withColumn("k", explode(k_range))
    test_window = Window.partitionBy(keys)
    log_ratio = when(k > 0, log((n - k + 1) / k * risk / (1 - risk))).otherwise(0.0)
    terms = terms.withColumn("log_mass", F.sum(log_ratio).over(test_window.orderBy(k)))
    terms = terms.withColumn(
        "mass", exp(col("log_mass") - F.max("log_mass").over(test_window))
    )
    terms = terms.withColumn(
        "p_value",
        F.sum("mass").over(test_window.orderBy(k)) / F.sum("mass").over(test_window),
    )
    return tests.join(
        terms.where("p_value <= error").groupBy(keys).agg(F.max(k).alias("allowed")),
        keys,
        "left",
    )


def _build_stratum_tests(
    counts: DataFrame, n_rules: int, risk: float, confidence: float
) -> DataFrame:
    """Return each stratum's good document count `n`, number of certifiable `rules`, and per-rule risk and error."""
    strata = stored(
        counts.where("place = 1")
        .groupBy("stratum")
        .agg(F.sum("good").alias("n"))
        .where("n > 0")
    )
    alpha = (1 - confidence) / max(strata.count(), 1)
    rule_counts = sequence(lit(1), lit(n_rules))
    max_rules = array_max(
        F.filter(
            rule_counts,
            lambda count: F.pow(1 - risk / count, col("n")) <= alpha / count,
        )
    )
    return strata.where(max_rules.isNotNull()).withColumns(
        {"rules": max_rules, "risk": risk / max_rules, "error": alpha / max_rules}
    )


@stores_result
def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Mapping[str, Column] | None = None,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute `stratum, rule, cutoff, risk, n_good, good_rejected, bad_rejected` from all `doc_id, label` rows.

    Any nonzero label is good, null labels are ignored, and duplicate documents count once. Null is its own stratum.
    The certified cutoff with the fewest holdout errors is chosen (the most lenient on a tie) and placed midway to
    the next observed value. A stratum with too few labels for all rules allocates its risk to the first ones, and
    one with too few for any rule gets no cutoffs.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    rules = rules or default_rules()
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("label").cast("boolean")).alias("is_good"))
        .dropna()
    )
    features = struct(
        col(stratum).alias("stratum"),
        array(*map(_quantize_signal, rules.values())).alias("levels"),
    )
    holdout = (
        measured.where("NOT base_failed")
        .groupBy("doc_id")
        .agg(F.max(features).alias("it"))
        .join(doc_labels, "doc_id")
    )
    rule_variants = [
        {"place": lit(i + 1), "rule": lit(name), "level": get("it.levels", i)}
        for i, name in enumerate(rules)
    ]
    counts = holdout.select(
        "it.stratum", "is_good", explode_variants(*rule_variants)
    ).groupBy("stratum", "place", "rule", "level")
    counts = stored(
        counts.agg(
            count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
        )
    )

    level_window = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    higher_levels = level_window.rowsBetween(Window.unboundedPreceding, -1)
    midpoint = floor((col("level") + lag("level").over(level_window)) / 2)
    rejected_counts = {
        f"{label}_rejected": or_zero(F.sum(label).over(higher_levels))
        for label in ("good", "bad")
    }
    cutoffs = counts.withColumns(
        {"cutoff": coalesce(midpoint, lit(GRID)) / GRID, **rejected_counts}
    )
    tests = with_max_allowed_failures(
        _build_stratum_tests(counts, len(rules), risk, confidence)
    )
    certified = lookup(cutoffs, tests, ["stratum"]).where(
        "place <= rules AND good_rejected <= allowed"
    )
    ranking_key = struct(col("bad_rejected") - col("good_rejected"), "cutoff")
    best = max_by(
        struct("cutoff", "risk", col("n").alias("n_good"), *rejected_counts),
        ranking_key,
    )
    return (
        certified.groupBy("stratum", "rule")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    stratum: str,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `failed_rules` (rules above their stratum's cutoff) and `kept` (true if no base or calibrated rule failed).

    A signal passes if it equals its cutoff, is null, or has no cutoff. Duplicate rows are preserved.
    """
    rules = rules or default_rules()
    limits = array(
        *(
            F.min(when(col("rule") == name, F.round(col("cutoff") * GRID)))
            for name in rules
        )
    )
    stratum_limits = stored(cutoffs.groupBy("stratum").agg(limits.alias("limits")))
    row_size = len(rules) + or_zero(octet_length(col("stratum").cast("string")))
    signals = array(*map(_quantize_signal, rules.values()))
    documents = measured.drop("failed_rules", "kept")
    joined = join_null_safe(
        documents,
        broadcast_if_small(stratum_limits, row_size),
        {"stratum": col(stratum)},
        "left",
        levels=signals,
    )
    rule_names = array(*map(lit, rules))
    failed_rules = F.filter(
        rule_names, lambda _, i: get("levels", i) > get("limits", i)
    )
    passes_all_rules = ~col("row.base_failed") & (size(failed_rules) == 0)
    return joined.select(
        "row.*", failed_rules.alias("failed_rules"), passes_all_rules.alias("kept")
    )
