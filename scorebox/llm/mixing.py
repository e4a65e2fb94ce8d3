"""Resample a corpus to target domain weights, where a document may belong partly to several domains.

A document with `n` tokens, posteriors `p` and sampling rate `r` adds `r * n * p[d]` expected tokens to domain `d`. The
rates minimize the sum over domains of `(expected - target)^2 / available`, bounded by 0 and a maximum rate. They are
fitted by projected gradient descent: the rates stay in a DataFrame column, and each step is one aggregation that
returns a total per domain. Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from scorebox.functions.columns import sum_columns
from scorebox.llm.steps import join_null_safe, broadcast_if_small, stored, stores_result

# Fraction of the scarcest domain that the default budget leaves unused, as some of it is in other domains' documents.
_RESERVE = 0.05
_STEPS_PER_TABLE = 6


def _posterior(domain: str) -> Column:
    return coalesce(col("posteriors")[domain], lit(0.0))


def expected_tokens_by_domain(
    memberships: DataFrame, rate: Column | None = None
) -> dict[str, float]:
    """Return the expected token count of each non-empty domain when documents are sampled at `rate` (default 1)."""
    tokens = col("n_tokens") if rate is None else col("n_tokens") * rate
    shares = memberships.select(
        tokens.alias("tokens"), explode("posteriors").alias("domain", "share")
    )
    totals = shares.groupBy("domain").agg(
        F.sum(col("tokens") * col("share")).alias("total")
    )
    return dict(sorted(totals.where("total > 0").collect()))


def _targets(
    available: Mapping[str, float],
    weights: Mapping[str, float],
    token_budget: float | None,
    max_rate: float,
) -> dict[str, float]:
    total_weight = sum(weights.get(domain, 0) for domain in available)
    shares = {
        domain: weights.get(domain, 0) / (total_weight or 1) for domain in available
    }
    if token_budget is None:
        budget_caps = [
            (1 - _RESERVE) * max_rate * available[name] / share
            for name, share in shares.items()
            if share
        ]
        token_budget = min([sum(available.values()), *budget_caps])
    return {domain: share * token_budget for domain, share in shares.items()}


@stores_result
def fit_rates(
    memberships: DataFrame,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add `rate`, the expected number of copies, to a materialized table of `doc_id, n_tokens, posteriors`.

    `weights` are normalized over the domains that have tokens; a missing weight counts as zero. The default budget is
    the corpus size, reduced if the scarcest domain couldn't meet its target at `max_rate`. Fitting converges when each
    total is within `tolerance` times the budget of its target. If the targets are infeasible, it returns the closest
    mix once the relative loss improvement falls below `tolerance`, or after `max_steps`. Documents with equal
    posteriors get equal rates, nulls count as zero, and without any tokens or domains every rate is 1.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive and no weight negative")
    rates = memberships.select(
        "doc_id", "n_tokens", "posteriors", lit(min(1.0, max_rate)).alias("rate")
    )
    available = expected_tokens_by_domain(rates)
    targets = _targets(available, weights, token_budget, max_rate)
    totals = {
        domain: tokens * min(1.0, max_rate) for domain, tokens in available.items()
    }

    def squared_distance(
        left: Mapping[str, float], right: Mapping[str, float]
    ) -> float:
        return sum(
            (left[domain] - right[domain]) ** 2 / available[domain]
            for domain in available
        )

    # Posteriors sum to 1, so a step size of 1 never increases the loss. Larger steps use the Barzilai-Borwein rule.
    step_size = 1.0
    for step in range(1, max_steps + 1):
        if all(
            abs(totals[domain] - targets[domain]) <= tolerance * sum(targets.values())
            for domain in available
        ):
            break
        if step % _STEPS_PER_TABLE == 0:
            rates = stored(rates)
        gradient = sum_columns(
            _posterior(name) * ((totals[name] - targets[name]) / available[name])
            for name in available
        )
        new_rate = least(
            greatest(col("rate") - step_size * gradient, lit(0.0)), lit(float(max_rate))
        )
        update_norm_sq, *new_totals = rates.agg(
            F.sum(col("n_tokens") * (new_rate - col("rate")) ** 2),
            *(
                F.sum(col("n_tokens") * new_rate * _posterior(domain))
                for domain in available
            ),
        ).first()
        new_totals = dict(zip(available, new_totals, strict=True))
        if squared_distance(new_totals, targets) < (1 - tolerance) * squared_distance(
            totals, targets
        ):
            rates = rates.withColumn("rate", new_rate)
            step_size = max(update_norm_sq / squared_distance(new_totals, totals), 1.0)
            totals = new_totals
        elif step_size > 1:
            step_size = 1.0
        else:
            break
    return rates


def draw_copies(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add `copies` by unbiased stochastic rounding of `rate`, using a hash of the seed and `doc_id`."""
    uniform = (
        shiftrightunsigned(xxhash64(lit("copies"), lit(seed), "doc_id"), 11) / 2.0**53
    )
    return rates.withColumn("copies", floor(col("rate") + uniform).cast("int"))


def resample(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row, unchanged, by the count `draw_copies` assigns to its id. Rows without a rate are dropped."""
    copies = broadcast_if_small(
        draw_copies(rates, seed).where("copies > 0").select("doc_id", "copies")
    )
    with_copies = join_null_safe(documents, copies, {"doc_id": col("doc_id")}, "inner")
    return with_copies.select(inline(array_repeat("row", col("copies"))))
