"""Expected remaining runs for each state of a twenty-over first innings, and each player's impact on them.

An innings is modelled as a Markov chain whose state is the legal `balls` bowled and the `wickets` lost.
Each delivery is a transition, either to the same state (after a wide) or to a later one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    flatten,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import (
    explode_variants,
    alias_columns,
    or_zero,
    all_not_null,
)
from scorebox.functions.cricket import BATTING, BOWLING, STRIKE_RATE_BALLS, rate
from scorebox.functions.joins import lookup
from scorebox.operators.archive import filter_twenty_over_matches
from scorebox.sources.scratch import materialize


def _delivery_transitions(docs: DataFrame) -> DataFrame:
    """Return each first-innings `delivery` with its `state` and `following` state (null for the last delivery)."""

    def delivery_indices(count_fn: Callable[[Column], Column]) -> Column:
        return flatten(
            transform(
                "played",
                lambda ball, index: array_repeat(index, count_fn(ball).cast("int")),
            )
        )

    def count_preceding(indices_column: str) -> Column:
        return size(F.filter(indices_column, lambda index: index < col("at")))

    # Wickets and illegal balls are rare, so counting the preceding ones in an array is cheaper than a window.
    deliveries = (
        filter_twenty_over_matches(docs)
        .select(
            documents.flatten_deliveries(documents.nth_innings(1)["overs"]).alias(
                "played"
            )
        )
        .withColumn(
            "illegal", delivery_indices(lambda ball: 1 - documents.legal_balls(ball))
        )
        .withColumn("falls", delivery_indices(documents.wickets_lost))
        .select(
            size("played").alias("length"),
            "illegal",
            "falls",
            posexplode("played").alias("at", "delivery"),
        )
        .withColumns(
            {
                "balls": col("at") - count_preceding("illegal"),
                "wickets": count_preceding("falls"),
            }
        )
    )
    delivery = col("delivery")
    next_state_fields = {
        "balls": col("balls") + documents.legal_balls(delivery),
        "wickets": col("wickets") + documents.wickets_lost(delivery),
    }
    next_state = when(
        col("at") + 1 < col("length"), struct(*alias_columns(next_state_fields))
    )
    return deliveries.select(
        "delivery",
        struct("balls", "wickets").alias("state"),
        next_state.alias("following"),
    )


def _build_value_equations(transitions: DataFrame) -> DataFrame:
    """Express each state's value as a weighted sum of later state values. A null `following` is the constant term."""
    state_window = Window.partitionBy("state")
    deliveries = col("deliveries")
    exit_count = F.sum(
        when(~col("following").eqNullSafe(col("state")), deliveries)
    ).over(state_window)
    forward_count = when(col("following") != col("state"), deliveries)
    terms = explode_variants(
        {"following": "following", "amount": forward_count},
        {"following": lit(None), "amount": "runs"},
    )
    exploded = (
        transitions.withColumn("leaving", exit_count)
        .select("state", "leaving", terms)
        .where(all_not_null("amount"))
    )
    return exploded.groupBy("state", "following").agg(
        F.sum(col("amount") / col("leaving")).alias("weight")
    )


def compute_expected_runs(docs: DataFrame) -> DataFrame:
    """Return `balls, wickets, deliveries, expected_runs` for every observed state.

    One aggregation reduces the archive to state transitions. Each iteration then substitutes the equations into
    themselves, doubling the lookahead, so the iteration count is logarithmic in the length of the longest innings.
    """
    transitions = materialize(
        _delivery_transitions(docs)
        .groupBy("state", "following")
        .agg(
            count("*").alias("deliveries"),
            F.sum(documents.total_runs(col("delivery"))).alias("runs"),
        )
    )
    equations = materialize(_build_value_equations(transitions))
    while not equations.where(all_not_null("following")).isEmpty():
        next_equations = equations.toDF("following", "beyond", "onward")
        substituted = equations.join(next_equations, "following").selectExpr(
            "state", "beyond", "weight * onward"
        )
        terms = equations.where(~all_not_null("following")).union(substituted)
        equations = materialize(
            terms.groupBy("state", "following").agg(F.sum("weight").alias("weight"))
        )
    state_counts = transitions.groupBy("state").agg(
        F.sum("deliveries").alias("deliveries")
    )
    return state_counts.join(equations, "state").select(
        "state.*", "deliveries", col("weight").alias("expected_runs")
    )


def compute_run_impact(docs: DataFrame) -> DataFrame:
    """Compute the expected first-innings runs each player added as a batter or saved as a bowler.

    A delivery's impact is its runs plus the change in expected remaining runs (Lewis, 2005). This values
    wickets in runs, with an early wicket costing more than one in the last over.
    """
    state_values = compute_expected_runs(docs).select(
        struct("balls", "wickets"), "expected_runs"
    )
    transitions = lookup(
        _delivery_transitions(docs),
        state_values.toDF("state", "before"),
        ["state"],
        "left",
    )
    transitions = lookup(
        transitions, state_values.toDF("following", "after"), ["following"], "left"
    )
    impact = documents.total_runs(col("delivery")) + or_zero("after") - col("before")
    player_impacts = explode_variants(
        {"role": lit(BATTING), "player": "delivery.batter", "worth": impact},
        {"role": lit(BOWLING), "player": "delivery.bowler", "worth": -impact},
    )
    return (
        transitions.select(player_impacts)
        .where(all_not_null("player"))
        .groupBy("role", "player")
        .agg(count("*").alias("deliveries"), F.sum("worth").alias("impact"))
        .withColumn(
            "impact_per_hundred", rate("impact", "deliveries", STRIKE_RATE_BALLS)
        )
    )
