"""Par scores: the runs a chasing team needs to tie if rain ends the match at a given point.

With u balls left and w wickets down, expected runs are proportional to F (1 - exp(-b u / F)), where
F decreases from 1 to 0 as wickets fall (Duckworth and Lewis, 1998). Here F is a power of the fraction of wickets
remaining. The curve is fitted to the expected-runs table, smoothing it and extrapolating to unseen states.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import alias_columns, all_not_null, array_sum
from scorebox.functions.cricket import BALLS_PER_OVER, WICKETS_PER_INNINGS
from scorebox.models.store import (
    HELD_OUT_FROM,
    load_parameters,
    save_evaluation,
    save_parameters,
)
from scorebox.operators.archive import SHORT_FORMAT_OVERS, filter_twenty_over_matches
from scorebox.operators.expected_runs import compute_expected_runs

# Minimum length of a chase for the match to have a result.
MIN_OVERS = 5

_INNINGS_BALLS = SHORT_FORMAT_OVERS * BALLS_PER_OVER
# Grid search values for the decay b and the power, in geometric steps of 10%.
_DECAY_GRID = [0.0005 * 1.1**step for step in range(50)]
_POWER_GRID = [0.25 * 1.1**step for step in range(32)]


def _resources_remaining(
    balls_left: Column, wickets: Column, decay: Column, power: Column
) -> Column:
    wicket_factor = F.pow(greatest(1 - wickets / WICKETS_PER_INNINGS, lit(0.0)), power)
    return when(
        (wicket_factor > 0) & (balls_left > 0),
        wicket_factor * (1 - exp(-decay * balls_left / wicket_factor)),
    ).otherwise(0.0)


def fit(docs: DataFrame, model_path: str, held_out_from: date = HELD_OUT_FROM) -> None:
    """Fit and save the curve by weighted least squares, with a free scale, on matches before `held_out_from`."""
    grid_df = (
        compute_expected_runs(docs.where(documents.match_date() < held_out_from))
        .withColumn("decay", explode(lit(_DECAY_GRID)))
        .withColumn("power", explode(lit(_POWER_GRID)))
    )
    curve = _resources_remaining(
        _INNINGS_BALLS - col("balls"), col("wickets"), col("decay"), col("power")
    )
    weighted_curve = col("deliveries") * curve
    explained_ss = try_divide(
        F.sum(weighted_curve * col("expected_runs")) ** 2, F.sum(weighted_curve * curve)
    )
    grid_scores_df = grid_df.groupBy("decay", "power").agg(
        explained_ss.alias("explained")
    )
    best_params = (
        grid_scores_df.orderBy(desc("explained"), "decay", "power")
        .select("decay", "power")
        .first()
    )
    # With no training data, fall back to the flattest curve, which approximates the plain run rate.
    decay, power = best_params or (_DECAY_GRID[0], _POWER_GRID[0])
    save_parameters(docs.sparkSession, model_path, decay=decay, power=power)


def end_of_over_states(docs: DataFrame) -> DataFrame:
    """Return the state of each twenty-over chase after every completed over, regardless of the result.

    An over is complete if another follows it or it has all its legal balls. Retirements do not count as wickets.
    `chase_won` is null for a tie or no result, and is used only for evaluation.
    """
    chase = documents.nth_innings(2)
    winner = col("info.outcome.winner")

    def sum_per_over(value_fn: Callable[[Column], Column]) -> Column:
        return transform(
            chase["overs"], lambda over: array_sum(over["deliveries"], value_fn)
        )

    def cumulative_sum(col_name: str) -> Column:
        return array_sum(F.slice(col_name, 1, col("overs"))).alias(col_name)

    summary_cols = {
        "day": documents.match_date(),
        "first_total": documents.sum_runs(documents.nth_innings(1)["overs"]),
        "chase_won": when(all_not_null(winner), winner.eqNullSafe(chase["team"])),
        "runs": sum_per_over(documents.total_runs),
        "wickets": sum_per_over(documents.wickets_lost),
        "balls": sum_per_over(documents.legal_balls),
    }
    chases_df = filter_twenty_over_matches(docs).select(
        "doc_id", *alias_columns(summary_cols)
    )
    overs_df = chases_df.select(
        "*", posexplode("balls").alias("at", "bowled")
    ).withColumn("overs", col("at") + 1)
    completed_df = overs_df.where(
        (col("overs") < size("balls")) | (col("bowled") >= BALLS_PER_OVER)
    )
    return completed_df.select(
        "doc_id",
        "overs",
        "first_total",
        cumulative_sum("runs"),
        cumulative_sum("wickets"),
        "chase_won",
        "day",
    )


def score(
    states_df: DataFrame, model_path: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Add the saved model's `par_score`, and the `lead` over it, to held-out states from `MIN_OVERS` onwards."""
    model = load_parameters(states_df.sparkSession, model_path)
    curve_params = lit(model["decay"]), lit(model["power"])
    resources_left = _resources_remaining(
        _INNINGS_BALLS - BALLS_PER_OVER * col("overs"), col("wickets"), *curve_params
    )
    fraction_used = 1 - resources_left / _resources_remaining(
        lit(_INNINGS_BALLS), lit(0), *curve_params
    )
    held_out_df = states_df.where(
        (col("day") >= held_out_from) & (col("overs") >= MIN_OVERS)
    ).drop("day")
    par_score = floor(col("first_total") * fraction_used)
    return held_out_df.withColumns(
        {"par_score": par_score, "lead": col("runs") - par_score}
    )


def evaluate(scored_df: DataFrame, model_path: str) -> dict:
    """Report how often the par score predicts the wrong winner, compared with a run-rate baseline."""

    def error_rate(is_ahead: Column) -> Column:
        return avg((is_ahead != col("chase_won")).cast("int"))

    is_ahead_on_run_rate = col("runs") * SHORT_FORMAT_OVERS > col("first_total") * col(
        "overs"
    )
    decided_df = scored_df.where(all_not_null("chase_won"))
    row_count, model_error, baseline_error = decided_df.agg(
        count("*"), *map(error_rate, (col("lead") > 0, is_ahead_on_run_rate))
    ).first()
    spark = scored_df.sparkSession
    return save_evaluation(
        spark,
        model_path,
        measure="share of wrong calls",
        rows=row_count,
        model=model_error,
        baseline=baseline_error,
    )
