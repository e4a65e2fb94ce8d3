"""Win probability for the chasing team in a twenty-over match, predicted at the start of each over."""

import math
from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    posexplode,
    row_number,
    sqrt,
    transform,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import alias_columns, all_not_null, array_sum
from scorebox.functions.statistics import logistic
from scorebox.models import linear
from scorebox.models.store import (
    HELD_OUT_FROM,
    load_parameters,
    save_evaluation,
    save_parameters,
)
from scorebox.operators.archive import SHORT_FORMAT_OVERS, filter_twenty_over_matches


def chase_states(docs: DataFrame) -> DataFrame:
    """Return the chase state before each over, labelled with `chase_won`, for matches with a date and a winner."""
    first_innings = documents.nth_innings(1)
    chase = documents.nth_innings(2)

    def sum_per_over(value_fn: Callable[[Column], Column]) -> Column:
        return transform(
            chase["overs"], lambda over: array_sum(over["deliveries"], value_fn)
        )

    def cumulative_sum(col_name: str) -> Column:
        return array_sum(F.slice(col_name, 1, col("done")))

    summary_cols = {
        "day": documents.match_date(),
        "target": documents.sum_runs(first_innings["overs"]) + 1,
        "chase_won": col("info.outcome.winner").eqNullSafe(chase["team"]),
        "runs": sum_per_over(documents.total_runs),
        "departures": sum_per_over(documents.departures),
    }
    decided_df = filter_twenty_over_matches(docs).where(
        all_not_null("info.outcome.winner", summary_cols["day"])
    )
    chases_df = decided_df.select("doc_id", *alias_columns(summary_cols))
    return chases_df.select(
        "*", posexplode(array_repeat(lit(0), array_size("runs"))).alias("done", "_")
    ).select(
        "doc_id",
        (col("done") + 1).alias("over_no"),
        (col("target") - cumulative_sum("runs")).alias("runs_needed"),
        cumulative_sum("departures").alias("wickets"),
        "chase_won",
        "day",
        "target",
    )


def _feature_columns() -> dict[str, Column]:
    """Build the features. Most are scaled by sqrt(overs left), as the standard deviation of remaining runs is."""
    sqrt_overs_left = sqrt(greatest(SHORT_FORMAT_OVERS + 1 - col("over_no"), lit(0.5)))
    return {
        "runs_needed": col("runs_needed") / sqrt_overs_left,
        "time_left": sqrt_overs_left,
        "wickets": col("wickets"),
        "wickets_early": col("wickets") * sqrt_overs_left,
        "easy_conditions": col("target") * sqrt_overs_left,
    }


def fit(
    states_df: DataFrame, model_path: str, held_out_from: date = HELD_OUT_FROM
) -> None:
    """Fit a logistic regression on chases before `held_out_from`, and save it with the training win rate."""
    train_df = states_df.where(col("day") < held_out_from)
    chase_count, win_count = (
        train_df.where(col("over_no") == 1)
        .agg(count("*"), count_if("chase_won"))
        .first()
    )
    if 0 < win_count < chase_count:
        estimator = LogisticRegression(regParam=0.1 / chase_count, tol=1e-5)
        model = linear.fit_weights(
            estimator, train_df, _feature_columns(), col("chase_won")
        )
    else:
        model = linear.intercept_only_model(
            math.log((win_count + 1) / (chase_count - win_count + 1))
        )
    save_parameters(
        states_df.sparkSession,
        model_path,
        **model,
        share_won=win_count / chase_count if chase_count else 0.5
    )


def score(
    states_df: DataFrame, model_path: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the win `probability` with the saved model for each state on or after `held_out_from`."""
    log_odds = linear.load_linear_predictor(
        states_df.sparkSession, model_path, _feature_columns()
    )
    held_out_df = states_df.where(col("day") >= held_out_from)
    return held_out_df.withColumn("probability", logistic(log_odds)).drop(
        "day", "target"
    )


def find_turning_points(scored_df: DataFrame) -> DataFrame:
    """Return the over of each chase with the largest win probability swing towards the result.

    The actual result is used as the probability after the final over.
    """
    outcome = col("chase_won").cast("double")
    probability_after = coalesce(
        lead("probability").over(Window.partitionBy("doc_id").orderBy("over_no")),
        outcome,
    )
    swing = col("probability_after") - col("probability")
    swing_window = Window.partitionBy("doc_id").orderBy(
        when(col("chase_won"), -swing).otherwise(swing), "over_no"
    )
    ranked_df = scored_df.withColumn("probability_after", probability_after).withColumn(
        "place", row_number().over(swing_window)
    )
    return (
        ranked_df.where(col("place") == 1)
        .drop("place")
        .withColumnRenamed("probability", "probability_before")
    )


def evaluate(scored_df: DataFrame, model_path: str) -> dict:
    """Report the mean squared error, compared with a baseline that always predicts the training win rate."""
    spark = scored_df.sparkSession
    label = col("chase_won").cast("int")
    win_rate = load_parameters(spark, model_path)["share_won"]
    row_count, model_mse, baseline_mse = scored_df.agg(
        count("*"), avg((label - col("probability")) ** 2), avg((label - win_rate) ** 2)
    ).first()
    return save_evaluation(
        spark,
        model_path,
        measure="mean squared error",
        rows=row_count,
        model=model_mse,
        baseline=baseline_mse,
    )
