"""Predict the final total of a twenty-over first innings from its first ten overs."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from scorebox.functions import documents
from scorebox.functions.columns import size_or_zero, all_not_null
from scorebox.models import linear
from scorebox.models.store import (
    HELD_OUT_FROM,
    load_parameters,
    save_evaluation,
    save_parameters,
)
from scorebox.operators.archive import filter_twenty_over_matches

OBSERVED_OVERS = 10


def halfway_states(docs: DataFrame) -> DataFrame:
    """Return the ten-over score and final total of each first innings with a match date and more than ten overs."""
    overs = documents.nth_innings(1)["overs"]
    match_date = documents.match_date()
    observed_overs = F.slice(overs, 1, OBSERVED_OVERS)
    return (
        filter_twenty_over_matches(docs)
        .where(all_not_null(match_date) & (size_or_zero(overs) > OBSERVED_OVERS))
        .select(
            "doc_id",
            documents.sum_runs(observed_overs).alias("runs_at_ten"),
            documents.count_wicket_entries(observed_overs).alias("wickets_at_ten"),
            documents.sum_runs(overs).alias("final_total"),
            match_date.alias("day"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    wickets = col("wickets_at_ten")
    return {
        "runs": col("runs_at_ten"),
        "wickets": wickets,
        "wickets_squared": wickets * wickets,
    }


def fit(
    states: DataFrame, model_path: str, held_out_from: date = HELD_OUT_FROM
) -> None:
    """Fit a ridge regression to predict the remaining runs, and save it with the mean final total."""
    train_df = states.where(col("day") < held_out_from)
    remaining_runs = col("final_total") - col("runs_at_ten")
    num_innings, mean_total, min_remaining, max_remaining = train_df.agg(
        count("*"), avg("final_total"), F.min(remaining_runs), F.max(remaining_runs)
    ).first()
    if min_remaining != max_remaining:
        estimator = LinearRegression(regParam=50 / num_innings, solver="normal")
        model = linear.fit_weights(
            estimator, train_df, _feature_columns(), remaining_runs
        )
    else:
        model = linear.intercept_only_model(float(min_remaining or 0))
    save_parameters(states.sparkSession, model_path, **model, mean_total=mean_total)


def score(
    states: DataFrame, model_path: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the saved model's `forecast` for innings on or after `held_out_from`, floored at `runs_at_ten`."""
    remaining_runs = linear.load_linear_predictor(
        states.sparkSession, model_path, _feature_columns()
    )
    held_out_df = states.where(col("day") >= held_out_from).drop("day")
    return held_out_df.withColumn(
        "forecast", col("runs_at_ten") + greatest(remaining_runs, lit(0.0))
    )


def evaluate(scored_df: DataFrame, model_path: str) -> dict:
    """Report RMSE for the model and for a baseline that always predicts the training mean."""
    spark = scored_df.sparkSession
    actual = col("final_total")
    predictions = (
        col("forecast"),
        lit(load_parameters(spark, model_path)["mean_total"]),
    )
    num_rows, model_rmse, baseline_rmse = scored_df.agg(
        count("*"), *(sqrt(avg((actual - pred) ** 2)) for pred in predictions)
    ).first()
    return save_evaluation(
        spark,
        model_path,
        measure="root mean squared error",
        rows=num_rows,
        model=model_rmse,
        baseline=baseline_rmse,
    )
