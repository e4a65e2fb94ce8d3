"""Multivariate anomaly detection for batting performances, using Mahalanobis distance."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, covar_samp, lit, log

from scorebox.functions.columns import sum_columns
from scorebox.models.store import load_parameters, save_parameters
from scorebox.operators.players import aggregate_batting_by_match
from scorebox.operators.ranking import QUALIFYING_BALLS_FACED

FEATURES = ("runs_per_ball", "log_balls", "dot_share", "boundary_share")
VARIANCE_FLOOR = 1e-6
# The 99th percentile of the chi-squared distribution with four degrees of freedom.
SCORE_THRESHOLD = 13.28


def build_features(events_df: DataFrame) -> DataFrame:
    """Return `player_name, match_id` and the four features of each qualified batting performance."""
    balls = col("balls")
    feature_cols = (
        col("runs") / balls,
        log(balls),
        col("dots") / balls,
        col("boundaries") / balls,
    )
    qualified_df = aggregate_batting_by_match(events_df).where(
        balls >= QUALIFYING_BALLS_FACED
    )
    return qualified_df.select("batsman", "match_id", *feature_cols).toDF(
        "player_name", "match_id", *FEATURES
    )


def fit(features_df: DataFrame, model_path: str) -> None:
    """Save the feature means and covariance, computed in one aggregation. A usable model needs at least two rows."""
    feature_count = len(FEATURES)
    pairs = list(combinations_with_replacement(range(feature_count), 2))
    sample_count, *moments = features_df.agg(
        count("*"),
        *map(avg, FEATURES),
        *(covar_samp(FEATURES[i], FEATURES[j]) for i, j in pairs)
    ).first()
    covariance = VARIANCE_FLOOR * np.eye(feature_count)
    for (i, j), value in zip(pairs, moments[feature_count:], strict=True):
        covariance[i, j] = covariance[j, i] = covariance[i, j] + (value or 0.0)
    save_parameters(
        features_df.sparkSession,
        model_path,
        members=sample_count,
        mean=moments[:feature_count],
        covariance=covariance.tolist(),
    )


def score(
    features_df: DataFrame, model_path: str, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Score each performance by squared Mahalanobis distance from the saved model's mean, and flag anomalies."""
    model = load_parameters(features_df.sparkSession, model_path)
    squared_distance = lit(None).cast("double")
    if model["members"] >= 2:
        centered_cols = [
            col(name) - mean for name, mean in zip(FEATURES, model["mean"], strict=True)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(model["covariance"])).tolist()
        squared_distance = sum_columns(
            sum_columns(w * x for w, x in zip(row, centered_cols, strict=True)) ** 2
            for row in whitening
        )
    scored_df = features_df.select(
        "player_name", "match_id", squared_distance.alias("score")
    )
    return scored_df.withColumn(
        "is_anomaly", coalesce(col("score") >= threshold, lit(False))
    )
