"""Machine learning queries. Each query fits and saves a model, then reloads it for scoring."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.models import (
    batting_styles,
    boundary_chance,
    innings_total,
    par_scores,
    passages,
    performance_shape,
    win_probability,
)
from scorebox.operators import players
from scorebox.sources import datasets
from scorebox.sources.scratch import materialize, new_scratch_path


def _read_score_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.match_docs(spark, data_dir, "runs.total", "wickets.kind")


def multivariate_anomaly_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Model the joint distribution of batting features and flag multivariate outliers.

    Returns one row per batsman and match with at least ten balls, whether or not it is anomalous.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    features = materialize(
        performance_shape.build_features(datasets.ball_events(spark, data_dir))
    )
    performance_shape.fit(features, model_path)
    return performance_shape.score(features, model_path)


def batting_style_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster batsmen into four batting styles for comparison with similar players.

    Returns one row per batsman with at least sixty balls, including the distance to their cluster centroid.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    profiles = materialize(
        players.build_scoring_profiles(datasets.ball_events(spark, data_dir))
    )
    batting_styles.fit(profiles, model_path)
    return batting_styles.assign_styles(profiles, model_path)


def win_probability_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a win probability model on historical chases and score later chases at the start of each over.

    Returns one row per over of each twenty-over chase from 2025 onward. Training uses only earlier matches.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    states = materialize(
        win_probability.chase_states(_read_score_docs(spark, data_dir))
    )
    win_probability.fit(states, model_path)
    scored = win_probability.score(states, model_path)
    win_probability.evaluate(scored, model_path)
    return scored


def chase_turning_points(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Find the most decisive over of each recent chase, for highlights and match reports.

    Returns one row per chase scored by the win probability model, with the probability before and after that over.
    """
    return win_probability.find_turning_points(
        win_probability_model(spark, data_dir, model_path)
    )


def rain_par_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit a par score model on balls and wickets, and determine who would win later chases if rain ended play.

    Returns one row per completed over, starting at the fifth, of each twenty-over chase from 2025 onward,
    including rained-off chases.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    docs = datasets.repartitioned_match_docs(spark, data_dir, *datasets.SCORE_FIELDS)
    par_scores.fit(docs, model_path)
    scored = materialize(
        par_scores.score(par_scores.end_of_over_states(docs), model_path)
    )
    par_scores.evaluate(scored, model_path)
    return scored


def innings_total_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a model to predict first-innings totals from the first ten overs, and score later matches.

    Returns one row per twenty-over match from 2025 onward. Training uses only earlier matches.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    states = materialize(
        innings_total.halfway_states(_read_score_docs(spark, data_dir))
    )
    innings_total.fit(states, model_path)
    scored = innings_total.score(states, model_path)
    innings_total.evaluate(scored, model_path)
    return scored


def boundary_chance_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a boundary probability model on batsman, bowler and phase, and score later matchups.

    Returns one row per batsman, bowler and phase from 2025 onward. Training uses only earlier deliveries.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    matchups = materialize(
        boundary_chance.aggregate_matchups(datasets.ball_events(spark, data_dir))
    )
    boundary_chance.fit(matchups, model_path)
    scored = boundary_chance.score(matchups, model_path)
    boundary_chance.evaluate(scored, model_path)
    return scored


def unusual_passage_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Model ball outcome sequences by match situation and rank passages of play by anomaly score.

    Returns one row per two-over passage, with its balls encoded as symbols and its most anomalous outcome.
    """
    model_path = model_path or new_scratch_path(spark, "model")
    overs = materialize(
        passages.encode_overs(
            datasets.repartitioned_match_docs(spark, data_dir, *datasets.SCORE_FIELDS)
        )
    )
    passages.fit(overs, model_path)
    scored = materialize(passages.score_overs(overs, model_path))
    passages.evaluate(scored, model_path)
    return passages.rank_anomalous_passages(scored)
