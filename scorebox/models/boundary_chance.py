"""Boundary probability for a given batsman, bowler and match phase.

The log odds are the phase's log odds plus an effect for each player. An effect compares a player's
observed boundaries with those expected in the same phases, shrunk towards zero. Effects are estimated
independently, so unseen matchups need no special handling, and unseen players have zero effect.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    when,
)

from scorebox.functions.columns import explode_variants, all_not_null, to_utc_date
from scorebox.functions.cricket import BOUNDARY_RUNS, has_modelled_runs, match_phase
from scorebox.functions.joins import lookup
from scorebox.functions.statistics import logistic
from scorebox.models.store import (
    HELD_OUT_FROM,
    load_parameters,
    save_evaluation,
    save_parameters,
)
from scorebox.sources.tables import Table

# Pseudo-counts of deliveries at the overall rate. Bowlers vary less than batsmen, so get a stronger prior.
PRIOR_BALLS = {"batsman": 60, "bowler": 240}

_PHASE_PRIOR_BALLS = 60
_MAX_LOG_ODDS = 20.0


def aggregate_matchups(
    events: DataFrame, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Count balls and boundaries per batsman, bowler, phase and `held_out` (on or after `held_out_from`)."""
    return (
        events.where(all_not_null("batsman", "bowler") & has_modelled_runs())
        .withColumns(
            {
                "match_phase": match_phase(),
                "held_out": to_utc_date("event_time") >= held_out_from,
            }
        )
        .groupBy("batsman", "bowler", "match_phase", "held_out")
        .agg(
            count("*").alias("balls"),
            count_if(col("runs_batter").isin(*BOUNDARY_RUNS)).alias("boundaries"),
        )
    )


def _effects_table(spark: SparkSession, model_path: str) -> Table:
    return Table(
        spark, f"{model_path}/effects", "role string, player string, effect double"
    )


def _phase_probability(model: dict) -> Column:
    phase_cases = (
        when(col("match_phase") == phase, probability)
        for phase, probability in model["phases"].items()
    )
    return coalesce(*phase_cases, lit(model["overall"]))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def fit(matchups: DataFrame, model_path: str) -> None:
    """Fit and save per-phase probabilities and a table of player effects, excluding held-out matchups."""
    spark = matchups.sparkSession
    train_df = matchups.where(~col("held_out"))
    by_phase = train_df.groupBy("match_phase")
    phase_totals = by_phase.agg(
        F.sum("boundaries").alias("hits"), F.sum("balls").alias("balls")
    ).collect()
    overall_rate = (sum(row.hits for row in phase_totals) + 0.5) / (
        sum(row.balls for row in phase_totals) + 1
    )
    model = {
        "overall": overall_rate,
        "phases": {
            phase: (boundaries + _PHASE_PRIOR_BALLS * overall_rate)
            / (balls + _PHASE_PRIOR_BALLS)
            for phase, boundaries, balls in phase_totals
        },
    }
    roles = explode_variants(
        *(
            {"role": lit(role), "player": role, "prior": lit(n)}
            for role, n in PRIOR_BALLS.items()
        )
    )

    def smoothed_log_odds(boundaries: Column) -> Column:
        return _log_odds(
            (F.sum(boundaries) + col("prior") * overall_rate)
            / (F.sum("balls") + col("prior"))
        )

    effect = smoothed_log_odds(col("boundaries")) - smoothed_log_odds(
        col("balls") * _phase_probability(model)
    )
    effects = (
        train_df.select("*", roles)
        .groupBy("role", "player", "prior")
        .agg(effect.alias("effect"))
    )
    _effects_table(spark, model_path).create(effects)
    save_parameters(spark, model_path, **model)


def score(matchups: DataFrame, model_path: str) -> DataFrame:
    """Predict `probability` for held-out matchups with the saved model. Effects are joined, never collected."""
    spark = matchups.sparkSession
    effects = _effects_table(spark, model_path).read()
    phase_log_odds = _log_odds(_phase_probability(load_parameters(spark, model_path)))
    held_out_df = matchups.where("held_out").withColumn("log_odds", phase_log_odds)
    for role in PRIOR_BALLS:
        role_effects = effects.where(col("role") == role).select(
            col("player").alias(role), "effect"
        )
        held_out_df = lookup(held_out_df, role_effects, [role], "left")
        held_out_df = held_out_df.withColumn(
            "log_odds", col("log_odds") + coalesce("effect", lit(0.0))
        ).drop("effect")
    clipped_log_odds = greatest(
        least("log_odds", lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)
    )
    return held_out_df.withColumn("probability", logistic(clipped_log_odds)).drop(
        "held_out", "log_odds"
    )


def evaluate(scored_df: DataFrame, model_path: str) -> dict:
    """Report per-ball log loss for the model and for a baseline that always predicts the training boundary rate."""
    spark = scored_df.sparkSession
    boundaries = col("boundaries")
    balls = col("balls")

    def log_loss(probability: Column) -> Column:
        return -F.sum(
            boundaries * log(probability) + (balls - boundaries) * log(1 - probability)
        ) / F.sum(balls)

    overall_rate = lit(load_parameters(spark, model_path)["overall"])
    num_balls, model_loss, baseline_loss = scored_df.agg(
        F.sum(balls), log_loss(col("probability")), log_loss(overall_rate)
    ).first()
    return save_evaluation(
        spark,
        model_path,
        measure="log loss",
        rows=num_balls or 0,
        model=model_loss,
        baseline=baseline_loss,
    )
