"""Player statistics from bronze events, keyed by name: matchups, phase splits and scoring profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from scorebox.functions.columns import or_zero, all_not_null
from scorebox.functions.cricket import (
    BOUNDARY_RUNS,
    DEATH_OVERS,
    MIDDLE_OVERS,
    POWERPLAY,
    STRIKE_RATE_BALLS,
    balls_per_rate,
    explode_by_role,
    has_modelled_runs,
    match_phase,
    rate,
)
from scorebox.functions.joins import lookup

MIN_MATCHUP_BALLS = 10
MIN_PROFILE_BALLS = 60

# A scoring profile is the share of a batsman's deliveries that fall into each of these run buckets.
PROFILE_BUCKETS = {
    "dots": (0,),
    "singles": (1,),
    "twos": (2, 3),
    "fours": (4, 5),
    "sixes": (6,),
}

_PHASE_PREFIXES = {"powerplay": POWERPLAY, "middle": MIDDLE_OVERS, "death": DEATH_OVERS}


def compute_matchups(
    events: DataFrame, min_balls: int = MIN_MATCHUP_BALLS
) -> DataFrame:
    """Aggregate batsman-bowler pairs with at least `min_balls`, adding the strike rate against all other bowlers."""
    deliveries = events.where(all_not_null("batsman")).withColumn(
        "scored", or_zero("runs_batter")
    )
    pairs = (
        deliveries.where(all_not_null("bowler"))
        .groupBy("batsman", "bowler")
        .agg(
            count("*").alias("balls"),
            count_distinct("match_id").alias("matches"),
            F.sum("scored").alias("runs"),
            count_if(col("scored") == 0).alias("dots"),
            count_if(col("scored").isin(*BOUNDARY_RUNS)).alias("boundaries"),
        )
        .where(col("balls") >= min_balls)
    )
    career_totals = deliveries.groupBy("batsman").agg(
        count("*").alias("all_balls"), F.sum("scored").alias("all_runs")
    )
    other_runs = col("all_runs") - col("runs")
    other_balls = col("all_balls") - col("balls")
    return lookup(pairs, career_totals, ["batsman"]).select(
        *pairs.columns,
        rate("runs", "balls", STRIKE_RATE_BALLS).alias("strike_rate"),
        rate(other_runs, other_balls, STRIKE_RATE_BALLS).alias("usual_strike_rate"),
    )


def compute_phase_splits(events: DataFrame) -> DataFrame:
    """Return the ball count and rate in each of the three match phases, one row per player and role."""
    player_events = events.select(
        match_phase().alias("phase"), explode_by_role()
    ).where(all_not_null("player"))
    ball_cols, rate_cols = [], []
    for prefix, phase in _PHASE_PREFIXES.items():
        phase_runs, phase_balls = (
            F.sum(when(col("phase") == phase, col(name))) for name in ("runs", "balls")
        )
        ball_cols.append(or_zero(phase_balls).alias(f"{prefix}_balls"))
        rate_cols.append(
            rate(phase_runs, phase_balls, balls_per_rate("role")).alias(
                f"{prefix}_rate"
            )
        )
    return player_events.groupBy("role", "player").agg(*ball_cols, *rate_cols)


def aggregate_batting_by_match(events: DataFrame) -> DataFrame:
    """Aggregate runs, balls, dots, boundaries and first event time per batsman and match, skipping null keys."""
    runs = or_zero("runs_batter")
    return (
        events.where(all_not_null("batsman", "match_id"))
        .groupBy("batsman", "match_id")
        .agg(
            F.sum(runs).alias("runs"),
            count("*").alias("balls"),
            count_if(runs == 0).alias("dots"),
            count_if(runs.isin(*BOUNDARY_RUNS)).alias("boundaries"),
            F.min("event_time").alias("started_at"),
        )
    )


def build_scoring_profiles(
    events: DataFrame, min_balls: int = MIN_PROFILE_BALLS
) -> DataFrame:
    """Return `batsman, balls` and the five `PROFILE_BUCKETS` shares for batsmen who faced at least `min_balls`."""
    balls = count("*")
    shares = [
        (count_if(col("runs_batter").isin(*runs)) / balls).alias(name)
        for name, runs in PROFILE_BUCKETS.items()
    ]
    deliveries = events.where(all_not_null("batsman") & has_modelled_runs())
    return (
        deliveries.groupBy("batsman")
        .agg(balls.alias("balls"), *shares)
        .where(col("balls") >= min_balls)
    )
