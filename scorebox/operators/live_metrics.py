"""Live metrics per innings, batsman and bowler, for streaming or batch events.

All three derive from `aggregate_totals`, which produces sums in a common schema, so a stream serving all of
them decodes its records once and keeps a single aggregation state. Events are not deduplicated, so duplicates
are counted again. If all runs in a group are null, their sum is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from scorebox.functions.columns import explode_variants, or_zero, all_not_null
from scorebox.functions.cricket import (
    STRIKE_RATE_BALLS,
    legal_delivery_flag,
    overs_notation,
    published_rate,
    rate,
)
from scorebox.schemas import INNINGS_KEY


def aggregate_totals(events: DataFrame, *score_types: str) -> DataFrame:
    """Sum runs and balls for the given score types (all three by default), dropping groups with no balls."""
    contributions = {
        "team": {
            "player": lit(None).cast("string"),
            "runs": "runs_total",
            "balls": legal_delivery_flag(),
        },
        "batsman": {"player": "batsman", "runs": "runs_batter", "balls": lit(1)},
        "bowler": {
            "player": "bowler",
            "runs": "runs_total",
            "balls": legal_delivery_flag(),
        },
    }
    return (
        events.select(
            *INNINGS_KEY,
            explode_variants(
                *(
                    {"score": lit(name), **contributions[name]}
                    for name in score_types or contributions
                )
            ),
        )
        .groupBy(*INNINGS_KEY, "score", "player")
        .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
        .where(col("balls") > 0)
    )


def team_score(tallies: DataFrame) -> DataFrame:
    """Return runs, legal balls, overs and run rate per innings."""
    return tallies.where(col("score") == "team").select(
        *INNINGS_KEY,
        col("runs").alias("total_runs"),
        col("balls").alias("total_balls"),
        overs_notation("balls").alias("overs"),
        published_rate("runs", "balls").alias("run_rate"),
    )


def batsman_stats(tallies: DataFrame) -> DataFrame:
    """Return runs, deliveries faced (including wides) and strike rate per batsman and innings."""
    return tallies.where(col("score") == "batsman").select(
        *INNINGS_KEY,
        col("player").alias("batsman"),
        col("runs").alias("runs_scored"),
        col("balls").alias("balls_faced"),
        published_rate("runs", "balls", STRIKE_RATE_BALLS).alias("strike_rate"),
    )


def bowler_stats(tallies: DataFrame) -> DataFrame:
    """Return runs conceded (including extras), overs and economy per bowler and innings."""
    return tallies.where(col("score") == "bowler").select(
        *INNINGS_KEY,
        col("player").alias("bowler"),
        col("runs").alias("runs_conceded"),
        col("balls").alias("balls_bowled"),
        overs_notation("balls").alias("overs_bowled"),
        published_rate("runs", "balls").alias("economy_rate"),
    )


SCORE_BUILDERS = {"team": team_score, "batsman": batsman_stats, "bowler": bowler_stats}


def compute_windowed_run_rate(
    events: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Compute the run rate per innings over sliding event-time windows."""
    window_totals = (
        events.where(all_not_null(*INNINGS_KEY))
        .groupBy(*INNINGS_KEY, window("event_time", window_duration, slide_duration))
        .agg(
            count("*").alias("events"),
            F.sum(or_zero("runs_total")).alias("runs"),
            F.sum(legal_delivery_flag()).alias("legal_balls"),
        )
    )
    return window_totals.select(
        *INNINGS_KEY,
        col("window.start").alias("window_start"),
        "events",
        "runs",
        "legal_balls",
        rate("runs", "legal_balls").alias("run_rate"),
    )
