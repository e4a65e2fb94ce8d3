"""Top-N ranking per group, and the dashboard's batting and bowling leaderboards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, rank

TOP_N = 5

# Minimums a player must reach in a match to be ranked.
QUALIFYING_BALLS_FACED = 10
QUALIFYING_OVERS = 2


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: Column, places: int = TOP_N
) -> DataFrame:
    """Return the rows ranked in the top `places` of each group, including ties, with their rank as `place`.

    Spark also applies the rank limit before the shuffle, so each task sends only its local top rows and
    even a very large group is pruned before it reaches its reducer.
    """
    ranked = rows.withColumn(
        "place", rank().over(Window.partitionBy(*group_keys).orderBy(order))
    )
    return ranked.where(col("place") <= places)


def top_batsmen(
    player_stats: DataFrame, places: int = TOP_N, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the qualifying batsmen with the highest strike rates in each match."""
    qualified = player_stats.where(col("balls_faced") >= QUALIFYING_BALLS_FACED)
    return top_n_per_group(
        qualified, ["match_id", *extra_keys], desc("strike_rate"), places
    ).drop("place")


def top_bowlers(
    bowler_stats: DataFrame, places: int = TOP_N, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the qualifying bowlers with the lowest economy rates in each match."""
    qualified = bowler_stats.where(col("overs_bowled") >= QUALIFYING_OVERS)
    return top_n_per_group(
        qualified, ["match_id", *extra_keys], asc("economy_rate"), places
    ).drop("place")


def build_dashboard_artifacts(
    gold: Mapping[str, DataFrame],
    alerts: DataFrame,
    places: int = TOP_N,
    extra_keys: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the four dashboard artifacts by name. Rankings are partitioned by `match_id` and `extra_keys`."""
    return {
        "top_batsmen": top_batsmen(gold["player_stats"], places, extra_keys),
        "top_bowlers": top_bowlers(gold["bowler_stats"], places, extra_keys),
        "phase_summary": gold["phase_summary"],
        "anomalies": alerts,
    }
