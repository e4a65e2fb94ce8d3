"""Team ratings computed from match results, and the pools of teams whose ratings are comparable."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    cosh,
    count,
    exp,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    trunc,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import (
    explode_variants,
    size_or_zero,
    alias_columns,
    or_zero,
    all_not_null,
)
from scorebox.functions.joins import lookup, union_by_name
from scorebox.functions.statistics import logistic
from scorebox.operators.components import connected_components
from scorebox.operators.fixed_point import solve_fixed_point
from scorebox.operators.networks import EDGES_PER_TASK, laid_out
from scorebox.sources.scratch import checkpoint, empty_table, materialize

STRENGTH_TOLERANCE = 5e-4
ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SCALE = 400.0

_ROUNDING_PER_GAME = 1e-14
_MONTHS_PER_CHECKPOINT = 6
# A team's game count and rating for each month since the last checkpoint.
_RATING_HISTORY_TYPE = "array<struct<month: date, games: long, rating: double>>"


def extract_game_results(docs: DataFrame) -> DataFrame:
    """Return one `month, team, opponent, score` row per team for each two-team game that was won or tied."""
    team_a = get("info.teams", 0)
    team_b = get("info.teams", 1)
    winner = col("info.outcome.winner")
    is_tie = winner.isNull() & (col("info.outcome.result") == "tie")
    score = when(winner == team_a, 1.0).when(winner == team_b, 0.0).when(is_tie, 0.5)
    return docs.where(
        (size_or_zero("info.teams") == 2) & (team_a != team_b) & score.isNotNull()
    ).select(
        trunc(documents.match_date(), "month").alias("month"),
        explode_variants(
            {"team": team_a, "opponent": team_b, "score": score},
            {"team": team_b, "opponent": team_a, "score": 1 - score},
        ),
    )


def fit_bradley_terry(docs: DataFrame) -> DataFrame:
    """Fit a Bradley-Terry model, where a team of strength s beats one of strength t with probability s / (s + t).

    As a prior, every team gets one win and one loss against a virtual opponent of strength 1. This anchors the scale
    and keeps an unbeaten team's strength finite.
    """
    matchups = materialize(
        extract_game_results(docs)
        .where(col("score") != 0.5)
        .groupBy(*alias_columns({"source": "opponent", "target": "team"}))
        .agg(count("*").alias("games"), F.sum("score").cast("long").alias("wins"))
    )
    teams = matchups.groupBy(col("target").alias("node")).agg(
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        lit(0.0).alias("value"),
    )
    # `value` is the log strength. Each update adds the observed minus the expected log odds of winning.
    prior_win_prob = logistic(col("value"))
    games = col("games") + 2
    wins = col("wins") + 1
    expected_wins = col("inflow") + 2 * prior_win_prob
    clipped_expected = least(greatest(expected_wins, lit(0.01)), games - 0.01)
    residual = greatest(
        F.abs(wins - expected_wins) - games * _ROUNDING_PER_GAME, lit(0.0)
    )
    converged = solve_fixed_point(
        teams,
        matchups.drop("wins"),
        message=col("games") * logistic(col("target_value") - col("source_value")),
        mutual=True,
        proposal=col("value")
        + log(wins / (games - wins))
        - log(clipped_expected / (games - clipped_expected)),
        # The virtual games alone change expected wins by 1 / (1 + cosh(value)) per unit of log strength.
        error=F.max(residual * (1 + cosh("value"))),
        tolerance=STRENGTH_TOLERANCE,
    )
    return converged.select(
        col("node").alias("team"), "games", "wins", exp("value").alias("strength")
    )


def _monthly_elo_aggregates(k_factor: float) -> list[Column]:
    """Build the aggregates that update a team's rating from one month's games and append it to the rating history."""
    win_prob = 1 / (
        1 + F.pow(lit(10.0), (col("target_value") - col("source_value")) / ELO_SCALE)
    )
    rating = first("source_value") + or_zero(
        F.sum(k_factor * (col("score") - col("games") * win_prob))
    )
    entry = struct(
        *alias_columns(
            {"month": F.max("month"), "games": F.sum("games"), "rating": rating}
        )
    )
    return alias_columns(
        {
            "value": rating,
            "slices": first("slices"),
            "diary": array_append(first("diary"), entry),
        }
    )


def compute_elo_history(
    docs: DataFrame, k_factor: float = ELO_STEP, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All games in a month use the start-of-month ratings, so months must run sequentially, but games within
    a month are rated in parallel. Months are batched into a single query plan, with a checkpoint after each batch.
    """
    matchups = materialize(
        extract_game_results(docs)
        .where(all_not_null("month"))
        .groupBy("month", *alias_columns({"source": "team", "target": "opponent"}))
        .agg(count("*").alias("games"), F.sum("score").alias("score"))
    )
    # Safe to collect: one row per calendar month, regardless of the number of games.
    months = sorted(row.month for row in matchups.select("month").distinct().collect())
    team = col("source").alias("node")
    monthly_aggs = _monthly_elo_aggregates(k_factor)
    teams = matchups.select(team, lit(ELO_START).alias("value")).distinct()
    with laid_out(teams, matchups, edges_per_task) as network:
        ratings = network.nodes
        history_dfs = [
            empty_table(
                ratings.sparkSession, f"node string, diary {_RATING_HISTORY_TYPE}"
            )
        ]
        for month_batch in batched(months, _MONTHS_PER_CHECKPOINT):
            ratings = ratings.withColumn("diary", array().cast(_RATING_HISTORY_TYPE))
            for month in month_batch:
                games = network.along(col("month") == month).outgoing(
                    ratings, mutual=True
                )
                ratings = games.groupBy(team).agg(*monthly_aggs)
            ratings = checkpoint(ratings)
            history_dfs.append(ratings)
    history = union_by_name(history_dfs).select(
        col("node").alias("team"), inline("diary")
    )
    return materialize(history.where(all_not_null("games")), into=docs.sparkSession)


def find_team_pools(docs: DataFrame) -> DataFrame:
    """Assign each team to a pool: its connected component in the fixture graph, labeled by the minimum team name."""
    # Pairs are generated within a fixture, which has only two teams, so the double explode stays small.
    edges = materialize(
        docs.select(documents.team_set().alias("sides"))
        .withColumn("source", explode("sides"))
        .select("source", explode("sides").alias("target"))
        .distinct()
    )
    components = materialize(connected_components(edges))
    pool_sizes = components.groupBy("component").agg(
        F.min("node").alias("pool"), count("*").alias("pool_size")
    )
    opponent_counts = edges.groupBy(col("source").alias("node")).agg(
        (count("*") - 1).alias("opponents")
    )
    return lookup(
        components.join(opponent_counts, "node"), pool_sizes, ["component"]
    ).select(col("node").alias("team"), "pool", "pool_size", "opponents")
