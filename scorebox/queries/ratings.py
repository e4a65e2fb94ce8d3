"""Rating queries for teams, players and match states."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import expected_runs, player_ratings, team_ratings
from scorebox.sources import datasets


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry model to wins and losses to estimate opponent-adjusted team strength.

    Returns one row per team with a decided match. A `strength` ratio of two implies 2:1 odds of winning.
    """
    return team_ratings.fit_bradley_terry(datasets.match_docs(spark, data_dir))


def team_elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly Elo rating history.

    Returns one row per team and month in which it played, with the month-end rating. The initial rating is 1500.
    """
    return team_ratings.compute_elo_history(datasets.match_docs(spark, data_dir))


def comparable_team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (pools) of the fixture graph. Ratings are only comparable within a pool.

    Returns one row per team. Each pool is labelled with the team name that sorts first.
    """
    return team_ratings.find_team_pools(datasets.match_docs(spark, data_dir))


TEAM_POOLS_SQL = """
WITH RECURSIVE sides AS (SELECT doc_id, unnest(list_distinct(info.teams)) AS team FROM match_docs),
links AS (SELECT DISTINCT a.team, b.team AS other FROM sides AS a JOIN sides AS b USING (doc_id)),
reach AS (FROM links UNION SELECT reach.team, links.other FROM reach JOIN links ON reach.other = links.team)
SELECT * FROM (SELECT team, min(other) AS pool, count(*) AS pool_size FROM reach GROUP BY 1)
JOIN (SELECT team, count(*) - 1 AS opponents FROM links GROUP BY 1) USING (team)
"""


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate batsmen and bowlers jointly, so that runs against strong bowlers carry more weight.

    Returns one row per role and player, in runs per hundred balls. Lower is better for bowlers.
    """
    return player_ratings.compute_adjusted_rates(datasets.ball_events(spark, data_dir))


def player_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by the opponents they outperform in batsman-bowler matchups.

    Returns one row per player involved in a boundary or a dot ball. Scores have a mean of 1.
    """
    return player_ratings.compute_dominance_scores(
        datasets.ball_events(spark, data_dir)
    )


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected remaining runs per state of a twenty-over innings, for par scores and rain-adjusted targets.

    Returns one row per (legal balls, wickets) state observed in a first innings.
    """
    return expected_runs.compute_expected_runs(
        datasets.repartitioned_match_docs(spark, data_dir, *datasets.SCORE_FIELDS)
    )


def player_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs added by batsmen and saved by bowlers relative to expected runs, accounting for wickets.

    Returns one row per role and player in twenty-over first innings. Positive values are good in both roles.
    """
    return expected_runs.compute_run_impact(
        datasets.repartitioned_match_docs(
            spark, data_dir, "batter", "bowler", *datasets.SCORE_FIELDS
        )
    )
