"""Season, competition and venue queries over match documents."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import competitions
from scorebox.queries.definitions import DOCUMENT_DELIVERIES
from scorebox.sources import datasets


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competition's season standings with points and net run rate.

    Returns one row per competition, season and team. A win is worth two points and an undecided match one.
    """
    return competitions.compute_standings(
        datasets.match_docs(spark, data_dir, *datasets.RATE_FIELDS)
    )


STANDINGS_SQL = f"""
WITH games AS (
    SELECT doc_id, info.event.name AS competition, info.season AS season, unnest(list_distinct(info.teams)) AS team,
           info.outcome.winner AS winner, info.outcome.result AS result
    FROM match_docs WHERE info.event.name IS NOT NULL AND info.season IS NOT NULL
), rates AS (
    SELECT competition, season, g.team,
           6 * sum(total) FILTER (b.team = g.team) / nullif(sum(legal) FILTER (b.team = g.team), 0)
           - 6 * sum(total) FILTER (b.team IS DISTINCT FROM g.team)
               / nullif(sum(legal) FILTER (b.team IS DISTINCT FROM g.team), 0) AS net_run_rate
    FROM games AS g JOIN {DOCUMENT_DELIVERIES} AS b USING (doc_id)
    WHERE innings_no <= 2 AND (winner IS NOT NULL OR result = 'tie') GROUP BY 1, 2, 3
), records AS (
    SELECT competition, season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
           count(*) FILTER (winner <> team) AS lost, count(*) FILTER (winner IS NULL) AS undecided,
           2 * won + undecided AS points
    FROM games GROUP BY 1, 2, 3
)
SELECT *, (rank() OVER (PARTITION BY competition, season ORDER BY points DESC, net_run_rate DESC NULLS LAST))::INTEGER
              AS position
FROM records LEFT JOIN rates USING (competition, season, team)
"""


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five players by runs, sixes and wickets for each competition and season.

    Returns one row per leaderboard and ranked player, including ties. Excludes tie-break innings.
    """
    fields = ("batter", "bowler", "runs.batter", "wickets.kind")
    return competitions.rank_season_leaders(
        datasets.match_docs(spark, data_dir, *fields)
    )


SEASON_LEADERS_SQL = f"""
WITH credits AS (
    SELECT info.event.name AS competition, info.season AS season, unnest(['runs', 'sixes', 'wickets']) AS board,
           unnest([d.batter, d.batter, d.bowler]) AS player, unnest([off_bat, (off_bat = 6)::BIGINT, taken]) AS amount
    FROM {DOCUMENT_DELIVERIES} JOIN match_docs USING (doc_id) WHERE innings_no <= 2
)
SELECT competition, season, board, player, sum(amount)::BIGINT AS total,
       (rank() OVER (PARTITION BY competition, season, board ORDER BY sum(amount) DESC))::INTEGER AS place
FROM credits WHERE competition IS NOT NULL AND season IS NOT NULL AND player IS NOT NULL
GROUP BY competition, season, board, player HAVING sum(amount) > 0 QUALIFY place <= 5
"""


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fielder's catches, stumpings and run-outs per season.

    Returns one row per season and fielder. Caught and bowled counts as a catch for the bowler.
    """
    return competitions.compute_fielding_stats(
        datasets.match_docs(
            spark, data_dir, "bowler", "wickets.kind", "wickets.fielders"
        )
    )


FIELDING_SQL = f"""
WITH credits AS (
    SELECT doc_id, w.kind AS kind,
           unnest(list_distinct(if(w.kind = 'caught and bowled', [bowler], [f.name FOR f IN w.fielders]))) AS fielder
    FROM (SELECT doc_id, d.bowler AS bowler, unnest(d.wickets) AS w FROM {DOCUMENT_DELIVERIES})
    WHERE w.kind IN ('caught', 'caught and bowled', 'stumped', 'run out')
)
SELECT info.season AS season, fielder, count(*) FILTER (kind LIKE 'caught%') AS catches,
       count(*) FILTER (kind = 'stumped') AS stumpings, count(*) FILTER (kind = 'run out') AS run_outs,
       max(in_match) AS best_match
FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, fielder) AS in_match FROM credits) JOIN match_docs USING (doc_id)
GROUP BY 1, 2
"""


def venue_toss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up first-innings scores, chase results and toss outcomes by format, venue and season.

    Returns one row per group of decided matches, from `level` 3 (format, venue, season) to 0 (grand total).
    """
    return competitions.build_venue_rollup(
        datasets.match_docs(spark, data_dir, "runs.total")
    )


VENUE_ROLLUP_SQL = f"""
WITH decided AS (
    SELECT info.match_type AS match_type, info.venue AS venue, info.season AS season, info.outcome.winner AS winner,
           innings[2].team AS chasers, info.toss AS toss, coalesce(runs, 0)::BIGINT AS first_total
    FROM match_docs
    LEFT JOIN (SELECT doc_id, sum(total) AS runs FROM {DOCUMENT_DELIVERIES} WHERE innings_no = 1 GROUP BY 1)
        USING (doc_id)
    WHERE info.outcome.winner IS NOT NULL AND len(innings) >= 2
)
SELECT (3 - grouping(match_type) - grouping(venue) - grouping(season))::INTEGER AS level, match_type, venue, season,
       count(*) AS matches, avg(first_total) AS mean_first_total, max(first_total) AS highest_first_total,
       count(*) FILTER (winner = chasers) AS chases_won, count(*) FILTER (winner = toss.winner) AS toss_winner_won,
       count(*) FILTER (toss.decision = 'field') AS chose_field
FROM decided GROUP BY ROLLUP (match_type, venue, season) HAVING count(*) > 0
"""
