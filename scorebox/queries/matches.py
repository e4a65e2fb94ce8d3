"""Match-level queries: scorecards, partnerships, phases and innings progression."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import archive, innings, scorecards
from scorebox.queries import definitions as sql
from scorebox.queries.definitions import DOCUMENT_DELIVERIES
from scorebox.sources import datasets
from scorebox.sources.datasets import SCORE_FIELDS


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's scores and winning margin, and flag recorded winners that conflict with the scores.

    Returns one row per document. `decided_by` indicates whether `margin` is in runs or wickets.
    """
    return scorecards.compute_match_results(
        datasets.repartitioned_match_docs(spark, data_dir, "runs.total", "wickets.kind")
    )


RESULTS_SQL = f"""
WITH scores AS (
    SELECT doc_id, innings_no, sum(total) AS runs, sum(lost) AS lost FROM {DOCUMENT_DELIVERIES} GROUP BY ALL
)
SELECT m.doc_id, list_min(info.dates) AS day,
       innings[1].team AS first_team,
       coalesce(a.runs, 0)::BIGINT AS first_runs, coalesce(a.lost, 0)::BIGINT AS first_wickets,
       innings[2].team AS second_team,
       coalesce(b.runs, 0)::BIGINT AS second_runs, coalesce(b.lost, 0)::BIGINT AS second_wickets,
       info.outcome.winner AS winner,
       CASE WHEN winner IS NULL THEN info.outcome.result
            WHEN winner = first_team AND first_runs > second_runs THEN 'runs'
            WHEN winner = second_team AND first_runs < second_runs THEN 'wickets'
            WHEN winner IN (first_team, second_team) AND first_runs = second_runs THEN 'tie-break'
            ELSE 'unexplained' END AS decided_by,
       CASE WHEN winner = first_team AND first_runs > second_runs THEN first_runs - second_runs
            WHEN winner = second_team AND first_runs < second_runs THEN 10 - second_wickets END AS margin
FROM match_docs AS m
LEFT JOIN (FROM scores WHERE innings_no = 1) AS a ON a.doc_id = m.doc_id
LEFT JOIN (FROM scores WHERE innings_no = 2) AS b ON b.doc_id = m.doc_id
"""


def phase_summary_with_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phase summary from match documents, including the wicket data missing from the feed.

    Returns one row per document, batting team and phase. Retired hurt does not count as a wicket.
    """
    return archive.phase_summary(datasets.match_docs(spark, data_dir, *SCORE_FIELDS))


PHASES_WITH_WICKETS_SQL = f"""
SELECT doc_id, team AS batting_team, {sql.phase_of('"over"')} AS match_phase, sum(total)::BIGINT AS phase_runs,
       sum(legal)::BIGINT AS phase_legal_balls, sum(lost)::BIGINT AS phase_wickets_lost,
       {sql.rounded("sum(total) / nullif(sum(legal), 0) * 6")} AS phase_run_rate
FROM {DOCUMENT_DELIVERIES} GROUP BY 1, 2, 3
"""


def declared_powerplay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring within each document's declared powerplays rather than the fixed first six overs.

    Returns one row per declared powerplay. A ball in two overlapping powerplays is counted in both.
    """
    return archive.declared_powerplays(
        datasets.repartitioned_match_docs(spark, data_dir, *SCORE_FIELDS)
    )


POWERPLAYS_SQL = f"""
WITH declared AS (
    SELECT doc_id, innings_no, generate_subscripts(i.powerplays, 1)::INTEGER AS powerplay_no,
           unnest(i.powerplays) AS play
    FROM {sql.DOCUMENT_INNINGS}
), marked AS (
    SELECT *, 10 * "over"::BIGINT + 1 - legal
              + sum(legal) OVER (PARTITION BY doc_id, innings_no, over_no ORDER BY ball) AS mark
    FROM {DOCUMENT_DELIVERIES}
)
SELECT p.doc_id, p.innings_no, powerplay_no, play.type AS type, coalesce(sum(total), 0)::BIGINT AS runs,
       coalesce(sum(legal), 0)::BIGINT AS legal_balls, coalesce(sum(lost), 0)::BIGINT AS wickets,
       6 * sum(total) / nullif(sum(legal), 0) AS run_rate
FROM declared AS p LEFT JOIN marked AS m
  ON p.doc_id = m.doc_id AND p.innings_no = m.innings_no
 AND mark BETWEEN round(play."from" * 10) AND round(play."to" * 10)
GROUP BY 1, 2, 3, 4
"""


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batting scorecard for each innings: position, runs, balls, boundaries and dismissal type.

    Returns one row per innings and player who batted, including those who did not face a ball.
    """
    fields = (
        "batter",
        "non_striker",
        "runs.batter",
        "runs.total",
        "wickets.player_out",
        "wickets.kind",
    )
    return scorecards.build_batting_cards(
        datasets.repartitioned_match_docs(spark, data_dir, *fields)
    )


BATTING_CARDS_SQL = f"""
WITH played AS (
    SELECT *, (sum(total) OVER (PARTITION BY doc_id, innings_no ORDER BY seq))::BIGINT AS score
    FROM {DOCUMENT_DELIVERIES}
), cards AS (
    SELECT doc_id, innings_no, player,
           (row_number() OVER (PARTITION BY doc_id, innings_no ORDER BY min(turn)))::INTEGER AS position,
           coalesce(sum(scored), 0)::BIGINT AS runs, count(scored) AS balls,
           count(*) FILTER (scored = 4) AS fours, count(*) FILTER (scored = 6) AS sixes
    FROM (SELECT doc_id, innings_no, d.batter AS player, 2 * seq AS turn, off_bat AS scored FROM played
          UNION ALL SELECT doc_id, innings_no, d.non_striker, 2 * seq + 1, NULL FROM played)
    WHERE player IS NOT NULL GROUP BY doc_id, innings_no, player
), falls AS (
    SELECT doc_id, innings_no, w.player_out AS player, w.kind AS kind, score
    FROM (SELECT *, generate_subscripts(d.wickets, 1) AS entry, unnest(d.wickets) AS w FROM played)
    QUALIFY row_number() OVER (PARTITION BY doc_id, innings_no, w.player_out ORDER BY seq DESC, entry DESC) = 1
)
SELECT cards.*, CASE WHEN score IS NULL THEN 'not out' ELSE kind END AS how_out, score AS team_score_at_fall
FROM cards LEFT JOIN falls USING (doc_id, innings_no, player)
"""


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bowling scorecard for each innings: balls, runs, wickets, maidens and spells.

    Returns one row per innings and bowler. Run-outs and retirements are not credited to the bowler.
    """
    return scorecards.build_bowling_cards(
        datasets.repartitioned_match_docs(spark, data_dir, "bowler", *SCORE_FIELDS)
    )


BOWLING_CARDS_SQL = f"""
WITH overs AS (
    SELECT doc_id, innings_no, d.bowler AS bowler, sum(legal) AS balls, sum(total) AS conceded, sum(taken) AS taken,
           over_no - lag(over_no) OVER (PARTITION BY doc_id, innings_no, d.bowler ORDER BY over_no) AS wait
    FROM {DOCUMENT_DELIVERIES} WHERE d.bowler IS NOT NULL GROUP BY doc_id, innings_no, d.bowler, over_no
)
SELECT doc_id, innings_no, bowler, sum(balls)::BIGINT AS legal_balls, sum(conceded)::BIGINT AS runs,
       sum(taken)::BIGINT AS wickets,
       count(*) FILTER (conceded = 0 AND balls >= coalesce(info.balls_per_over, 6)) AS maidens,
       1 + count(*) FILTER (wait > 2) AS spells
FROM overs JOIN match_docs USING (doc_id) GROUP BY 1, 2, 3
"""


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each innings into batting partnerships, with each partner's share of the runs.

    Returns one row per partnership. Any dismissal or retirement ends a partnership, and partnership runs sum to
    the innings total.
    """
    fields = ("batter", "non_striker", "runs.batter", "runs.total", "wickets.kind")
    return scorecards.compute_partnerships(
        datasets.repartitioned_match_docs(spark, data_dir, *fields)
    )


PARTNERSHIPS_SQL = f"""
WITH pieces AS (
    SELECT *, (1 + count(*) FILTER (entries > 0) OVER (
        PARTITION BY doc_id, innings_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))::INTEGER AS stand
    FROM {DOCUMENT_DELIVERIES}
), paired AS (
    SELECT *, min(least(d.batter, d.non_striker)) OVER piece AS player_a,
           max(greatest(d.batter, d.non_striker)) OVER piece AS player_b
    FROM pieces WINDOW piece AS (PARTITION BY doc_id, innings_no, stand)
)
SELECT doc_id, innings_no, stand, player_a, player_b, sum(total)::BIGINT AS runs, count(*) AS balls,
       sum(if(d.batter = player_a, off_bat, 0))::BIGINT AS runs_a,
       sum(if(d.batter = player_b, off_bat, 0))::BIGINT AS runs_b, sum(entries) = 0 AS unbroken
FROM paired GROUP BY 1, 2, 3, 4, 5
"""


def innings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative score, run rate and five-over rolling run rate for each over of an innings.

    Returns one row per match, innings and over in bronze. Missing overs do not extend the rolling window.
    """
    return innings.compute_progression(datasets.ball_events(spark, data_dir))


PROGRESSION_SQL = f"""
SELECT *, (sum(runs) OVER so_far)::BIGINT AS total_runs, (sum(legal_balls) OVER so_far)::BIGINT AS total_balls,
       6 * sum(runs) OVER so_far / nullif(sum(legal_balls) OVER so_far, 0) AS run_rate,
       6 * sum(runs) OVER recent / nullif(sum(legal_balls) OVER recent, 0) AS recent_rate
FROM (SELECT match_id, inning, "over", sum(coalesce(runs_total, 0))::BIGINT AS runs,
             sum({sql.LEGAL_BALL})::BIGINT AS legal_balls
      FROM ball_events WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL GROUP BY 1, 2, 3)
WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over"),
       recent AS (PARTITION BY match_id, inning ORDER BY "over"::BIGINT RANGE 4 PRECEDING)
"""


def dot_ball_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of six or more consecutive deliveries without a run.

    Returns one row per streak, using the latest version of each ball. Streaks continue across overs and missing balls.
    """
    return innings.find_dot_streaks(datasets.ball_events(spark, data_dir))


DOT_STREAKS_SQL = f"""
WITH kept AS (
    FROM ball_events WHERE {sql.HAS_BALL_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY match_id, inning, "over", ball ORDER BY event_time DESC, runs_total DESC NULLS LAST) = 1
), dots AS (
    SELECT *, n - row_number() OVER (PARTITION BY match_id, inning ORDER BY n) AS streak
    FROM (SELECT *, row_number() OVER (PARTITION BY match_id, inning ORDER BY "over", ball) AS n FROM kept)
    WHERE runs_total = 0
)
SELECT match_id, inning, arg_min("over", n) AS start_over, arg_min(ball, n) AS start_ball,
       arg_max("over", n) AS end_over, arg_max(ball, n) AS end_ball, count(*) AS dots
FROM dots GROUP BY match_id, inning, streak HAVING count(*) >= 6
"""
