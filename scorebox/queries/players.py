"""Person and player queries aggregated across matches."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import bootstrap, neighbours, people, players
from scorebox.plans import history
from scorebox.queries import definitions as sql
from scorebox.sources import datasets
from scorebox.sources.scratch import new_scratch_path

_IDENTITIES = """(
SELECT doc_id, entry.name AS name, min(entry.person_id) AS person_id
FROM (SELECT doc_id, unnest(info.registry) AS entry FROM match_docs) WHERE entry.person_id IS NOT NULL GROUP BY 1, 2
)"""


def player_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per registered person, with name variants and a flag for shared names.

    `usual_name` is the name used in the most documents. Match officials are included.
    """
    docs = datasets.match_docs(spark, data_dir)
    files = datasets.match_files(spark, data_dir)
    return history.rebuild_people(docs, files, new_scratch_path(spark, "people")).read()


PEOPLE_SQL = f"""
WITH triples AS (
    FROM (SELECT doc_id, entry.name AS name, entry.person_id AS person_id
          FROM (SELECT doc_id, unnest(info.registry) AS entry FROM match_docs)
          UNION
          SELECT doc_id, entry.key, entry.value ->> '$'
          FROM (SELECT doc_id, json_extract({sql.json_object("body")}, '$.info.registry.people') AS people
                FROM match_files),
               json_each(people) AS entry
          WHERE json_type(people) = 'OBJECT')
    WHERE name IS NOT NULL AND person_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY person_id, name) AS uses,
           count(DISTINCT person_id) OVER (PARTITION BY name) AS bearers
    FROM triples
)
SELECT person_id, count(DISTINCT doc_id) AS documents, list_sort(list(DISTINCT name)) AS names,
       first(name ORDER BY uses DESC, name) AS usual_name, max(bearers) > 1 AS has_namesake
FROM counted GROUP BY 1
"""


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's team history (SCD Type 2) for attributing performances to the correct team.

    Returns one row per person and stint. `valid_to` is the start of the next stint, or null for the current one.
    """
    return people.build_team_history(datasets.match_docs(spark, data_dir))


TEAM_HISTORY_SQL = f"""
WITH appearances AS (
    SELECT DISTINCT person_id, day, doc_id, team
    FROM (SELECT doc_id, day, squad.team AS team, unnest(squad.names) AS name
          FROM (SELECT doc_id, list_min(info.dates) AS day, unnest(info.players) AS squad FROM match_docs))
    JOIN {_IDENTITIES} USING (doc_id, name)
    WHERE team IS NOT NULL AND day IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (moved) OVER (PARTITION BY person_id ORDER BY day, doc_id, team))::INTEGER AS stint
    FROM (SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY person_id ORDER BY day, doc_id, team) AS moved
          FROM appearances)
)
SELECT person_id, stint, team, min(day) AS valid_from, max(day) AS last_played,
       lead(min(day)) OVER (PARTITION BY person_id ORDER BY stint) AS valid_to, count(*) AS matches
FROM numbered GROUP BY person_id, stint, team
"""


def career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's career batting and bowling statistics across all name variants.

    Returns one row per person who batted, bowled or was out. Excludes tie-break innings and unregistered names.
    """
    fields = (
        "batter",
        "bowler",
        "runs.batter",
        "wickets.player_out",
        *datasets.SCORE_FIELDS,
    )
    return people.compute_career_stats(datasets.match_docs(spark, data_dir, *fields))


CAREERS_SQL = f"""
WITH regular AS (FROM {sql.DOCUMENT_DELIVERIES} WHERE innings_no <= 2),
credits (doc_id, name, scored, faced, dismissed, conceded, bowled, taken) AS (
    SELECT doc_id, d.batter, off_bat, 1, 0, 0, 0, 0 FROM regular
    UNION ALL SELECT doc_id, d.bowler, 0, 0, 0, total, legal, taken FROM regular
    UNION ALL SELECT doc_id, w.player_out, 0, 0, (w.kind IS DISTINCT FROM 'retired hurt')::INTEGER, 0, 0, 0
              FROM (SELECT doc_id, unnest(d.wickets) AS w FROM regular)
)
SELECT person_id, count(DISTINCT doc_id) AS matches, sum(scored)::BIGINT AS runs, sum(faced)::BIGINT AS balls_faced,
       sum(dismissed)::BIGINT AS outs, sum(conceded)::BIGINT AS runs_conceded, sum(bowled)::BIGINT AS legal_balls,
       sum(taken)::BIGINT AS wickets, runs / nullif(outs, 0) AS batting_average,
       100 * runs / nullif(balls_faced, 0) AS strike_rate, 6 * runs_conceded / nullif(legal_balls, 0) AS economy_rate
FROM credits JOIN {_IDENTITIES} USING (doc_id, name) GROUP BY 1
"""


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batsman's strike rate against each bowler with the batsman's baseline rate.

    Returns one row per pair with at least ten balls. The baseline excludes the bowler being compared.
    """
    return players.compute_matchups(datasets.ball_events(spark, data_dir))


MATCHUPS_SQL = """
WITH faced AS (
    SELECT *, coalesce(runs_batter, 0) AS scored, sum(coalesce(runs_batter, 0)) OVER own AS all_runs,
           count(*) OVER own AS all_balls
    FROM ball_events WINDOW own AS (PARTITION BY batsman)
)
SELECT batsman, bowler, count(*) AS balls, count(DISTINCT match_id) AS matches, sum(scored)::BIGINT AS runs,
       count(*) FILTER (scored = 0) AS dots, count(*) FILTER (scored IN (4, 6)) AS boundaries,
       100 * runs / balls AS strike_rate,
       100 * (max(all_runs) - runs) / nullif(max(all_balls) - balls, 0) AS usual_strike_rate
FROM faced WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
"""


def player_phase_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each player's strike rate and economy rate by the three match phases.

    Returns one row per role and player. The rate is null for a phase with no balls.
    """
    return players.compute_phase_splits(datasets.ball_events(spark, data_dir))


PHASE_SPLITS_SQL = f"""
WITH shares AS (
    SELECT 'Batting' AS role, batsman AS player, {sql.phase_of('"over"')} AS phase,
           100 * coalesce(runs_batter, 0)::BIGINT AS scaled, 1 AS balls
    FROM ball_events
    UNION ALL
    SELECT 'Bowling', bowler, {sql.phase_of('"over"')}, 6 * coalesce(runs_total, 0)::BIGINT, {sql.LEGAL_BALL}
    FROM ball_events
)
SELECT role, player,
       sum(if(phase = 'Powerplay', balls, 0))::BIGINT AS powerplay_balls,
       sum(if(phase = 'Middle Overs', balls, 0))::BIGINT AS middle_balls,
       sum(if(phase = 'Death Overs', balls, 0))::BIGINT AS death_balls,
       sum(scaled) FILTER (phase = 'Powerplay') / nullif(powerplay_balls, 0) AS powerplay_rate,
       sum(scaled) FILTER (phase = 'Middle Overs') / nullif(middle_balls, 0) AS middle_rate,
       sum(scaled) FILTER (phase = 'Death Overs') / nullif(death_balls, 0) AS death_rate
FROM shares WHERE player IS NOT NULL GROUP BY 1, 2
"""


def similar_batsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batsman's five nearest neighbours by scoring profile, using exact search.

    Returns one row per batsman and neighbour. Only batsmen with at least sixty balls qualify.
    """
    return neighbours.find_nearest_peers(
        players.build_scoring_profiles(datasets.ball_events(spark, data_dir))
    )


def strike_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each career strike rate by resampling the batsman's matches.

    Returns one row per batsman with at least five matches. Results are deterministic.
    """
    return bootstrap.strike_rate_intervals(datasets.ball_events(spark, data_dir))
