"""DuckDB SQL fragments shared by the reference queries."""

from scorebox import schemas


def rounded(expr: str) -> str:
    """Return SQL that rounds half up to two places via the decimal string, like Spark. DuckDB rounds in binary."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def phase_of(over: str) -> str:
    return f"CASE WHEN {over} < 6 THEN 'Powerplay' WHEN {over} < 16 THEN 'Middle Overs' ELSE 'Death Overs' END"


def overs_of(balls: str) -> str:
    return f"({balls} // 6 + {balls} % 6 / 10)"


def json_integer(document: str, path: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that extracts the value at `path` if it is a JSON integer that fits `sql_type`, else null."""
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({document}, '$.{path}') AS {sql_type}) END"


def json_object(text: str) -> str:
    """Return SQL that parses `text` as JSON if it is a well-formed object, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN json({text}) END END"


LEGAL_BALL = "coalesce(extras_wides = 0 AND extras_no_balls = 0, false)::INTEGER"
HAS_BALL_KEY = 'match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL'
EVENTS_AND_ARRIVALS = "(FROM ball_events UNION ALL FROM ball_arrivals)"

_EVENT_FIELDS = ", ".join(
    (
        f"json_extract_string(message, '$.{f.name}')"
        if f.dataType == schemas.TEXT
        else json_integer("message", f.name)
    )
    + f' AS "{f.name}"'
    for f in schemas.EVENT
)

DECODED_FEED = f"""(
SELECT *, {LEGAL_BALL} AS legal
FROM (SELECT *, {_EVENT_FIELDS}
      FROM (SELECT *, {json_object("try(decode(payload))")} AS message FROM feed_records))
)"""

DOCUMENT_INNINGS = """(
SELECT doc_id, generate_subscripts(innings, 1)::INTEGER AS innings_no, unnest(innings) AS i FROM match_docs
)"""

DOCUMENT_OVERS = f"""(
SELECT doc_id, innings_no, i.team AS team, generate_subscripts(i.overs, 1)::INTEGER AS over_no, unnest(i.overs) AS o
FROM {DOCUMENT_INNINGS}
)"""

DOCUMENT_DELIVERIES = f"""(
SELECT *,
       (row_number() OVER (PARTITION BY doc_id, innings_no ORDER BY over_no, ball))::INTEGER AS seq,
       coalesce(d.runs.total, 0)::BIGINT AS total,
       coalesce(d.runs.batter, 0)::BIGINT AS off_bat,
       (coalesce(d.extras.wides, 0) = 0 AND coalesce(d.extras.noballs, 0) = 0)::INTEGER AS legal,
       coalesce(len(d.wickets), 0) AS entries,
       coalesce(len([w FOR w IN d.wickets IF w.kind IS DISTINCT FROM 'retired hurt']), 0) AS lost,
       coalesce(len([w FOR w IN d.wickets IF w.kind IN
                     ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')]), 0) AS taken
FROM (SELECT doc_id, innings_no, team, over_no, o."over" AS "over",
             generate_subscripts(o.deliveries, 1)::INTEGER AS ball, unnest(o.deliveries) AS d
      FROM {DOCUMENT_OVERS})
)"""

_FINGERPRINT_COLUMNS = 'inning, "over", ball, batsman, bowler, non_striker, runs_total'

# CTEs: `official` holds the balls from match documents, and `links` maps feed innings to those documents.
FIXTURE_LINKS = f"""
official AS MATERIALIZED (
    SELECT DISTINCT doc_id, team AS inning, "over", ball, d.batter AS batsman, d.bowler AS bowler,
           d.non_striker AS non_striker, d.runs.total AS runs_total
    FROM {DOCUMENT_DELIVERIES}
), links AS MATERIALIZED (
    SELECT match_id, inning, doc_id, count(*) AS shared_balls, min(fed) AS fed_balls, min(listed) AS document_balls
    FROM (SELECT *, count(*) OVER (PARTITION BY match_id, inning) AS fed
          FROM (SELECT DISTINCT match_id, {_FINGERPRINT_COLUMNS} FROM ball_events WHERE match_id <> '') WHERE COLUMNS(*) IS NOT NULL)
    JOIN (SELECT *, count(*) OVER (PARTITION BY doc_id, inning) AS listed FROM official WHERE COLUMNS(*) IS NOT NULL)
    USING ({_FINGERPRINT_COLUMNS})
    GROUP BY 1, 2, 3 HAVING shared_balls >= 6 AND 2 * shared_balls >= least(fed_balls, document_balls)
)"""


def team_score_of(events: str) -> str:
    return f"""(
SELECT *, {overs_of("total_balls")} AS overs, {rounded("total_runs / total_balls * 6")} AS run_rate
FROM (SELECT match_id, inning, sum(runs_total)::BIGINT AS total_runs, sum({LEGAL_BALL})::BIGINT AS total_balls
      FROM {events} GROUP BY 1, 2 HAVING total_balls > 0)
)"""


def live_batsmen_of(events: str) -> str:
    return f"""(
SELECT match_id, inning, batsman, sum(runs_batter)::BIGINT AS runs_scored, count(*) AS balls_faced,
       {rounded("sum(runs_batter) / count(*) * 100")} AS strike_rate
FROM {events} GROUP BY 1, 2, 3
)"""


def live_bowlers_of(events: str) -> str:
    return f"""(
SELECT *, {overs_of("balls_bowled")} AS overs_bowled, {rounded("runs_conceded / balls_bowled * 6")} AS economy_rate
FROM (SELECT match_id, inning, bowler, sum(runs_total)::BIGINT AS runs_conceded,
             sum({LEGAL_BALL})::BIGINT AS balls_bowled
      FROM {events} GROUP BY 1, 2, 3 HAVING balls_bowled > 0)
)"""


def live_rows_of(events: str) -> str:
    return f"""
SELECT 'team' AS output, match_id, inning, NULL::VARCHAR AS player, total_runs AS runs, total_balls AS balls, overs,
       run_rate AS rate
FROM {team_score_of(events)}
UNION ALL
SELECT 'batsman', match_id, inning, batsman, runs_scored, balls_faced, NULL, strike_rate FROM {live_batsmen_of(events)}
UNION ALL
SELECT 'bowler', * FROM {live_bowlers_of(events)}
"""


def silver_of(events: str) -> str:
    return f"""(
SELECT nullif(match_id, '') AS match_id, inning, nullif(team, '') AS batting_team, "over", ball, event_time,
       batsman AS striker, bowler, non_striker, coalesce(runs_total, 0) AS total_runs,
       coalesce(runs_batter, 0) AS batter_runs, {LEGAL_BALL} AS is_legal_delivery, 0 AS is_wicket,
       {phase_of('"over"')} AS match_phase
FROM {events}
)"""


def player_stats_of(events: str) -> str:
    return f"""(
SELECT striker AS player_name, match_id, sum(batter_runs)::BIGINT AS total_runs, count(*) AS balls_faced,
       {rounded("sum(batter_runs) / count(*) * 100")} AS strike_rate
FROM {silver_of(events)} WHERE striker IS NOT NULL GROUP BY 1, 2
)"""


def bowler_stats_of(events: str) -> str:
    return f"""(
SELECT *, {overs_of("legal_balls_bowled")} AS overs_bowled,
       {rounded("runs_conceded / legal_balls_bowled * 6")} AS economy_rate
FROM (SELECT bowler AS player_name, match_id, sum(total_runs)::BIGINT AS runs_conceded,
             sum(is_legal_delivery)::BIGINT AS legal_balls_bowled
      FROM {silver_of(events)} GROUP BY 1, 2 HAVING sum(is_legal_delivery) > 0)
)"""


def phase_summary_of(events: str) -> str:
    return f"""(
SELECT *, {rounded("phase_runs / nullif(phase_legal_balls, 0) * 6")} AS phase_run_rate
FROM (SELECT match_id, batting_team, match_phase, sum(total_runs)::BIGINT AS phase_runs,
             sum(is_legal_delivery)::BIGINT AS phase_legal_balls, 0::BIGINT AS phase_wickets_lost
      FROM {silver_of(events)} GROUP BY 1, 2, 3)
)"""


def performances_of(events: str) -> str:
    return f"""(
SELECT 'Batting' AS metric_type, player_name, match_id, strike_rate AS rate FROM {player_stats_of(events)}
UNION ALL
SELECT 'Bowling', player_name, match_id, economy_rate FROM {bowler_stats_of(events)} WHERE overs_bowled >= 1
)"""


def z_scores_of(events: str) -> str:
    return f"""(
SELECT metric_type, player_name, match_id, rate, {rounded("(rate - mean) / deviation")} AS z
FROM {performances_of(events)}
JOIN (SELECT metric_type, avg(rate) AS mean, CASE WHEN max(rate) > min(rate) THEN stddev_samp(rate) END AS deviation
      FROM {performances_of(events)} GROUP BY 1) USING (metric_type)
)"""


def top_batsmen_of(events: str) -> str:
    return f"""(
SELECT * FROM {player_stats_of(events)} WHERE balls_faced >= 10
QUALIFY rank() OVER (PARTITION BY match_id ORDER BY strike_rate DESC) <= 5
)"""


def top_bowlers_of(events: str) -> str:
    return f"""(
SELECT * FROM {bowler_stats_of(events)} WHERE overs_bowled >= 2
QUALIFY rank() OVER (PARTITION BY match_id ORDER BY economy_rate) <= 5
)"""


def gold_rows_of(events: str) -> str:
    return f"""
SELECT 'player_stats' AS gold_table, match_id, player_name AS name, NULL::VARCHAR AS match_phase, total_runs AS runs,
       balls_faced AS balls, NULL::DOUBLE AS overs, NULL::BIGINT AS wickets, strike_rate AS rate
FROM {player_stats_of(events)}
UNION ALL
SELECT 'bowler_stats', match_id, player_name, NULL, runs_conceded, legal_balls_bowled, overs_bowled, NULL, economy_rate
FROM {bowler_stats_of(events)}
UNION ALL
SELECT 'phase_summary', match_id, batting_team, match_phase, phase_runs, phase_legal_balls, NULL,
       phase_wickets_lost, phase_run_rate
FROM {phase_summary_of(events)}
"""


def dashboard_rows_of(events: str) -> str:
    return f"""
SELECT 'top_batsmen' AS artifact, match_id, player_name AS name, NULL::VARCHAR AS detail, total_runs AS runs,
       balls_faced AS balls, strike_rate AS rate, NULL::DOUBLE AS z_score
FROM {top_batsmen_of(events)}
UNION ALL
SELECT 'top_bowlers', match_id, player_name, NULL, runs_conceded, legal_balls_bowled, economy_rate, NULL
FROM {top_bowlers_of(events)}
UNION ALL
SELECT 'phase_summary', match_id, batting_team, match_phase, phase_runs, phase_legal_balls, phase_run_rate, NULL
FROM {phase_summary_of(events)}
UNION ALL
SELECT 'anomalies', NULL, player_name, metric_type, NULL, NULL, rate, z FROM {z_scores_of(events)} WHERE abs(z) >= 2
"""
