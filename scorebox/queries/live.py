"""Streaming queries. Each job runs until it has processed all available records in the recorded topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from scorebox import schemas
from scorebox.queries import definitions as sql
from scorebox.queries.definitions import DECODED_FEED
from scorebox.queries.medallion import BASELINES_SQL, population_baselines
from scorebox.queries.stacked import union_live_outputs
from scorebox.sources import catalog, datasets
from scorebox.sources.scratch import new_scratch_path
from scorebox.sources.topics import FolderTopic
from scorebox.streaming import boards, consumer, ingest, metrics, timeline
from scorebox.streaming.runtime import StreamJob


def _run_available_now(
    job: type[StreamJob], spark: SparkSession, data_dir: str, *settings: object
) -> DataFrame:
    root = new_scratch_path(spark, "stream")
    return job(spark, f"{root}/output", *settings).catch_up(
        datasets.feed(data_dir), f"{root}/checkpoint"
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and flag each topic record and append it to the partitioned bronze table.

    Returns one row per record. Fields with the wrong type are null, as are all fields of an unparseable payload.
    """
    return _run_available_now(ingest.BronzeIngest, spark, data_dir)


BRONZE_EVENTS_SQL = f"""
SELECT nullif(match_id, '') AS match_id, nullif(inning, '') AS inning, "over", ball, batsman, bowler, non_striker,
       runs_batter, runs_extras, runs_total, extras_wides, extras_no_balls, team, broker_time AS event_time,
       legal AS is_legal_delivery, 0 AS is_wicket
FROM {DECODED_FEED}
"""


def stream_team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running score, overs and run rate for each innings.

    Returns one row per match and innings with at least one legal ball. Late and duplicate events are included.
    """
    return _run_available_now(metrics.TeamScore, spark, data_dir)


TEAM_SCORE_SQL = f"SELECT * FROM {sql.team_score_of(DECODED_FEED)}"


def stream_batsman_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each batsman's runs, balls faced and strike rate per innings.

    Returns one row per match, innings and batsman. Unparseable records are grouped under null keys.
    """
    return _run_available_now(metrics.BatsmanStats, spark, data_dir)


BATSMAN_STATS_SQL = f"SELECT * FROM {sql.live_batsmen_of(DECODED_FEED)}"


def stream_bowler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each bowler's runs conceded, overs and economy rate per innings.

    Returns one row per match, innings and bowler with at least one legal ball.
    """
    return _run_available_now(metrics.BowlerStats, spark, data_dir)


BOWLER_STATS_SQL = f"SELECT * FROM {sql.live_bowlers_of(DECODED_FEED)}"


def stream_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full consumer on the first half of the topic, then restart it from its checkpoints for the rest.

    Returns one row per live score and per innings in bronze. The restart must not affect the results.
    """
    root = new_scratch_path(spark, "consumer")
    topic = FolderTopic(f"{root}/topic")
    offset = col("record_offset")
    records = datasets.feed(data_dir).read(spark).select(*schemas.RECORD.names)
    mid_offset = records.agg(avg(offset).cast("long")).first()[0]
    for offset_filter in (offset <= mid_offset, offset > mid_offset):
        topic.append(records.where(offset_filter))
        tables = consumer.run_consumer(
            spark, topic, f"{root}/output", f"{root}/checkpoints", interval=None
        )
    results = {
        name: table.scan() if name == "bronze" else table.read_or_empty()
        for name, table in tables.items()
    }
    bronze_by_innings = results["bronze"].groupBy(*schemas.INNINGS_KEY)
    results["bronze"] = bronze_by_innings.agg(
        F.sum("runs_total").alias("runs"), count("*").alias("balls")
    )
    return union_live_outputs(results)


CONSUMER_OUTPUTS_SQL = f"""
{sql.live_rows_of(DECODED_FEED)}
UNION ALL
SELECT 'bronze', match_id, inning, NULL, sum(runs_total)::BIGINT, count(*), NULL, NULL
FROM ({BRONZE_EVENTS_SQL}) GROUP BY match_id, inning
"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid events and dead-letter records, and return the dead-letter records.

    Returns one row per rejected record, with its raw payload and highest-priority rejection reason.
    """
    return _run_available_now(ingest.Quarantine, spark, data_dir)


DEAD_LETTERS_SQL = f"""
SELECT record_offset, broker_time, payload,
       CASE WHEN message IS NULL THEN 'unreadable'
            WHEN NOT ({sql.HAS_BALL_KEY}) THEN 'missing_key'
            WHEN coalesce(batsman, '') = '' OR coalesce(bowler, '') = '' THEN 'missing_player'
            WHEN runs_batter::BIGINT + runs_extras + runs_total + extras_wides + extras_no_balls IS NULL
                 THEN 'missing_runs'
            WHEN runs_total <> runs_batter::BIGINT + runs_extras THEN 'bad_total'
            WHEN "over" NOT BETWEEN 0 AND 49 OR ball < 1 OR runs_batter NOT BETWEEN 0 AND 7 THEN 'out_of_range'
       END AS reason
FROM {DECODED_FEED} WHERE reason IS NOT NULL
"""


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store events, dropping replays caused by a producer restart.

    Returns one row per distinct event with a complete ball key. Corrections are retained as separate events.
    """
    return _run_available_now(ingest.DistinctEvents, spark, data_dir)


DISTINCT_EVENTS_SQL = f"""
SELECT match_id, inning, "over", ball, batsman, bowler, non_striker, runs_batter, runs_extras, runs_total,
       extras_wides, extras_no_balls, team, min(broker_time) AS event_time
FROM {DECODED_FEED} WHERE {sql.HAS_BALL_KEY} GROUP BY ALL
"""


def stream_scoreboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a scoreboard with upserts, so a resent or corrected ball replaces its previous version.

    Returns one row per match and innings. `superseded` is the number of replaced versions.
    """
    return _run_available_now(boards.Scoreboard, spark, data_dir)


SCOREBOARD_SQL = f"""
SELECT match_id, inning, count(*) AS deliveries, sum(versions - 1)::BIGINT AS superseded,
       sum(coalesce(runs_total, 0))::BIGINT AS total_runs, sum(legal)::BIGINT AS legal_balls,
       {sql.rounded("sum(coalesce(runs_total, 0)) / nullif(sum(legal), 0) * 6")} AS run_rate
FROM (SELECT *, count(*) OVER (PARTITION BY match_id, inning, "over", ball) AS versions
      FROM {DECODED_FEED} WHERE {sql.HAS_BALL_KEY}
      QUALIFY row_number() OVER (
          PARTITION BY match_id, inning, "over", ball ORDER BY broker_time DESC, record_offset DESC) = 1)
GROUP BY 1, 2
"""


def stream_fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fall of wickets, inferred from changes in the batting pair because the feed has no wicket data.

    Returns one row per innings and dismissed player, with the ball and score. A late or corrected ball can update
    or retract a wicket.
    """
    return _run_available_now(boards.FallOfWickets, spark, data_dir)


FALL_OF_WICKETS_SQL = f"""
WITH current AS (
    FROM {DECODED_FEED} WHERE {sql.HAS_BALL_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY match_id, inning, "over", ball ORDER BY broker_time DESC, record_offset DESC) = 1
), paired AS (
    SELECT *, count(*) OVER (PARTITION BY match_id, inning ORDER BY "over" DESC, ball DESC) AS from_end
    FROM (SELECT *, sum(coalesce(runs_total, 0)) OVER (PARTITION BY match_id, inning ORDER BY "over", ball) AS score
          FROM current)
    WHERE batsman IS NOT NULL AND non_striker IS NOT NULL
), last_seen AS (
    FROM (SELECT *, unnest([batsman, non_striker]) AS player_out FROM paired)
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, player_out ORDER BY from_end) = 1
)
SELECT match_id, inning, player_out,
       (row_number() OVER (PARTITION BY match_id, inning ORDER BY "over", ball, player_out))::INTEGER AS wicket_no,
       "over", ball, score::BIGINT AS score
FROM last_seen WHERE from_end > 1
"""


def stream_windowed_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each innings' run rate over ten-minute sliding windows with a five-minute slide.

    Returns one row per match, innings and non-empty window. Each event belongs to two windows.
    """
    return _run_available_now(metrics.Momentum, spark, data_dir)


WINDOWED_RUN_RATE_SQL = f"""
SELECT match_id, inning, window_start, count(*) AS events, sum(coalesce(runs_total, 0))::BIGINT AS runs,
       sum(legal)::BIGINT AS legal_balls, 6 * sum(coalesce(runs_total, 0)) / nullif(sum(legal), 0) AS run_rate
FROM (SELECT *, to_timestamp((floor(epoch(broker_time) / 300) - unnest([0, 1])) * 300) AS window_start
      FROM {DECODED_FEED})
WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match's events, starting a new session after a gap of more than ten minutes.

    Returns one row per session, including open sessions. Gaps indicate breaks, rain or outages.
    """
    return _run_available_now(timeline.PlaySessions, spark, data_dir)


PLAY_SESSIONS_SQL = f"""
SELECT match_id, min(broker_time) AS session_start, max(broker_time) AS session_end, count(*) AS events,
       sum(coalesce(runs_total, 0))::BIGINT AS runs
FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY match_id ORDER BY broker_time) AS part
      FROM (SELECT match_id, broker_time, runs_total,
                   epoch_us(broker_time) - epoch_us(lag(broker_time) OVER (PARTITION BY match_id ORDER BY broker_time))
                       AS pause
            FROM {DECODED_FEED} WHERE match_id IS NOT NULL))
GROUP BY match_id, part
"""


def stream_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts by comparing live strike and economy rates with stored historical baselines.

    Returns one row per active alert. Batsmen need at least ten balls to be evaluated, and bowlers at least six.
    """
    baselines = catalog.baselines(spark, new_scratch_path(spark, "baselines")).create(
        population_baselines(spark, data_dir)
    )
    return _run_available_now(boards.LiveAlerts, spark, data_dir, baselines.path)


LIVE_ALERTS_SQL = f"""
SELECT metric_type, match_id, inning, player, balls, rate,
       {sql.rounded("(rate - mean_rate) / nullif(stddev_rate, 0)")} AS z_score
FROM (SELECT 'Batting' AS metric_type, match_id, inning, batsman AS player, balls_faced AS balls, strike_rate AS rate
      FROM ({BATSMAN_STATS_SQL}) WHERE balls_faced >= 10
      UNION ALL
      SELECT 'Bowling', match_id, inning, bowler, balls_bowled, economy_rate
      FROM ({BOWLER_STATS_SQL}) WHERE balls_bowled >= 6)
JOIN ({BASELINES_SQL}) USING (metric_type)
WHERE match_id IS NOT NULL AND inning IS NOT NULL AND player IS NOT NULL AND abs(z_score) >= 2
"""


def stream_chase_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the target, runs needed, balls remaining and required rate for each chase.

    Returns one row per match with exactly two innings. The innings with the earliest event sets the target.
    """
    return _run_available_now(boards.ChaseTracker, spark, data_dir)


CHASES_SQL = f"""
WITH sides AS (
    SELECT match_id, inning, sum(coalesce(runs_total, 0))::BIGINT AS runs, sum(legal)::BIGINT AS balls,
           row_number() OVER (PARTITION BY match_id ORDER BY min(broker_time), inning) AS turn
    FROM {DECODED_FEED} WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY match_id, inning
    QUALIFY count(*) OVER (PARTITION BY match_id) = 2
)
SELECT match_id, a.inning AS first_team, b.inning AS chasing_team, a.runs + 1 AS target, b.runs AS runs,
       greatest(a.runs + 1 - b.runs, 0) AS runs_needed, greatest(120 - b.balls, 0) AS balls_left,
       6 * runs_needed / nullif(balls_left, 0) AS required_rate
FROM sides AS a JOIN sides AS b USING (match_id) WHERE a.turn = 1 AND b.turn = 2
"""


def stream_batsman_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each batting milestone once, on the first record that reaches it.

    Returns one row per batsman's innings and multiple of fifty up to 200, based on arrival order.
    """
    return _run_available_now(timeline.Milestones, spark, data_dir)


MILESTONES_SQL = f"""
SELECT match_id, inning, batsman, milestone, record_offset, broker_time, runs, balls
FROM (SELECT *, unnest([50, 100, 150, 200]) AS milestone,
             (sum(coalesce(runs_batter, 0)) OVER so_far)::BIGINT AS runs, count(*) OVER so_far AS balls
      FROM {DECODED_FEED} WHERE match_id IS NOT NULL AND inning IS NOT NULL AND batsman IS NOT NULL
      WINDOW so_far AS (PARTITION BY match_id, inning, batsman ORDER BY record_offset))
WHERE runs >= milestone
QUALIFY row_number() OVER (PARTITION BY match_id, inning, batsman, milestone ORDER BY record_offset) = 1
"""


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that would be dropped if the two-minute allowed lateness were enforced.

    Returns one row per late record, with the maximum timestamp seen before it and its lag behind that timestamp.
    """
    return _run_available_now(timeline.LateRecords, spark, data_dir)


LATE_RECORDS_SQL = f"""
SELECT *, (epoch_us(high_water) - epoch_us(broker_time)) // 1000000 AS late_seconds
FROM (SELECT record_offset, broker_time,
             max(broker_time) OVER (ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS high_water,
             match_id
      FROM {DECODED_FEED})
WHERE epoch_us(high_water) - epoch_us(broker_time) > 120000000
"""


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain leaderboards of the top five batsmen and bowlers in each match.

    Returns one row per match, board and ranked player. Eligibility and tie handling match the daily dashboard.
    """
    return _run_available_now(boards.Leaderboard, spark, data_dir)


LIVE_LEADERBOARD_SQL = f"""
WITH sums AS (
    SELECT 'Batting' AS board, match_id, batsman AS player, sum(coalesce(runs_batter, 0))::BIGINT AS runs,
           count(*) AS balls
    FROM {DECODED_FEED} GROUP BY match_id, batsman HAVING count(*) >= 10
    UNION ALL
    SELECT 'Bowling', match_id, bowler, sum(coalesce(runs_total, 0))::BIGINT, sum(legal)::BIGINT
    FROM {DECODED_FEED} GROUP BY match_id, bowler HAVING sum(legal) >= 12
)
SELECT *, (rank() OVER (PARTITION BY board, match_id ORDER BY if(board = 'Batting', -rate, rate)))::INTEGER AS place
FROM (SELECT *, {sql.rounded("runs / balls * if(board = 'Batting', 100, 6)")} AS rate
      FROM sums WHERE match_id IS NOT NULL AND player IS NOT NULL)
QUALIFY place <= 5
"""
