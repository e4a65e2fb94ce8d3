"""Medallion pipeline queries from bronze events to the dashboard, as individual stages and end to end."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import alerts, events, gold, ranking
from scorebox.plans import daily, formats, history, medallion
from scorebox.queries import definitions as sql
from scorebox.queries.stacked import union_dashboard_artifacts, union_gold_tables
from scorebox.sources import catalog, datasets
from scorebox.sources.scratch import new_scratch_path


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.to_silver(datasets.ball_events(spark, data_dir))


def _materialize_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = catalog.gold(spark, new_scratch_path(spark, "gold"))[name]
    return table.overwrite(gold.build(_build_silver(spark, data_dir), name)).read()


def _materialize_artifact(name: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return (
        catalog.dashboard(spark, new_scratch_path(spark, "dashboard"))[name]
        .overwrite(rows)
        .read()
    )


def compute_player_totals(bronze_events: DataFrame) -> DataFrame:
    """Compute batting and bowling totals from bronze events."""
    return gold.totals(events.to_silver(bronze_events), *gold.PLAYER_TABLES)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze events, write them to the partitioned silver table and read it back.

    Returns one row per bronze event, including duplicates and empty rows. Null runs default to 0.
    """
    bronze_path = datasets.table_path(data_dir, "ball_events")
    return medallion.refresh_silver(
        spark, bronze_path, new_scratch_path(spark, "silver")
    ).scan()


SILVER_EVENTS_SQL = f"SELECT * FROM {sql.silver_of('ball_events')}"


def phase_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per match phase as a sanity check on the silver layer.

    Returns one row per phase. The counts sum to the bronze row count.
    """
    return events.count_deliveries_by_phase(_build_silver(spark, data_dir))


PHASE_DISTRIBUTION_SQL = f"SELECT match_phase, count(*) AS deliveries FROM {sql.silver_of('ball_events')} GROUP BY 1"


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three gold tables from a stored silver table and union them.

    Returns one row per gold row, with its source table in `gold_table`. Columns missing from a table are null.
    """
    outputs = daily.Outputs(new_scratch_path(spark, "tables"))
    medallion.refresh_silver(
        spark,
        datasets.table_path(data_dir, "ball_events"),
        outputs.silver,
        partitioned=False,
    )
    return union_gold_tables(
        medallion.refresh_gold(spark, outputs.silver, outputs.gold)
    )


GOLD_ROWS_SQL = sql.gold_rows_of("ball_events")


def gold_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize runs, balls faced and strike rate per batsman and match.

    Returns one row per non-null batsman and match, aggregated across innings. Wides count as balls faced.
    """
    return _materialize_gold_table(spark, data_dir, "player_stats")


PLAYER_STATS_SQL = f"SELECT * FROM {sql.player_stats_of('ball_events')}"


def gold_bowler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize runs conceded, overs and economy rate per bowler and match.

    Returns one row per bowler and match with at least one legal ball. All extras count against the bowler.
    """
    return _materialize_gold_table(spark, data_dir, "bowler_stats")


BOWLER_STATS_SQL = f"SELECT * FROM {sql.bowler_stats_of('ball_events')}"


def gold_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize runs, legal balls and run rate per match, batting team and phase.

    Returns one row per phase in which a team batted. Phases containing only wides are retained with a null run rate.
    """
    return _materialize_gold_table(spark, data_dir, "phase_summary")


PHASE_SUMMARY_SQL = f"SELECT * FROM {sql.phase_summary_of('ball_events')}"


def population_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline mean and standard deviation for batting and bowling alerts.

    Always returns two rows. Performances are equally weighted, and bowling performances require a full over.
    """
    return alerts.baselines(
        alerts.performances_from_totals(
            compute_player_totals(datasets.ball_events(spark, data_dir))
        )
    )


BASELINES_SQL = f"""
SELECT metric_type, count(rate) AS members, avg(rate) AS mean_rate, stddev_samp(rate) AS stddev_rate
FROM (VALUES ('Batting'), ('Bowling')) AS roles(metric_type)
LEFT JOIN {sql.performances_of("ball_events")} USING (metric_type)
GROUP BY 1
"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each gold performance at least two standard deviations from its population mean.

    Returns one row per alert. Alerts have no match ID, so identical rows represent different performances.
    """
    outputs = daily.Outputs(new_scratch_path(spark, "tables"))
    medallion.write_gold(_build_silver(spark, data_dir), outputs.gold)
    return medallion.refresh_alerts(spark, outputs.gold, outputs.alerts).read()


ALERTS_SQL = f"""
SELECT metric_type, player_name,
       CASE WHEN metric_type = 'Batting' THEN rate END AS strike_rate,
       CASE WHEN metric_type = 'Batting' THEN z END AS sr_z_score,
       true AS is_anomaly, 2.0::DOUBLE AS z_score_threshold,
       CASE WHEN metric_type = 'Bowling' THEN rate END AS economy_rate,
       CASE WHEN metric_type = 'Bowling' THEN z END AS econ_z_score
FROM {sql.z_scores_of("ball_events")} WHERE abs(z) >= 2
"""


def dashboard_top_batsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each match's top five batsmen by strike rate, among those who faced at least ten balls.

    Returns one row per match and batsman, including all ties for fifth place.
    """
    return _materialize_artifact(
        "top_batsmen",
        ranking.top_batsmen(gold.build(_build_silver(spark, data_dir), "player_stats")),
    )


TOP_BATSMEN_SQL = f"SELECT * FROM {sql.top_batsmen_of('ball_events')}"


def dashboard_top_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each match's top five bowlers by economy rate, among those who bowled at least two overs.

    Returns one row per match and bowler, including all ties for fifth place.
    """
    return _materialize_artifact(
        "top_bowlers",
        ranking.top_bowlers(gold.build(_build_silver(spark, data_dir), "bowler_stats")),
    )


TOP_BOWLERS_SQL = f"SELECT * FROM {sql.top_bowlers_of('ball_events')}"


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored gold tables and alerts as four JSON artifacts and union their records.

    Returns one row per record, with its source in `artifact`. `detail` holds the phase or the alert's metric type.
    """
    outputs = daily.Outputs(new_scratch_path(spark, "tables"))
    medallion.write_gold(_build_silver(spark, data_dir), outputs.gold)
    medallion.refresh_alerts(spark, outputs.gold, outputs.alerts)
    return union_dashboard_artifacts(
        medallion.refresh_dashboard(
            spark, outputs.gold, outputs.alerts, outputs.dashboard
        )
    )


DASHBOARD_ROWS_SQL = sql.dashboard_rows_of("ball_events")


def phase_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phase artifact back from JSON and assign row numbers ordered by team, phase and match.

    Returns one row per `position`. All three keys sort lexicographically with nulls first, so match 10 precedes
    match 9.
    """
    root = new_scratch_path(spark, "dashboard")
    catalog.dashboard(spark, root)["phase_summary"].overwrite(
        gold.build(_build_silver(spark, data_dir), "phase_summary")
    )
    return medallion.build_phase_report(spark, root)


PHASE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY batting_team NULLS FIRST, match_phase, match_id NULLS FIRST) AS position, *
FROM {sql.phase_summary_of("ball_events")}
"""


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh from bronze to dashboard and compute summary metrics for its nine outputs.

    Returns one row per output, making it easy to spot a stage that dropped rows or runs.
    """
    outputs = daily.run_daily(
        spark,
        datasets.table_path(data_dir, "ball_events"),
        new_scratch_path(spark, "daily"),
    )
    return daily.measure_outputs(spark, outputs)


_MEASURED_OUTPUTS = {
    "silver": (sql.silver_of, "total_runs"),
    "player_stats": (sql.player_stats_of, "total_runs"),
    "bowler_stats": (sql.bowler_stats_of, "runs_conceded"),
    "phase_summary": (sql.phase_summary_of, "phase_runs"),
    "dashboard_top_batsmen": (sql.top_batsmen_of, "total_runs"),
    "dashboard_top_bowlers": (sql.top_bowlers_of, "runs_conceded"),
    "dashboard_phase_summary": (sql.phase_summary_of, "phase_runs"),
}
DAILY_OUTPUTS_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{name}' AS output, count(*) AS row_count, count(DISTINCT match_id) AS matches,
                   coalesce(sum({runs_col}), 0)::BIGINT AS runs FROM {build_subquery("ball_events")}"""
        for name, (build_subquery, runs_col) in _MEASURED_OUTPUTS.items()
    ]
    + [
        f"SELECT '{name}', count(*), NULL, NULL FROM ({ALERTS_SQL})"
        for name in ("alerts", "dashboard_anomalies")
    ]
)


def gold_by_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables keyed by fixture instead of match number, so one-off fixtures are not merged.

    Returns one row per gold row. A fixture is identified by match ID and document, falling back to the feed date
    when a shared ID has no matching document.
    """
    paths = (
        datasets.table_path(data_dir, name) for name in ("ball_events", "match_docs")
    )
    return union_gold_tables(
        history.refresh_fixture_gold(spark, *paths, new_scratch_path(spark, "gold")),
        "doc_id",
        "fed_date",
    )


FIXTURE_GOLD_SQL = f"""
WITH {sql.FIXTURE_LINKS}, numbers AS (
    SELECT match_id, count(DISTINCT inning) > 2 OR count(DISTINCT doc_id) > 1 AS is_shared, min(doc_id) AS only_document
    FROM (SELECT DISTINCT match_id, inning FROM ball_events WHERE match_id <> '')
    LEFT JOIN links USING (match_id, inning) GROUP BY 1
), fed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, timezone('UTC', event_time)::DATE AS day
    FROM ball_events LEFT JOIN numbers USING (match_id)
), chosen AS (
    SELECT id, doc_id FROM fed f JOIN links USING (match_id, inning) JOIN official o USING (doc_id, inning, bowler)
    JOIN (SELECT doc_id, list_min(info.dates) AS played FROM match_docs) USING (doc_id)
    WHERE is_shared AND day - played BETWEEN 0 AND 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        (f."over" = o."over" AND f.ball = o.ball AND f.batsman = o.batsman AND f.non_striker = o.non_striker
         AND f.runs_total = o.runs_total) IS TRUE DESC, played DESC, doc_id) = 1
), placed AS MATERIALIZED (
    SELECT fed.* REPLACE (json_array(nullif(match_id, ''), if(is_shared, doc_id, only_document),
                                     if(is_shared AND doc_id IS NULL, day, NULL))::VARCHAR AS match_id)
    FROM fed LEFT JOIN chosen USING (id)
)
SELECT gold_table, g.match_id ->> 0 AS match_id, (g.match_id ->> 1)::BIGINT AS doc_id,
       (g.match_id ->> 2)::DATE AS fed_date, * EXCLUDE (gold_table, match_id)
FROM ({sql.gold_rows_of("placed")}) AS g
"""


def batch_run_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from match documents, using format-specific phases, overs and alert baselines.

    Returns one row per dashboard record, with the format columns first. Matches are keyed by document to avoid
    ID collisions.
    """
    docs_path = datasets.table_path(data_dir, "match_docs")
    artifacts = formats.run_by_format(
        spark, docs_path, new_scratch_path(spark, "formats")
    )
    return union_dashboard_artifacts(artifacts, "overs_limit", "balls_per_over")


FORMAT_DASHBOARDS_SQL = f"""
WITH formats AS (
    SELECT doc_id, if(info.overs > 0, info.overs, 20) AS overs_limit,
           if(info.balls_per_over > 0, info.balls_per_over, 6) AS balls_per_over
    FROM match_docs
), played AS MATERIALIZED (FROM {sql.DOCUMENT_DELIVERIES} JOIN formats USING (doc_id)),
sums AS (
    SELECT doc_id, 'Batting' AS kind, d.batter AS name, sum(off_bat)::BIGINT AS runs, count(*) AS balls
    FROM played WHERE d.batter IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT doc_id, 'Bowling', d.bowler, sum(total)::BIGINT, sum(legal)::BIGINT FROM played GROUP BY ALL
    UNION ALL
    SELECT doc_id, CASE WHEN "over" < if(overs_limit = 50, 10, 6) THEN 'Powerplay'
                        WHEN "over" < if(overs_limit = 50, 40, 16) THEN 'Middle Overs' ELSE 'Death Overs' END,
           team, sum(total)::BIGINT, sum(legal)::BIGINT
    FROM played GROUP BY ALL
), rated AS MATERIALIZED (
    SELECT *, balls // balls_per_over + balls % balls_per_over / 10 AS overs,
           {sql.rounded("runs / nullif(balls, 0) * if(kind = 'Batting', 100, balls_per_over)")} AS rate
    FROM sums JOIN formats USING (doc_id)
), scored AS (
    SELECT *, avg(rate) OVER peers AS mean,
           if(max(rate) OVER peers > min(rate) OVER peers, stddev_samp(rate) OVER peers, NULL) AS deviation
    FROM rated WHERE kind = 'Batting' OR kind = 'Bowling' AND overs >= 1
    WINDOW peers AS (PARTITION BY overs_limit, balls_per_over, kind)
)
SELECT overs_limit, balls_per_over, if(kind = 'Batting', 'top_batsmen', 'top_bowlers') AS artifact,
       doc_id::VARCHAR AS match_id, name, NULL::VARCHAR AS detail, runs, balls, rate, NULL::DOUBLE AS z_score
FROM rated WHERE kind = 'Batting' AND balls >= 10 OR kind = 'Bowling' AND overs >= 2
QUALIFY rank() OVER (PARTITION BY doc_id, kind ORDER BY if(kind = 'Batting', -rate, rate)) <= 5
UNION ALL
SELECT overs_limit, balls_per_over, 'phase_summary', doc_id::VARCHAR, name, kind, runs, balls, rate, NULL
FROM rated WHERE kind NOT IN ('Batting', 'Bowling')
UNION ALL
SELECT overs_limit, balls_per_over, 'anomalies', NULL, name, kind, NULL, NULL, rate,
       {sql.rounded("(rate - mean) / deviation")} AS z
FROM scored WHERE abs(z) >= 2
"""
