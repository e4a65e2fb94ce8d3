"""Outlier detection using baselines other than the population mean used for alerts."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import alerts, outliers
from scorebox.queries import definitions as sql
from scorebox.queries.medallion import compute_player_totals
from scorebox.sources import datasets
from scorebox.sources.scratch import materialize


def batting_form_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against a rolling baseline of each batsman's previous ten performances.

    Returns one row per alert. A performance requires at least ten balls and five prior performances to be evaluated.
    """
    return outliers.detect_form_outliers(datasets.ball_events(spark, data_dir))


FORM_ALERTS_SQL = f"""
WITH performances AS (
    SELECT batsman, match_id, min(event_time) AS started_at,
           100 * sum(coalesce(runs_batter, 0)) / count(*) AS strike_rate
    FROM ball_events WHERE batsman IS NOT NULL AND match_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
), judged AS (
    SELECT *, (count(*) OVER form)::INTEGER AS history_size, avg(strike_rate) OVER form AS form_rate,
           CASE WHEN max(strike_rate) OVER form > min(strike_rate) OVER form
                THEN (strike_rate - avg(strike_rate) OVER form) / stddev_samp(strike_rate) OVER form END AS z_score
    FROM performances
    WINDOW form AS (PARTITION BY batsman ORDER BY started_at, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM judged WHERE history_size >= 5 AND abs({sql.rounded("z_score")}) >= 2
"""


def contextual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag phase run rates that are outliers for their venue, format and phase.

    Returns one row per anomalous innings phase. Phases with fewer than twelve legal balls are excluded.
    """
    return outliers.detect_contextual_outliers(
        datasets.match_docs(spark, data_dir, *datasets.RATE_FIELDS)
    )


CONTEXT_ANOMALIES_SQL = f"""
WITH passages AS (
    SELECT doc_id, innings_no, {sql.phase_of('"over"')} AS match_phase, team, info.venue AS venue,
           info.match_type AS match_type, 6 * sum(total) / sum(legal) AS run_rate
    FROM {sql.DOCUMENT_DELIVERIES} JOIN match_docs USING (doc_id)
    WHERE innings_no <= 2 AND info.venue IS NOT NULL AND info.match_type IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING sum(legal) >= 12
), judged AS (
    SELECT *, count(*) OVER alike AS context_size, avg(run_rate) OVER alike AS context_rate,
           CASE WHEN max(run_rate) OVER alike > min(run_rate) OVER alike
                THEN (run_rate - avg(run_rate) OVER alike) / stddev_samp(run_rate) OVER alike END AS z_score
    FROM passages WINDOW alike AS (PARTITION BY venue, match_type, match_phase)
)
SELECT * FROM judged WHERE abs({sql.rounded("z_score")}) >= 2
"""


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using the median and median absolute deviation (MAD), which are robust to extreme rates.

    Returns one row per performance with an absolute modified z-score of at least 3.5.
    """
    performances = alerts.performances_from_totals(
        compute_player_totals(datasets.ball_events(spark, data_dir))
    )
    return outliers.detect_mad_outliers(materialize(performances))


ROBUST_ANOMALIES_SQL = f"""
SELECT *, 0.6745 * (rate - median_rate) / nullif(median_deviation, 0) AS score
FROM (SELECT *, median(abs(rate - median_rate)) OVER (PARTITION BY metric_type) AS median_deviation
      FROM (SELECT *, median(rate) OVER (PARTITION BY metric_type) AS median_rate
            FROM {sql.performances_of("ball_events")}))
WHERE abs(score) >= 3.5
"""
