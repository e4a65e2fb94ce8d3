"""Innings progression and dot-ball streaks, computed from bronze events.

Events are first reduced to one row per over or ball. This bounds each window partition by the number of
positions in an innings, regardless of how many matches or replays share an id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from scorebox.functions.columns import or_zero, all_not_null
from scorebox.functions.cricket import legal_delivery_flag, rate
from scorebox.operators.events import get_latest_versions
from scorebox.schemas import BALL_KEY, INNINGS_KEY

RECENT_OVERS = 5
MIN_STREAK_LENGTH = 6


def compute_progression(
    events: DataFrame, recent_overs: int = RECENT_OVERS
) -> DataFrame:
    """Return runs per over with the cumulative score, cumulative run rate and rolling rate over `recent_overs`."""
    overs = (
        events.where(all_not_null(*INNINGS_KEY, "over"))
        .groupBy(*INNINGS_KEY, "over")
        .agg(
            F.sum(or_zero("runs_total")).alias("runs"),
            F.sum(legal_delivery_flag()).alias("legal_balls"),
        )
    )
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("number")
    cumulative = innings_window.rangeBetween(Window.unboundedPreceding, 0)
    rolling = innings_window.rangeBetween(1 - recent_overs, 0)
    runs, balls = F.sum("runs"), F.sum("legal_balls")
    return overs.withColumn("number", col("over").cast("long")).select(
        *overs.columns,
        runs.over(cumulative).alias("total_runs"),
        balls.over(cumulative).alias("total_balls"),
        rate(runs.over(cumulative), balls.over(cumulative)).alias("run_rate"),
        rate(runs.over(rolling), balls.over(rolling)).alias("recent_rate"),
    )


def find_dot_streaks(
    events: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive dot balls, using the latest version of each ball."""
    balls = get_latest_versions(events.select(*BALL_KEY, "event_time", "runs_total"))
    is_dot = col("runs_total").eqNullSafe(0)
    position = struct("over", "ball")
    streak_id = count_if(~is_dot).over(
        Window.partitionBy(*INNINGS_KEY).orderBy("over", "ball")
    )
    streaks = (
        balls.withColumn("streak", streak_id)
        .where(is_dot)
        .groupBy(*INNINGS_KEY, "streak")
        .agg(
            F.min(position).alias("start"),
            F.max(position).alias("end"),
            count("*").alias("dots"),
        )
    )
    bound_columns = [
        col(bound)[field].alias(f"{bound}_{field}")
        for bound in ("start", "end")
        for field in ("over", "ball")
    ]
    return streaks.where(col("dots") >= min_length).select(
        *INNINGS_KEY, *bound_columns, "dots"
    )
