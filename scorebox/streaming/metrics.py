"""Live score aggregations. Spark keeps the totals as streaming state, and each batch upserts only changed rows.

A job's table always holds the complete result, so there is no need to re-emit every row on every trigger.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import live_metrics
from scorebox.schemas import INNINGS_KEY
from scorebox.session import cached
from scorebox.sources import catalog
from scorebox.sources.tables import Table, commit_all
from scorebox.streaming.runtime import ALLOWED_LATENESS_SECONDS, StreamJob

PREVIEW_ROWS = {"team": 2, "batsman": 5, "bowler": 5}


class LiveScores(StreamJob):
    """Computes team, batsman and bowler scores in a single aggregation and writes each to its own table."""

    names: tuple[str, ...] = ("team", "batsman", "bowler")

    def __init__(self, spark: SparkSession, path: str):
        self.scores = {
            name: catalog.live_score(spark, path, name) for name in self.names
        }
        super().__init__(spark, *self.scores.values())

    def transform(self, events: DataFrame) -> DataFrame:
        # The watermark reports event-time progress in the query status. No key is time-based, so no rows are dropped.
        watermarked = events.withWatermark(
            "event_time", f"{ALLOWED_LATENESS_SECONDS} seconds"
        )
        return live_metrics.aggregate_totals(watermarked, *self.names)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df) if len(self.scores) > 1 else nullcontext():
            updates = {
                table: live_metrics.SCORE_BUILDERS[name](batch_df)
                for name, table in self.scores.items()
            }
            commit_all(updates, batch)

    def preview(self) -> None:
        for name, table in self.scores.items():
            table.read_or_empty().show(PREVIEW_ROWS[name], truncate=False)


class TeamScore(LiveScores):
    """Maintains the live score, overs and run rate of each innings."""

    names = ("team",)


class BatsmanStats(LiveScores):
    """Maintains each batsman's live runs, balls faced and strike rate."""

    names = ("batsman",)


class BowlerStats(LiveScores):
    """Maintains each bowler's live runs conceded, overs and economy."""

    names = ("bowler",)


class Momentum(StreamJob):
    """Computes run rate per innings over sliding windows. With no watermark, late events can update any window."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "match_id string, inning string, window_start timestamp,"
            " events long, runs long, legal_balls long, run_rate double"
        )
        super().__init__(
            spark, Table(spark, path, schema, key=(*INNINGS_KEY, "window_start"))
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return live_metrics.compute_windowed_run_rate(events)
