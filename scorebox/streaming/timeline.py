"""Streaming jobs that depend on the order or timing of records.

Per-key stateful operators would send all of a key's records in a batch to one task, and for late record
detection the key is the whole topic. These jobs keep their state in a table instead. The state is unioned
into the next batch as an extra row, ordered before the new records, and the batch is processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    make_dt_interval,
    min_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from scorebox.functions.columns import alias_columns, or_zero, all_not_null
from scorebox.functions.joins import lookup, union_by_name
from scorebox.operators.ordered import OrderedGroups
from scorebox.schemas import INNINGS_KEY
from scorebox.session import cached
from scorebox.sources.layout import MATCH_LAYOUT
from scorebox.sources.scratch import materialize
from scorebox.sources.tables import Table
from scorebox.streaming.runtime import ALLOWED_LATENESS_SECONDS, StreamJob

MILESTONES = (50, 100, 150, 200)
SESSION_GAP_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_BATSMAN_KEY = (*INNINGS_KEY, "batsman")


class PlaySessions(StreamJob):
    """Sessionizes each match into periods of continuous play, separated by breaks, rain or feed outages.

    Spark's session windows emit a session only after a watermark has closed it. This job emits open sessions
    immediately, and an arbitrarily late event can still extend a session or merge two. A batch rewrites only the
    sessions it changes; a session merged into another is stored as a tombstone with zero events.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        session_gap_seconds: int = SESSION_GAP_SECONDS,
    ):
        schema = "match_id string, session_start timestamp, session_end timestamp, events long, runs long"
        super().__init__(
            spark,
            Table(spark, path, schema, ["match_id", "session_start"], MATCH_LAYOUT),
        )
        self.pause = session_gap_seconds

    def transform(self, events: DataFrame) -> DataFrame:
        time_cols = {"session_start": "broker_time", "session_end": "broker_time"}
        metric_cols = {
            "events": lit(1),
            "runs": or_zero("runs_total"),
            "is_new": lit(True),
        }
        return events.where(all_not_null("match_id")).select(
            "match_id", *alias_columns(time_cols | metric_cols)
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        # Events in a time bucket one session gap wide always share a session. Pre-aggregating by bucket
        # reduces even a hot match to six rows per hour (at the default gap) before any sorting.
        buckets = self._merge(
            batch_df.withColumn(
                "part", floor(unix_seconds("session_start") / self.pause)
            )
        )
        with cached(buckets):
            intervals = materialize(
                self._number_sessions(
                    union_by_name([buckets, self._stored_near(buckets)])
                )
            )
        sessions = self._merge(intervals)
        stored = intervals.where(col("is_new").isNull()).drop("part")
        tombstones = lookup(stored, sessions, self.output.key, "left_anti").withColumn(
            "events", lit(0)
        )
        self.output.commit(sessions.where("is_new").unionByName(tombstones), batch)

    def result(self) -> DataFrame:
        return super().result().where(col("events") > 0)

    def _stored_near(self, buckets: DataFrame) -> DataFrame:
        """Return the stored sessions within one session gap of the batch's time range for their match."""
        gap = make_dt_interval(secs=lit(self.pause))
        bounds = buckets.groupBy("match_id").agg(
            F.min("session_start") - gap, F.max("session_end") + gap
        )
        bounds = bounds.toDF("match_id", "since", "until")
        stored = lookup(
            self.output.matching(buckets, ["match_id"]), bounds, ["match_id"]
        )
        return stored.where(
            "events > 0 AND session_end >= since AND session_start <= until"
        ).drop("since", "until")

    def _number_sessions(self, intervals: DataFrame) -> DataFrame:
        match_window = Window.partitionBy("match_id").orderBy(
            "session_start", "session_end"
        )
        prev_end = F.max("session_end").over(
            match_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = (
            unix_micros("session_start") - unix_micros(prev_end)
            > self.pause * _MICROS_PER_SECOND
        )
        cumulative_window = match_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return intervals.withColumn("part", starts_session).withColumn(
            "part", count_if("part").over(cumulative_window)
        )

    @staticmethod
    def _merge(intervals: DataFrame) -> DataFrame:
        merged = intervals.groupBy("match_id", "part").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("runs").alias("runs"),
            F.max("is_new").alias("is_new"),
        )
        return merged.drop("part")


class Milestones(StreamJob):
    """Emits each batting milestone, such as a fifty or a hundred, once, on the record that first reaches it.

    Each batsman's highest running total is stored, so a total that drops and recovers doesn't emit a duplicate.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, milestones: Sequence[int] = MILESTONES
    ):
        key_schema = "match_id string, inning string, batsman string"
        totals_schema = f"{key_schema}, scored long, faced long, best long"
        self.totals = Table(
            spark, f"{path}/totals", totals_schema, _BATSMAN_KEY, MATCH_LAYOUT
        )
        announcements = Table(
            spark,
            f"{path}/announcements",
            f"{key_schema}, milestone int, record_offset long, broker_time timestamp, runs long, balls long",
        )
        super().__init__(spark, announcements, self.totals)
        self.milestones = milestones

    def transform(self, events: DataFrame) -> DataFrame:
        metric_cols = alias_columns({"scored": or_zero("runs_batter"), "faced": lit(1)})
        return events.where(all_not_null(*_BATSMAN_KEY)).select(
            *_BATSMAN_KEY, "record_offset", "broker_time", *metric_cols
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            progress = materialize(self._progress(batch_df))
        reached_milestones = progress.select(
            *_BATSMAN_KEY, "best_before", inline("reached")
        )
        self.output.commit(
            reached_milestones.where(col("milestone") > col("best_before")), batch
        )
        self.totals.commit(progress, batch)

    def _progress(self, batch_df: DataFrame) -> DataFrame:
        """Return updated totals for each batsman in the batch, with its first record at or above each milestone."""
        history = union_by_name(
            [self.totals.matching(batch_df, _BATSMAN_KEY), batch_df]
        )
        groups = OrderedGroups.of(
            history, _BATSMAN_KEY, ["record_offset"], largest_group=batch_df.count() + 1
        )
        running_totals = groups.with_running_sums(
            runs=col("scored"), balls=col("faced")
        ).result()
        return running_totals.groupBy(*_BATSMAN_KEY).agg(
            F.sum("scored").alias("scored"),
            F.sum("faced").alias("faced"),
            F.max(greatest("best", "runs")).alias("best"),
            or_zero(F.max("best")).alias("best_before"),
            array(*map(self._first_reaching, self.milestones)).alias("reached"),
        )

    @staticmethod
    def _first_reaching(milestone: int) -> Column:
        """Return an aggregate expression for the first record whose running total is at least the milestone."""
        offset = when(col("runs") >= milestone, col("record_offset"))
        first_record = {
            name: min_by(name, offset)
            for name in ("record_offset", "broker_time", "runs", "balls")
        }
        return struct(
            *alias_columns(
                {
                    "milestone": when(all_not_null(F.min(offset)), milestone),
                    **first_record,
                }
            )
        )


class LateRecords(StreamJob):
    """Detects records whose timestamp lags their topic partition's high-water mark beyond the allowed lateness.

    Spark's watermark advances only between batches. The high-water mark, the latest timestamp among preceding
    records, is updated per record, so the result doesn't depend on batch boundaries.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        self.high_water = Table(
            spark,
            f"{path}/high_water",
            "topic_partition int, broker_time timestamp",
            key=["topic_partition"],
        )
        late_records = Table(
            spark,
            f"{path}/late_records",
            "record_offset long, broker_time timestamp, high_water timestamp, match_id string, late_seconds long",
        )
        super().__init__(spark, late_records, self.high_water)
        self.allowed_seconds = allowed_lateness_seconds

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select(
            "topic_partition", "record_offset", "broker_time", "match_id"
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        lateness_micros = unix_micros("high_water") - unix_micros("broker_time")
        with cached(batch_df):
            history = union_by_name([self.high_water.read_or_empty(), batch_df])
            groups = OrderedGroups.of(
                history,
                ["topic_partition"],
                ["record_offset"],
                largest_group=batch_df.count() + 1,
            )
            with_high_water = groups.with_earlier_max(
                "high_water", "broker_time"
            ).result()
            late_records = with_high_water.where(
                lateness_micros > self.allowed_seconds * _MICROS_PER_SECOND
            )
            self.output.commit(
                late_records.withColumn(
                    "late_seconds",
                    call_function("div", lateness_micros, lit(_MICROS_PER_SECOND)),
                ),
                batch,
            )
            new_high_water = history.groupBy("topic_partition").agg(
                F.max("broker_time").alias("broker_time")
            )
            self.high_water.commit(new_high_water, batch)
