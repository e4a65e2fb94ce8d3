"""Streaming jobs for live boards, where a new event can update or retract earlier results.

Each micro-batch recomputes only the affected innings or matches.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from scorebox.functions.columns import alias_columns, or_zero, all_not_null
from scorebox.functions.cricket import (
    BALLS_PER_OVER,
    BATTING,
    balls_per_rate,
    explode_by_role,
    legal_delivery_flag,
    published_rate,
    rate,
)
from scorebox.functions.joins import lookup, union_by_name
from scorebox.functions.statistics import Z_THRESHOLD, is_outlier
from scorebox.operators import alerts
from scorebox.operators.ranking import (
    QUALIFYING_BALLS_FACED,
    QUALIFYING_OVERS,
    TOP_N,
    top_n_per_group,
)
from scorebox.schemas import BALL_KEY, INNINGS_KEY
from scorebox.session import cached
from scorebox.sources import catalog
from scorebox.sources.layout import MATCH_LAYOUT
from scorebox.sources.tables import Table
from scorebox.streaming.runtime import StreamJob

BALLS_PER_INNINGS = 120


def _aggregate_qualified_players(
    role_df: DataFrame, keys: list[str], min_overs: float
) -> DataFrame:
    """Aggregate `explode_by_role` rows into totals and rates for qualified players. Ball counts never decrease."""
    min_balls = when(col("role") == BATTING, QUALIFYING_BALLS_FACED).otherwise(
        min_overs * BALLS_PER_OVER
    )
    return (
        role_df.where(all_not_null(*keys, "player"))
        .groupBy("role", *keys, "player")
        .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
        .where(col("balls") >= min_balls)
        .withColumn("rate", published_rate("runs", "balls", balls_per_rate("role")))
    )


class _LatestBallsJob(StreamJob):
    """Base job that stores the latest version of each ball and recomputes every innings affected by a batch.

    Balls are deduplicated by position in the innings, so each innings stays small even for a hot match id.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, output: Table, extra_fields_ddl: str
    ):
        self.balls = Table(
            spark,
            f"{path}/balls",
            "match_id string, inning string, over int, ball int, versions long,"
            f" current struct<broker_time: timestamp, record_offset: long, runs: int, {extra_fields_ddl}>",
            key=INNINGS_KEY,
            layout=MATCH_LAYOUT,
        )
        super().__init__(spark, output, self.balls)

    @abstractmethod
    def kept(self) -> list[Column]:
        """Return the column expressions that populate the `extra_fields_ddl` fields from an event."""

    @abstractmethod
    def describe(self, balls: DataFrame) -> DataFrame:
        """Compute the output rows, given all stored balls of the affected innings."""

    def transform(self, events: DataFrame) -> DataFrame:
        version = struct(
            "broker_time",
            "record_offset",
            or_zero("runs_total").alias("runs"),
            *self.kept(),
        )
        return events.where(all_not_null(*BALL_KEY)).select(
            *BALL_KEY, *alias_columns({"versions": lit(1), "current": version})
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            versions = batch_df.unionByName(
                self.balls.matching(batch_df, INNINGS_KEY)
            ).groupBy(*BALL_KEY)
            self.balls.commit(
                versions.agg(
                    *alias_columns(
                        {"versions": F.sum("versions"), "current": F.max("current")}
                    )
                ),
                batch,
            )
        self.output.commit(self.describe(self.balls.read_batch(batch)), batch)


class Scoreboard(_LatestBallsJob):
    """Maintains the score of each innings. A resent or corrected ball replaces its earlier version."""

    def __init__(self, spark: SparkSession, path: str):
        scoreboard = Table(
            spark,
            f"{path}/scoreboard",
            "match_id string, inning string, deliveries long, superseded long, total_runs long,"
            " legal_balls long, run_rate double",
            key=INNINGS_KEY,
        )
        super().__init__(spark, path, scoreboard, "legal: int")

    def kept(self) -> list[Column]:
        return [legal_delivery_flag().alias("legal")]

    def describe(self, balls: DataFrame) -> DataFrame:
        scores = balls.groupBy(*INNINGS_KEY).agg(
            count("*").alias("deliveries"),
            F.sum(col("versions") - 1).alias("superseded"),
            F.sum("current.runs").alias("total_runs"),
            F.sum("current.legal").alias("legal_balls"),
        )
        return scores.withColumn(
            "run_rate", published_rate("total_runs", "legal_balls")
        )


class FallOfWickets(_LatestBallsJob):
    """Infers wickets, which the feed doesn't include, from changes in the batting pair.

    A player is marked out on the last ball they appear in, once a later ball has a complete pair. As a result,
    retirements count as wickets and a wicket on the last ball is missed. Each innings also stores a placeholder
    row with a null player, so that a correction can retract all of its wickets.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "match_id string, inning string, player_out string, wicket_no int, over int, ball int, score long"
        super().__init__(
            spark,
            path,
            Table(spark, f"{path}/wickets", schema, key=INNINGS_KEY),
            "pair: array<string>",
        )

    def kept(self) -> list[Column]:
        return [
            when(
                all_not_null("batsman", "non_striker"), array("batsman", "non_striker")
            ).alias("pair")
        ]

    def describe(self, balls: DataFrame) -> DataFrame:
        innings_window = Window.partitionBy(*INNINGS_KEY)
        running_scores = balls.withColumn(
            "score", F.sum("current.runs").over(innings_window.orderBy("over", "ball"))
        )
        by_player = running_scores.withColumn(
            "player_out", explode("current.pair")
        ).groupBy(*INNINGS_KEY, "player_out")
        last_seen = by_player.agg(F.max(struct("over", "ball", "score")).alias("last"))
        dismissed = last_seen.withColumn(
            "end", F.max("last").over(innings_window)
        ).where(col("last") < col("end"))
        wicket_no = (
            row_number()
            .over(innings_window.orderBy("last", "player_out"))
            .alias("wicket_no")
        )
        wickets = dismissed.select(*INNINGS_KEY, "player_out", wicket_no, "last.*")
        return union_by_name([wickets, balls.select(*INNINGS_KEY).distinct()])

    def result(self) -> DataFrame:
        return super().result().where(all_not_null("player_out"))


class LiveAlerts(StreamJob):
    """Flags live performances that are outliers relative to the stored historical baselines.

    Every qualified performance is upserted with its latest z-score, so an alert that no longer applies is
    overwritten by a row that is not marked `is_open`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        baselines_path: str,
        threshold: float = Z_THRESHOLD,
    ):
        scores = Table(
            spark,
            path,
            "metric_type string, match_id string, inning string, player string, balls long, rate double,"
            " z_score double, is_open boolean",
            key=(*INNINGS_KEY, "metric_type", "player"),
        )
        super().__init__(spark, scores)
        self.baselines = catalog.baselines(spark, baselines_path)
        self.threshold = threshold

    def transform(self, events: DataFrame) -> DataFrame:
        role_df = events.select(*INNINGS_KEY, explode_by_role(keep_null_runs=True))
        performances = _aggregate_qualified_players(
            role_df, list(INNINGS_KEY), alerts.MIN_OVERS
        )
        return performances.withColumnRenamed("role", "metric_type")

    def store(self, batch_df: DataFrame, batch: str) -> None:
        scored = alerts.score(batch_df, against=self.baselines.read())
        self.output.commit(
            scored.withColumn("is_open", is_outlier("z_score", self.threshold)), batch
        )

    def result(self) -> DataFrame:
        return super().result().where("is_open").drop("is_open")


class ChaseTracker(StreamJob):
    """Tracks the target, runs needed, balls left and required rate of every match with exactly two innings.

    A third innings name means several fixtures share the match id, and permanently retracts the result. Only the
    three earliest innings are therefore stored per match, which bounds the state a batch reads even for a hot key.
    """

    def __init__(
        self, spark: SparkSession, path: str, innings_balls: int = BALLS_PER_INNINGS
    ):
        schema = "match_id string, sides array<struct<began: timestamp, inning: string, runs: long, balls: long>>"
        super().__init__(
            spark, Table(spark, f"{path}/sides", schema, ["match_id"], MATCH_LAYOUT)
        )
        self.innings_balls = innings_balls

    def transform(self, events: DataFrame) -> DataFrame:
        return (
            events.where(all_not_null(*INNINGS_KEY))
            .groupBy(*INNINGS_KEY)
            .agg(
                F.min("broker_time").alias("began"),
                F.sum(or_zero("runs_total")).alias("runs"),
                F.sum(legal_delivery_flag()).alias("balls"),
            )
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        innings_rank = row_number().over(
            Window.partitionBy("match_id").orderBy("began", "inning")
        )
        sides = sort_array(
            collect_list(struct("began", "inning", "runs", "balls"))
        ).alias("sides")
        with cached(batch_df):
            stored = self.output.matching(batch_df, ["match_id"]).select(
                "match_id", inline("sides")
            )
            innings = batch_df.unionByName(
                lookup(stored, batch_df.select(*INNINGS_KEY), INNINGS_KEY, "left_anti")
            )
            earliest_innings = innings.withColumn("place", innings_rank).where(
                "place <= 3"
            )
            self.output.commit(earliest_innings.groupBy("match_id").agg(sides), batch)

    def result(self) -> DataFrame:
        innings_cols = {"first": get("sides", 0), "second": get("sides", 1)}
        target = col("first.runs") + 1
        runs_needed = greatest(target - col("second.runs"), lit(0))
        balls_left = greatest(self.innings_balls - col("second.balls"), lit(0))
        chase_cols = {
            "first_team": "first.inning",
            "chasing_team": "second.inning",
            "target": target,
            "runs": "second.runs",
            "runs_needed": runs_needed,
            "balls_left": balls_left,
            "required_rate": rate(runs_needed, balls_left),
        }
        return (
            super()
            .result()
            .where("size(sides) = 2")
            .withColumns(innings_cols)
            .select("match_id", *alias_columns(chase_cols))
        )


class Leaderboard(StreamJob):
    """Maintains each match's top batsmen by strike rate and top bowlers by economy.

    The output is keyed by match and board, so a batch overwrites the whole board and removes displaced players.
    """

    def __init__(self, spark: SparkSession, path: str, places: int = TOP_N):
        schema = "board string, match_id string, player string, runs long, balls long, rate double"
        self.qualifiers = Table(
            spark,
            f"{path}/qualifiers",
            schema,
            ["match_id", "board", "player"],
            MATCH_LAYOUT,
        )
        leaderboard = Table(
            spark,
            f"{path}/leaderboard",
            f"{schema}, place int",
            key=["match_id", "board"],
        )
        super().__init__(spark, leaderboard, self.qualifiers)
        self.places = places

    def transform(self, events: DataFrame) -> DataFrame:
        players = _aggregate_qualified_players(
            events.select("match_id", explode_by_role()), ["match_id"], QUALIFYING_OVERS
        )
        return players.withColumnRenamed("role", "board")

    def store(self, batch_df: DataFrame, batch: str) -> None:
        updates = self.qualifiers.commit(batch_df, batch).read_batch(batch)
        candidates = self.qualifiers.matching(updates, self.output.key)
        sort_key = when(col("board") == BATTING, -col("rate")).otherwise(col("rate"))
        self.output.commit(
            top_n_per_group(candidates, self.output.key, sort_key, self.places), batch
        )
