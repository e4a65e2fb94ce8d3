"""Match results and scorecards, computed from each document's nested arrays without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import array_count_if, let, alias_columns, array_sum
from scorebox.functions.cricket import BALLS_PER_OVER, WICKETS_PER_INNINGS
from scorebox.operators.archive import explode_innings

NOT_OUT = "not out"

_INNINGS_KEY = ("doc_id", "innings_no")


def _innings_deliveries(docs: DataFrame) -> DataFrame:
    return explode_innings(docs).select(
        *_INNINGS_KEY, documents.flatten_deliveries("inning.overs").alias("played")
    )


def _batting_order(deliveries_col: str) -> Column:
    """Return the batters' names in order of first appearance, with the striker before the non-striker."""
    batter_pairs = transform(
        deliveries_col,
        lambda delivery: array(delivery["batter"], delivery["non_striker"]),
    )
    return array_compact(array_distinct(flatten(batter_pairs)))


def _wicket_positions() -> Column:
    """Return the 1-based positions of the deliveries on which a batter was dismissed or retired."""
    return array_compact(
        transform(
            "played",
            lambda ball, index: when(documents.departures(ball) > 0, index + 1),
        )
    )


def _batter_runs(player_col: str, deliveries_col: str) -> Column:
    """Return the runs off the bat for each delivery a player faced, including nulls."""
    return F.filter(
        deliveries_col, lambda delivery: delivery["batter"] == col(player_col)
    )["runs"]["batter"]


def compute_match_results(docs: DataFrame) -> DataFrame:
    """Derive each match's two scores, result type and margin, since documents only record the winner.

    A winner inconsistent with the scores, such as after rain or a scoring error, is marked `unexplained`.
    """
    scores = {}
    for innings_no, prefix in enumerate(("first", "second"), 1):
        innings = documents.nth_innings(innings_no)
        scores[f"{prefix}_team"] = innings["team"]
        scores[f"{prefix}_runs"] = documents.sum_runs(innings["overs"])
        scores[f"{prefix}_wickets"] = documents.count_wickets_lost(innings["overs"])
    matches = docs.select(
        "doc_id",
        documents.match_date().alias("day"),
        *alias_columns(scores),
        "info.outcome.*",
    )
    winner = col("winner")
    lead = col("first_runs") - col("second_runs")
    won_by_runs = (winner == col("first_team")) & (lead > 0)
    won_by_wickets = (winner == col("second_team")) & (lead < 0)
    decided_by = (
        when(winner.isNull(), col("result"))
        .when(won_by_runs, "runs")
        .when(won_by_wickets, "wickets")
        .when(
            winner.isin(col("first_team"), col("second_team")) & (lead == 0),
            "tie-break",
        )
        .otherwise("unexplained")
    )
    margin = when(won_by_runs, lead).when(
        won_by_wickets, WICKETS_PER_INNINGS - col("second_wickets")
    )
    return matches.withColumns({"decided_by": decided_by, "margin": margin}).drop(
        "result"
    )


def build_batting_cards(docs: DataFrame) -> DataFrame:
    """Return each batter's position, runs, balls, boundaries, dismissal type and team score at dismissal."""

    def get_dismissals(position: Column) -> Column:
        return transform(
            element_at("played", position)["wickets"],
            lambda wicket: struct(
                *alias_columns(
                    {
                        "who": wicket["player_out"],
                        "how": wicket["kind"],
                        "ball": position,
                    }
                )
            ),
        )

    batters = (
        _innings_deliveries(docs)
        .withColumn("falls", flatten(transform(_wicket_positions(), get_dismissals)))
        .select("*", posexplode(_batting_order("played")).alias("at", "player"))
        .withColumn("scores", _batter_runs("player", "played"))
        .withColumn(
            "fall",
            try_element_at(
                F.filter("falls", lambda dismissal: dismissal["who"] == col("player")),
                lit(-1),
            ),
        )
    )
    is_dismissed = col("fall").isNotNull()
    score_at_dismissal = array_sum(
        F.slice("played", 1, col("fall.ball")), documents.total_runs
    )
    return batters.select(
        *_INNINGS_KEY,
        "player",
        (col("at") + 1).alias("position"),
        array_sum("scores").alias("runs"),
        size("scores").cast("long").alias("balls"),
        array_count_if("scores", lambda runs: runs == 4).alias("fours"),
        array_count_if("scores", lambda runs: runs == 6).alias("sixes"),
        when(is_dismissed, col("fall.how")).otherwise(NOT_OUT).alias("how_out"),
        when(is_dismissed, score_at_dismissal).alias("team_score_at_fall"),
    )


def _bowler_over_stats(over: Column, position: Column) -> Column:
    """Return per-bowler statistics for an over. A mid-over change of bowler produces two entries."""

    def compute_bowler_stats(bowler: Column) -> Column:
        return let(
            F.filter(over["deliveries"], lambda delivery: delivery["bowler"] == bowler),
            lambda deliveries: struct(
                bowler.alias("bowler"),
                position.alias("position"),
                array_sum(deliveries, documents.legal_balls).alias("legal_balls"),
                array_sum(deliveries, documents.total_runs).alias("runs"),
                array_sum(deliveries, documents.wickets_taken).alias("wickets"),
            ),
        )

    return transform(
        array_compact(array_distinct(over["deliveries"]["bowler"])),
        compute_bowler_stats,
    )


def build_bowling_cards(docs: DataFrame) -> DataFrame:
    """Return each bowler's legal balls, runs, wickets, maidens and spells.

    A new spell starts when a bowler's successive overs are more than two positions apart.
    """
    balls_per_over = coalesce("info.balls_per_over", lit(BALLS_PER_OVER)).alias(
        "full_over"
    )
    bowlers = (
        explode_innings(docs, balls_per_over)
        .withColumn(
            "overs",
            flatten(array_compact(transform("inning.overs", _bowler_over_stats))),
        )
        .withColumn("bowler", explode(array_distinct("overs.bowler")))
        .withColumn(
            "overs", F.filter("overs", lambda over: over["bowler"] == col("bowler"))
        )
    )
    spell_breaks = F.filter(
        "overs",
        lambda over, index: over["position"] - get("overs", index - 1)["position"] > 2,
    )
    maidens = array_count_if(
        "overs",
        lambda over: (over["runs"] == 0) & (over["legal_balls"] >= col("full_over")),
    )
    return bowlers.select(
        *_INNINGS_KEY,
        "bowler",
        *(
            array_sum(col("overs")[name]).alias(name)
            for name in ("legal_balls", "runs", "wickets")
        ),
        maidens.alias("maidens"),
        (size(spell_breaks) + 1).cast("long").alias("spells"),
    )


def compute_partnerships(docs: DataFrame) -> DataFrame:
    """Split each innings into partnerships after every wicket, with total runs and each partner's runs."""
    end_positions = array_distinct(array_append(_wicket_positions(), size("played")))
    previous_end = coalesce(get("ends", col("at") - 1), lit(0))
    partnerships = (
        _innings_deliveries(docs)
        .withColumn("ends", end_positions)
        .select("*", posexplode_outer("ends").alias("at", "end"))
        .where(col("end") > 0)
        .withColumn(
            "piece", F.slice("played", previous_end + 1, col("end") - previous_end)
        )
        .withColumn("names", _batting_order("piece"))
        .withColumns({"player_a": array_min("names"), "player_b": array_max("names")})
    )
    return partnerships.select(
        *_INNINGS_KEY,
        (col("at") + 1).alias("stand"),
        "player_a",
        "player_b",
        array_sum("piece", documents.total_runs).alias("runs"),
        size("piece").cast("long").alias("balls"),
        array_sum(_batter_runs("player_a", "piece")).alias("runs_a"),
        array_sum(_batter_runs("player_b", "piece")).alias("runs_b"),
        (documents.departures(element_at("piece", -1)) == 0).alias("unbroken"),
    )
