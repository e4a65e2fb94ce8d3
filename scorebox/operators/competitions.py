"""Season and venue aggregates: standings, leaderboards, fielding and toss statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
    transform,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import (
    explode_variants,
    size_or_zero,
    alias_columns,
    all_not_null,
    array_sum,
)
from scorebox.functions.cricket import rate
from scorebox.operators.archive import REGULAR_INNINGS, explode_deliveries
from scorebox.operators.ordered import OrderedGroups
from scorebox.operators.ranking import TOP_N, top_n_per_group

POINTS_FOR_A_WIN = 2

# Maps each fielding column to the dismissal kinds it counts.
FIELDING_CREDITS = {
    "catches": ("caught", "caught and bowled"),
    "stumpings": ("stumped",),
    "run_outs": ("run out",),
}

_SEASON_FIELDS = {"competition": "info.event.name", "season": "info.season"}


def _filter_known_season(docs: DataFrame) -> DataFrame:
    return docs.where(all_not_null(*_SEASON_FIELDS.values()))


def compute_standings(docs: DataFrame) -> DataFrame:
    """Rank each season's teams by points, then net run rate over the balls actually bowled in finished matches."""

    def summarize_innings(innings: Column) -> Column:
        balls = array_sum(
            innings["overs"],
            lambda over: array_sum(over["deliveries"], documents.legal_balls),
        )
        return struct(
            *alias_columns(
                {
                    "side": innings["team"],
                    "runs": documents.sum_runs(innings["overs"]),
                    "balls": balls,
                }
            )
        )

    def aggregate_run_rate(batting: bool) -> Column:
        innings = F.filter(
            "scores", lambda score: score["side"].eqNullSafe(col("team")) == batting
        )
        return rate(
            F.sum(array_sum(innings["runs"])), F.sum(array_sum(innings["balls"]))
        )

    is_finished = all_not_null("info.outcome.winner") | (
        col("info.outcome.result") == "tie"
    )
    scores = when(
        is_finished,
        transform(F.slice("innings", 1, REGULAR_INNINGS), summarize_innings),
    )
    match_cols = {
        **_SEASON_FIELDS,
        "scores": scores,
        "teams": documents.team_set(),
        "winner": "info.outcome.winner",
    }
    matches_df = _filter_known_season(docs).select(*alias_columns(match_cols))
    win_count = count_if(col("winner") == col("team"))
    undecided_count = count_if(col("winner").isNull())
    standings_df = (
        matches_df.withColumn("team", explode("teams"))
        .groupBy(*_SEASON_FIELDS, "team")
        .agg(
            count("*").alias("played"),
            win_count.alias("won"),
            count_if(col("winner") != col("team")).alias("lost"),
            undecided_count.alias("undecided"),
            (POINTS_FOR_A_WIN * win_count + undecided_count).alias("points"),
            (
                aggregate_run_rate(batting=True) - aggregate_run_rate(batting=False)
            ).alias("net_run_rate"),
        )
    )
    ranked = OrderedGroups.of(
        standings_df, list(_SEASON_FIELDS), [desc("points"), desc("net_run_rate")]
    ).with_rank("position")
    return ranked.result().withColumn("position", col("position").cast("int"))


def rank_season_leaders(docs: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each season's top run scorers, six hitters and wicket takers, excluding tie-break innings."""
    delivery = col("delivery")
    runs = documents.batter_runs(delivery)
    leaderboard_entries = explode_variants(
        {"board": lit("runs"), "player": delivery["batter"], "total": runs},
        {
            "board": lit("sixes"),
            "player": delivery["batter"],
            "total": (runs == 6).cast("int"),
        },
        {
            "board": lit("wickets"),
            "player": delivery["bowler"],
            "total": documents.wickets_taken(delivery),
        },
    )
    entries_df = explode_deliveries(
        _filter_known_season(docs), *alias_columns(_SEASON_FIELDS), regular_only=True
    ).select(*_SEASON_FIELDS, leaderboard_entries)
    totals_df = (
        entries_df.where(all_not_null("player") & (col("total") != 0))
        .groupBy(*_SEASON_FIELDS, "board", "player")
        .agg(F.sum("total").alias("total"))
    )
    return top_n_per_group(
        totals_df.where(col("total") > 0),
        [*_SEASON_FIELDS, "board"],
        desc("total"),
        top_n,
    )


def compute_fielding_stats(docs: DataFrame) -> DataFrame:
    """Count catches, stumpings and run-outs per season and fielder, with the highest single-match total."""
    deliveries_df = explode_deliveries(docs, "info.season")
    wickets_df = deliveries_df.select(
        "doc_id", "season", "delivery.bowler", inline("delivery.wickets")
    )
    kind = col("kind")
    fielders = when(kind == "caught and bowled", array("bowler")).otherwise(
        array_distinct("fielders.name")
    )
    per_match_df = (
        wickets_df.where(
            kind.isin([name for kinds in FIELDING_CREDITS.values() for name in kinds])
        )
        .withColumn("fielder", explode(fielders))
        .where(all_not_null("fielder"))
        .groupBy("season", "fielder", "doc_id")
        .agg(
            count("*").alias("credits"),
            *(
                count_if(kind.isin(*kinds)).alias(name)
                for name, kinds in FIELDING_CREDITS.items()
            ),
        )
    )
    return per_match_df.groupBy("season", "fielder").agg(
        *(F.sum(name).alias(name) for name in FIELDING_CREDITS),
        F.max("credits").alias("best_match"),
    )


def build_venue_rollup(docs: DataFrame) -> DataFrame:
    """Roll up first-innings scores, chases won and toss results by format, venue and season.

    `level` is the number of grouping columns, which distinguishes a subtotal from a group with a null key.
    """
    dimensions = ("match_type", "venue", "season")
    winner = col("info.outcome.winner")
    outcome_flags = {
        "chases_won": winner == documents.nth_innings(2)["team"],
        "toss_winner_won": winner == col("info.toss.winner"),
        "chose_field": col("info.toss.decision") == "field",
    }
    decided_df = docs.where(
        winner.isNotNull() & (size_or_zero("innings") >= REGULAR_INNINGS)
    ).select(
        *(f"info.{name}" for name in dimensions),
        documents.sum_runs(documents.nth_innings(1)["overs"]).alias("first_total"),
        *alias_columns(outcome_flags),
    )
    rollup_df = decided_df.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        count("*").alias("matches"),
        avg("first_total").alias("mean_first_total"),
        F.max("first_total").alias("highest_first_total"),
        *(count_if(name).alias(name) for name in outcome_flags),
    )
    return rollup_df.select(
        "level", *(name for name in rollup_df.columns if name != "level")
    )
