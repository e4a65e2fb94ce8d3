"""Flatten match documents into innings and delivery rows, and compute per-document summaries.

Each document is a single row holding one match, so per-innings operations need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    flatten,
    get,
    inline,
    posexplode,
    size,
    transform,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import (
    ColumnOrName,
    size_or_zero,
    alias_columns,
    array_sum,
)
from scorebox.functions.cricket import BALLS_PER_OVER, match_phase, rate
from scorebox.operators.gold import describe_phases

# Any innings after these is a tie-break.
REGULAR_INNINGS = 2
SHORT_FORMAT_OVERS = 20


def filter_twenty_over_matches(docs: DataFrame) -> DataFrame:
    """Keep matches of twenty six-ball overs a side in which both sides batted."""
    return docs.where(
        (col("info.overs") == SHORT_FORMAT_OVERS)
        & (col("info.balls_per_over") == BALLS_PER_OVER)
        & (size_or_zero("innings") >= REGULAR_INNINGS)
    )


def explode_innings(
    docs: DataFrame, *extra_cols: ColumnOrName, regular_only: bool = False
) -> DataFrame:
    """Return one row per innings: `doc_id`, `extra_cols`, a one-based `innings_no` and the `inning` struct."""
    innings = F.slice("innings", 1, REGULAR_INNINGS) if regular_only else col("innings")
    innings_df = docs.select(
        "doc_id", *extra_cols, posexplode(innings).alias("innings_no", "inning")
    )
    return innings_df.withColumn("innings_no", col("innings_no") + 1)


def explode_deliveries(
    docs: DataFrame, *extra_cols: ColumnOrName, regular_only: bool = False
) -> DataFrame:
    """Expand `explode_innings` to one row per delivery, with `team`, `over`, `ball` and the `delivery` struct."""
    return _unnest_overs(
        explode_innings(docs, *extra_cols, regular_only=regular_only),
        col("inning.overs"),
    )


def explode_numbered_deliveries(innings_df: DataFrame) -> DataFrame:
    """Explode innings rows like `explode_deliveries`, adding each delivery's one-based `seq` within its innings."""
    deliveries_df = _unnest_overs(
        innings_df, documents.overs_with_offsets(col("inning"))
    )
    return deliveries_df.withColumn(
        "seq", (col("bowled_before") + col("ball")).cast("int")
    ).drop("bowled_before")


def _unnest_overs(innings_df: DataFrame, overs: Column) -> DataFrame:
    """Explode overs into deliveries. `ball` is the one-based position in the over, including wides and no-balls."""
    return (
        innings_df.select("*", "inning.team", inline(overs))
        .select("*", posexplode("deliveries").alias("ball", "delivery"))
        .withColumn("ball", col("ball") + 1)
        .drop("inning", "deliveries")
    )


def flat_deliveries(docs: DataFrame) -> DataFrame:
    """Return every delivery with its first wicket, uniquely keyed by `doc_id, innings_no, seq`."""
    delivery = col("delivery")
    wicket = get(delivery["wickets"], 0)
    return explode_numbered_deliveries(
        explode_innings(docs, documents.match_id().alias("match_id"))
    ).select(
        *("doc_id", "innings_no", "seq", "match_id", "team", "over", "ball"),
        *alias_columns(documents.event_fields(delivery)),
        (documents.departures(delivery) > 0).cast("int").alias("is_wicket"),
        wicket["player_out"].alias("player_out"),
        wicket["kind"].alias("wicket_kind"),
    )


def phase_summary(docs: DataFrame) -> DataFrame:
    """Build the gold phase table per document, including the wickets that the feed lacks."""
    delivery = col("delivery")
    phases_df = (
        explode_deliveries(docs)
        .groupBy(
            "doc_id",
            col("team").alias("batting_team"),
            match_phase().alias("match_phase"),
        )
        .agg(
            F.sum(documents.total_runs(delivery)).alias("runs"),
            F.sum(documents.legal_balls(delivery)).alias("balls"),
            F.sum(documents.wickets_lost(delivery)).alias("wickets"),
        )
    )
    return describe_phases(phases_df, "doc_id")


def declared_powerplays(docs: DataFrame) -> DataFrame:
    """Summarize scoring in each powerplay a document declares. A ball counts in every powerplay that covers it.

    Bounds use over.ball notation, and a wide or no-ball shares the number of the next legal ball.
    """
    lower_bound, upper_bound = (
        F.round(col("powerplay")[bound] * 10) for bound in ("from", "to")
    )

    def filter_powerplay_deliveries(over: Column) -> Column:
        over_start = over["over"].cast("long") * 10 + 1
        deliveries = over["deliveries"]

        def is_in_powerplay(_: Column, index: Column) -> Column:
            ball_position = over_start + array_sum(
                F.slice(deliveries, 1, index), documents.legal_balls
            )
            return ball_position.between(col("first"), col("last"))

        # Most overs are entirely outside the powerplay, so skip the per-delivery check for them.
        overlaps = (over_start <= col("last")) & (
            over_start + size(deliveries) > col("first")
        )
        return when(overlaps, F.filter(deliveries, is_in_powerplay))

    powerplays_df = (
        explode_innings(docs)
        .select(
            "doc_id",
            "innings_no",
            "inning.overs",
            posexplode("inning.powerplays").alias("at", "powerplay"),
        )
        .withColumns({"first": lower_bound, "last": upper_bound})
        .withColumn(
            "played",
            flatten(array_compact(transform("overs", filter_powerplay_deliveries))),
        )
    )
    return powerplays_df.select(
        "doc_id",
        "innings_no",
        (col("at") + 1).alias("powerplay_no"),
        "powerplay.type",
        array_sum("played", documents.total_runs).alias("runs"),
        array_sum("played", documents.legal_balls).alias("legal_balls"),
        array_sum("played", documents.wickets_lost).alias("wickets"),
    ).withColumn("run_rate", rate("runs", "legal_balls"))
