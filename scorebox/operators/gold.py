"""Gold tables: batting and bowling per player and match, and scoring per team and phase.

All three derive from `totals`, additive aggregates with a common schema. They therefore share one scan and
one shuffle, and a new batch is merged by summing. Rates are computed from the totals in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorebox.functions.columns import ColumnOrName, explode_variants, alias_columns
from scorebox.functions.cricket import (
    BALLS_PER_OVER,
    STRIKE_RATE_BALLS,
    overs_notation,
    published_rate,
)
from scorebox.schemas import GOLD_TOTALS, GOLD_TOTALS_KEY

PLAYER_TABLES = ("player_stats", "bowler_stats")

# Silver columns required by `totals`.
SILVER_COLUMNS = (
    "match_id",
    "batting_team",
    "match_phase",
    "striker",
    "bowler",
    "total_runs",
    "batter_runs",
    "is_legal_delivery",
    "is_wicket",
)


def _contributions() -> dict[str, dict[str, ColumnOrName]]:
    """Map silver columns to the totals schema for each table. A row with a null striker is not a ball faced."""
    null_phase = lit(None).cast("string")
    zero_wickets = lit(0)
    balls_faced = col("striker").isNotNull().cast("int")
    columns = ("name", "match_phase", "runs", "balls", "wickets")
    return {
        table: dict(zip(columns, values, strict=True))
        for table, *values in (
            (
                "player_stats",
                "striker",
                null_phase,
                "batter_runs",
                balls_faced,
                zero_wickets,
            ),
            (
                "bowler_stats",
                "bowler",
                null_phase,
                "total_runs",
                "is_legal_delivery",
                zero_wickets,
            ),
            (
                "phase_summary",
                "batting_team",
                "match_phase",
                "total_runs",
                "is_legal_delivery",
                "is_wicket",
            ),
        )
    }


def totals(silver: DataFrame, *tables: str, apart: Sequence[str] = ()) -> DataFrame:
    """Aggregate runs, balls and wickets for the given gold tables (all three by default).

    `apart` lists extra grouping columns, which appear after `match_id` in the output tables.
    """
    contributions = _contributions()
    variants = [
        {"gold_table": lit(table), **contributions[table]}
        for table in tables or contributions
    ]
    return merge_totals(silver.select("match_id", *apart, explode_variants(*variants)))


def _extra_key_columns(totals: DataFrame) -> list[str]:
    return [name for name in totals.columns if name not in GOLD_TOTALS.names]


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial totals by key."""
    sums = [F.sum(name).alias(name) for name in ("runs", "balls", "wickets")]
    return partial_totals.groupBy(
        *GOLD_TOTALS_KEY, *_extra_key_columns(partial_totals)
    ).agg(*sums)


def player_stats(totals: DataFrame) -> DataFrame:
    """Return runs, deliveries faced (including wides) and strike rate per batsman and match."""
    return totals.where(
        (col("gold_table") == "player_stats") & (col("balls") > 0)
    ).select(
        col("name").alias("player_name"),
        "match_id",
        *_extra_key_columns(totals),
        col("runs").alias("total_runs"),
        col("balls").alias("balls_faced"),
        published_rate("runs", "balls", STRIKE_RATE_BALLS).alias("strike_rate"),
    )


def bowler_stats(
    totals: DataFrame, balls_per_over: int | Column = BALLS_PER_OVER
) -> DataFrame:
    """Return runs conceded (including extras), overs and economy per bowler and match with at least one legal ball."""
    return totals.where(
        (col("gold_table") == "bowler_stats") & (col("balls") > 0)
    ).select(
        col("name").alias("player_name"),
        "match_id",
        *_extra_key_columns(totals),
        col("runs").alias("runs_conceded"),
        col("balls").alias("legal_balls_bowled"),
        overs_notation("balls", balls_per_over).alias("overs_bowled"),
        published_rate("runs", "balls", balls_per_over).alias("economy_rate"),
    )


def phase_summary(
    totals: DataFrame, balls_per_over: int | Column = BALLS_PER_OVER
) -> DataFrame:
    """Return runs and run rate per match, batting team and phase. The rate is null if there are no legal balls."""
    phase_totals = totals.where(col("gold_table") == "phase_summary").withColumnRenamed(
        "name", "batting_team"
    )
    return describe_phases(
        phase_totals,
        "match_id",
        *_extra_key_columns(totals),
        balls_per_over=balls_per_over,
    )


def describe_phases(
    phase_totals: DataFrame,
    *match_keys: str,
    balls_per_over: int | Column = BALLS_PER_OVER
) -> DataFrame:
    """Derive the phase summary columns from `runs, balls, wickets` per match, batting team and phase."""
    return phase_totals.select(
        *match_keys,
        "batting_team",
        "match_phase",
        *alias_columns(
            {
                "phase_runs": "runs",
                "phase_legal_balls": "balls",
                "phase_wickets_lost": "wickets",
            }
        ),
        published_rate("runs", "balls", balls_per_over).alias("phase_run_rate"),
    )


def finish(
    totals: DataFrame, balls_per_over: int | Column = BALLS_PER_OVER
) -> dict[str, DataFrame]:
    """Build the three gold tables from their totals, keyed by table name."""
    return {
        "player_stats": player_stats(totals),
        "bowler_stats": bowler_stats(totals, balls_per_over),
        "phase_summary": phase_summary(totals, balls_per_over),
    }


def build(silver: DataFrame, table: str) -> DataFrame:
    """Build a single gold table directly from silver."""
    return finish(totals(silver, table))[table]
