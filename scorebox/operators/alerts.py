"""Z-score alerts for performances that are outliers among all performances in the same role."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, explode, lit, when

from scorebox import schemas
from scorebox.functions.columns import alias_columns, all_not_null
from scorebox.functions.cricket import (
    BATTING,
    BOWLING,
    balls_per_rate,
    overs_notation,
    published_rate,
)
from scorebox.functions.joins import lookup, union_by_name
from scorebox.functions.statistics import (
    Z_THRESHOLD,
    is_outlier,
    sample_stddev,
    z_score,
)
from scorebox.sources.scratch import materialize

ROLES = (BATTING, BOWLING)
PERFORMANCE_KEY = ("metric_type", "player_name", "match_id")
MIN_OVERS = 1.0

# Alert column names for each role's rate and z-score.
ALERT_COLUMNS = {
    BATTING: ("strike_rate", "sr_z_score"),
    BOWLING: ("economy_rate", "econ_z_score"),
}


def union_performances(
    player_stats_df: DataFrame, bowler_stats_df: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Union both roles as `metric_type, player_name, match_id, rate` plus `apart`. Bowlers need a full over."""
    dfs_by_role = {
        BATTING: player_stats_df,
        BOWLING: bowler_stats_df.where(col("overs_bowled") >= MIN_OVERS),
    }
    return union_by_name(
        df.withColumns(
            {"metric_type": lit(role), "rate": col(ALERT_COLUMNS[role][0])}
        ).select(*PERFORMANCE_KEY, "rate", *apart)
        for role, df in dfs_by_role.items()
    )


def _key_by_performance(totals_df: DataFrame) -> DataFrame:
    """Filter gold totals to batting and bowling rows, and add the performance key columns."""
    role = when(col("gold_table") == "player_stats", BATTING).when(
        col("gold_table") == "bowler_stats", BOWLING
    )
    return totals_df.withColumns(
        {"metric_type": role, "player_name": col("name")}
    ).where(all_not_null("metric_type"))


def _qualified_rate(runs: Column, balls: Column) -> Column:
    """Return a performance's rate, or null if it has too few balls to qualify."""
    is_qualified = when(col("metric_type") == BATTING, balls > 0).otherwise(
        overs_notation(balls) >= MIN_OVERS
    )
    return when(
        is_qualified, published_rate(runs, balls, balls_per_rate("metric_type"))
    )


def performances_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive the same populations as `union_performances` directly from gold totals, in a single pass."""
    rate = _qualified_rate(col("runs"), col("balls"))
    return (
        _key_by_performance(totals_df)
        .select(*PERFORMANCE_KEY, rate.alias("rate"))
        .where(all_not_null("rate"))
    )


def _population_stats(performances_df: DataFrame, *apart: str) -> DataFrame:
    return performances_df.groupBy("metric_type", *apart).agg(
        count("rate").alias("members"),
        avg("rate").alias("mean_rate"),
        sample_stddev("rate").alias("stddev_rate"),
    )


def baselines(performances_df: DataFrame) -> DataFrame:
    """Return the count, mean and sample standard deviation per role: always two rows, even if a role has no data."""
    single_row_df = performances_df.sparkSession.range(1, numPartitions=1)
    roles_df = single_row_df.select(explode(lit(list(ROLES))).alias("metric_type"))
    return _population_stats(union_by_name([performances_df, roles_df]))


def score(
    performances_df: DataFrame,
    against: DataFrame | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Add each rate's `z_score`, to two decimal places, against the given baselines or its own population.

    `apart` lists additional grouping columns that split each role into separate populations.
    """
    against = _population_stats(performances_df, *apart) if against is None else against
    # Without extra grouping keys there is one row per role, so the broadcast is two rows at any scale.
    joined_df = lookup(
        performances_df,
        against if apart else broadcast(against),
        ["metric_type", *apart],
    )
    z = F.round(z_score("rate", "mean_rate", "stddev_rate"), 2)
    return joined_df.select(*performances_df.columns, z.alias("z_score"))


def raise_alerts(
    performances_df: DataFrame,
    threshold: float = Z_THRESHOLD,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return one alert per performance whose absolute z-score reaches the threshold."""
    output_cols = {"is_anomaly": lit(True), "z_score_threshold": lit(float(threshold))}
    for role, (rate_name, score_name) in ALERT_COLUMNS.items():
        in_role = col("metric_type") == role
        output_cols |= {
            rate_name: when(in_role, col("rate")),
            score_name: when(in_role, col("z_score")),
        }
    outliers_df = score(performances_df, apart=apart).where(
        is_outlier("z_score", threshold)
    )
    return outliers_df.withColumns(output_cols).select(*schemas.ALERT.names, *apart)


def diff_alerts(
    totals_df: DataFrame, batch_totals_df: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return performances whose alert is raised, cleared or revised when a batch's totals are added to gold totals.

    The before and after states each use their own baseline, so a shifted mean can affect performances outside the batch.
    """
    combined_df = union_by_name(
        [
            totals_df.withColumns({"old_runs": col("runs"), "old_balls": col("balls")}),
            batch_totals_df,
        ]
    )
    rate_cols = {
        "rate_before": _qualified_rate(F.sum("old_runs"), F.sum("old_balls")),
        "rate_after": _qualified_rate(F.sum("runs"), F.sum("balls")),
    }
    rates_df = materialize(
        _key_by_performance(combined_df)
        .groupBy(*PERFORMANCE_KEY)
        .agg(*alias_columns(rate_cols))
    )
    scored_df = rates_df
    for suffix in ("before", "after"):
        rate_mapping = {"rate": col(f"rate_{suffix}")}
        scored_df = score(
            scored_df.withColumns(rate_mapping),
            against=baselines(rates_df.withColumns(rate_mapping)),
        )
        scored_df = scored_df.withColumnRenamed("z_score", f"z_{suffix}")
    was_flagged = is_outlier("z_before", threshold)
    is_flagged = is_outlier("z_after", threshold)
    change_type = (
        when(is_flagged & ~was_flagged, "raised")
        .when(was_flagged & ~is_flagged, "cleared")
        .when(was_flagged & (col("rate_before") != col("rate_after")), "revised")
    )
    changes_df = scored_df.select(
        *PERFORMANCE_KEY, change_type.alias("change"), *rate_cols, "z_before", "z_after"
    )
    return changes_df.where(all_not_null("change"))
