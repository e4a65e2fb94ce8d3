"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from scorebox.functions.columns import all_not_null, to_utc_date
from scorebox.functions.cricket import explode_by_role

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
HEAVY_HITTER_SHARE = 0.001

DISTINCT_COUNTS = ("players", "matches", "pairings")

# Quantile rank error is at most 1 in 10,000; distinct counts have a standard error of 0.8%.
_QUANTILE_ACCURACY = 10_000
_HLL_LG_CONFIG_K = 14
# Sketches are merged in this many groups first, so that no task receives one from every input split.
_MERGE_GROUPS = 256


def estimate_rate_quantiles(
    performances: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate rate percentiles per metric type. Results are observed values, never interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = performances.groupBy("metric_type").agg(
        count("*").alias("members"),
        percentile_approx("rate", fractions, _QUANTILE_ACCURACY).alias("rates"),
    )
    pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), col("rates").alias("rate")
    )
    return quantiles.select("*", inline(pairs)).select(
        "metric_type", "percentile", "members", "rate"
    )


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def _merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    unions = (hll_union_agg(name).alias(name) for name in DISTINCT_COUNTS)
    return sketches.groupBy(key).agg(F.sum("events").alias("events"), *unions)


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch takes one column and skips empty strings."""
    return hll_sketch_agg(
        when(all_not_null(*columns), xxhash64(*columns)), _HLL_LG_CONFIG_K
    )


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of players, matches and pairings per UTC month."""
    batter_sketch = hll_union(
        _distinct_sketch("batsman"), _distinct_sketch("non_striker")
    )
    salted_events = events.withColumns(
        {"month": trunc(to_utc_date("event_time"), "month"), "group": _merge_group()}
    )
    partial_sketches = salted_events.groupBy("month", "group").agg(
        count("*").alias("events"),
        hll_union(batter_sketch, _distinct_sketch("bowler")).alias("players"),
        _distinct_sketch("match_id").alias("matches"),
        _distinct_sketch("batsman", "bowler").alias("pairings"),
    )
    return _merge_sketches(partial_sketches, "month")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll monthly sketches up into monthly, yearly and overall estimates. A month may have several input rows."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    by_period = _merge_sketches(
        sketches.withColumn("period", explode(periods)), "period"
    )
    return by_period.withColumns(
        {name: hll_sketch_estimate(name) for name in DISTINCT_COUNTS}
    )


def find_frequent_players(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find players with at least `min_share` of the deliveries in their role, using frequent-item sketches.

    Tracking 10 / min_share names bounds the error in a player's share to a third of `min_share`, and counts
    are never underestimated. A threshold of 0.9 * min_share therefore gives no false negatives and excludes
    every player below half of `min_share`.
    """
    max_items_tracked = round(10 / min_share)
    top_k = round(2 / min_share)
    player_events = events.select(
        _merge_group().alias("group"), explode_by_role()
    ).where(all_not_null("player"))
    partial_sketches = player_events.groupBy("role", "group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(player, {max_items_tracked})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("role").agg(
        F.sum("rows").alias("role_deliveries"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    counts = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "player", "deliveries"
    )
    estimates = merged_sketches.select("role", counts, "role_deliveries")
    return estimates.where(
        col("deliveries") >= 0.9 * min_share * col("role_deliveries")
    )
