"""Approximate queries backed by sketches, whose size doesn't grow with the data."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import alerts, sketches
from scorebox.plans import incremental
from scorebox.queries.medallion import compute_player_totals
from scorebox.sources import datasets
from scorebox.sources.scratch import new_scratch_path


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of strike rate and economy over all performances, to choose alert thresholds.

    One row per role and percentile. The relative rank error is at most 1 in 10,000.
    """
    return sketches.estimate_rate_quantiles(
        alerts.performances_from_totals(
            compute_player_totals(datasets.ball_events(spark, data_dir))
        )
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players, matches and pairings per month, year and overall from stored monthly sketches.

    One row per period. `events` is exact, and the estimates have a standard error under 1%.
    """
    events = datasets.ball_events(spark, data_dir)
    sketch_table = incremental.add_monthly_sketches(
        events, new_scratch_path(spark, "sketches"), batch="history"
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the players who faced or bowled at least 0.1% of all deliveries.

    One row per role and player, with the player's estimated delivery count and the role's exact total.
    """
    return sketches.find_frequent_players(datasets.ball_events(spark, data_dir))
