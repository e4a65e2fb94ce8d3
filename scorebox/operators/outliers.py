"""Outlier detection against baselines other than the global mean: recent form, venue context and the median."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    count,
    sqrt,
    try_divide,
)

from scorebox.functions import documents
from scorebox.functions.columns import evaluate_once, all_not_null, array_sum_double
from scorebox.functions.cricket import STRIKE_RATE_BALLS, match_phase, rate
from scorebox.functions.joins import lookup
from scorebox.functions.statistics import (
    Z_THRESHOLD,
    is_outlier,
    sample_stddev,
    z_score,
)
from scorebox.operators.archive import explode_deliveries
from scorebox.operators.ordered import OrderedGroups
from scorebox.operators.players import aggregate_batting_by_match
from scorebox.operators.ranking import QUALIFYING_BALLS_FACED
from scorebox.sources.scratch import materialize

FORM_WINDOW_MATCHES = 10
MIN_FORM_MATCHES = 5
MIN_PHASE_BALLS = 12

# The modified z-score of Iglewicz and Hoaglin (1993), and their recommended threshold.
MAD_SCALE = 0.6745
ROBUST_THRESHOLD = 3.5


def detect_form_outliers(
    events: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return strike rate outliers against each batsman's previous ten qualifying matches, with no lookahead."""
    performances = (
        aggregate_batting_by_match(events)
        .where(col("balls") >= QUALIFYING_BALLS_FACED)
        .select(
            "batsman",
            "match_id",
            "started_at",
            rate("runs", "balls", STRIKE_RATE_BALLS).alias("strike_rate"),
        )
    )
    by_batsman = OrderedGroups.of(performances, ["batsman"], ["started_at", "match_id"])
    size = col("history_size")
    mean = col("form_rate")
    stddev = sqrt(
        try_divide(
            array_sum_double("history", lambda x: (x - mean) * (x - mean)), size - 1
        )
    )
    return (
        by_batsman.with_previous("history", "strike_rate", FORM_WINDOW_MATCHES)
        .result()
        .withColumn("history", evaluate_once(col("history")))
        .withColumn("history_size", F.size("history"))
        .where(
            (size >= MIN_FORM_MATCHES) & (array_max("history") > array_min("history"))
        )
        .withColumn(
            "form_rate", evaluate_once(try_divide(array_sum_double("history"), size))
        )
        .withColumn("z_score", z_score("strike_rate", mean, stddev))
        .where(is_outlier("z_score", threshold))
        .drop("history")
    )


def detect_contextual_outliers(
    docs: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return innings phases whose run rate is an outlier for that venue, match type and phase."""
    delivery = col("delivery")
    context_keys = ["venue", "match_type", "match_phase"]
    valid_docs = docs.where(all_not_null("info.venue", "info.match_type"))
    phase_rates = materialize(
        explode_deliveries(
            valid_docs, "info.venue", "info.match_type", regular_only=True
        )
        .groupBy(
            "doc_id",
            "innings_no",
            match_phase().alias("match_phase"),
            "team",
            "venue",
            "match_type",
        )
        .agg(
            F.sum(documents.total_runs(delivery)).alias("runs"),
            F.sum(documents.legal_balls(delivery)).alias("balls"),
        )
        .where(col("balls") >= MIN_PHASE_BALLS)
        .withColumn("run_rate", rate("runs", "balls"))
        .drop("runs", "balls")
    )
    baselines = phase_rates.groupBy(*context_keys).agg(
        count("*").alias("context_size"),
        avg("run_rate").alias("context_rate"),
        sample_stddev("run_rate").alias("deviation"),
    )
    scored = lookup(phase_rates, baselines, context_keys).withColumn(
        "z_score", z_score("run_rate", "context_rate", "deviation")
    )
    return scored.where(is_outlier("z_score", threshold)).drop("deviation")


def _medians_from_histogram(
    histogram: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Compute the exact median of `value` weighted by `count`. Returns one row per role, so at most two."""
    value_counts = histogram.select("metric_type", value.alias("value"), "count")
    cumulative = (
        OrderedGroups.of(value_counts, ["metric_type"], ["value"])
        .with_running_sums(through=col("count"))
        .result()
    )
    midpoints = value_counts.groupBy("metric_type").agg(
        (F.sum("count") / 2).alias("half")
    )
    contains_midpoint = col("half").between(
        col("through") - col("count"), col("through")
    )
    median_rows = cumulative.join(broadcast(midpoints), "metric_type").where(
        contains_midpoint
    )
    return median_rows.groupBy("metric_type").agg(avg("value").alias(output_col))


def detect_mad_outliers(
    performances: DataFrame, threshold: float = ROBUST_THRESHOLD
) -> DataFrame:
    """Return outliers per metric type, using the exact median and median absolute deviation (MAD).

    Both medians are computed from a histogram of the rates with a distributed sort and running sum.
    """
    histogram = materialize(performances.groupBy("metric_type", "rate").count())
    deviation = col("rate") - col("median_rate")
    medians = broadcast(
        materialize(_medians_from_histogram(histogram, col("rate"), "median_rate"))
    )
    mads = broadcast(
        _medians_from_histogram(
            histogram.join(medians, "metric_type"), F.abs(deviation), "median_deviation"
        )
    )
    return (
        performances.join(medians, "metric_type")
        .join(mads, "metric_type")
        .withColumn("score", try_divide(MAD_SCALE * deviation, "median_deviation"))
        .where(F.abs("score") >= threshold)
    )
