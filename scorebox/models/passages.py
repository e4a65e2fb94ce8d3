"""Anomaly detection for passages of play, based on their deviation from a ball outcome model.

The model is a Markov chain. It predicts a ball's outcome from the previous two and the match state:
format, innings, phase and wickets down. Sparse counts are smoothed hierarchically, backing off to the match
state and last ball, then the match state alone, then the overall distribution (MacKay and Peto, 1995).
"""

import math
from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    instr,
    lead,
    least,
    left,
    length,
    lit,
    log,
    log2,
    lpad,
    max_by,
    octet_length,
    posexplode_outer,
    replace,
    right,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import sum_columns, alias_columns
from scorebox.functions.cricket import DEATH_OVERS, MIDDLE_OVERS, POWERPLAY, match_phase
from scorebox.models.store import (
    HELD_OUT_FROM,
    load_parameters,
    save_evaluation,
    save_parameters,
)
from scorebox.operators.archive import (
    REGULAR_INNINGS,
    SHORT_FORMAT_OVERS,
    explode_innings,
)
from scorebox.operators.ordered import number_rows
from scorebox.sources.scratch import materialize, create_small_df

# Ball outcomes and their symbols. Three runs count as two, five as four and more than six as six.
OUTCOME_SYMBOLS = {
    "dots": ".",
    "singles": "1",
    "twos": "2",
    "fours": "4",
    "sixes": "6",
    "extras": "+",
    "wickets": "W",
}

# Context features and their cardinalities: 3,456 contexts, regardless of the archive's size.
# A previous ball is one of the outcomes, or missing at the start of an innings.
_CONTEXT_CARDINALITIES = {
    "format": 2,
    "innings": 3,
    "phase": 3,
    "wickets": 3,
    "last": 8,
    "last_but_one": 8,
}
_SMOOTHING_BALLS = 400


def _encode_outcome(delivery: Column) -> Column:
    runs = documents.total_runs(delivery)
    return (
        when(documents.departures(delivery) > 0, "W")
        .when(documents.legal_balls(delivery) == 0, "+")
        .when(runs <= 0, ".")
        .when(runs == 1, "1")
        .when(runs <= 3, "2")
        .when(runs <= 5, "4")
        .otherwise("6")
    )


def _count_outcome(outcome: str, symbols: Column) -> Column:
    return octet_length(symbols) - octet_length(
        replace(symbols, lit(OUTCOME_SYMBOLS[outcome]))
    )


def encode_overs(docs: DataFrame, held_out_from: date = HELD_OUT_FROM) -> DataFrame:
    """Return one row per over bowled, with its `outcomes` as symbols, the preceding outcomes and the match state."""

    def encode_innings(innings: Column) -> Column:
        symbols = transform(
            innings["overs"],
            lambda over: concat_ws("", transform(over["deliveries"], _encode_outcome)),
        )
        return struct(
            *alias_columns(
                {
                    "team": innings["team"],
                    "numbers": innings["overs"]["over"],
                    "signs": symbols,
                }
            )
        )

    match_flags = {
        "held_out": coalesce(documents.match_date() >= held_out_from, lit(False)),
        "long_format": coalesce(col("info.overs") > SHORT_FORMAT_OVERS, lit(False)),
    }
    previous_symbols = concat_ws("", F.slice("signs", 1, col("at")))
    return (
        explode_innings(
            docs.withColumn("innings", transform("innings", encode_innings)),
            *alias_columns(match_flags),
        )
        .select("doc_id", "innings_no", *match_flags, "inning.*")
        .select("*", posexplode_outer("signs").alias("at", "outcomes"))
        .where(col("outcomes") != "")
        .withColumn("over", col("numbers")[col("at")])
        .withColumn("wickets_before", _count_outcome("wickets", previous_symbols))
        .withColumn("signs_before", lpad(right(previous_symbols, lit(2)), 2, "^"))
        .drop("numbers", "signs")
    )


def _explode_balls(overs_df: DataFrame) -> DataFrame:
    """Return one row per ball, with zero-based `context` and `outcome` indices."""
    ball = col("ball")

    def symbol_index(lag: int) -> Column:
        return instr(
            lit("".join(OUTCOME_SYMBOLS.values())),
            substr(col("signs"), ball + (2 - lag), lit(1)),
        )

    wickets = col("wickets_before") + _count_outcome(
        "wickets", left("outcomes", ball - 1)
    )
    features = {
        "format": col("long_format").cast("int"),
        "innings": least(col("innings_no") - 1, lit(REGULAR_INNINGS)),
        "phase": array_position(
            lit([POWERPLAY, MIDDLE_OVERS, DEATH_OVERS]), match_phase()
        )
        - 1,
        "wickets": least(floor(wickets / 3), lit(2)),
        "last": symbol_index(1),
        "last_but_one": symbol_index(2),
    }
    context = lit(0)
    for dimension, cardinality in _CONTEXT_CARDINALITIES.items():
        context = context * cardinality + features[dimension]
    return (
        overs_df.withColumn("signs", concat("signs_before", "outcomes"))
        .withColumn("ball", explode(sequence(lit(1), length("outcomes"))))
        .withColumns({"context": context, "outcome": symbol_index(0) - 1})
    )


def fit(overs_df: DataFrame, model_path: str) -> None:
    """Count each outcome in each context, excluding held-out matches, and save the counts."""
    counts = np.zeros(
        (math.prod(_CONTEXT_CARDINALITIES.values()), len(OUTCOME_SYMBOLS)),
        dtype=np.int64,
    )
    train_df = _explode_balls(overs_df.where(~col("held_out")))
    for context, outcome, ball_count in (
        train_df.groupBy("context", "outcome").count().collect()
    ):
        counts[context, outcome] = ball_count
    save_parameters(
        overs_df.sparkSession,
        model_path,
        context=_CONTEXT_CARDINALITIES,
        outcomes=list(OUTCOME_SYMBOLS),
        counts=counts.tolist(),
    )


def _load_probabilities(
    spark: SparkSession, model_path: str
) -> tuple[DataFrame, list[float]]:
    """Return the saved model's outcome probabilities (`chances`) per `context`, and the marginal probabilities."""
    counts = np.reshape(
        load_parameters(spark, model_path)["counts"],
        (*_CONTEXT_CARDINALITIES.values(), len(OUTCOME_SYMBOLS)),
    )

    def smooth(
        marginalized_dims: Iterable[str], prior: np.ndarray | float
    ) -> np.ndarray:
        axes = tuple(
            list(_CONTEXT_CARDINALITIES).index(dimension)
            for dimension in marginalized_dims
        )
        smoothed_counts = (
            counts.sum(axis=axes, keepdims=True) + _SMOOTHING_BALLS * prior
        )
        return smoothed_counts / smoothed_counts.sum(axis=-1, keepdims=True)

    marginal_probs = smooth(_CONTEXT_CARDINALITIES, 1 / len(OUTCOME_SYMBOLS))
    conditional_probs = smooth(
        [], smooth(["last_but_one"], smooth(["last", "last_but_one"], marginal_probs))
    )
    context_rows = enumerate(
        conditional_probs.reshape(-1, len(OUTCOME_SYMBOLS)).tolist()
    )
    return (
        create_small_df(spark, context_rows, "context long, chances array<double>"),
        marginal_probs.ravel().tolist(),
    )


def score_overs(overs_df: DataFrame, model_path: str) -> DataFrame:
    """Return each over's expected outcome counts and surprisal in bits under the saved model."""
    contexts_df, marginal_probs = _load_probabilities(overs_df.sparkSession, model_path)
    conditional_probs = col("chances")
    outcome = col("outcome")
    return (
        _explode_balls(overs_df)
        .join(broadcast(contexts_df), "context", "left")
        .groupBy("doc_id", "innings_no", "at", "team", "over", "held_out", "outcomes")
        .agg(
            *(
                F.sum(conditional_probs[index]).alias(name)
                for index, name in enumerate(OUTCOME_SYMBOLS)
            ),
            F.sum(-log2(conditional_probs[outcome])).alias("surprise"),
            F.sum(-log2(lit(marginal_probs)[outcome])).alias("naive"),
        )
    )


def _score_passages(scored_overs_df: DataFrame) -> DataFrame:
    """Return each pair of consecutive overs with its `score` and the outcome that contributes most to it."""
    pairs_df = scored_overs_df.select(
        *("doc_id", "innings_no", "at", "team"),
        col("over").alias("first_over"),
        coalesce(lead("over").over(_innings_window()), "over").alias("last_over"),
        concat_ws(" ", "outcomes", lead("outcomes").over(_innings_window())).alias(
            "outcomes"
        ),
        *(
            F.sum(name).over(_innings_window().rowsBetween(0, 1)).alias(name)
            for name in OUTCOME_SYMBOLS
        ),
    )
    g_terms, contributions = [], []
    for name in OUTCOME_SYMBOLS:
        observed = _count_outcome(name, col("outcomes"))
        g_terms.append(
            when(observed > 0, 2 * observed * log(observed / col(name))).otherwise(0.0)
        )
        contributions.append(
            struct(
                *alias_columns(
                    {
                        "part": g_terms[-1],
                        "excess_of": lit(name),
                        "seen": observed,
                        "expected": name,
                    }
                )
            )
        )
    scored_df = pairs_df.withColumns(
        {"finding": greatest(*contributions), "score": sum_columns(g_terms)}
    )
    return scored_df.select("*", "finding.*").drop("finding", "part", *OUTCOME_SYMBOLS)


def _innings_window() -> WindowSpec:
    return Window.partitionBy("doc_id", "innings_no").orderBy("at")


def rank_anomalous_passages(scored_overs_df: DataFrame) -> DataFrame:
    """Rank the two-over passages whose score is a local maximum, with the most anomalous in `place` 1.

    `score` is the G statistic of a passage's observed outcomes against those expected in its contexts, so
    heavy scoring late in an innings is not flagged, but a scoreless finish is. `excess_of`, `seen` and
    `expected` describe the outcome that contributes most to the score.
    """
    is_peak = col("at") == max_by("at", struct("score", -col("at"))).over(
        _innings_window().rowsBetween(-1, 1)
    )
    peaks_df = (
        _score_passages(scored_overs_df)
        .withColumn("is_peak", is_peak)
        .where("is_peak")
        .drop("is_peak")
    )
    return number_rows(
        materialize(peaks_df), [desc("score"), "doc_id", "innings_no", "at"], "place"
    ).drop("at")


def evaluate(scored_overs_df: DataFrame, model_path: str) -> dict:
    """Report held-out cross-entropy in bits per ball, compared with a baseline that ignores context."""
    total_balls = F.sum(length("outcomes"))
    ball_count, model_bits, baseline_bits = (
        scored_overs_df.where("held_out")
        .agg(total_balls, F.sum("surprise") / total_balls, F.sum("naive") / total_balls)
        .first()
    )
    spark = scored_overs_df.sparkSession
    return save_evaluation(
        spark,
        model_path,
        measure="bits per ball",
        rows=ball_count or 0,
        model=model_bits,
        baseline=baseline_bits,
    )
