"""Player ratings adjusted for opposition strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    split,
    when,
)

from scorebox.functions.columns import explode_variants, alias_columns, all_not_null
from scorebox.functions.cricket import (
    BATTING,
    BOUNDARY_RUNS,
    BOWLING,
    STRIKE_RATE_BALLS,
    has_modelled_runs,
    rate,
)
from scorebox.operators.fixed_point import solve_fixed_point
from scorebox.sources.scratch import materialize

PRIOR_BALLS = 60
DAMPING = 0.85
RELATIVE_TOLERANCE = 8e-4


def compute_adjusted_rates(
    events: DataFrame, prior_balls: float = PRIOR_BALLS
) -> DataFrame:
    """Estimate each player's runs scored or conceded per 100 balls against average opposition.

    Fits a ridge regression of runs per ball on the overall mean, a batsman effect and a bowler
    effect. The penalty is equivalent to adding `prior_balls` average deliveries to each player's record.
    """
    pairs = materialize(
        events.where(all_not_null("batsman", "bowler") & has_modelled_runs())
        .groupBy("batsman", "bowler")
        .agg(count("*").alias("balls"), F.sum("runs_batter").alias("runs"))
    )
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0
    batsman, bowler = (
        concat(lit(f"{role}:"), name)
        for role, name in ((BATTING, "batsman"), (BOWLING, "bowler"))
    )
    edges = pairs.select(
        explode_variants(
            {"source": batsman, "target": bowler}, {"source": bowler, "target": batsman}
        ),
        "balls",
        "runs",
    )
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        lit(0.0).alias("value"),
    )
    weight = col("balls") + prior_balls
    runs_per_ball = mean + col("value")
    effects = solve_fixed_point(
        nodes,
        edges.drop("runs"),
        message=col("balls") * col("source_value"),
        proposal=(col("runs") - mean * col("balls") - col("inflow")) / weight,
        # The system is diagonally dominant by `prior_balls`, so this bounds the error of every effect.
        error=F.max(F.abs("step") * weight)
        / prior_balls
        / greatest(F.min(F.abs(runs_per_ball)), lit(1e-9)),
        tolerance=RELATIVE_TOLERANCE,
    )
    role_and_name = split("node", ":", 2)
    return effects.select(
        *alias_columns({"role": role_and_name[0], "player": role_and_name[1]}),
        "balls",
        rate("runs", "balls", STRIKE_RATE_BALLS).alias("raw_rate"),
        (STRIKE_RATE_BALLS * runs_per_ball).alias("adjusted_rate"),
    )


def compute_dominance_scores(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over the batsman-bowler graph, normalized to a mean score of 1.

    A boundary adds an edge (a vote) from bowler to batsman, and a dot ball adds one from batsman to bowler.
    """
    is_boundary = coalesce(col("runs_batter").isin(*BOUNDARY_RUNS), lit(False))
    batsman = col("batsman")
    bowler = col("bowler")
    endpoints = {
        "source": when(is_boundary, bowler).otherwise(batsman),
        "target": when(is_boundary, batsman).otherwise(bowler),
    }
    boundaries_and_dots = events.where(
        (batsman != bowler) & (is_boundary | (col("runs_total") == 0))
    )
    edges = materialize(boundaries_and_dots.groupBy(*alias_columns(endpoints)).count())
    zero = lit(0).cast("long")
    degree_counts = explode_variants(
        {"node": "source", "cast": "count", "got": zero},
        {"node": "target", "cast": zero, "got": "count"},
    )
    by_player = edges.select(degree_counts).groupBy("node")
    nodes = by_player.agg(
        F.sum("got").alias("votes"), greatest(F.sum("cast"), lit(1)).alias("given")
    )
    # `value` is the score divided by the weighted out-degree. Redistributing the scores of dangling nodes
    # only scales all scores uniformly, so it is skipped and the result is divided by its mean instead,
    # which at worst doubles the relative error.
    out_degree = col("given")
    solution = solve_fixed_point(
        nodes.withColumn("value", 1 / out_degree),
        edges,
        message=col("count") * col("source_value"),
        proposal=(1 - damping + damping * col("inflow")) / out_degree,
        error=2 * F.max(F.abs("step") * out_degree) / (1 - damping),
        tolerance=RELATIVE_TOLERANCE,
    )
    score = col("value") * out_degree
    mean = solution.agg(avg(score)).first()[0] or 1.0
    return solution.select(
        col("node").alias("player"), "votes", (score / mean).alias("score")
    )
