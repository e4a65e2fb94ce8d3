"""Column expressions for cricket metrics: legal balls, phases, overs and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, try_divide, when

from scorebox.functions.columns import ColumnOrName, column, explode_variants, or_zero

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10
STRIKE_RATE_BALLS = 100
BOUNDARY_RUNS = (4, 6)

# Dashboard labels for player roles and innings phases.
BATTING, BOWLING = "Batting", "Bowling"
POWERPLAY = "Powerplay"
MIDDLE_OVERS = "Middle Overs"
DEATH_OVERS = "Death Overs"
# First over (zero-based) of the middle and death phases in a twenty-over innings.
MIDDLE_FROM, DEATH_FROM = 6, 16


def legal_delivery_flag(
    wides: ColumnOrName = "extras_wides", no_balls: ColumnOrName = "extras_no_balls"
) -> Column:
    """Return 1 if an event is neither a wide nor a no-ball, else 0. A null in either column gives 0."""
    return (column(wides).eqNullSafe(0) & column(no_balls).eqNullSafe(0)).cast("int")


def match_phase(
    over: ColumnOrName = "over",
    middle_from: int | Column = MIDDLE_FROM,
    death_from: int | Column = DEATH_FROM,
) -> Column:
    """Return the phase for a zero-based over number. A null over maps to the death overs."""
    over_number = column(over)
    return (
        when(over_number < middle_from, POWERPLAY)
        .when(over_number < death_from, MIDDLE_OVERS)
        .otherwise(DEATH_OVERS)
    )


def overs_notation(
    balls: ColumnOrName, balls_per_over: int | Column = BALLS_PER_OVER
) -> Column:
    """Convert a ball count to overs notation, e.g. 15 becomes 2.3 (two overs and three balls)."""
    ball_count = column(balls)
    return floor(ball_count / balls_per_over) + ball_count % balls_per_over / 10


def rate(
    runs: ColumnOrName, balls: ColumnOrName, per_balls: int | Column = BALLS_PER_OVER
) -> Column:
    """Return runs per `per_balls` balls, or null for zero balls. Divides last so equal ratios compare equal."""
    return try_divide(column(runs).cast("double") * per_balls, column(balls))


def published_rate(
    runs: ColumnOrName, balls: ColumnOrName, per_balls: int | Column = BALLS_PER_OVER
) -> Column:
    """Return the rate to two decimals, as stored in the tables. Divides first, which affects how some ties round."""
    return F.round(try_divide(column(runs), column(balls)) * per_balls, 2)


def balls_per_rate(role: ColumnOrName) -> Column:
    """Return the number of balls a role's rate is based on: 100 for batting, one over for bowling."""
    return when(column(role) == BATTING, STRIKE_RATE_BALLS).otherwise(BALLS_PER_OVER)


def explode_by_role(keep_null_runs: bool = False) -> Column:
    """Explode an event into `role, player, runs, balls` rows, one for the batsman and one for the bowler.

    The batting row counts every delivery and only runs off the bat. The bowling row counts only legal balls
    and all runs conceded.
    """
    runs_fn = column if keep_null_runs else or_zero
    return explode_variants(
        {
            "role": lit(BATTING),
            "player": "batsman",
            "runs": runs_fn("runs_batter"),
            "balls": lit(1),
        },
        {
            "role": lit(BOWLING),
            "player": "bowler",
            "runs": runs_fn("runs_total"),
            "balls": legal_delivery_flag(),
        },
    )


def has_modelled_runs() -> Column:
    """Return true if an event's runs off the bat are within the range used to train the scoring models."""
    return col("runs_batter").between(0, 6)
