"""Column expressions for nested match documents. Null arrays are treated as empty, and null runs and extras as 0.

Per-delivery expressions avoid higher-order functions, which Spark interprets instead of compiling with codegen.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    sort_array,
    transform,
)

from scorebox.functions.columns import (
    ColumnOrName,
    column,
    size_or_zero,
    let,
    alias_columns,
    or_zero,
    array_sum,
)

# Dismissal kinds credited to the bowler, and the only kind that does not count as a wicket lost.
BOWLER_DISMISSALS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)
RETIRED_HURT = "retired hurt"


def total_runs(delivery: Column) -> Column:
    """Return the total runs from a delivery."""
    return or_zero(delivery["runs"]["total"])


def batter_runs(delivery: Column) -> Column:
    """Return the runs scored off the bat."""
    return or_zero(delivery["runs"]["batter"])


def legal_balls(delivery: Column) -> Column:
    """Return 1 for a legal delivery, or 0 for a wide or a no-ball."""
    extras = delivery["extras"]
    return ((or_zero(extras["wides"]) == 0) & (or_zero(extras["noballs"]) == 0)).cast(
        "int"
    )


def departures(delivery: Column) -> Column:
    """Count a delivery's `wickets` entries, regardless of dismissal kind."""
    return size_or_zero(delivery["wickets"])


def is_out(wicket: Column) -> Column:
    """Return true if a `wickets` entry counts as a wicket lost by the batting side."""
    return ~wicket["kind"].eqNullSafe(RETIRED_HURT)


def wickets_lost(delivery: Column) -> Column:
    """Count the wickets the batting side lost on a delivery."""
    return size_or_zero(array_remove(delivery["wickets"]["kind"], RETIRED_HURT))


def wickets_taken(delivery: Column) -> Column:
    """Count the wickets credited to the bowler on a delivery."""
    non_bowler_kinds = reduce(
        array_remove, BOWLER_DISMISSALS, delivery["wickets"]["kind"]
    )
    return departures(delivery) - size_or_zero(non_bowler_kinds)


def flatten_deliveries(overs: ColumnOrName) -> Column:
    """Flatten an array of overs into a single array of deliveries, in playing order."""
    return flatten(array_compact(column(overs)["deliveries"]))


def overs_with_offsets(innings: Column) -> Column:
    """Return an innings' overs as `over, deliveries, bowled_before`, where `bowled_before` counts prior deliveries."""

    def add_offsets(sizes: Column) -> Column:
        offsets = transform(sizes, lambda _, i: array_sum(F.slice(sizes, 1, i)))
        overs = innings["overs"]
        return arrays_zip(
            *alias_columns(
                {
                    "over": overs["over"],
                    "deliveries": overs["deliveries"],
                    "bowled_before": offsets,
                }
            )
        )

    return let(
        transform(innings["overs"], lambda over: size_or_zero(over["deliveries"])),
        add_offsets,
    )


def count_deliveries(innings: ColumnOrName) -> Column:
    """Count the deliveries in an array of innings."""
    return array_sum(
        innings,
        lambda x: array_sum(x["overs"], lambda over: size_or_zero(over["deliveries"])),
    )


def sum_runs(overs: ColumnOrName) -> Column:
    """Sum the runs scored in an array of overs."""
    return array_sum(overs, lambda over: array_sum(over["deliveries"], total_runs))


def count_wicket_entries(overs: ColumnOrName) -> Column:
    """Count all `wickets` entries in an array of overs."""
    return array_sum(overs, lambda over: array_sum(over["deliveries"], departures))


def count_wickets_lost(overs: ColumnOrName) -> Column:
    """Count the wickets the batting side lost in an array of overs."""
    return array_sum(overs, lambda over: array_sum(over["deliveries"], wickets_lost))


def nth_innings(position: int) -> Column:
    """Return the innings at a one-based position, or null if there is none."""
    return get("innings", position - 1)


def match_date() -> Column:
    """Return the match start date."""
    return array_min("info.dates")


def match_id() -> Column:
    """Return the match number as a string, the format used by the feed."""
    return col("info.event.match_number").cast("string")


def team_set() -> Column:
    """Return a document's distinct non-null team names, sorted."""
    return coalesce(sort_array(array_distinct(array_compact("info.teams"))), array())


def event_fields(delivery: Column) -> dict[str, Column]:
    """Return a delivery's players, runs and extras, keyed by event column name."""
    return {
        "batsman": delivery["batter"],
        "bowler": delivery["bowler"],
        "non_striker": delivery["non_striker"],
        **{
            f"runs_{field}": delivery["runs"][field]
            for field in ("batter", "extras", "total")
        },
        "extras_wides": or_zero(delivery["extras"]["wides"]),
        "extras_no_balls": or_zero(delivery["extras"]["noballs"]),
    }
