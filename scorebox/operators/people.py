"""Identity resolution, team history and career statistics, keyed by person ID rather than name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from scorebox.functions import documents
from scorebox.functions.columns import explode_variants, or_zero, all_not_null
from scorebox.functions.cricket import STRIKE_RATE_BALLS, rate
from scorebox.functions.joins import lookup, union_by_name
from scorebox.operators import match_files
from scorebox.operators.archive import explode_deliveries
from scorebox.operators.ordered import OrderedGroups
from scorebox.sources.scratch import materialize

_NAME_KEY = ["doc_id", "name"]
_CAREER_COUNTS = (
    "runs",
    "balls_faced",
    "outs",
    "runs_conceded",
    "legal_balls",
    "wickets",
)


def build_registry(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per registered person, with all their names and whether another person shares one."""
    archive_entries = docs.select("doc_id", inline("info.registry"))
    file_entries = match_files.parse(files, "info.registry").select(
        "doc_id", inline(match_files.registry_entries())
    )
    per_document = (
        union_by_name([archive_entries, file_entries])
        .where(all_not_null("name", "person_id"))
        .groupBy("person_id", "doc_id")
        .agg(sort_array(collect_set("name")).alias("names"))
    )
    # A document that lists a person under two names counts once for each name, but only once for the person.
    name_counts = materialize(
        per_document.select("person_id", posexplode("names").alias("at", "name"))
        .groupBy("person_id", "name")
        .agg(count("*").alias("uses"), count_if(col("at") == 0).alias("documents"))
    )
    shared_names = (
        name_counts.groupBy("name")
        .agg(count("*").alias("bearers"))
        .where(col("bearers") > 1)
    )
    return (
        lookup(name_counts, shared_names, ["name"], "left")
        .groupBy("person_id")
        .agg(
            F.sum("documents").alias("documents"),
            sort_array(collect_list("name")).alias("names"),
            min_by("name", struct(-col("uses"), "name")).alias("usual_name"),
            (count("bearers") > 0).alias("has_namesake"),
        )
    )


def _extract_appearances(docs: DataFrame) -> DataFrame:
    """Return distinct `doc_id, day, team, person_id` rows.

    A name shared by several people in one document resolves to the smallest ID.
    """

    def resolve_person_id(name: Column) -> Column:
        return array_min(
            F.filter("registry", lambda entry: entry["name"] == name)["person_id"]
        )

    def resolve_members(squad: Column) -> Column:
        team = squad["team"].alias("team")
        return transform(
            squad["names"],
            lambda name: struct(team, resolve_person_id(name).alias("person_id")),
        )

    appearances = array_distinct(
        flatten(array_compact(transform("players", resolve_members)))
    )
    lineups = docs.select(
        "doc_id", documents.match_date().alias("day"), "info.players", "info.registry"
    )
    return lineups.select("doc_id", "day", inline(appearances)).dropna()


def build_team_history(docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's stints (consecutive appearances for one team)."""
    team_changed = ~get("previous_team", 0).eqNullSafe(col("team"))
    appearances = (
        OrderedGroups.of(
            _extract_appearances(docs), ["person_id"], ["day", "doc_id", "team"]
        )
        .with_previous("previous_team", "team", 1)
        .with_running_sums(stint=team_changed.cast("int"))
        .result()
    )
    # Each appearance also emits a row for the previous stint, whose `valid_to` is the earliest of those dates.
    stint = col("stint").cast("int")
    null_date = lit(None).cast("date")
    null_team = lit(None).cast("string")
    stint_rows = appearances.select(
        "person_id",
        explode_variants(
            {"stint": stint, "team": "team", "day": "day", "later_day": null_date},
            {
                "stint": stint - 1,
                "team": null_team,
                "day": null_date,
                "later_day": "day",
            },
        ),
    )
    return (
        stint_rows.where(col("stint") > 0)
        .groupBy("person_id", "stint")
        .agg(
            F.max("team").alias("team"),
            F.min("day").alias("valid_from"),
            F.max("day").alias("last_played"),
            F.min("later_day").alias("valid_to"),
            count("day").alias("matches"),
        )
    )


def _contribution_columns(name: Column, **counts: Column) -> dict[str, Column]:
    return {"name": name} | {
        metric: counts.get(metric, lit(0)).cast("int") for metric in _CAREER_COUNTS
    }


def compute_career_stats(docs: DataFrame) -> DataFrame:
    """Aggregate each person's batting and bowling statistics over regular innings, across all their names."""
    delivery = col("delivery")
    wicket = col("wicket")
    # A delivery with two wickets explodes into two rows; only the first counts for its batter and bowler.
    is_first_row = or_zero("at") == 0
    batter_cols = _contribution_columns(
        when(is_first_row, delivery["batter"]),
        runs=documents.batter_runs(delivery),
        balls_faced=lit(1),
    )
    bowler_cols = _contribution_columns(
        when(is_first_row, delivery["bowler"]),
        runs_conceded=documents.total_runs(delivery),
        legal_balls=documents.legal_balls(delivery),
        wickets=documents.wickets_taken(delivery),
    )
    contributions = (
        explode_deliveries(docs, regular_only=True)
        .select(
            "doc_id",
            "delivery",
            posexplode_outer("delivery.wickets").alias("at", "wicket"),
        )
        .select(
            "doc_id",
            explode_variants(
                batter_cols,
                bowler_cols,
                _contribution_columns(
                    wicket["player_out"], outs=documents.is_out(wicket)
                ),
            ),
        )
    )
    sums = [F.sum(metric).alias(metric) for metric in _CAREER_COUNTS]
    registry_entries = docs.select("doc_id", inline("info.registry")).dropna()
    person_ids = registry_entries.groupBy(*_NAME_KEY).agg(
        F.min("person_id").alias("person_id")
    )
    # Both sides are co-partitioned after aggregation, so the sort-merge join needs no extra shuffle or broadcast.
    per_match = (
        contributions.groupBy(*_NAME_KEY)
        .agg(*sums)
        .join(person_ids.hint("merge"), _NAME_KEY)
    )
    career_totals = per_match.groupBy("person_id").agg(
        count_distinct("doc_id").alias("matches"), *sums
    )
    return career_totals.withColumns(
        {
            "batting_average": try_divide("runs", "outs"),
            "strike_rate": rate("runs", "balls_faced", STRIKE_RATE_BALLS),
            "economy_rate": rate("runs_conceded", "legal_balls"),
        }
    )
