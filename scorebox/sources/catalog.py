"""Catalog of the tables shared between jobs, with their schemas and storage layouts."""

from pyspark.sql import SparkSession

from scorebox import schemas
from scorebox.sources.layout import MATCH_LAYOUT, Layout
from scorebox.sources.tables import Table

JSON_LINES = Layout(format="json")

LIVE_SCORES = {
    "team": (schemas.LIVE_TEAM, schemas.INNINGS_KEY),
    "batsman": (schemas.LIVE_BATSMAN, (*schemas.INNINGS_KEY, "batsman")),
    "bowler": (schemas.LIVE_BOWLER, (*schemas.INNINGS_KEY, "bowler")),
}
GOLD_TABLES = {
    "player_stats": (schemas.PLAYER_STATS, ("match_id", "player_name")),
    "bowler_stats": (schemas.BOWLER_STATS, ("match_id", "player_name")),
    "phase_summary": (
        schemas.PHASE_SUMMARY,
        ("match_id", "batting_team", "match_phase"),
    ),
}
ARTIFACTS = {
    "top_batsmen": schemas.PLAYER_STATS,
    "top_bowlers": schemas.BOWLER_STATS,
    "phase_summary": schemas.PHASE_SUMMARY,
    "anomalies": schemas.ALERT,
}


def live_score(spark: SparkSession, root: str, name: str) -> Table:
    """Return the `team`, `batsman` or `bowler` live score table. It is safe to read while the consumer runs."""
    return Table(spark, f"{root}/{name}", *LIVE_SCORES[name])


def bronze(spark: SparkSession, path: str, partitioned: bool = True) -> Table:
    """Return the raw events table, either partitioned or sorted by match and innings."""
    return Table(
        spark, path, schemas.BRONZE, layout=Layout(schemas.INNINGS_KEY, partitioned)
    )


def silver(spark: SparkSession, path: str, partitioned: bool = True) -> Table:
    """Return the cleaned events table, either partitioned or sorted by match and batting team."""
    return Table(
        spark,
        path,
        schemas.SILVER,
        layout=Layout(("match_id", "batting_team"), partitioned),
    )


def gold(spark: SparkSession, root: str) -> dict[str, Table]:
    """Return the batting, bowling and phase tables, keyed by name."""
    return {
        name: Table(spark, f"{root}/{name}", schema, key)
        for name, (schema, key) in GOLD_TABLES.items()
    }


def gold_totals(spark: SparkSession, root: str) -> Table:
    """Return the table of incrementally updated totals from which the three gold tables are derived."""
    return Table(
        spark,
        f"{root}/totals",
        schemas.GOLD_TOTALS,
        schemas.GOLD_TOTALS_KEY,
        MATCH_LAYOUT,
    )


def alerts(spark: SparkSession, path: str) -> Table:
    """Return the table of current alerts."""
    return Table(spark, path, schemas.ALERT, layout=JSON_LINES)


def baselines(spark: SparkSession, path: str) -> Table:
    """Return the table holding the mean and standard deviation of each role's rate, used to score live alerts."""
    return Table(spark, path, schemas.BASELINE, key=["metric_type"])


def dashboard(spark: SparkSession, root: str) -> dict[str, Table]:
    """Return the four dashboard artifact tables, keyed by name."""
    return {
        name: Table(spark, f"{root}/{name}", schema, layout=JSON_LINES)
        for name, schema in ARTIFACTS.items()
    }
