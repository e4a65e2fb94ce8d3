"""The four batch jobs: bronze to silver, silver to gold, gold to alerts, and gold and alerts to the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.functions.cricket import BALLS_PER_OVER, DEATH_FROM, MIDDLE_FROM
from scorebox.functions.statistics import Z_THRESHOLD
from scorebox.operators import alerts, events, gold, ranking
from scorebox.operators.ordered import number_rows
from scorebox.session import sized_for, small_splits
from scorebox.sources import catalog
from scorebox.sources.tables import Table, overwrite_all

ALERT_PREVIEW_ROWS = 20
PHASE_PREVIEW_ROWS = 10


def refresh_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    partitioned: bool = True,
    middle_from: int = MIDDLE_FROM,
    death_from: int = DEATH_FROM,
) -> Table:
    """Clean all bronze events and overwrite the silver table."""
    bronze = catalog.bronze(spark, bronze_path)
    silver_df = events.to_silver(bronze.scan(), middle_from, death_from)
    # A partition too large for one task would be split, writing multiple files to each of its output directories.
    with sized_for(silver_df), small_splits(spark, when=not partitioned):
        return catalog.silver(spark, silver_path, partitioned).overwrite(
            silver_df, source=bronze
        )


def refresh_gold(
    spark: SparkSession,
    silver: str | Table,
    gold_root: str,
    balls_per_over: int = BALLS_PER_OVER,
) -> dict[str, Table]:
    """Rebuild the batting, bowling and phase tables from the stored silver table."""
    source = catalog.silver(spark, silver) if isinstance(silver, str) else silver
    return write_gold(
        source.scan(*gold.SILVER_COLUMNS), gold_root, balls_per_over, source
    )


def write_gold(
    silver: DataFrame,
    gold_root: str,
    balls_per_over: int = BALLS_PER_OVER,
    source: Table | None = None,
) -> dict[str, Table]:
    """Overwrite the three gold tables and their underlying totals table using a single scan of silver."""
    spark = silver.sparkSession
    totals = (
        catalog.gold_totals(spark, gold_root)
        .overwrite(gold.totals(silver), source)
        .read()
    )
    tables = catalog.gold(spark, gold_root)
    overwrite_all(
        {tables[name]: df for name, df in gold.finish(totals, balls_per_over).items()}
    )
    return tables


def _read_performances(spark: SparkSession, gold_root: str) -> DataFrame:
    tables = catalog.gold(spark, gold_root)
    return alerts.union_performances(
        tables["player_stats"].read(), tables["bowler_stats"].read()
    )


def refresh_alerts(
    spark: SparkSession,
    gold_root: str,
    alerts_path: str,
    threshold: float = Z_THRESHOLD,
    preview: bool = False,
) -> Table:
    """Rebuild the alerts table from the stored gold tables."""
    alerts_df = alerts.raise_alerts(_read_performances(spark, gold_root), threshold)
    table = catalog.alerts(spark, alerts_path).overwrite(alerts_df)
    if preview:
        table.read().show(ALERT_PREVIEW_ROWS, truncate=False)
    return table


def publish_baselines(
    spark: SparkSession, gold_root: str, baselines_path: str, batch: str
) -> Table:
    """Compute live alert baselines from gold and commit them as a batch, so readers never see missing data."""
    return catalog.baselines(spark, baselines_path).commit(
        alerts.baselines(_read_performances(spark, gold_root)), batch
    )


def refresh_dashboard(
    spark: SparkSession,
    gold_root: str,
    alerts_path: str,
    dashboard_root: str,
    places: int = ranking.TOP_N,
) -> dict[str, Table]:
    """Rebuild the four JSON dashboard artifacts from the stored gold tables and alerts."""
    gold_dfs = {
        name: table.read() for name, table in catalog.gold(spark, gold_root).items()
    }
    artifact_dfs = ranking.build_dashboard_artifacts(
        gold_dfs, catalog.alerts(spark, alerts_path).read(), places
    )
    artifacts = catalog.dashboard(spark, dashboard_root)
    overwrite_all({artifacts[name]: df for name, df in artifact_dfs.items()})
    return artifacts


def build_phase_report(
    spark: SparkSession, dashboard_root: str, preview: bool = False
) -> DataFrame:
    """Return the dashboard's phase summary with row numbers, ordered by team, phase and match."""
    phases = catalog.dashboard(spark, dashboard_root)["phase_summary"].read()
    report = number_rows(
        phases, ["batting_team", "match_phase", "match_id"], "position"
    ).orderBy("position")
    if preview:
        report.show(PHASE_PREVIEW_ROWS, truncate=False)
    return report
