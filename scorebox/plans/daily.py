"""The daily refresh: runs the four batch jobs in order and reports metrics on their outputs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from scorebox.functions.columns import or_zero
from scorebox.functions.cricket import BALLS_PER_OVER, DEATH_FROM, MIDDLE_FROM
from scorebox.functions.joins import union_by_name
from scorebox.functions.statistics import Z_THRESHOLD
from scorebox.operators.ranking import TOP_N
from scorebox.plans import medallion
from scorebox.sources import catalog
from scorebox.sources.scratch import create_small_df
from scorebox.sources.tables import Table

RETRY_DELAY_SECONDS = 5 * 60.0

_RUN_COLUMNS = ("total_runs", "runs_conceded", "phase_runs")

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails again on retry. Downstream stages are not started."""


@dataclass(frozen=True)
class Outputs:
    """Output table paths under one root, and optionally the silver table with its file listing from a refresh."""

    root: str
    listed_silver: Table | None = field(default=None, compare=False)

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def unplaced_events(self) -> str:
        return f"{self.root}/unplaced_events"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def dashboard(self) -> str:
        return f"{self.root}/dashboard"

    def tables(self, spark: SparkSession) -> dict[str, Table]:
        return {
            "silver": self.listed_silver or catalog.silver(spark, self.silver),
            **catalog.gold(spark, self.gold),
            "alerts": catalog.alerts(spark, self.alerts),
            **{
                f"dashboard_{name}": table
                for name, table in catalog.dashboard(spark, self.dashboard).items()
            },
        }


def _run_with_retry(name: str, stage: Callable[[], object], retry_delay: float) -> None:
    try:
        stage()
        return
    except Exception:
        log.exception(
            "Stage %s failed; trying once more in %g seconds", name, retry_delay
        )
    sleep(retry_delay)
    try:
        stage()
    except Exception as error:
        raise StageFailed(f"Stage {name} failed twice") from error


def run_daily(
    spark: SparkSession,
    bronze_path: str,
    output_root: str,
    threshold: float = Z_THRESHOLD,
    places: int = TOP_N,
    retry_delay: float = RETRY_DELAY_SECONDS,
    partitioned: bool = True,
    middle_from: int = MIDDLE_FROM,
    death_from: int = DEATH_FROM,
    balls_per_over: int = BALLS_PER_OVER,
) -> Outputs:
    """Rebuild silver, gold, alerts and the dashboard from bronze, retrying a failed stage once.

    Every stage fully overwrites its outputs, so an interrupted refresh can safely be rerun.
    Alerts finish before the dashboard starts, because the dashboard copies them.
    """
    silver = catalog.silver(spark, Outputs(output_root).silver).listed_once()
    outputs = Outputs(output_root, silver)
    phase_bounds = (middle_from, death_from)
    stages = {
        "silver": lambda: medallion.refresh_silver(
            spark, bronze_path, outputs.silver, partitioned, *phase_bounds
        ),
        "gold": lambda: medallion.refresh_gold(
            spark, silver, outputs.gold, balls_per_over
        ),
        "alerts": lambda: medallion.refresh_alerts(
            spark, outputs.gold, outputs.alerts, threshold
        ),
        "dashboard": lambda: medallion.refresh_dashboard(
            spark, outputs.gold, outputs.alerts, outputs.dashboard, places
        ),
    }
    for name, stage in stages.items():
        _run_with_retry(name, stage, retry_delay)
        log.info("Stage %s is done", name)
    return outputs


def measure_outputs(spark: SparkSession, outputs: str | Outputs) -> DataFrame:
    """Return the row count, match count and total runs of each output table. Matches and runs are null for alerts."""
    dfs, tables_with_runs = [], []
    tables = (Outputs(outputs) if isinstance(outputs, str) else outputs).tables(spark)
    for name, table in tables.items():
        if run_columns := set(_RUN_COLUMNS) & set(table.schema.names):
            df = table.scan("match_id", *run_columns).toDF("match_id", "runs")
            tables_with_runs.append(name)
        else:
            df = table.read().select()
        dfs.append(df.withColumns({"output": lit(name), "stored": lit(True)}))
    names_df = create_small_df(spark, [(name,) for name in tables], "output string")
    has_runs = col("output").isin(tables_with_runs)
    return (
        union_by_name([*dfs, names_df])
        .groupBy("output")
        .agg(
            count("stored").alias("row_count"),
            when(has_runs, count_distinct("match_id")).alias("matches"),
            when(has_runs, or_zero(F.sum("runs"))).alias("runs"),
        )
    )
