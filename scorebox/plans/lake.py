"""Jobs on the incrementally maintained tables under one lake root: `bronze`, `silver`, `deliveries` and `gold`."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.functions.cricket import BALLS_PER_OVER, DEATH_FROM, MIDDLE_FROM
from scorebox.operators.events import to_bronze
from scorebox.plans import incremental
from scorebox.plans.daily import Outputs
from scorebox.sources import catalog
from scorebox.sources.filesystem import Location
from scorebox.sources.tables import Table, overwrite_all


def tables(spark: SparkSession, lake_root: str) -> dict[str, Table]:
    """Return the six lake tables, keyed by name."""
    outputs = Outputs(lake_root)
    return {
        "bronze": catalog.bronze(spark, outputs.bronze),
        "silver": catalog.silver(spark, outputs.silver),
        "deliveries": incremental.current_deliveries(spark, outputs.deliveries),
        **catalog.gold(spark, outputs.gold),
    }


def apply_batch(
    arrivals: DataFrame,
    lake_root: str,
    batch: str,
    partitioned: bool = True,
    middle_from: int = MIDDLE_FROM,
    death_from: int = DEATH_FROM,
    balls_per_over: int = BALLS_PER_OVER,
) -> None:
    """Apply a batch of events to the bronze, silver, deliveries and gold tables, exactly once per batch ID."""
    outputs = Outputs(lake_root)
    catalog.bronze(arrivals.sparkSession, outputs.bronze, partitioned).commit(
        to_bronze(arrivals), batch
    )
    incremental.add_to_silver(
        arrivals, outputs.silver, batch, partitioned, middle_from, death_from
    )
    incremental.upsert_deliveries(
        arrivals, outputs.deliveries, outputs.unplaced_events, batch
    )
    incremental.merge_into_gold(
        arrivals, outputs.gold, batch, middle_from, death_from, balls_per_over
    )


def export_tables(
    spark: SparkSession, lake_root: str, export_root: str
) -> dict[str, str]:
    """Export a snapshot of each existing table as plain Parquet that any reader can use.

    Each directory is fully overwritten, so an interrupted export can safely be rerun. Returns the paths by table name.
    """
    sources = {
        name: table
        for name, table in tables(spark, lake_root).items()
        if table.exists()
    }
    if not sources:
        raise FileNotFoundError(f"{lake_root} holds none of the tables")
    targets = {
        name: Table(spark, f"{export_root}/{name}", table.schema)
        for name, table in sources.items()
    }
    source_paths = {
        Location(spark, table.path).full_name() for table in sources.values()
    }
    if any(
        Location(spark, target.path).full_name() in source_paths
        for target in targets.values()
    ):
        raise FileExistsError(
            f"An export to {export_root} would replace the tables themselves"
        )
    overwrite_all({targets[name]: table.read() for name, table in sources.items()})
    return {name: target.path for name, target in targets.items()}
