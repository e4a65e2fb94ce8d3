"""The batch pipeline for match documents, with separate rules per playing format.

A format is a document's overs limit and balls per over. These are carried as extra key columns, so each stage processes
all formats together and the job count doesn't depend on the number of formats. Each table is partitioned by format.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from scorebox import schemas
from scorebox.functions import documents
from scorebox.functions.columns import alias_columns
from scorebox.functions.cricket import BALLS_PER_OVER, DEATH_FROM, MIDDLE_FROM
from scorebox.functions.statistics import Z_THRESHOLD
from scorebox.operators import alerts, events, gold, ranking
from scorebox.operators.archive import SHORT_FORMAT_OVERS, explode_deliveries
from scorebox.plans.daily import Outputs
from scorebox.plans.incremental import document_archive
from scorebox.session import repartition_if_needed
from scorebox.sources import catalog
from scorebox.sources.layout import Layout
from scorebox.sources.tables import Table, overwrite_all

STANDARD_RULES = {"50": (10, 40)}

_FORMAT_SCHEMA = schemas.struct(
    playing_format=schemas.TEXT, overs_limit=schemas.INT, balls_per_over=schemas.INT
)


def _with_format_columns(table: Table) -> Table:
    layout = Layout(("playing_format",), partitioned=True, format=table.layout.format)
    return Table(
        table.spark,
        table.path,
        schemas.struct(_FORMAT_SCHEMA, table.schema),
        layout=layout,
    )


def _format_setting(
    rules: Mapping[str, Sequence[int]], index: int, default: Column
) -> Column:
    """Look up the setting at `index` for each row's format. A rule for `20x5` takes precedence over one for `20`."""
    for name, values in sorted(rules.items(), key=lambda rule: "x" in rule[0]):
        if index < len(values):
            matches_format = lit(name).isin(
                col("playing_format"), col("overs_limit").cast("string")
            )
            default = when(matches_format, values[index]).otherwise(default)
    return default


def _docs_to_events(docs: DataFrame, match_key: str) -> DataFrame:
    overs = when(col("info.overs") > 0, col("info.overs")).otherwise(SHORT_FORMAT_OVERS)
    balls = when(col("info.balls_per_over") > 0, col("info.balls_per_over")).otherwise(
        BALLS_PER_OVER
    )
    format_columns = dict(
        zip(
            _FORMAT_SCHEMA.names,
            (concat_ws("x", overs, balls), overs, balls),
            strict=True,
        )
    )
    deliveries = explode_deliveries(
        docs, *alias_columns({"match_id": expr(match_key), **format_columns})
    )
    fields = {
        "inning": col("team"),
        "event_time": lit(None),
        **documents.event_fields(col("delivery")),
    }
    return deliveries.withColumns(fields)


def run_by_format(
    spark: SparkSession,
    docs_path: str,
    output_root: str,
    match_key: str = "doc_id",
    rules: Mapping[str, Sequence[int]] = STANDARD_RULES,
    threshold: float = Z_THRESHOLD,
    places: int = ranking.TOP_N,
) -> dict[str, Table]:
    """Rebuild silver, gold, alerts and the dashboard from match documents, grouped by playing format.

    `match_key` is a SQL expression on a document. `rules` maps an overs limit, such as `50`, or a full format,
    such as `20x5`, to the first middle over, the first death over and optionally the balls per over.
    Other formats use the default phases and their declared balls per over. Missing values default to 20 six-ball overs.
    """
    outputs = Outputs(output_root)
    format_keys = _FORMAT_SCHEMA.names
    phase_bounds = _format_setting(rules, 0, lit(MIDDLE_FROM)), _format_setting(
        rules, 1, lit(DEATH_FROM)
    )
    deliveries = _docs_to_events(
        repartition_if_needed(document_archive(spark, docs_path).read(), "doc_id"),
        match_key,
    )
    silver = _with_format_columns(catalog.silver(spark, outputs.silver)).overwrite(
        events.with_silver_columns(deliveries, *phase_bounds)
    )

    totals = _with_format_columns(catalog.gold_totals(spark, outputs.gold)).overwrite(
        gold.totals(silver.read(), apart=format_keys)
    )
    gold_dfs = gold.finish(
        totals.read(), _format_setting(rules, 2, col("balls_per_over"))
    )
    tables = {
        name: _with_format_columns(table)
        for name, table in catalog.gold(spark, outputs.gold).items()
    }
    overwrite_all({tables[name]: df for name, df in gold_dfs.items()})

    stored_dfs = {name: table.read() for name, table in tables.items()}
    rates = alerts.union_performances(
        stored_dfs["player_stats"], stored_dfs["bowler_stats"], format_keys
    )
    alerts_table = _with_format_columns(
        catalog.alerts(spark, outputs.alerts)
    ).overwrite(alerts.raise_alerts(rates, threshold, format_keys))
    artifacts = {
        name: _with_format_columns(table)
        for name, table in catalog.dashboard(spark, outputs.dashboard).items()
    }
    artifact_dfs = ranking.build_dashboard_artifacts(
        stored_dfs, alerts_table.read(), places, format_keys
    )
    overwrite_all({artifacts[name]: df for name, df in artifact_dfs.items()})
    return artifacts
