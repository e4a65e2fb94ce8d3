"""Helpers that union a job's outputs into a single DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from scorebox.functions.joins import union_by_name
from scorebox.sources.tables import Table

# Maps each common column to its aliases in the source tables.
_COLUMN_ALIASES = {
    "name": ("player_name", "batting_team"),
    "player": ("batsman", "bowler"),
    "detail": ("match_phase", "metric_type"),
    "runs": ("runs_total", "total_runs", "runs_scored", "runs_conceded", "phase_runs"),
    "balls": (
        "total_balls",
        "balls_faced",
        "balls_bowled",
        "legal_balls_bowled",
        "phase_legal_balls",
    ),
    "overs": ("overs_bowled",),
    "wickets": ("phase_wickets_lost",),
    "rate": ("run_rate", "strike_rate", "economy_rate", "phase_run_rate"),
    "z_score": ("sr_z_score", "econ_z_score"),
}


def union_outputs(
    label_col: str, outputs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Align the outputs to `columns` and union them, with a leading `label_col` holding each output's name."""

    def align_columns(name: str, df: DataFrame) -> DataFrame:
        source_cols = {
            col: [
                alias
                for alias in (col, *_COLUMN_ALIASES.get(col, ()))
                if alias in df.columns
            ]
            for col in columns
        }
        aligned_cols = [
            coalesce(*aliases).alias(col)
            for col, aliases in source_cols.items()
            if aliases
        ]
        return df.select(lit(name).alias(label_col), *aligned_cols)

    return union_by_name(
        align_columns(name, df) for name, df in outputs.items()
    ).select(label_col, *columns)


def union_live_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the consumer's outputs."""
    return union_outputs(
        "output",
        outputs,
        ("match_id", "inning", "player", "runs", "balls", "overs", "rate"),
    )


def union_gold_tables(tables: Mapping[str, Table], *extra_cols: str) -> DataFrame:
    """Read and union the three gold tables."""
    columns = (
        "match_id",
        *extra_cols,
        "name",
        "match_phase",
        "runs",
        "balls",
        "overs",
        "wickets",
        "rate",
    )
    return union_outputs(
        "gold_table", {name: table.read() for name, table in tables.items()}, columns
    )


def union_dashboard_artifacts(
    artifacts: Mapping[str, Table], *extra_cols: str
) -> DataFrame:
    """Read and union the four dashboard artifacts."""
    columns = ("match_id", "name", "detail", "runs", "balls", "rate", "z_score")
    combined_df = union_outputs(
        "artifact",
        {name: table.read() for name, table in artifacts.items()},
        (*extra_cols, *columns),
    )
    return combined_df.select(*extra_cols, "artifact", *columns)
