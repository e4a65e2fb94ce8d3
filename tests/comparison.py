"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "ball_events",
    "ball_arrivals",
    "feed_records",
    "match_docs",
    "match_files",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_rows(run_sql(query, data_dir))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return str(data_type)


def _to_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding errors don't affect the order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(
        _to_rows(table),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    assert (
        expected.num_rows
    ), "nothing is expected, so a query that finds nothing would pass"
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(query, data_dir))
