"""Builders for small test inputs. All teams, players and matches are fictional."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scorebox import schemas

START_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)

INPUT_SCHEMAS = {
    "ball_events": schemas.TIMED_EVENT,
    "ball_arrivals": schemas.TIMED_EVENT,
    "feed_records": schemas.RECORD,
    "match_docs": schemas.MATCH_DOC,
    "match_files": schemas.MATCH_FILE,
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_message(runs: int | None = 1, **overrides: object) -> dict:
    """Build the thirteen-field message for a legal delivery with `runs` off the bat."""
    ball_key = {"match_id": "7", "inning": "Reds", "over": 0, "ball": 1}
    players = {"batsman": "Ash", "bowler": "Bo", "non_striker": "Cy"}
    score = {
        "runs_batter": runs,
        "runs_extras": 0,
        "runs_total": runs,
        "extras_wides": 0,
        "extras_no_balls": 0,
    }
    return (
        ball_key
        | players
        | score
        | {"team": overrides.get("inning", "Reds")}
        | overrides
    )


def make_event(runs: int | None = 1, seconds: float = 0, **overrides: object) -> dict:
    return {"event_time": timestamp_at(seconds)} | make_message(runs, **overrides)


def make_wide_event(**overrides: object) -> dict:
    return make_event(0, runs_extras=1, runs_total=1, extras_wides=1, **overrides)


def make_record(
    offset: int, payload: dict | str | bytes | None, seconds: float = 0
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    encoded = text.encode() if isinstance(text, str) else text
    return {
        "record_offset": offset,
        "broker_time": timestamp_at(seconds),
        "payload": encoded,
    }


def make_delivery(
    runs: int = 1, wides: int = 0, out: str | None = None, **overrides: object
) -> dict:
    """Build a delivery in match document format. `out` is the batter's dismissal type."""
    delivery = {"batter": "Ash", "bowler": "Bo", "non_striker": "Cy"} | overrides
    delivery["runs"] = {"batter": runs, "extras": wides, "total": runs + wides}
    if wides:
        delivery["extras"] = {"wides": wides}
    if out:
        delivery["wickets"] = [{"player_out": delivery["batter"], "kind": out}]
    return delivery


def make_innings(team: str, *overs: Sequence[dict]) -> dict:
    return {
        "team": team,
        "overs": [
            {"over": number, "deliveries": list(over)}
            for number, over in enumerate(overs)
        ],
    }


def make_document(
    doc_id: int, *innings: dict, day: date = date(2024, 5, 1), **info: object
) -> dict:
    """Build a typed match document."""
    default_info = {
        "dates": [day],
        "overs": 20,
        "balls_per_over": 6,
        "teams": ["Reds", "Blues"],
    }
    return {
        "doc_id": doc_id,
        "meta": {"revision": 1},
        "info": default_info | info,
        "innings": list(innings),
    }


def make_match_json(match_number: object, *innings: dict, revision: int = 1) -> str:
    """Build the JSON body of a match file."""
    info = {
        "event": {"match_number": match_number},
        "dates": ["2024-05-01"],
        "players": {"Reds": ["Ash", "Cy"]},
    }
    return json.dumps(
        {"meta": {"revision": revision}, "info": info, "innings": list(innings)},
        indent=2,
    )


def make_match_file(
    file_id: int, body: str, doc_id: int | None = None, seconds: float = 0
) -> dict:
    return {
        "file_id": file_id,
        "doc_id": doc_id or file_id,
        "landed_at": timestamp_at(seconds),
        "body": body,
    }


def as_arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.TIMED_EVENT
) -> DataFrame:
    return spark.createDataFrame(as_arrow(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            as_arrow(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
