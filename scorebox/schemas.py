"""Explicit schemas. Avoiding inference keeps IDs like 007 as strings and preserves the columns of empty tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
NAMES = ArrayType(TEXT)


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct type with the fields of `bases` followed by `fields`, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def struct_array(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given fields."""
    return ArrayType(struct(**fields))


def prune_schema(data_type: DataType, *paths: str) -> DataType:
    """Prune a nested type to the given dotted field paths. Arrays are traversed implicitly."""
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, *paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths.setdefault(data_type[name].name, []).append(subpath)
    return struct(
        **{
            f.name: prune_schema(f.dataType, *subpaths[f.name])
            for f in data_type
            if f.name in subpaths
        }
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. Raise on missing columns instead of filling with nulls."""
    if missing := set(schema.names).difference(df.columns):
        raise ValueError(f"Columns are missing: {', '.join(sorted(missing))}")
    return df.to(schema)


# Match documents

DELIVERY = struct(
    batter=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    runs=struct(batter=INT, extras=INT, total=INT),
    extras=struct(wides=INT, noballs=INT, byes=INT, legbyes=INT),
    wickets=struct_array(player_out=TEXT, kind=TEXT, fielders=struct_array(name=TEXT)),
)


def _match_schema(
    date_type: DataType, players_type: DataType, registry_type: DataType
) -> StructType:
    return struct(
        meta=struct(data_version=TEXT, created=date_type, revision=INT),
        info=struct(
            balls_per_over=INT,
            city=TEXT,
            dates=ArrayType(date_type),
            event=struct(name=TEXT, match_number=LONG),
            gender=TEXT,
            match_type=TEXT,
            officials=struct(match_referees=NAMES, umpires=NAMES),
            outcome=struct(winner=TEXT, result=TEXT),
            overs=INT,
            players=players_type,
            registry=registry_type,
            season=TEXT,
            team_type=TEXT,
            teams=NAMES,
            toss=struct(decision=TEXT, winner=TEXT),
            venue=TEXT,
        ),
        innings=struct_array(
            team=TEXT,
            overs=struct_array(over=INT, deliveries=ArrayType(DELIVERY)),
            powerplays=struct_array(**{"from": DOUBLE, "to": DOUBLE, "type": TEXT}),
        ),
    )


# The source JSON has string dates and name-keyed maps of squads and people. The archive uses dates and struct arrays.
MATCH_JSON = _match_schema(
    TEXT, MapType(TEXT, NAMES), struct(people=MapType(TEXT, TEXT))
)
MATCH_DOC = struct(
    struct(doc_id=LONG),
    _match_schema(
        DATE,
        struct_array(team=TEXT, names=NAMES),
        struct_array(name=TEXT, person_id=TEXT),
    ),
)
MATCH_FILE = struct(file_id=LONG, doc_id=LONG, landed_at=TIMESTAMP, body=TEXT)

# Events

EVENT = struct(
    match_id=TEXT,
    inning=TEXT,
    over=INT,
    ball=INT,
    batsman=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    runs_batter=INT,
    runs_extras=INT,
    runs_total=INT,
    extras_wides=INT,
    extras_no_balls=INT,
    team=TEXT,
)
TIMED_EVENT = struct(EVENT, event_time=TIMESTAMP)
RECORD = struct(record_offset=LONG, broker_time=TIMESTAMP, payload=BinaryType())

INNINGS_KEY = ("match_id", "inning")
BALL_KEY = (*INNINGS_KEY, "over", "ball")

# Live scores

_INNINGS = struct(match_id=TEXT, inning=TEXT)
LIVE_TEAM = struct(
    _INNINGS, total_runs=LONG, total_balls=LONG, overs=DOUBLE, run_rate=DOUBLE
)
LIVE_BATSMAN = struct(
    _INNINGS, batsman=TEXT, runs_scored=LONG, balls_faced=LONG, strike_rate=DOUBLE
)
LIVE_BOWLER = struct(
    _INNINGS,
    bowler=TEXT,
    runs_conceded=LONG,
    balls_bowled=LONG,
    overs_bowled=DOUBLE,
    economy_rate=DOUBLE,
)

# Bronze, silver, gold and alerts

BRONZE = struct(TIMED_EVENT, is_legal_delivery=INT, is_wicket=INT)
SILVER = struct(
    match_id=TEXT,
    inning=TEXT,
    batting_team=TEXT,
    over=INT,
    ball=INT,
    event_time=TIMESTAMP,
    striker=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    total_runs=INT,
    batter_runs=INT,
    is_legal_delivery=INT,
    is_wicket=INT,
    match_phase=TEXT,
)
PLAYER_STATS = struct(
    player_name=TEXT,
    match_id=TEXT,
    total_runs=LONG,
    balls_faced=LONG,
    strike_rate=DOUBLE,
)
BOWLER_STATS = struct(
    player_name=TEXT,
    match_id=TEXT,
    runs_conceded=LONG,
    legal_balls_bowled=LONG,
    overs_bowled=DOUBLE,
    economy_rate=DOUBLE,
)
PHASE_SUMMARY = struct(
    match_id=TEXT,
    batting_team=TEXT,
    match_phase=TEXT,
    phase_runs=LONG,
    phase_legal_balls=LONG,
    phase_wickets_lost=LONG,
    phase_run_rate=DOUBLE,
)
GOLD_TOTALS = struct(
    gold_table=TEXT,
    match_id=TEXT,
    name=TEXT,
    match_phase=TEXT,
    runs=LONG,
    balls=LONG,
    wickets=LONG,
)
GOLD_TOTALS_KEY = ("match_id", "gold_table", "name", "match_phase")
ALERT = struct(
    metric_type=TEXT,
    player_name=TEXT,
    strike_rate=DOUBLE,
    sr_z_score=DOUBLE,
    is_anomaly=BooleanType(),
    z_score_threshold=DOUBLE,
    economy_rate=DOUBLE,
    econ_z_score=DOUBLE,
)
BASELINE = struct(metric_type=TEXT, members=LONG, mean_rate=DOUBLE, stddev_rate=DOUBLE)
