"""Transform raw topic records into bronze and silver events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from scorebox import schemas
from scorebox.functions.columns import (
    empty_to_null,
    alias_columns,
    evaluate_once,
    or_zero,
    all_not_null,
)
from scorebox.functions.cricket import (
    DEATH_FROM,
    MIDDLE_FROM,
    legal_delivery_flag,
    match_phase,
)
from scorebox.functions.json_text import parse_object, decode_utf8
from scorebox.schemas import BALL_KEY, conform


def encode_event() -> Column:
    """Serialize the thirteen event fields as a UTF-8 JSON message, with `match_id` encoded as a number."""
    fields = {name: col(name) for name in schemas.EVENT.names} | {
        "match_id": col("match_id").cast("long")
    }
    return to_json(struct(*alias_columns(fields)), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode(records: DataFrame) -> DataFrame:
    """Add the parsed payload fields, `event_time` and `readable`. Malformed records are kept and never raise."""
    parsed = records.withColumn(
        "_event",
        evaluate_once(parse_object(decode_utf8(col("payload")), schemas.EVENT)),
    )
    return parsed.select(
        *records.columns,
        "_event.*",
        col("broker_time").alias("event_time"),
        col("_event").isNotNull().alias("readable"),
    )


def _flag_columns() -> dict[str, Column]:
    """Return the flag expressions. `is_wicket` is always 0 because only the document archive records wickets."""
    return {"is_legal_delivery": legal_delivery_flag(), "is_wicket": lit(0)}


def to_bronze(events: DataFrame) -> DataFrame:
    """Add the legal delivery and wicket flags to raw events and conform them to the bronze schema."""
    return conform(events.withColumns(_flag_columns()), schemas.BRONZE)


def to_silver(
    events: DataFrame, middle_from: int = MIDDLE_FROM, death_from: int = DEATH_FROM
) -> DataFrame:
    """Conform events to the silver schema, filling null runs with 0 and adding the phase. No rows are dropped."""
    return conform(with_silver_columns(events, middle_from, death_from), schemas.SILVER)


def with_silver_columns(
    events: DataFrame,
    middle_from: int | Column = MIDDLE_FROM,
    death_from: int | Column = DEATH_FROM,
) -> DataFrame:
    """Add the derived silver columns. Unlike `to_silver`, this keeps all other input columns."""
    derived_columns = {
        "match_id": empty_to_null(col("match_id").cast("string")),
        "batting_team": empty_to_null("team"),
        "striker": col("batsman"),
        "total_runs": or_zero("runs_total"),
        "batter_runs": or_zero("runs_batter"),
        "match_phase": match_phase("over", middle_from, death_from),
        **_flag_columns(),
    }
    return events.withColumns(derived_columns)


def count_deliveries_by_phase(silver: DataFrame) -> DataFrame:
    """Count silver rows per match phase."""
    return silver.groupBy("match_phase").agg(count("*").alias("deliveries"))


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Deduplicate events by ball key, keeping the latest row for each ball.

    Ties are broken by highest `runs_total`, then by the remaining columns, so the result is independent of batching.
    Rows with a null key column are dropped. All columns go through the aggregation, so prune unused ones first.
    """
    order_columns = ("event_time", "runs_total")
    other_columns = [
        name for name in events.columns if name not in (*BALL_KEY, *order_columns)
    ]
    latest = (
        events.where(all_not_null(*BALL_KEY))
        .groupBy(*BALL_KEY)
        .agg(F.max(struct(*order_columns, *other_columns)).alias("won"))
    )
    return latest.select(*BALL_KEY, "won.*").select(*events.columns)
