"""Data quality checks for the feed: rule violations, gaps, schema drift and reconciliation with documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lag,
    lit,
    struct,
    when,
)

from scorebox import schemas
from scorebox.functions import documents, json_text
from scorebox.functions.columns import (
    explode_variants,
    alias_columns,
    evaluate_once,
    all_not_null,
    to_utc_date,
)
from scorebox.functions.joins import lookup, union_by_name
from scorebox.functions.rules import event_faults, first_fault
from scorebox.operators.archive import explode_innings, explode_numbered_deliveries
from scorebox.schemas import BALL_KEY, INNINGS_KEY

_JSON_TYPES = {schemas.TEXT: "string", schemas.INT: "integer"}


def count_daily_violations(events: DataFrame) -> DataFrame:
    """Count the violations of each rule and the exact duplicates per UTC day."""
    checks = event_faults() | {"team_mismatch": col("team") != col("inning")}
    deduplicated = events.groupBy(*schemas.TIMED_EVENT.names).agg(
        count("*").alias("copies")
    )
    return deduplicated.groupBy(to_utc_date("event_time").alias("day")).agg(
        F.sum("copies").alias("events"),
        *(
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.sum(col("copies") - 1).alias("repeats"),
    )


def find_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of overs missing from each innings and of balls missing from each over.

    Events are deduplicated first, so each window partition only holds an innings' distinct ball positions.
    """
    valid_events = events.where(
        all_not_null(*INNINGS_KEY) & (col("over") >= 0) & (col("ball") >= 1)
    )
    previous = lag(struct("over", "ball")).over(
        Window.partitionBy(*INNINGS_KEY).orderBy("over", "ball")
    )
    positions = (
        valid_events.select(*BALL_KEY).distinct().withColumn("previous", previous)
    )
    previous_over = coalesce("previous.over", lit(-1))
    previous_ball = when(previous_over == col("over"), col("previous.ball")).otherwise(
        0
    )
    intervals = positions.select(
        *INNINGS_KEY,
        explode_variants(
            {
                "kind": lit("over"),
                "over": lit(None).cast("int"),
                "after": previous_over,
                "before": "over",
            },
            {
                "kind": lit("ball"),
                "over": "over",
                "after": previous_ball,
                "before": "ball",
            },
        ),
    )
    return intervals.where(col("before") - 1 > col("after")).select(
        *INNINGS_KEY,
        "kind",
        "over",
        (col("after") + 1).alias("gap_from"),
        (col("before") - 1).alias("gap_to"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type on the topic.

    Reports the record count, first and last seen times, and whether the event schema expects the pair.
    """
    # Most records are identical once their values are masked, so aggregate them before parsing.
    masked_payload = json_text.mask_values(json_text.decode_utf8(col("payload")))
    payload_shapes = records.groupBy(masked_payload.alias("outline")).agg(
        count("*").alias("records"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    json_type = when(
        all_not_null("parsed"), json_text.untyped_json_type(col("value"))
    ).otherwise("unreadable")
    fields = (
        payload_shapes.withColumn(
            "parsed", evaluate_once(json_text.parse_untyped(col("outline")))
        )
        .select("*", inline_outer(json_text.object_entries(col("parsed"))))
        .where(all_not_null("key") | ~all_not_null("parsed"))
        .groupBy(
            json_text.untyped_name(col("key")).alias("field"),
            json_type.alias("json_type"),
        )
        .agg(
            *alias_columns(
                {
                    "records": F.sum("records"),
                    "first_seen": F.min("first_seen"),
                    "last_seen": F.max("last_seen"),
                }
            )
        )
    )
    expected_fields = [f"{_JSON_TYPES[f.dataType]} {f.name}" for f in schemas.EVENT] + [
        "integer match_id"
    ]
    return fields.withColumn(
        "expected", concat_ws(" ", "json_type", "field").isin(expected_fields)
    )


def reconcile(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Return every ball that differs between the feed and the official match document.

    Only matches that appear in the feed and map to exactly one document are compared. A single aggregation
    selects the latest record per ball from both sources, so they are shuffled once and never joined together.
    """
    feed_balls = events.select(
        *BALL_KEY, struct("event_time", col("runs_total").alias("runs")).alias("feed")
    )
    document_record = struct(
        "innings_no", "seq", col("delivery.runs.total").alias("runs")
    )
    document_balls = explode_numbered_deliveries(
        explode_innings(docs, documents.match_id().alias("match_id"))
    ).select(
        "match_id",
        col("team").alias("inning"),
        "over",
        "ball",
        document_record.alias("document"),
    )
    balls = (
        union_by_name([feed_balls, document_balls])
        .where(all_not_null(*BALL_KEY))
        .groupBy(*BALL_KEY)
        .agg(F.max("feed").alias("feed"), F.max("document").alias("document"))
    )
    checks = {
        "missing_in_feed": col("feed").isNull(),
        "missing_in_document": col("document").isNull(),
        "runs_differ": ~col("feed.runs").eqNullSafe(col("document.runs")),
    }
    match_refs = union_by_name(
        [
            docs.select(documents.match_id().alias("match_id"), "doc_id"),
            events.select("match_id"),
        ]
    )
    comparable_matches = (
        match_refs.groupBy("match_id")
        .agg(
            F.max("doc_id").alias("doc_id"),
            ((count("doc_id") == 1) & (count("*") > 1)).alias("comparable"),
        )
        .where("comparable")
    )
    mismatches = balls.withColumn("problem", first_fault(checks)).where(
        all_not_null("problem")
    )
    return lookup(mismatches, comparable_matches, ["match_id"]).select(
        *BALL_KEY,
        "doc_id",
        "problem",
        *alias_columns({"feed_runs": "feed.runs", "document_runs": "document.runs"}),
    )


def find_match_number_collisions(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Return documents that share a match ID.

    Different fixtures with the same ID get merged in the gold layer; duplicates of one fixture do not.
    """
    fixture = struct(
        *alias_columns(
            {
                "day": documents.match_date(),
                "venue": "info.venue",
                "teams": documents.team_set(),
            }
        )
    )
    match_docs = docs.select(
        "doc_id", documents.match_id().alias("match_id"), fixture.alias("fixture")
    )
    match_docs = match_docs.where(all_not_null("match_id"))
    fixtures = match_docs.groupBy("match_id", "fixture").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    duplicate_ids = (
        union_by_name([match_docs, events.select("match_id")])
        .groupBy("match_id")
        .agg(
            count("doc_id").alias("documents"),
            count_distinct("fixture").alias("fixtures"),
            count_if(col("doc_id").isNull()).alias("bronze_rows"),
        )
        .where(col("documents") > 1)
    )
    collisions = lookup(
        lookup(match_docs, duplicate_ids, ["match_id"]),
        fixtures,
        ["match_id", "fixture"],
    )
    return collisions.select(
        "doc_id", "match_id", "first_doc_id", "documents", "fixtures", "bronze_rows"
    )
