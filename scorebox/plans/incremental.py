"""Incremental jobs that apply one batch to existing tables without rewriting them.

The caller supplies a batch ID. Each table commits an ID only once, so the jobs are idempotent and
safe to rerun after an interruption or a duplicate start.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct, when

from scorebox import schemas
from scorebox.functions.columns import all_not_null
from scorebox.functions.cricket import BALLS_PER_OVER, DEATH_FROM, MIDDLE_FROM
from scorebox.functions.joins import sift
from scorebox.functions.rules import first_fault
from scorebox.operators import events, gold, match_files, sketches
from scorebox.plans.publish import quarantined_files
from scorebox.schemas import BALL_KEY
from scorebox.session import cached, sized_for
from scorebox.sources import catalog
from scorebox.sources.layout import MATCH_LAYOUT
from scorebox.sources.scratch import materialize
from scorebox.sources.tables import Table, commit_all

ARCHIVED_DOC = schemas.struct(
    schemas.MATCH_DOC, file_id=schemas.LONG, action=schemas.TEXT
)


def add_to_silver(
    arrivals: DataFrame,
    silver_path: str,
    batch: str,
    partitioned: bool = True,
    middle_from: int = MIDDLE_FROM,
    death_from: int = DEATH_FROM,
) -> Table:
    """Clean a batch of bronze events and append it to silver."""
    silver_df = events.to_silver(arrivals, middle_from, death_from)
    return catalog.silver(arrivals.sparkSession, silver_path, partitioned).commit(
        silver_df, batch
    )


def merge_into_gold(
    arrivals: DataFrame,
    gold_root: str,
    batch: str,
    middle_from: int = MIDDLE_FROM,
    death_from: int = DEATH_FROM,
    balls_per_over: int = BALLS_PER_OVER,
) -> dict[str, Table]:
    """Merge a batch of bronze events into the gold tables, upserting only the affected rows.

    Running sums come from the totals table, which also tracks bowlers who have conceded runs but have no
    legal ball yet, and therefore no gold row. Totals are committed last: a rerun before that commit starts
    from the same sums, and a rerun after it is a no-op.
    """
    spark = arrivals.sparkSession
    tables = catalog.gold(spark, gold_root)
    totals = catalog.gold_totals(spark, gold_root)
    if not totals.log.has(batch):
        batch_totals = materialize(
            gold.totals(events.to_silver(arrivals, middle_from, death_from))
        )
        merged_totals = materialize(
            gold.merge_totals(
                batch_totals.unionByName(totals.matching(batch_totals, totals.key))
            )
        )
        commit_all(
            {
                tables[name]: df
                for name, df in gold.finish(merged_totals, balls_per_over).items()
            },
            batch,
        )
        totals.commit(merged_totals, batch)
    return tables


def add_monthly_sketches(arrivals: DataFrame, sketches_path: str, batch: str) -> Table:
    """Append a batch's distinct-count sketches, one per month. They are merged with earlier sketches on read."""
    sketches_df = sketches.build_monthly_sketches(arrivals)
    return Table(arrivals.sparkSession, sketches_path, sketches_df.schema).commit(
        sketches_df, batch
    )


def current_deliveries(spark: SparkSession, path: str) -> Table:
    """Return the table that holds the latest version of each ball."""
    return Table(spark, path, schemas.TIMED_EVENT, BALL_KEY, MATCH_LAYOUT, sift)


def upsert_deliveries(
    arrivals: DataFrame, deliveries_path: str, quarantine_path: str, batch: str
) -> Table:
    """Upsert a batch of events into the deliveries table, keeping the latest version of each ball.

    The first batch creates the table. Events with an incomplete ball key are quarantined.
    """
    spark = arrivals.sparkSession
    arrivals = arrivals.select(*schemas.TIMED_EVENT.names)
    table = current_deliveries(spark, deliveries_path)
    quarantine = Table(spark, quarantine_path, schemas.TIMED_EVENT)
    versions = arrivals.unionByName(table.matching(arrivals, BALL_KEY))
    # Balls in an over share most string values, so co-locating them greatly improves shuffle and storage compression.
    latest_df = events.get_latest_versions(
        versions.repartition(*schemas.INNINGS_KEY, "over")
    )
    with sized_for(arrivals):
        commit_all(
            {table: latest_df, quarantine: arrivals.where(~all_not_null(*BALL_KEY))},
            batch,
        )
    return table


def document_archive(spark: SparkSession, path: str) -> Table:
    """Return the archive table. `file_id` and `action` record document lineage; both are null for the initial load."""
    return Table(spark, path, ARCHIVED_DOC, key=["doc_id"])


def create_archive(docs: DataFrame, archive_path: str) -> Table:
    """Create an archive from typed match documents."""
    initial_df = docs.withColumns({"file_id": lit(None), "action": lit(None)})
    return document_archive(docs.sparkSession, archive_path).create(initial_df)


def merge_into_archive(
    files: DataFrame, archive_path: str, quarantine_path: str, batch: str
) -> Table:
    """Upsert landed files that contain a new document or a higher revision of an archived one.

    Files are deduplicated per document by highest revision, then latest landing time. Invalid files are quarantined.
    """
    spark = files.sparkSession
    table = document_archive(spark, archive_path)
    quarantine = quarantined_files(spark, quarantine_path)
    status = first_fault(
        {
            "unreadable": ~col("readable"),
            "no_revision": ~all_not_null("meta.revision"),
            "no_innings": ~all_not_null("innings"),
        }
    )
    validation_columns = {
        "status": status,
        "body": when(all_not_null(status), col("body")),
    }
    with cached(
        match_files.to_documents(files).withColumns(validation_columns)
    ) as parsed_df:
        dedup_window = Window.partitionBy("doc_id").orderBy(
            *map(desc, ("meta.revision", "landed_at", "file_id"))
        )
        valid_df = parsed_df.where(~all_not_null("status")).withColumn(
            "place", row_number().over(dedup_window)
        )
        existing_df = table.read_or_empty().select(
            "doc_id", struct("meta.revision").alias("stored")
        )
        upserts_df = (
            valid_df.where(col("place") == 1)
            .join(existing_df, "doc_id", "left")
            .where(
                ~all_not_null("stored.revision")
                | (col("meta.revision") > col("stored.revision"))
            )
            .withColumn(
                "action", when(all_not_null("stored"), "updated").otherwise("inserted")
            )
        )
        commit_all(
            {table: upserts_df, quarantine: parsed_df.where(all_not_null("status"))},
            batch,
        )
    return table
