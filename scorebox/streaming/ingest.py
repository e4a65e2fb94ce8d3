"""Streaming jobs for bronze ingestion, data quality validation and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import DataStreamWriter

from scorebox import schemas
from scorebox.functions.columns import all_not_null
from scorebox.functions.rules import event_faults, first_fault
from scorebox.operators.events import to_bronze
from scorebox.session import cached
from scorebox.sources import catalog
from scorebox.sources.tables import Table, commit_all
from scorebox.streaming.runtime import StreamJob


class BronzeIngest(StreamJob):
    """Appends every record, decoded and flagged, to the bronze table exactly once.

    Duplicate, late and malformed records are all retained, because bronze is the audit log of everything received.
    """

    def __init__(self, spark: SparkSession, path: str, partitioned: bool = True):
        super().__init__(spark, catalog.bronze(spark, path, partitioned))

    def transform(self, events: DataFrame) -> DataFrame:
        return to_bronze(events)

    def result(self) -> DataFrame:
        return self.output.scan() if self.output.exists() else super().result()

    def _writer(self, stream_df: DataFrame, preview: bool) -> DataStreamWriter:
        return self.output.stream_writer(stream_df)


class Quarantine(StreamJob):
    """Routes each record to either the clean events table or, with a rejection reason, the dead-letter table."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.clean = Table(
            spark,
            f"{path}/clean",
            schemas.struct(schemas.TIMED_EVENT, record_offset=schemas.LONG),
        )
        dead_letters = Table(
            spark,
            f"{path}/dead_letters",
            schemas.struct(schemas.RECORD, reason=schemas.TEXT),
        )
        super().__init__(spark, dead_letters, self.clean)

    def transform(self, events: DataFrame) -> DataFrame:
        validated = events.withColumn(
            "reason", first_fault({"unreadable": ~col("readable"), **event_faults()})
        )
        return validated.withColumn(
            "payload", when(all_not_null("reason"), col("payload"))
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            commit_all(
                {
                    self.clean: batch_df.where(~all_not_null("reason")),
                    self.output: batch_df.where(all_not_null("reason")),
                },
                batch,
            )


class DistinctEvents(StreamJob):
    """Deduplicates events with no time limit, appending each one once. Corrections count as distinct events.

    Uses an aggregation rather than `dropDuplicates`, which would shuffle every copy of an event to one task.
    An event is new if its first and last occurrences are in the same batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, Table(spark, path, schemas.TIMED_EVENT))

    def transform(self, events: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and doesn't change on replay.
        occurrences = events.where(all_not_null(*schemas.BALL_KEY)).withColumn(
            "seen", current_timestamp()
        )
        return occurrences.groupBy(*schemas.EVENT.names).agg(
            F.min("event_time").alias("event_time"),
            (F.min("seen") == F.max("seen")).alias("is_new"),
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.output.commit(batch_df.where("is_new"), batch)
