"""Shared runtime for streaming jobs: query lifecycle, exactly-once batch commits and previews."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorebox.operators.events import decode
from scorebox.session import defaults, is_local, force_evaluation
from scorebox.sources.filesystem import Location
from scorebox.sources.scratch import short_lived_scratch
from scorebox.sources.tables import Table
from scorebox.sources.topics import Topic

COMMIT_INTERVAL = "5 seconds"
ALLOWED_LATENESS_SECONDS = 120

# These jobs must never evict a key, so keep state on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
}
# The local filesystem already has atomic renames and checksums. Spark's defaults spawn subprocesses for both.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}
_POLL_SECONDS = 0.2

log = logging.getLogger(__name__)


class OutputFailed(RuntimeError):
    """Raised when one output of a streaming job fails. All other outputs are stopped."""


def supervise_queries(queries: Mapping[str, StreamingQuery]) -> None:
    """Wait for all queries to terminate, stopping them all on the first failure or on an interrupt."""
    try:
        while True:
            active = [query for query in queries.values() if query.isActive]
            for name, query in queries.items():
                if error := query.exception():
                    log.error("Output %s failed", name)
                    raise OutputFailed(f"Output {name} failed") from error
            if not active:
                return
            with suppress(StreamingQueryException):
                active[0].awaitTermination(_POLL_SECONDS)
    finally:
        for query in queries.values():
            query.stop()


class StreamJob(ABC):
    """Base class for jobs that incrementally update a table from the event topic.

    Subclasses define the streaming plan in `transform` and write each micro-batch in `store`.
    Commits are idempotent: a batch replayed after a crash keeps its ID, and a table commits each ID only
    once. A job that keeps state between batches in a table must either commit that table last or read back
    what it committed, so that a replay computes its other outputs from the same state.
    """

    output_mode = "update"
    preview_rows = 5

    def __init__(self, spark: SparkSession, output: Table, *other_tables: Table):
        self.spark = spark
        self.output = output
        self.tables = (output, *other_tables)

    @abstractmethod
    def transform(self, events: DataFrame) -> DataFrame:
        """Build the streaming plan from the decoded records."""

    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Commit one micro-batch of `transform`'s output. Each action on `batch_df` recomputes it."""
        self.output.commit(batch_df, batch)

    def result(self) -> DataFrame:
        """Return the complete result as of the last batch."""
        return self.output.read_or_empty()

    def preview(self) -> None:
        """Print the first few rows of the result, untruncated."""
        self.result().show(self.preview_rows, truncate=False)

    def start(
        self,
        topic: Topic,
        checkpoint: str,
        interval: str | None = COMMIT_INTERVAL,
        preview: bool = False,
    ) -> StreamingQuery:
        """Start or resume the job. If `interval` is None, it stops after processing the topic's backlog."""
        writer = self._writer(self.transform(decode(topic.stream(self.spark))), preview)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = _STATE_SETTINGS | self.output.layout.write_settings
        if Location(self.spark, checkpoint).is_on_local_disk():
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        if is_local(self.spark):
            # The number of state store partitions is fixed by the first run and never coalesced.
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with defaults(self.spark, settings):
            return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self, topic: Topic, checkpoint: str) -> DataFrame:
        """Process all outstanding records, stop, and return the result."""
        supervise_queries(
            {type(self).__name__: self.start(topic, checkpoint, interval=None)}
        )
        return self.result()

    def _writer(self, stream_df: DataFrame, preview: bool) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            batch = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{epoch_id}"
            committed = [table.log.has(batch) for table in self.tables]
            if any(committed):
                # A replay may skip the write, but Spark only updates its state when the batch is evaluated.
                force_evaluation(batch_df)
            if not all(committed):
                with short_lived_scratch(self.spark):
                    self.store(batch_df, batch)
            for table in self.tables:
                if table.is_fragmented():
                    table.compact()
            if preview:
                self.preview()

        return stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
