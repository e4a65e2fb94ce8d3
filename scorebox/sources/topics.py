"""Event topic backed by Kafka or by a directory of Parquet files.

Both implementations stream `topic_partition, record_offset, broker_time, payload` from the earliest record
and publish messages with the columns `file_id, seq, payload`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from scorebox import schemas
from scorebox.session import is_underpartitioned
from scorebox.sources.filesystem import Location
from scorebox.sources.scratch import empty_table

DEFAULT_TOPIC = "match_events"
KAFKA_SCHEME = "kafka://"
# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
RECORDS_PER_BATCH = 5_000_000

_PUBLISHED_RECORD_SCHEMA = schemas.struct(
    schemas.RECORD, file_id=schemas.LONG, seq=schemas.INT
)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; `options` are passed to the connector."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(RECORDS_PER_BATCH)}
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
            **self._connection(),
        }

    def write_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._connection()}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    @staticmethod
    def to_records(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to this library's column names."""
        return kafka_df.select(
            col("partition").alias("topic_partition"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("broker_time"),
            col("value").alias("payload"),
        )

    @staticmethod
    def from_messages(messages: DataFrame) -> DataFrame:
        """Key messages by file_id, keeping each match ordered on one partition without skew from hot match numbers."""
        return messages.select(
            col("file_id").cast("string").alias("key"), col("payload").alias("value")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, split into offset ranges so that all cores fetch and decode even a single partition."""
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.to_records(reader.options(**self.read_options()).load())

    def unsent(self, files: DataFrame) -> DataFrame:
        """Return all files. Messages from an interrupted run are republished and deduplicated downstream."""
        return files

    def publish(self, messages: DataFrame) -> None:
        self.from_messages(messages).write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A single-partition topic stored as Parquet files. `options` are passed to Spark's file source.

    Options that limit batch size, such as maxFilesPerTrigger, select files by modification time. With those
    options, order-sensitive jobs require the files to have been written in record order.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, repartitioning if it has too few files to decode on all cores."""
        location = Location(spark, self.path)
        path = self.path
        if not location.exists():
            # A consumer may start before anything is published.
            location.make_folder()
        elif location.is_file():
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        records = (
            spark.readStream.schema(schemas.RECORD)
            .options(**self.options)
            .parquet(path)
        )
        if is_underpartitioned(self.read(spark)):
            records = records.repartition("record_offset")
        return records.select(lit(0).alias("topic_partition"), "*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch, including file_id and seq for those published from a match file."""
        if not Location(spark, self.path).exists():
            return empty_table(spark, _PUBLISHED_RECORD_SCHEMA)
        return spark.read.schema(_PUBLISHED_RECORD_SCHEMA).parquet(self.path)

    def unsent(self, files: DataFrame) -> DataFrame:
        """Return the files that have no messages on the topic.

        All messages from a match file go into one Parquet file, which is written atomically, so the topic
        alone determines what an interrupted run still has to publish.
        """
        if not Location(files.sparkSession, self.path).exists():
            return files
        published_file_ids = self.read(files.sparkSession).select("file_id").distinct()
        return files.join(published_file_ids, "file_id", "left_anti")

    def publish(self, messages: DataFrame) -> None:
        """Append messages with increasing offsets above the current maximum. Offsets may have gaps."""
        max_offset = (
            self.read(messages.sparkSession).agg(F.max("record_offset")).first()[0]
        )
        offset = monotonically_increasing_id() + (
            0 if max_offset is None else max_offset + 1
        )
        records = messages.withColumns(
            {"record_offset": offset, "broker_time": current_timestamp()}
        )
        self.append(records.select(*_PUBLISHED_RECORD_SCHEMA.names))

    def append(self, records: DataFrame) -> None:
        """Append records that already have offsets and timestamps."""
        records.write.option("maxRecordsPerFile", 0).parquet(self.path, mode="append")


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port][/topic]`, otherwise a `FolderTopic`."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, options or {})
