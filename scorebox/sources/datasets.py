"""Readers for the five input tables in a data directory and for match files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, shiftrightunsigned, xxhash64

from scorebox import schemas
from scorebox.session import repartition_if_needed
from scorebox.sources.topics import FolderTopic

# Delivery fields required to compute a run rate and a full score, respectively.
RATE_FIELDS = ("runs.total", "extras.wides", "extras.noballs")
SCORE_FIELDS = (*RATE_FIELDS, "wickets.kind")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def ball_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full bronze event history, including duplicates and corrections."""
    return spark.read.schema(schemas.TIMED_EVENT).parquet(
        table_path(data_dir, "ball_events")
    )


def ball_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest bronze batch, which has not yet been loaded into silver."""
    return spark.read.schema(schemas.TIMED_EVENT).parquet(
        table_path(data_dir, "ball_arrivals")
    )


def feed(data_dir: str) -> FolderTopic:
    """Return the recorded event topic."""
    return FolderTopic(table_path(data_dir, "feed_records"))


def match_docs(spark: SparkSession, data_dir: str, *delivery_fields: str) -> DataFrame:
    """Read the match document archive, optionally pruning each delivery to `delivery_fields`.

    Deliveries account for nearly all of the archive's size, and Spark doesn't prune columns through three
    levels of arrays, so callers specify the fields they need.
    """
    schema = schemas.MATCH_DOC
    if delivery_fields:
        base_fields = (
            "doc_id",
            "meta",
            "info",
            "innings.team",
            "innings.powerplays",
            "innings.overs.over",
        )
        schema = schemas.prune_schema(
            schema,
            *base_fields,
            *(f"innings.overs.deliveries.{name}" for name in delivery_fields),
        )
    return spark.read.schema(schema).parquet(table_path(data_dir, "match_docs"))


def repartitioned_match_docs(
    spark: SparkSession, data_dir: str, *delivery_fields: str
) -> DataFrame:
    """Read `match_docs` for compute-heavy work, repartitioning a small archive across all cores."""
    return repartition_if_needed(
        match_docs(spark, data_dir, *delivery_fields), "doc_id"
    )


def match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly landed match files as raw text."""
    return landed_files(spark, table_path(data_dir, "match_files"))


def landed_files(spark: SparkSession, source: str) -> DataFrame:
    """Read match files from a `.parquet` table, or from a directory or glob of JSON files.

    For JSON files, `file_id` is a hash of the path and modification time, so it is stable across runs and
    changes when the file is redelivered. `doc_id` is the numeric prefix of the file name.
    """
    if source.rstrip("/").endswith(".parquet"):
        files = spark.read.schema(schemas.MATCH_FILE).parquet(source)
    else:
        file_name = col("_metadata.file_name")
        landed_at = col("_metadata.file_modification_time")
        files = spark.read.text(source, wholetext=True, pathGlobFilter="*.json").select(
            shiftrightunsigned(xxhash64("_metadata.file_path", landed_at), 1).alias(
                "file_id"
            ),
            regexp_extract(file_name, r"^\d+", 0).try_cast("long").alias("doc_id"),
            landed_at.alias("landed_at"),
            col("value").alias("body"),
        )
    return repartition_if_needed(files, "file_id")
