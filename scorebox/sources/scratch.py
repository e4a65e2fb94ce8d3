"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scorebox.session import NO_CHECKSUM_FILES, SCAN_SETTINGS, defaults, is_local
from scorebox.sources.filesystem import Location

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = f"{parent}/scorebox-{uuid.uuid4().hex}"
    Location(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in a scratch directory that this application creates and deletes on exit."""
    parent = _scoped_scratch_dir.get() or _get_app_scratch_dir(
        spark, get_checkpoint_dir(spark)
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they don't accumulate in a long-running stream."""
    scratch_dir = new_scratch_path(spark, "block")
    with Location(spark, scratch_dir).temporary_folder():
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(
    rows: DataFrame, into: SparkSession | None = None, path: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, in the same session or in the `into` session.

    This truncates the lineage like a checkpoint. It also gives Spark accurate size statistics, so a later
    join broadcasts the table only if it is under the session's threshold. For the table to outlive a
    `short_lived_scratch` block, pass a path obtained from `new_scratch_path` outside the block.
    """
    path = path or new_scratch_path(rows.sparkSession, "step")
    with defaults(rows.sparkSession, SCAN_SETTINGS):
        rows.write.options(**NO_CHECKSUM_FILES).parquet(path)
    return (into or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving their partitioning for the next loop iteration."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, that can be read without a Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    schema = as_schema(schema)
    return (
        spark.range(0)
        .selectExpr(*(f"NULL AS `{name}`" for name in schema.names))
        .to(schema)
        .limit(0)
    )
