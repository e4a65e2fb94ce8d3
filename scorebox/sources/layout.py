"""Physical table layouts: how rows are partitioned, bucketed and sorted in files."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    sha1,
    when,
)
from pyspark.sql.types import StructType

from scorebox import schemas
from scorebox.functions.columns import empty_to_null
from scorebox.session import (
    BOUNDED_TASK_SETTINGS,
    NO_CHECKSUM_FILES,
    SCAN_SETTINGS,
    defaults,
)
from scorebox.sources.filesystem import Location
from scorebox.sources.folders import extract_partition_value, write_to_disk

# Escaping can triple a value's length, and a directory name, including the column name, is limited to 255 bytes.
_MAX_PARTITION_VALUE_LENGTH = 80
# Partition values that Spark would read back as null, skip when listing, or fail to create a directory for.
_UNSAFE_PARTITION_VALUE_PATTERN = r"^__HIVE_DEFAULT_PARTITION__$|\._COPYING_$|\x00"

# A row group is the smallest unit a task can read, and Parquet's default size would hold over ten million events.
ROW_GROUP_ROWS = 500_000

# Keys are hashed into this many slots, which bounds the slot list in a lookup regardless of batch size.
KEY_SLOTS = 2**16


def to_partition_value(value: Column) -> Column:
    """Return the value if it is safe in a partition directory name, otherwise its SHA-1 hash."""
    # The single-character checks short-circuit the much slower regex for nearly every row.
    is_unsafe = (value.contains("_") | value.contains("\x00")) & value.rlike(
        _UNSAFE_PARTITION_VALUE_PATTERN
    )
    is_valid = (
        (octet_length(value) <= _MAX_PARTITION_VALUE_LENGTH)
        & is_valid_utf8(value)
        & ~is_unsafe
    )
    return when(is_valid, value).otherwise(sha1(value))


def _get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap listing parallelism. The default task per directory takes longer to start than run."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism
    }


@dataclass(frozen=True)
class Layout:
    """Clusters rows by string columns: one directory per value if `partitioned`, otherwise sorted in large files.

    Both modes store empty strings as null, as partition directories require. A value that is invalid in a directory
    name, such as a 300-character team name, is partitioned by its hash and preserved in a `_verbatim` column, so
    one such message can't fail a job. The modes differ only on write: each can read the other's files.
    """

    columns: tuple[str, ...] = ()
    partitioned: bool = False
    format: str = "parquet"

    @property
    def folders(self) -> tuple[str, ...]:
        return self.columns if self.partitioned else ()

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
            **(NO_CHECKSUM_FILES if self.partitioned else {}),
        }

    @property
    def write_settings(self) -> dict[str, str]:
        """Spark settings for writes. Task size is bounded because tasks sort their output.

        Opening files dominates the cost of a partitioned write, so even a megabyte is worth parallelizing.
        Unpartitioned writes produce large files, which benefit from stronger compression.
        """
        if self.partitioned:
            return BOUNDED_TASK_SETTINGS | {
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
            }
        return BOUNDED_TASK_SETTINGS | {"spark.sql.parquet.compression.codec": "zstd"}

    def suits_arrow(self, spark: SparkSession, path: str) -> bool:
        """Return whether tasks can access partition directories at `path` with Arrow, bypassing Hadoop."""
        return (
            bool(self.columns)
            and self.format == "parquet"
            and Location(spark, path).is_on_local_disk()
        )

    def to_stored(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing. Rebalancing gives a small top-level partition one task and splits a skewed one."""
        rows = rows.withColumns({name: empty_to_null(name) for name in self.columns})
        for name in self.folders:
            value = col(name)
            partition_value = to_partition_value(col(name))
            rows = rows.withColumns(
                {
                    f"{name}_verbatim": when(partition_value != value, value),
                    name: partition_value,
                }
            )
        if self.partitioned:
            return rows.hint("rebalance", self.columns[0])
        return (
            rows.sortWithinPartitions(*self.columns)
            if self.columns and not rows.isStreaming
            else rows
        )

    def save(self, rows: DataFrame, path: str, mode: str) -> None:
        """Write rows using the given Spark save mode."""
        with defaults(rows.sparkSession, SCAN_SETTINGS | self.write_settings):
            if self.partitioned and self.suits_arrow(rows.sparkSession, path):
                write_to_disk(self.to_stored(rows), path, mode, self.folders)
            else:
                self.to_stored(rows).write.save(
                    path, self.format, mode, list(self.folders), **self.write_options
                )

    def load(
        self, spark: SparkSession, schema: StructType, paths: list[str], **options: str
    ) -> DataFrame:
        """Load rows in their stored representation; see `from_stored`.

        Spark's partition discovery runs on the driver and scales much worse than linearly with the partition count,
        so this layout's partition values are parsed from each file's path instead.
        """
        stored_schema = schemas.struct(
            schema, **{f"{name}_verbatim": schemas.TEXT for name in self.columns}
        )
        with defaults(spark, _get_listing_settings(spark)):
            if not self.columns or {
                Location(spark, path).partition_columns() for path in paths
            } - {None} != {self.columns}:
                return spark.read.load(paths, self.format, stored_schema, **options)
            df = spark.read.load(
                paths, self.format, stored_schema, recursiveFileLookup=True, **options
            )
        # Files outside the partition directories store these values as regular columns.
        df = df.withColumns(
            {
                f"{name}_verbatim": coalesce(f"{name}_verbatim", name)
                for name in self.columns
            }
        )
        return df.withColumns(
            {
                name: extract_partition_value(name, levels_below)
                for levels_below, name in enumerate(self.columns[::-1])
            }
        )

    def from_stored(self, rows: DataFrame) -> DataFrame:
        """Restore the original partition column values in loaded rows."""
        return rows.withColumns(
            {name: coalesce(f"{name}_verbatim", name) for name in self.columns}
        )

    def is_among(self, name: str, values: list) -> Column:
        """Return an IN predicate on stored rows that prunes partitions and row groups. None matches null."""
        non_null_values = [value for value in values if value is not None]
        if name in self.columns:
            non_null_values += [
                to_partition_value(lit(value)) for value in non_null_values
            ]
        return col(name).isin(non_null_values) | (
            col(name).isNull() & lit(None in values)
        )

    def may_match(self, rows: DataFrame) -> Column:
        """Return a scan predicate matching all stored rows that share a key with `rows`. May have false positives."""
        return lit(True)

    def compacted(self, num_files: int) -> "Layout":
        """Return the layout for a compacted copy of about `num_files` files."""
        return self

    def grouping(self, key: tuple[str, ...]) -> list[Column]:
        """Return the expressions used to cluster rows into files during compaction."""
        return [col(name) for name in self.columns or key[:1]]


@dataclass(frozen=True)
class HashedLayout(Layout):
    """Layout for tables in which each batch looks up existing rows by the `hashed` column.

    Every file is sorted by that column's hash slot, so a lookup skips the pages of other slots. A compacted
    copy also partitions the slots into `buckets` directories, so a lookup reads only the buckets it needs.
    """

    hashed: str = "match_id"
    buckets: int = 0

    @property
    def folders(self) -> tuple[str, ...]:
        return ("buckets", "bucket") if self.buckets else ()

    def to_stored(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("key_slot", self._slot())
        if self.buckets:
            rows = rows.withColumns(
                {"buckets": lit(self.buckets), "bucket": col("key_slot") % self.buckets}
            )
        return rows.sortWithinPartitions(*self.folders, "key_slot")

    def load(
        self, spark: SparkSession, schema: StructType, paths: list[str], **options: str
    ) -> DataFrame:
        stored_schema = schemas.struct(
            schema, key_slot=schemas.INT, buckets=schemas.INT, bucket=schemas.INT
        )
        return super().load(spark, stored_schema, paths, **options)

    def may_match(self, rows: DataFrame) -> Column:
        slots = ", ".join(
            str(slot) for (slot,) in rows.select(self._slot()).distinct().collect()
        )
        if not slots:
            return lit(False)
        bucket_filter = f"buckets IS NULL OR exists(array({slots}), slot -> slot % buckets = bucket)"
        return expr(bucket_filter) & expr(f"key_slot IS NULL OR key_slot IN ({slots})")

    def compacted(self, num_files: int) -> "HashedLayout":
        return replace(self, buckets=min(num_files, KEY_SLOTS))

    def grouping(self, key: tuple[str, ...]) -> list[Column]:
        return [self._slot() % self.buckets]

    def _slot(self) -> Column:
        return pmod(F.hash(self.hashed), KEY_SLOTS)


class FileListing(Layout):
    """Reads a table of any layout as one row per data file, without opening the files."""

    def load(
        self, spark: SparkSession, schema: StructType, paths: list[str], **options: str
    ) -> DataFrame:
        with defaults(spark, _get_listing_settings(spark)):
            return spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True, **options
            )


MATCH_LAYOUT = HashedLayout()
