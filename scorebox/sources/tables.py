"""File-based tables that support full writes, streaming appends and incremental batch commits."""

import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    rank,
    substring_index,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from scorebox.functions.joins import lookup, union_by_name
from scorebox.schemas import conform
from scorebox.session import (
    SCAN_SETTINGS,
    SORT_INPUT_BYTES,
    defaults,
    overrides,
    sized_for,
    run_concurrently,
)
from scorebox.sources.batches import BATCH_NUMBER_COLUMN, BatchLog, Compaction
from scorebox.sources.filesystem import Location
from scorebox.sources.folders import (
    append_batch_to_disk,
    are_partitioned_by,
    is_stream_file_up_to_batch,
    read_from_disk,
    extract_partition_value,
)
from scorebox.sources.layout import FileListing, Layout
from scorebox.sources.scratch import as_schema, empty_table

TARGET_FILE_BYTES = 128 * 2**20
# Above 32 directories Spark launches a job just to list them, which doubles the latency of a live batch.
FEWEST_BATCHES_TO_COMPACT = 30

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4
_MIN_SPLIT_FILE_BYTES = 2 * 2**20
_FILE_MTIME_COLUMN = "_metadata.file_modification_time"
# A hash of a file's partition directories and name, which stays the same when the table is moved.
_FILE_ID_EXPR = (
    "xxhash64(regexp_extract(_metadata.file_path, '(/[^/]+=[^/]*)*/[^/]+$', 0))"
)
# Plain Parquet readers don't see batches. This file makes them fail, with its name in the error, rather than miss rows.
_READ_GUARD_FILE_NAME = "~this-table-has-batches--use-scorebox-export.parquet"


class CompactionError(RuntimeError):
    """Raised when the compacted row count doesn't match the original. The original files stay in use."""


class Table:
    """A directory-backed table with a declared schema.

    Without a `key`, a committed batch is appended. With one, it is upserted, replacing all earlier rows with a
    matching key. Either way only the batch is written, never the rest of the table. `join` performs the semi and
    anti joins between stored rows and a batch's keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
        join: Callable[..., DataFrame] = lookup,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_schema(schema).toNullable()
        self.key = tuple(key)
        self.layout = layout
        self.join = join
        self.log = BatchLog(spark, self.path)
        self._stream_log = BatchLog(spark, f"{self.path}/_stream")

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def create(self, rows: DataFrame) -> "Table":
        """Write the table, failing if its path already exists."""
        return self._save(rows, self.path, "errorifexists")

    def overwrite(self, rows: DataFrame, source: "Table | None" = None) -> "Table":
        """Overwrite the whole table, including committed batches.

        Their names stay marked as committed, as do those of the `source` table the rows were rebuilt from,
        so a late retry can't duplicate a batch that the new rows already include.

        Spark clears the directory first. To guard against a mistyped path, this raises FileExistsError if
        the path is a streaming sink or contains anything other than a table with this layout.
        """
        names = self._own_files().first_and_last_match()
        prefixes = ("part-", *(f"{column}=" for column in self.layout.columns[:1]))
        is_table = any(
            all(name.startswith(prefix) for name in names) for prefix in prefixes
        )
        if (
            not is_table
            or self._is_streamed()
            or Location(self.spark, self.path).is_file()
        ):
            raise FileExistsError(f"{self.path} holds something other than this table")
        for log in {self.log, (source or self).log}:
            self.log.absorb(log)
        return self._save(rows, self.path, "overwrite")

    def commit(self, rows: DataFrame, batch: str) -> "Table":
        """Commit a named batch exactly once. It is invisible to readers until complete, and a repeat is a no-op."""
        if not self.log.has(batch):
            batch_number = self.log.last_number() + 1
            self._save(rows, self.log.batch_folder(batch_number), "overwrite")
            if batch_number == 1:
                self._stop_plain_readers()
            self.log.mark_batch(batch_number, batch)
        return self

    def upsert(self, rows: DataFrame) -> "Table":
        """Upsert rows into a keyed table. No batch name is needed because upserts are idempotent."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        return self.commit(rows, uuid.uuid4().hex)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to this table with exactly-once semantics.

        Uses Spark's file sink, except for partitioned tables on a mounted disk, where it would spawn a process for
        each file and directory. An existing table keeps the sink it was first written with.
        """
        if self.layout.suits_arrow(self.spark, self.path) and not self._has_file_sink():
            if self.layout.partitioned or self._has_folder_sink():
                Location(self.spark, self._stream_log.folder).make_folder()
                return rows.writeStream.outputMode("append").foreachBatch(
                    self._append_to_folders
                )
        writer = self.layout.to_stored(
            conform(rows, self.schema)
        ).writeStream.outputMode("append")
        writer = writer.format(self.layout.format).options(
            path=self.path, **self.layout.write_options
        )
        return writer.partitionBy(*self.layout.folders)

    def read(self, **filters: list) -> DataFrame:
        """Read the current rows. `read(match_id=["7"])` opens only the files that may contain that match."""
        return self._assemble(self._parts(), filters)

    def scan(self, *columns: str, batch: str | None = None) -> DataFrame:
        """Read `columns` (all by default) from the whole table or from a named `batch`.

        For a full scan of a table partitioned by match, this is several times faster than `read`.
        """
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        if (
            self.layout.suits_arrow(self.spark, self.path)
            and not self._may_hold_dead_rows()
        ):
            if batch is None:
                paths = [
                    self.path,
                    *map(self.log.batch_folder, range(1, self.log.last_number() + 1)),
                ]
            else:
                paths = [self.log.batch_folder(self.log.number_of(batch))]
            roots = [Location(self.spark, path).local_path() for path in paths]
            if are_partitioned_by(roots, self.layout.columns):
                is_batch_file = col("file").startswith(
                    f"{Location(self.spark, self.log.folder).local_path()}/"
                )
                is_committed = is_batch_file | self._has_landed(
                    substring_index("file", "/", -1)
                )
                return read_from_disk(
                    self.spark, roots, schema, self.layout.columns, is_committed
                )
        return (self.read() if batch is None else self.read_batch(batch)).select(
            *schema.names
        )

    def listed_once(self) -> "Table":
        """Return a copy that reuses the file listing from its first read. Listing a partition per match is slow."""
        cached_table = copy(self)
        cached_table._parts = cache(self._parts)
        return cached_table

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table doesn't exist yet."""
        return self.read() if self.exists() else empty_table(self.spark, self.schema)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows committed in the named batch."""
        return self._assemble(
            [self._load(self.log.batch_folder(self.log.number_of(batch)))], {}
        )

    def matching(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match any of `rows` on `join_keys`.

        The layout prunes the scan to the files and pages that may contain them, however many there are.
        """
        if not self.exists():
            return empty_table(self.spark, self.schema)
        scan_filter = self.layout.may_match(rows)
        candidates_df = self._assemble(
            [part.where(scan_filter) for part in self._parts()], {}
        )
        return self.join(
            candidates_df, rows.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def is_fragmented(self) -> bool:
        """Return whether pending batches have reached both the minimum and the last compaction's file count.

        Compacting only then amortizes to about one rewritten file per batch, regardless of table size.
        """
        compaction = self.log.last_compaction()
        num_pending = self.log.last_number() - (
            compaction.last_batch if compaction else 0
        )
        if num_pending < FEWEST_BATCHES_TO_COMPACT:
            return False
        return not compaction or num_pending >= len(
            self._load(self.log.compacted_folder(compaction)).inputFiles()
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> "Table":
        """Compact the table into fewer files and switch readers to them once the row count is verified.

        Concurrent writes are safe. The replaced files are left for the storage retention policy to clean up.
        A task holds all rows of the file it sorts, so a sorted table may get smaller files than the target.
        """
        last_compaction = self.log.last_compaction()
        plain_file_ids = (
            self.log.replaced_files(last_compaction) | self._plain_file_ids()
        )
        compaction = Compaction(
            self.log.last_number(), self._newest_streamed_file() or len(plain_file_ids)
        )
        if compaction == last_compaction:
            return self
        source_df = self._assemble(self._parts(compaction, plain_file_ids), {})
        observation = Observation()
        listing = Table(self.spark, self.path, self.schema, layout=FileListing())
        num_input_files, input_bytes = _count_files_and_bytes(
            listing._parts(compaction, plain_file_ids)
        )
        # Use enough tasks to occupy every core and sort in memory, provided the file count is still at least halved.
        num_sort_tasks = (
            math.ceil(input_bytes / SORT_INPUT_BYTES)
            if self.key or self.layout.columns
            else 0
        )
        parallelism = min(
            max(self.spark.sparkContext.defaultParallelism, num_sort_tasks),
            num_input_files // 2,
        )
        num_files = max(1, parallelism, math.ceil(input_bytes / target_file_bytes))
        output_dir = self.log.compacted_folder(compaction)
        # A skewed group that exceeds this size is split across several tasks and files.
        split_bytes = max(input_bytes // num_files, _MIN_SPLIT_FILE_BYTES)
        aqe_settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_bytes
            * _SHUFFLE_EXPANSION_FACTOR
        }
        layout = self.layout.compacted(num_files)
        group_cols = {
            f"_group_{i}": expr for i, expr in enumerate(layout.grouping(self.key))
        }
        observed_df = source_df.observe(observation, count("*").alias("rows"))
        rebalanced_df = (
            observed_df.withColumns(group_cols)
            .hint("rebalance", num_files, *group_cols)
            .drop(*group_cols)
        )
        with overrides(self.spark, aqe_settings):
            # Sorting by key lets later point lookups skip nearly every page.
            layout.save(
                (
                    rebalanced_df.sortWithinPartitions(*self.key)
                    if self.key
                    else rebalanced_df
                ),
                output_dir,
                "overwrite",
            )
        written_count = self._load(output_dir).count()
        # The observation double-counts retried stages, so confirm a mismatch by counting the source rows.
        if (
            not written_count or written_count != observation.get["rows"]
        ) and written_count != (expected_count := source_df.count()):
            raise CompactionError(
                f"{output_dir} holds {written_count} rows instead of {expected_count}"
            )
        self.log.mark_compaction(compaction, plain_file_ids)
        return self

    def _save(self, rows: DataFrame, path: str, mode: str) -> "Table":
        self.layout.save(conform(rows, self.schema), path, mode)
        return self

    def _append_to_folders(self, rows: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        layout = replace(self.layout, partitioned=True)
        if batch_number > self._stream_log.last_number():
            stored_df = layout.to_stored(conform(rows, self.schema))
            with sized_for(rows):
                append_batch_to_disk(
                    stored_df,
                    self.path,
                    layout.folders,
                    batch_number,
                    self._stream_log.batch_folder(batch_number),
                )
            self._stream_log.mark_number(batch_number)

    def _load(self, *paths: str, **options: str) -> DataFrame:
        return self.layout.load(self.spark, self.schema, list(paths), **options)

    def _own_files(self) -> Location:
        """Return a glob for the data files or partition directories directly under the table root."""
        return Location(self.spark, f"{self.path}/[^_.~]*")

    def _load_own_files(self) -> DataFrame:
        # Read the stream log before listing files, as the listing may include only part of a concurrent commit.
        is_committed = self._has_landed(col("_metadata.file_name"))
        return self._load(self.path, pathGlobFilter="[^~]*").where(is_committed)

    def _has_landed(self, file_name: Column) -> Column:
        """Return a predicate that excludes a micro-batch's files until the whole batch is committed."""
        return (
            is_stream_file_up_to_batch(file_name, self._stream_log.last_number())
            if self._has_folder_sink()
            else lit(True)
        )

    def _plain_file_ids(self) -> set[int]:
        """Return an ID for each file that a batch job wrote to the table root, as listed by Spark."""
        if self._is_streamed() or not self._own_files().last_match():
            return set()
        return {
            file_id
            for (file_id,) in self._load_own_files()
            .selectExpr(_FILE_ID_EXPR)
            .distinct()
            .collect()
        }

    def _stop_plain_readers(self) -> None:
        """Create the read guard file. In a partitioned table it goes inside a partition, as readers only look there."""
        is_partitioned = "=" in (self._own_files().last_match() or "")
        partition = "".join(
            f"{name}=__HIVE_DEFAULT_PARTITION__/"
            for name in self.layout.columns
            if is_partitioned
        )
        guard_file = Location(
            self.spark, f"{self.path}/{partition}{_READ_GUARD_FILE_NAME}"
        )
        if not guard_file.exists():
            guard_file.create(
                "Read this table through scorebox, or run `python -m scorebox export` for plain Parquet.\n"
            )

    def _has_file_sink(self) -> bool:
        return Location(self.spark, f"{self.path}/_spark_metadata").exists()

    def _has_folder_sink(self) -> bool:
        return Location(self.spark, self._stream_log.folder).exists()

    def _may_hold_dead_rows(self) -> bool:
        """Return whether upserts, compaction or failed file sink tasks may have left stale rows in storage."""
        return bool(self.key or self.log.last_compaction() or self._has_file_sink())

    def _is_streamed(self) -> bool:
        return self._has_file_sink() or self._has_folder_sink()

    def _newest_streamed_file(self) -> int:
        """Return the latest committed file's modification time. Future files may share it but never precede it."""
        if not self._is_streamed():
            return 0
        return (
            self._load_own_files()
            .agg(unix_micros(F.max(_FILE_MTIME_COLUMN)))
            .first()[0]
            or 0
        )

    def _parts(
        self, until: Compaction | None = None, plain_file_ids: Collection[int] = ()
    ) -> list[DataFrame]:
        """Load the table's active parts in stored form: the compacted copy, files in the root, and later batches."""
        compaction = self.log.last_compaction()
        first_batch = compaction.last_batch + 1 if compaction else 1
        last_batch = until.last_batch if until else self.log.last_number()
        parts = (
            [self._load(self.log.compacted_folder(compaction))] if compaction else []
        )
        if self._is_streamed():
            streamed_df = self._load_own_files()
            if compaction:
                streamed_df = streamed_df.where(~_is_replaced_by(compaction))
            parts.append(
                streamed_df.where(_is_replaced_by(until)) if until else streamed_df
            )
        elif (last_batch == 0 and not compaction) or self._own_files().last_match():
            root_df = self._load_own_files().where(
                ~_has_file_id_in(self.log.replaced_files(compaction))
            )
            parts.append(
                root_df.where(_has_file_id_in(plain_file_ids)) if until else root_df
            )
        if not parts:
            # Use the first batch as the base, since an initial load usually contains the full history.
            parts.append(self._load(self.log.batch_folder(first_batch)))
            first_batch += 1
        if first_batch <= last_batch:
            changes_df = self._load(
                *map(self.log.batch_folder, range(first_batch, last_batch + 1)),
                basePath=self.log.folder,
            )
            if (
                self.key
                and self.layout.columns
                and BATCH_NUMBER_COLUMN not in changes_df.columns
            ):
                changes_df = changes_df.withColumn(
                    BATCH_NUMBER_COLUMN,
                    extract_partition_value(
                        BATCH_NUMBER_COLUMN, len(self.layout.columns)
                    ).cast("int"),
                )
            parts.append(changes_df)
        return parts

    def _assemble(self, parts: list[DataFrame], filters: dict[str, list]) -> DataFrame:
        for name, values in filters.items():
            parts = [part.where(self.layout.is_among(name, values)) for part in parts]
        parts = [self.layout.from_stored(part) for part in parts]
        if not (self.key and BATCH_NUMBER_COLUMN in parts[-1].columns):
            return union_by_name(part.to(self.schema) for part in parts)
        changes_df = parts[-1]
        recency_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH_NUMBER_COLUMN))
        )
        latest_df = changes_df.withColumn(BATCH_NUMBER_COLUMN, recency_rank).where(
            col(BATCH_NUMBER_COLUMN) == 1
        )
        # Anti join on the changed keys to keep the bulk of the table out of the window sort.
        changed_keys_df = changes_df.select(*self.key)
        unchanged_parts = [
            self.join(part, changed_keys_df, self.key, "left_anti")
            for part in parts[:-1]
        ]
        return union_by_name(
            part.to(self.schema) for part in (*unchanged_parts, latest_df)
        )


def _write_concurrently(
    write: Callable[[Table, DataFrame], Table], dfs_by_table: Mapping[Table, DataFrame]
) -> None:
    """Write tables concurrently. Settings are applied once up front so that no thread modifies the session."""
    spark = next(iter(dfs_by_table)).spark
    settings = dict(SCAN_SETTINGS)
    for table in dfs_by_table:
        settings |= table.layout.write_settings
    with defaults(spark, settings):
        run_concurrently(
            spark, *(partial(write, table, df) for table, df in dfs_by_table.items())
        )


def overwrite_all(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite several independent tables concurrently."""
    _write_concurrently(Table.overwrite, dfs_by_table)


def commit_all(dfs_by_table: Mapping[Table, DataFrame], batch: str) -> None:
    """Commit one named batch to several independent tables concurrently."""
    _write_concurrently(partial(Table.commit, batch=batch), dfs_by_table)


def _has_file_id_in(file_ids: Collection[int]) -> Column:
    return (
        F.expr(
            f"{_FILE_ID_EXPR} IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        )
        if file_ids
        else lit(False)
    )


def _is_replaced_by(compaction: Compaction) -> Column:
    """Return a metadata predicate for files replaced by `compaction`. Spark applies it before opening any file."""
    return col(_FILE_MTIME_COLUMN) < timestamp_micros(lit(compaction.own_files_mark))


def _count_files_and_bytes(parts: list[DataFrame]) -> tuple[int, int]:
    files_df = union_by_name(part.select("_metadata.file_size") for part in parts)
    num_files, total_bytes = files_df.agg(count("*"), F.sum("file_size")).first()
    return num_files, total_bytes or 0
