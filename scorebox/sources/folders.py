"""Read and write Parquet tables partitioned by high-cardinality columns."""

import math
import os
import re
import shutil
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, groupby, islice, pairwise
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scorebox.sources.filesystem import Location
from scorebox.sources.scratch import empty_table

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Below this row count, dictionary encoding and statistics add write time with no benefit.
_MIN_ROWS_TO_INDEX = 1_000
_FOLDERS_PER_TASK = 1_000
_ROWS_PER_BATCH = 10_000

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_partition_value(name: str, levels_below: int) -> Column:
    """Extract the value of partition column `name` from each row's file path. Filtering on it prunes whole files."""
    partition_dir = substring_index(
        substring_index("_metadata.file_path", "/", -levels_below - 2), "/", 1
    )
    # Values are escaped twice: in the directory name and again in the file URI. Neither escapes a plus sign.
    escaped = replace(substr(partition_dir, lit(len(name) + 2)), lit("+"), lit("%252B"))
    has_value = partition_dir.startswith(f"{name}=") & (
        partition_dir != f"{name}={NULL_PARTITION_VALUE}"
    )
    return when(has_value, url_decode(url_decode(escaped)))


def _format_stream_file_prefix(batch_number: int) -> str:
    return f"streamed-{batch_number:018}"


def is_stream_file_up_to_batch(file_name: Column, last: int) -> Column:
    """Return a predicate matching files written by `append_batch_to_disk` for batches 1 through `last`."""
    return file_name.between(
        _format_stream_file_prefix(1), _format_stream_file_prefix(last + 1)
    )


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    first_batches = list(islice(batches, 2))
    is_large = sum(map(len, first_batches)) >= _MIN_ROWS_TO_INDEX
    options = dict(
        use_dictionary=is_large,
        write_statistics=is_large,
        store_schema=False,
        write_page_checksum=True,
    )
    with pa.OSFile(path, "wb") as file, pa.BufferedOutputStream(
        file, 2**16
    ) as buffered:
        with pq.ParquetWriter(buffered, first_batches[0].schema, **options) as writer:
            for batch in chain(first_batches, batches):
                writer.write_batch(batch)


def _make_task_writer(
    staging_dir: Path, columns: Sequence[str], prefix: str
) -> Callable:
    """Return a function that writes a task's sorted rows to a new attempt directory and yields its name."""

    def format_partition_dir(name: str, value: str | None) -> str:
        return f"{name}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or NULL_PARTITION_VALUE)}"

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[str], pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for name in columns
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            data = batch.drop_columns(list(columns))
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield [
                    format_partition_dir(name, batch[name][start].as_py())
                    for name in columns
                ], data[start:end]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().hex
        for dir_names, chunks in groupby(
            split_by_partition(batches), lambda chunk: chunk[0]
        ):
            partition_dir = "/".join([str(staging_dir), attempt_id, *dir_names])
            os.makedirs(partition_dir)
            _write_file(
                f"{partition_dir}/{prefix}-{attempt_id}.snappy.parquet",
                (data for _, data in chunks),
            )
        if (staging_dir / attempt_id).exists():
            yield pa.record_batch({"attempt": [attempt_id]})

    return write


def _move_into(source: str | Path, target: str | Path) -> None:
    for name in os.listdir(source):
        move = _move_into if os.path.exists(f"{target}/{name}") else os.rename
        move(f"{source}/{name}", f"{target}/{name}")


@contextmanager
def _stage_write(
    rows: DataFrame, path: str, columns: Sequence[str], prefix: str
) -> Iterator[Path]:
    """Stage rows under the table path, hidden from readers, and yield the directory of successful task attempts."""
    staging = Location(rows.sparkSession, f"{path}/_staging-{uuid.uuid4().hex}")
    with staging.temporary_folder():
        staging_dir = Path(staging.local_path())
        write = _make_task_writer(staging_dir, columns, prefix)
        succeeded_dir = staging_dir / "succeeded"
        succeeded_dir.mkdir()
        for (attempt_id,) in (
            rows.sortWithinPartitions(*columns)
            .mapInArrow(write, "attempt string")
            .collect()
        ):
            (staging_dir / attempt_id).rename(succeeded_dir / attempt_id)
        yield succeeded_dir


def write_to_disk(
    rows: DataFrame, path: str, mode: str, columns: Sequence[str]
) -> None:
    """Write Parquet partitioned by string columns to a disk mounted on every executor.

    Equivalent to `rows.write.parquet(path, mode, columns)`, but tasks write with Arrow. On a mounted disk, Hadoop
    spawns a process to set permissions on each file and directory, which takes far longer than writing an innings.
    Only files from successful task attempts are moved into the table, once the job has finished.
    """
    empty_df = empty_table(rows.sparkSession, rows.schema.toNullable())
    empty_df.write.option(_MARK_SUCCESS_KEY, False).parquet(path, mode, list(columns))
    table_dir = Path(Location(rows.sparkSession, path).local_path())
    with _stage_write(rows, path, columns, "part") as succeeded_dir:
        for attempt_dir in succeeded_dir.iterdir():
            _move_into(attempt_dir, table_dir)
    (table_dir / "_SUCCESS").touch()


def append_batch_to_disk(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    batch_number: int,
    batch_path: str,
) -> None:
    """Append a micro-batch to a partitioned table exactly once, even if it is interrupted and replayed.

    The complete batch is atomically renamed to `batch_path`, and its files are then moved into the table. That
    directory is retained, so a replay that finds it skips the write and only moves the remaining files.
    """
    table_dir, batch_dir = (
        Path(Location(rows.sparkSession, p).local_path()) for p in (path, batch_path)
    )
    new_attempt_ids = []
    if not batch_dir.exists():
        with _stage_write(
            rows, path, columns, _format_stream_file_prefix(batch_number)
        ) as succeeded_dir:
            new_attempt_ids = os.listdir(succeeded_dir)
            succeeded_dir.rename(batch_dir)
    for attempt_dir in batch_dir.iterdir():
        _move_into(attempt_dir, table_dir)
    for attempt_id in new_attempt_ids:
        shutil.rmtree(batch_dir / attempt_id)


def _iter_visible_names(directory: str) -> Iterator[str]:
    with os.scandir(directory) as entries:
        yield from (
            e.name
            for e in entries
            if e.name[0] not in "_.~" and not e.name.endswith("._COPYING_")
        )


def _iter_data_files(path: str) -> Iterator[str]:
    if os.path.isdir(path):
        for name in _iter_visible_names(path):
            yield from _iter_data_files(f"{path}/{name}")
    else:
        yield path


def are_partitioned_by(roots: Sequence[str], columns: Sequence[str]) -> bool:
    """Return whether any root on disk has data and the first file in each is partitioned by exactly `columns`."""
    first_files = (
        Path(file).relative_to(root)
        for root in roots
        for file in islice(_iter_data_files(root), 1)
    )
    return {
        tuple(name.partition("=")[0] for name in file.parts[:-1])
        for file in first_files
    } == {tuple(columns)}


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root, names in zip(*batch.to_pydict().values(), strict=True):
            files = (
                file
                for name in names.split("/")
                for file in _iter_data_files(f"{root}/{name}")
            )
            yield from (
                pa.record_batch({"file": chunk})
                for chunk in batched(files, _ROWS_PER_BATCH)
            )


def _iter_row_group_batches(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[tuple[list[str], list[pa.Table]]]:
    """Yield parallel lists of file paths and row groups, in same-schema chunks of about `_ROWS_PER_BATCH` rows."""
    files, row_groups, num_rows = [], [], 0
    for path in (path for batch in batches for path in batch["file"].to_pylist()):
        with pa.OSFile(path) as source:
            parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
            for index in range(parquet_file.num_row_groups):
                row_group = parquet_file.read_row_group(index, names, use_threads=False)
                if row_groups and (
                    num_rows >= _ROWS_PER_BATCH
                    or row_group.schema != row_groups[0].schema
                ):
                    yield files, row_groups
                    files, row_groups, num_rows = [], [], 0
                files.append(path)
                row_groups.append(row_group)
                num_rows += len(row_group)
    if row_groups:
        yield files, row_groups


def _parse_partition_value(file: str, name: str, levels_below: int) -> str | None:
    column, _, value = file.rsplit("/", levels_below + 2)[1].partition("=")
    return unquote(value) if column == name and value != NULL_PARTITION_VALUE else None


def _make_task_reader(schema: pa.Schema, columns: Sequence[str]) -> Callable:
    """Return a function that reads a task's files with `schema`, restoring the original partition column values."""
    depths = {
        name: levels_below
        for levels_below, name in enumerate(columns[::-1])
        if name in schema.names
    }
    types = {field.name: field.type for field in schema} | {
        f"{name}_verbatim": pa.string() for name in depths
    }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files, row_groups in _iter_row_group_batches(batches, list(types)):
            table, file_indices = pa.concat_tables(row_groups), np.repeat(
                np.arange(len(files)), list(map(len, row_groups))
            )
            arrays = {
                name: pa.nulls(len(file_indices), dtype)
                for name, dtype in types.items()
            }
            arrays |= {
                name: table[name].combine_chunks().cast(types[name])
                for name in table.column_names
            }
            for name, levels_below in depths.items():
                partition_values = pa.array(
                    [
                        _parse_partition_value(file, name, levels_below)
                        for file in files
                    ],
                    pa.string(),
                ).take(file_indices)
                arrays[name] = pc.coalesce(
                    arrays.pop(f"{name}_verbatim"), arrays[name], partition_values
                )
            yield pa.record_batch(arrays)

    return read


def read_from_disk(
    spark: SparkSession,
    roots: Sequence[str],
    schema: StructType,
    columns: Sequence[str],
    is_wanted: Column,
) -> DataFrame:
    """Read directories partitioned by `columns` from a disk mounted on every executor.

    Spark's reader keeps every file status on the driver and takes several milliseconds to open a file, ten times
    as long as Arrow. Here the driver lists only the top-level directories. Tasks list the files, and the paths are
    shuffled to spread a hot partition across all cores. `is_wanted` is a predicate on the path column, `file`.
    """
    listing_tasks = [
        {"root": root, "names": "/".join(names)}
        for root in roots
        for names in batched(_iter_visible_names(root), _FOLDERS_PER_TASK)
    ]
    files_df = spark.createDataFrame(pa.Table.from_pylist(listing_tasks)).mapInArrow(
        _list_files, "file string"
    )
    num_cores = spark.sparkContext.defaultParallelism
    files_df = files_df.where(is_wanted).repartition(
        num_cores * math.ceil(len(listing_tasks) / num_cores), "file"
    )
    return files_df.mapInArrow(
        _make_task_reader(to_arrow_schema(schema), columns), schema
    )
