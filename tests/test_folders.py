"""Tables partitioned by match, whose cost must scale linearly with the number of partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence, udf

from scorebox.queries import live, medallion
from scorebox.sources import datasets, folders
from scorebox.sources.layout import Layout
from scorebox.sources.scratch import create_small_df
from scorebox.sources.tables import Table
from scorebox.streaming.ingest import BronzeIngest
from tests.builders import (
    START_TIME,
    make_event,
    make_message,
    make_record,
    collect_sorted_rows,
    write_tables,
)
from tests.faults import InjectedFailure, crash_in
from tests.oddities import EDGE_CASE_TEXTS

SCHEMA = "name string, side string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a table"),
        SCHEMA,
        ["name"],
        Layout(("name", "side"), partitioned=True),
    )


@pytest.fixture
def discovered(spark, monkeypatch):
    """Record the directories that go through Spark's partition discovery."""
    partition_dirs = []
    original_load = type(spark.read).load

    def spy_load(reader, paths, *args, **kwargs):
        if not kwargs.get("recursiveFileLookup"):
            partition_dirs.extend(
                directory for path in paths for directory in Path(path).glob("*=*/*=*")
            )
        return original_load(reader, paths, *args, **kwargs)

    monkeypatch.setattr(type(spark.read), "load", spy_load)
    return partition_dirs


@pytest.fixture
def listed(spark, monkeypatch):
    """Record the partition files that Spark's reader has to list and open individually."""
    listed_files = []
    original_load = type(spark.read).load

    def spy_load(reader, paths, *args, **kwargs):
        listed_files.extend(
            file for path in paths for file in Path(path).glob("*=*/*=*/*.parquet")
        )
        return original_load(reader, paths, *args, **kwargs)

    monkeypatch.setattr(type(spark.read), "load", spy_load)
    return listed_files


def test_partition_paths_match_spark_and_reads_skip_discovery(
    spark, table, rows, tmp_path, discovered
):
    names = (
        *EDGE_CASE_TEXTS,
        None,
        "a+b c",
        "%2B%41",
        "x=y/z",
        "{a}[b]^#?:\\",
        "tab\t\x7f",
        "é ",
    )
    input_rows = [
        (name, side, index)
        for index, name in enumerate(names)
        for side in (name, "Reds")
    ]
    expected = collect_sorted_rows(
        rows(*((name or None, side or None, index) for name, side, index in input_rows))
    )
    assert collect_sorted_rows(table.overwrite(rows(*input_rows)).read()) == expected
    assert not discovered
    spark_output_path = tmp_path / "by spark"
    table.layout.to_stored(rows(*input_rows)).write.parquet(
        str(spark_output_path), partitionBy=["name", "side"]
    )
    table_dirs, spark_dirs = (
        {path.relative_to(root) for path in root.glob("*=*/*=*")}
        for root in (Path(table.path), spark_output_path)
    )
    assert table_dirs == spark_dirs
    assert all(
        "arrow" in pq.read_metadata(file).created_by
        for file in Path(table.path).rglob("*.parquet")
    )


def test_filtered_read_prunes_other_partitions(table, rows):
    table.overwrite(rows(("a", "Reds", 1), ("b", "Reds", 2)))
    for file in Path(table.path).glob("name=b/*/*.parquet"):
        # Corrupt the file so that the read fails if it is opened.
        file.write_text("not Parquet")
    assert collect_sorted_rows(table.read(name=["a"])) == [("a", "Reds", 1)]


def test_partitioned_upsert_keeps_latest_batch_per_key(table, rows):
    table.create(rows(("a", "Reds", 1), ("b", None, 1))).upsert(
        rows(("a", "Reds", 2))
    ).upsert(rows(("a", None, 3)))
    assert collect_sorted_rows(table.upsert(rows()).read()) == [
        ("a", None, 3),
        ("b", None, 1),
    ]


def test_interrupted_write_leaves_no_output_and_can_be_retried(table, rows):
    large_df = rows(("a", "Reds", 1)).withColumn(
        "value", explode(sequence(lit(1), lit(25_000)))
    )
    with crash_in(folders, "_move_into"), pytest.raises(InjectedFailure):
        table.overwrite(large_df)
    assert not list(Path(table.path).iterdir())
    assert (
        table.overwrite(large_df).read().count(),
        len(table.read().inputFiles()),
    ) == (25_000, 1)


def test_compaction_reads_small_files_once(spark, table, rows, monkeypatch, discovered):
    append_table = Table(spark, table.path, SCHEMA, layout=table.layout)
    original_load = Layout.load
    for value in range(4):
        append_table.commit(
            rows(("a", "Reds", value), ("b", "Reds", value)), f"batch {value}"
        )
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Layout,
        "load",
        lambda *args, **kwargs: original_load(*args, **kwargs).where(count_row_udf()),
    )
    append_table.compact()
    assert rows_read.value == 8 + 8
    assert collect_sorted_rows(append_table.read()) == [
        (name, "Reds", value) for name in "ab" for value in range(4)
    ]
    assert not discovered


def test_daily_run_skips_partition_discovery(spark, tmp_path, discovered):
    data_dir = write_tables(
        tmp_path / "data",
        ball_events=[make_event(4, match_id="007"), make_event(2, match_id="7")],
    )
    assert ("silver", 2, 2, 6) in collect_sorted_rows(
        medallion.daily_batch_run(spark, data_dir)
    )
    assert not discovered


def test_streamed_bronze_is_read_without_partition_discovery(
    spark, tmp_path, discovered
):
    data_dir = write_tables(
        tmp_path / "data",
        feed_records=[
            make_record(0, make_message(match_id="007")),
            make_record(1, None),
        ],
    )
    assert collect_sorted_rows(
        live.stream_bronze_ingest(spark, data_dir), "match_id", "inning"
    ) == [(None, None), ("007", "Reds")]
    assert not discovered


def test_daily_run_lists_and_reads_silver_on_executors(spark, tmp_path, listed):
    data_dir = write_tables(
        tmp_path / "data",
        ball_events=[make_event(4, match_id="007"), make_event(2, match_id="7")],
    )
    assert {("silver", 2, 2, 6), ("phase_summary", 2, 2, 6)} < set(
        collect_sorted_rows(medallion.daily_batch_run(spark, data_dir))
    )
    assert collect_sorted_rows(
        medallion.bronze_to_silver(spark, data_dir), "match_id", "total_runs"
    ) == [("007", 4), ("7", 2)]
    assert not listed


def test_scan_matches_read_regardless_of_writer(spark, table, monkeypatch, listed):
    monkeypatch.setattr(folders, "_FOLDERS_PER_TASK", 3)
    schema = f"{SCHEMA}, seen timestamp"
    names = (
        *EDGE_CASE_TEXTS,
        None,
        "a+b c",
        "%2B%41",
        "x=y/z",
        "tab\t\x7f",
        "nul\x00",
        folders.NULL_PARTITION_VALUE,
        "a._COPYING_",
    )
    input_df = create_small_df(
        spark,
        [(name, side, 1, START_TIME) for name in names for side in (name, "Reds")],
        schema,
    )
    large_df = input_df.where("name = 'x=y/z'").withColumn(
        "value", explode(sequence(lit(1), lit(12_000)))
    )
    table = (
        Table(spark, table.path, schema, layout=table.layout)
        .overwrite(input_df.union(large_df))
        .commit(input_df, "again")
    )
    spark_written_df = create_small_df(
        spark, [("007", "Reds", START_TIME)], "name string, side string, seen timestamp"
    )
    spark_written_df.write.parquet(table.path, "append", ["name", "side"])
    scan_results = (
        collect_sorted_rows(table.scan()),
        collect_sorted_rows(table.scan("side")),
        collect_sorted_rows(table.scan(batch="again")),
    )
    assert not listed
    assert scan_results == (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.read(), "side"),
        collect_sorted_rows(table.read_batch("again")),
    )
    assert (
        table.scan("value").count() == len(scan_results[0]) == 4 * len(names) + 24_001
    )


def test_scan_skips_superseded_rows_and_files(spark, table, rows, tmp_path):
    table.create(rows(("a", "Reds", 1), ("b", None, 1))).upsert(rows(("a", "Reds", 2)))
    assert collect_sorted_rows(table.scan("name", "value")) == [("a", 2), ("b", 1)]
    append_table = Table(spark, str(tmp_path / "appended"), SCHEMA, layout=table.layout)
    assert collect_sorted_rows(append_table.overwrite(rows()).scan()) == []
    append_table.commit(rows(("a", "Reds", 1)), "first").compact().commit(
        rows(("a", "Reds", 2)), "second"
    )
    assert collect_sorted_rows(append_table.scan("value")) == [(1,), (2,)]


def test_streamed_bronze_is_written_and_read_on_executors(spark, tmp_path, listed):
    data_dir = write_tables(
        tmp_path / "data",
        feed_records=[
            make_record(0, make_message(match_id="007")),
            make_record(1, None),
        ],
    )
    bronze_df = BronzeIngest(spark, str(tmp_path / "bronze")).catch_up(
        datasets.feed(data_dir), str(tmp_path / "checkpoint")
    )
    assert collect_sorted_rows(bronze_df, "match_id", "inning") == [
        (None, None),
        ("007", "Reds"),
    ]
    assert not listed
    writers = [
        pq.read_metadata(file).created_by
        for file in tmp_path.glob("bronze/match_id=*/inning=*/*.parquet")
    ]
    assert len(writers) == 2 and all("arrow" in writer for writer in writers)
