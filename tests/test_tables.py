"""Test table storage: layouts, exactly-once batch commits and compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name
from scorebox.session import overrides
from scorebox.sources import batches, scratch, tables
from scorebox.sources.batches import BatchLog
from scorebox.sources.filesystem import Location
from scorebox.sources.layout import HashedLayout, Layout
from scorebox.sources.scratch import create_small_df
from scorebox.sources.tables import CompactionError, Table
from tests.builders import collect_sorted_rows
from tests.faults import InjectedFailure, crash_in
from tests.oddities import EDGE_CASE_TEXTS

SCHEMA = "name string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, key=["name"])


@pytest.mark.parametrize("partitioned", [True, False])
def test_edge_case_strings_round_trip_across_layouts(
    spark, tmp_path, rows, partitioned
):
    names = (
        *EDGE_CASE_TEXTS,
        None,
        "__HIVE_DEFAULT_PARTITION__",
        "..",
        "_hidden",
        "2024-05-01",
        "nul\x00",
        "a*[b]{c}",
    )
    writer = Table(spark, str(tmp_path), SCHEMA, layout=Layout(("name",), partitioned))
    reader = Table(
        spark, str(tmp_path), SCHEMA, layout=Layout(("name",), not partitioned)
    )
    writer.overwrite(rows(*((name, i) for i, name in enumerate(names))))
    assert collect_sorted_rows(reader.read(), "value", "name") == [
        (i, name or None) for i, name in enumerate(names)
    ]
    assert collect_sorted_rows(reader.read(name=["007", "x" * 300]), "name") == [
        ("007",),
        ("x" * 300,),
    ]
    assert (tmp_path / "name=007").is_dir() == partitioned


def test_empty_json_table_preserves_columns(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, layout=Layout(format="json")).overwrite(
        rows()
    )
    assert (table.read().columns, table.read().count()) == (["name", "value"], 0)


def test_named_batch_commit_is_idempotent(plain, rows):
    plain.create(rows(("a", 0)))
    plain.commit(rows(("a", 1)), "day/1").commit(rows(("a", 2)), "day/1").commit(
        rows(("a", 3)), "1"
    )
    assert collect_sorted_rows(plain.read(), "value") == [(0,), (1,), (3,)]
    assert collect_sorted_rows(plain.read_batch("day/1")) == [("a", 1)]


def test_interrupted_batch_is_invisible_and_can_be_retried_after_later_commit(
    plain, rows
):
    plain.commit(rows(("a", 1)), "first")
    with crash_in(BatchLog, "_done"), pytest.raises(InjectedFailure):
        plain.commit(rows(("a", 2)), "second")
    assert collect_sorted_rows(plain.read(), "value") == [(1,)]
    plain.commit(rows(("a", 3)), "third").commit(rows(("a", 2)), "second")
    assert collect_sorted_rows(plain.read(), "value") == [(1,), (2,), (3,)]


def test_upsert_replaces_all_rows_for_matching_keys_including_null(keyed, rows):
    keyed.create(rows(("a", 0), ("a", 1), ("b", 0), (None, 0), ("", 0)))
    keyed.upsert(rows(("a", 2), (None, 2), ("c", 2))).upsert(rows(("c", 3), ("c", 4)))
    assert collect_sorted_rows(keyed.read()) == [
        (None, 2),
        ("", 0),
        ("a", 2),
        ("b", 0),
        ("c", 3),
        ("c", 4),
    ]


@pytest.mark.parametrize(
    "layout", [Layout(), HashedLayout(hashed="name")], ids=["plain", "hashed"]
)
@pytest.mark.parametrize("strangers", [1, 3_000])
def test_lookup_returns_same_rows_regardless_of_key_count(
    spark, tmp_path, rows, layout, strangers
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["name"], layout)
    table.upsert(rows(("a", 1), ("b", 1), (None, 1))).upsert(rows(("a", 2)))
    keys_df = rows(
        ("a", 9), ("a", 9), (None, 9), *((f"z{i}", 9) for i in range(strangers))
    )
    assert collect_sorted_rows(table.matching(keys_df, ["name"])) == [
        (None, 1),
        ("a", 2),
    ]
    assert collect_sorted_rows(table.matching(rows(), ["name"])) == []


def test_lookup_prunes_unrelated_buckets(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, ["name"], HashedLayout(hashed="name")
    )
    table.upsert(rows(*((str(i), i) for i in range(500)))).compact(
        target_file_bytes=1_000
    )
    files = list(tmp_path.glob("table/_batches/compacted-*/*/bucket=*/*.parquet"))
    unrelated_files = [
        file
        for file in files
        if "7" not in pq.ParquetFile(file).read()["name"].to_pylist()
    ]
    assert len(unrelated_files) == len(files) - 1 >= 4
    for file in unrelated_files:
        # Corrupt the file so that the lookup fails if it is not pruned.
        file.write_text("not Parquet")
    table.upsert(rows(("8", 0)))
    assert collect_sorted_rows(table.matching(rows(("7", 0)), ["name"])) == [("7", 7)]


@pytest.mark.parametrize("folders", [(), ("name",)])
def test_direct_parquet_appends_are_visible_before_and_after_compaction(
    spark, tmp_path, rows, folders
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, layout=Layout(("name",)))
    for value in range(6):
        rows(("a b", value), ("c/d", value)).write.parquet(
            table.path, "append", list(folders)
        )
        assert collect_sorted_rows(table.read()) == [
            (name, i) for name in ("a b", "c/d") for i in range(value + 1)
        ]
        if value >= 3:
            table.compact()
    assert table.read().count() == 12
    assert all(
        "compacted" in file
        for (file,) in table.read().select(input_file_name()).collect()
    )


@pytest.mark.parametrize("partitioned", [True, False])
def test_direct_parquet_read_fails_instead_of_skipping_batches(
    spark, tmp_path, rows, partitioned
):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, layout=Layout(("name",), partitioned)
    )
    table.overwrite(rows(("a", 1))).commit(rows(("b", 2)), "first")
    for reader in (spark.read, spark.read.schema(SCHEMA)):
        with pytest.raises(Exception, match="this-table-has-batches"):
            reader.parquet(table.path).collect()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.compact().read())
        == [("a", 1), ("b", 2)]
    )
    assert spark.read.parquet(table.overwrite(rows(("c", 3))).path).count() == 1


def test_overwrite_replaces_rows_and_preserves_committed_batch_names(plain, rows):
    plain.commit(rows(("a", 1)), "day-1/*").overwrite(rows(("a", 2)))
    assert collect_sorted_rows(plain.read(), "value") == [(2,)]
    plain.overwrite(rows(("a", 3))).commit(rows(("a", 1)), "day-1/*").commit(
        rows(("a", 4)), "day-2"
    )
    assert collect_sorted_rows(plain.read(), "value") == [(3,), (4,)]


@pytest.mark.parametrize(
    "stranger", ["", "notes.txt", "silver/part-0.parquet", "_spark_metadata/0"]
)
def test_overwrite_rejects_path_with_unrelated_files(plain, rows, stranger):
    file = Path(plain.path, stranger)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.touch()
    with pytest.raises(FileExistsError):
        plain.overwrite(rows(("a", 1)))
    assert file.exists()


def test_commit_markers_are_found_across_folders(plain, monkeypatch):
    monkeypatch.setattr(batches, "MARKERS_PER_FOLDER", 4)
    for batch_number in range(1, 12):
        plain.log.mark_batch(batch_number, f"batch {batch_number}")
    Path(plain.log.folder, "done", f"{3:018}").mkdir()
    assert (
        plain.log.last_number(),
        plain.log.number_of("batch 2"),
        plain.log.has("batch 12"),
    ) == (11, 2, False)


def test_compaction_preserves_rows_and_batch_names(keyed, rows, monkeypatch):
    monkeypatch.setattr(tables, "FEWEST_BATCHES_TO_COMPACT", 3)
    for i in range(3):
        assert not keyed.is_fragmented()
        keyed.commit(rows(("a", i), (f"b{i}", i)), f"batch {i}")
    expected = collect_sorted_rows(keyed.read())
    assert keyed.is_fragmented()
    assert collect_sorted_rows(keyed.compact().compact().read()) == expected
    assert (len(keyed.read().inputFiles()), keyed.is_fragmented()) == (1, False)
    keyed.commit(rows(("a", 0)), "batch 0").commit(rows(("b0", 9)), "batch 3")
    assert collect_sorted_rows(keyed.read()) == [
        ("a", 2),
        ("b0", 9),
        ("b1", 1),
        ("b2", 2),
    ]


def test_superseded_folders_lists_all_unreferenced_folders(plain, rows):
    for batch_name in ("first", "second"):
        plain.commit(rows(("a", 1)), batch_name).compact()
    plain.commit(rows(("a", 1)), "third")
    active_folders = {Path(file).parent.name for file in plain.read().inputFiles()}
    all_folders = {
        file.parent.name for file in Path(plain.path).rglob("part-*.parquet")
    }
    assert {
        Path(folder).name for folder in plain.log.superseded_folders()
    } == all_folders - active_folders
    assert (len(all_folders), len(active_folders)) == (5, 2)


def test_compaction_leaves_table_unchanged_on_crash_or_row_count_mismatch(
    plain, rows, monkeypatch
):
    plain.commit(rows(("a", 1), ("a", 1)), "first").commit(rows(("b", 2)), "second")
    with crash_in(BatchLog, "mark_compaction"), pytest.raises(InjectedFailure):
        plain.compact()
    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(Layout, "to_stored", lambda _, df: df.limit(2))
        plain.compact()
    assert len(plain.read().inputFiles()) == 2
    assert (
        collect_sorted_rows(plain.read())
        == collect_sorted_rows(plain.compact().read())
        == [("a", 1), ("a", 1), ("b", 2)]
    )


def test_scratch_files_are_written_under_checkpoint_dir(spark, tmp_path):
    with overrides(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with overrides(spark, {"spark.checkpoint.dir": tmp_path}):
            materialized_df = scratch.materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_context_deletes_only_files_created_in_its_scope(spark, rows):
    (file_before,) = scratch.materialize(rows(("a", 1))).inputFiles()
    with scratch.short_lived_scratch(spark):
        (scoped_file,) = scratch.materialize(rows(("a", 1))).inputFiles()
    (file_after,) = scratch.materialize(rows(("a", 1))).inputFiles()
    assert [
        Location(spark, file).exists()
        for file in (file_before, scoped_file, file_after)
    ] == [True, False, True]
