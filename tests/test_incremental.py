"""Incremental jobs apply each batch exactly once, even when interrupted, rerun or both."""

from pathlib import Path

import pytest

from scorebox import schemas
from scorebox.operators import events
from scorebox.plans import daily, incremental, lake, medallion
from scorebox.sources import catalog
from scorebox.sources.batches import BatchLog
from scorebox.sources.tables import Table
from tests.builders import make_event, make_df, collect_sorted_rows, make_wide_event
from tests.faults import InjectedFailure, crash_in


def interrupt_and_rerun(job, table_suffix: str):
    """Fail a job just before it commits to the given table, then rerun it twice to exercise idempotency."""
    with crash_in(
        BatchLog, "mark_batch", lambda log, *_: log.table_path.endswith(table_suffix)
    ), pytest.raises(InjectedFailure):
        job()
    job()
    return job()


def test_silver_append_does_not_rewrite_existing_files(spark, tmp_path):
    path = str(tmp_path / "silver")
    catalog.silver(spark, path).overwrite(
        events.to_silver(make_df(spark, [make_event(1)]))
    )
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")
    }
    batch_df = make_df(spark, [make_event(1), make_event(4, match_id="007")])
    silver_table = interrupt_and_rerun(
        lambda: incremental.add_to_silver(batch_df, path, "monday"), "silver"
    )
    assert collect_sorted_rows(silver_table.read(), "match_id", "total_runs") == [
        ("007", 4),
        ("7", 1),
        ("7", 1),
    ]
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }


@pytest.mark.parametrize("stop_at", ["bowler_stats", "totals"])
def test_gold_merge_includes_earlier_wides_for_bowler_without_stats_row(
    spark, tmp_path, stop_at
):
    history = [
        make_wide_event(match_id=None),
        make_wide_event(match_id=None),
        make_event(2, bowler="Di"),
    ]
    medallion.write_gold(events.to_silver(make_df(spark, history)), str(tmp_path))
    batch_df = make_df(spark, [make_event(4, match_id="")])
    gold_tables = interrupt_and_rerun(
        lambda: incremental.merge_into_gold(batch_df, str(tmp_path), "monday"), stop_at
    )
    assert collect_sorted_rows(gold_tables["bowler_stats"].read()) == [
        ("Bo", None, 6, 1, 0.1, 36.0),
        ("Di", "7", 2, 1, 0.1, 12.0),
    ]
    assert collect_sorted_rows(gold_tables["player_stats"].read_batch("monday")) == [
        ("Ash", None, 4, 3, 133.33)
    ]


def test_upsert_replaces_entire_row_only_with_newer_version(spark, tmp_path):
    paths = str(tmp_path / "current"), str(tmp_path / "quarantine")
    history = [make_event(6, seconds=10, ball=ball) for ball in (1, 2, 3)]
    incremental.upsert_deliveries(make_df(spark, history), *paths, "history")
    newer = make_event(4, 20, ball=1, batsman=None)
    stale = make_event(1, 0, ball=2)
    tied = make_event(2, 10, ball=3)
    batch_df = make_df(spark, [newer, stale, tied, make_event(5, ball=None)])
    current_table = interrupt_and_rerun(
        lambda: incremental.upsert_deliveries(batch_df, *paths, "monday"), "current"
    )
    assert collect_sorted_rows(
        current_table.read(), "ball", "runs_total", "batsman"
    ) == [(1, 4, None), (2, 6, "Ash"), (3, 6, "Ash")]
    assert collect_sorted_rows(
        Table(spark, paths[1], schemas.TIMED_EVENT).read(), "runs_total"
    ) == [(5,)]


def test_export_is_up_to_date_after_failure_refresh_and_retry(spark, tmp_path):
    lake_root = str(tmp_path / "lake")
    export_dir = str(tmp_path / "export")

    def export_and_collect() -> dict[str, list[tuple]]:
        export_paths = lake.export_tables(spark, lake_root, export_dir)
        return {
            name: collect_sorted_rows(spark.read.parquet(path))
            for name, path in export_paths.items()
        }

    lake.apply_batch(
        make_df(spark, [make_event(6), make_event(1, ball=2)]), lake_root, "sunday"
    )
    correction_df = make_df(spark, [make_event(4, seconds=60)])
    with crash_in(incremental, "merge_into_gold"), pytest.raises(InjectedFailure):
        lake.apply_batch(correction_df, lake_root, "monday")
    daily.run_daily(spark, daily.Outputs(lake_root).bronze, lake_root)
    refreshed_export = export_and_collect()
    assert [len(rows) for rows in refreshed_export.values()] == [3, 3, 2, 1, 1, 1]
    assert refreshed_export["player_stats"] == [("Ash", "7", 11, 3, 366.67)]
    lake.apply_batch(correction_df, lake_root, "monday")
    assert export_and_collect() == refreshed_export
    with pytest.raises(FileExistsError):
        lake.export_tables(spark, lake_root, f"{lake_root}/gold/..")


def test_phase_bounds_and_balls_per_over_apply_to_full_and_incremental_jobs(
    spark, tmp_path
):
    outputs = daily.Outputs(str(tmp_path))
    rules = {"middle_from": 10, "death_from": 40, "balls_per_over": 5}
    catalog.bronze(spark, outputs.bronze).create(
        events.to_bronze(make_df(spark, [make_event(2, over=9)] * 12))
    )
    daily.run_daily(spark, outputs.bronze, outputs.root, **rules)
    gold_tables = incremental.merge_into_gold(
        make_df(spark, [make_event(2, over=39)]), outputs.gold, "monday", **rules
    )
    assert collect_sorted_rows(gold_tables["bowler_stats"].read()) == [
        ("Bo", "7", 26, 13, 2.3, 10.0)
    ]
    phases = collect_sorted_rows(
        gold_tables["phase_summary"].read(), "match_phase", "phase_run_rate"
    )
    assert phases == [("Middle Overs", 10.0), ("Powerplay", 10.0)]


def test_alert_preview_limits_rows_without_truncating_values(spark, tmp_path, capsys):
    outputs = daily.Outputs(str(tmp_path))
    long_name = "A batsman whose name is longer than twenty letters"
    ball_events = [
        make_event(6 * (index < 25), batsman=f"{long_name} {index}")
        for index in range(300)
    ]
    medallion.write_gold(events.to_silver(make_df(spark, ball_events)), outputs.gold)
    assert (
        medallion.refresh_alerts(spark, outputs.gold, outputs.alerts, preview=True)
        .read()
        .count()
        == 25
    )
    assert capsys.readouterr().out.count(long_name) == medallion.ALERT_PREVIEW_ROWS
