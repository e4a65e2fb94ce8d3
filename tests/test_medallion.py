"""The four batch jobs and the daily refresh, tested on inputs small enough to verify by hand."""

import json
from pathlib import Path

import pytest

from scorebox import schemas
from scorebox.operators import alerts, events, gold, ranking
from scorebox.plans import daily, medallion
from scorebox.sources import catalog
from scorebox.sources.scratch import create_small_df
from tests.builders import (
    START_TIME,
    make_event,
    make_df,
    collect_sorted_rows,
    make_wide_event,
)
from tests.faults import InjectedFailure

PERFORMANCE_SCHEMA = (
    "metric_type string, player_name string, match_id string, rate double"
)
STAGES = ("refresh_silver", "refresh_gold", "refresh_alerts", "refresh_dashboard")


def build_gold_rows(spark, table_name: str, *ball_events: dict) -> list[tuple]:
    return collect_sorted_rows(
        gold.build(events.to_silver(make_df(spark, ball_events)), table_name)
    )


def make_batting_df(spark, *rates: float):
    return create_small_df(
        spark,
        [("Batting", f"P{index}", "7", rate) for index, rate in enumerate(rates)],
        PERFORMANCE_SCHEMA,
    )


def test_silver_keeps_rows_with_only_event_time(spark):
    silver_df = events.to_silver(
        make_df(
            spark, [{"event_time": START_TIME}, make_event(4, match_id="", team="")]
        )
    )
    assert collect_sorted_rows(
        silver_df,
        "match_id",
        "batting_team",
        "total_runs",
        "is_legal_delivery",
        "match_phase",
    ) == [
        (None, None, 0, 0, "Death Overs"),
        (None, None, 4, 1, "Powerplay"),
    ]


def test_wide_counts_toward_balls_faced_and_runs_conceded(spark):
    ball_events = (
        make_event(4),
        make_event(None),
        make_wide_event(),
        make_wide_event(bowler="Di"),
        make_event(1, batsman=None),
    )
    assert build_gold_rows(spark, "player_stats", *ball_events) == [
        ("Ash", "7", 4, 4, 100.0)
    ]
    assert build_gold_rows(spark, "bowler_stats", *ball_events) == [
        ("Bo", "7", 6, 3, 0.3, 12.0)
    ]


def test_phase_without_legal_deliveries_is_kept_with_null_run_rate(spark):
    assert build_gold_rows(
        spark, "phase_summary", make_event(2), make_wide_event(over=6)
    ) == [
        ("7", "Reds", "Middle Overs", 1, 0, 0, None),
        ("7", "Reds", "Powerplay", 2, 1, 0, 12.0),
    ]


def test_top_batsmen_keeps_ties_at_cutoff_and_excludes_short_innings(spark):
    player_rows = [
        ("A", 10, 300.0),
        ("B", 10, 200.0),
        ("C", 10, 200.0),
        ("D", 10, 100.0),
        ("E", 9, 600.0),
    ]
    stats_df = create_small_df(
        spark,
        [(name, None, 0, balls, rate) for name, balls, rate in player_rows],
        schemas.PLAYER_STATS,
    )
    assert collect_sorted_rows(
        ranking.top_batsmen(stats_df, places=2), "player_name"
    ) == [("A",), ("B",), ("C",)]


def test_alert_populates_only_columns_for_its_metric_type(spark):
    alerts_df = alerts.raise_alerts(make_batting_df(spark, *[100.0] * 5, 400.0))
    assert collect_sorted_rows(alerts_df) == [
        ("Batting", "P5", 400.0, 2.04, True, 2.0, None, None)
    ]


@pytest.mark.parametrize("rates", [(), (150.0,), (133.33,) * 7])
def test_population_without_variance_raises_no_alerts(spark, rates):
    assert alerts.raise_alerts(make_batting_df(spark, *rates), threshold=0).isEmpty()


def test_empty_population_still_has_baseline_row(spark):
    assert collect_sorted_rows(alerts.baselines(make_batting_df(spark, 150.0))) == [
        ("Batting", 1, 150.0, None),
        ("Bowling", 0, None, None),
    ]


def test_baseline_shift_clears_alert_for_unchanged_player(spark):
    history = [
        make_event(runs, batsman=f"P{index}")
        for index, runs in enumerate([1] * 6 + [3])
    ]
    totals_dfs = (
        gold.totals(events.to_silver(make_df(spark, ball_events)))
        for ball_events in (history, [make_event(20, batsman="P7")])
    )
    changes_df = alerts.diff_alerts(*totals_dfs)
    actual = collect_sorted_rows(changes_df, "player_name", "change", "rate_before")
    assert actual == [("P6", "cleared", 300.0), ("P7", "raised", None)]


def test_daily_refresh_overwrites_all_previous_outputs(spark, tmp_path, capsys):
    team = "A side with a name of more than twenty letters"
    root = str(tmp_path / "out")
    bronze_table = catalog.bronze(spark, str(tmp_path / "bronze"))
    events_with_outlier = [
        make_event(6 * (name == "F"), batsman=name, match_id="8") for name in "ABCDEF"
    ]
    for ball_events, expected_alert_count in (
        (events_with_outlier, 1),
        ([make_event(match_id="007", inning=team)] * 12, 0),
    ):
        bronze_table.overwrite(events.to_bronze(make_df(spark, ball_events)))
        outputs = daily.run_daily(spark, bronze_table.path, root)
        assert (
            catalog.dashboard(spark, outputs.dashboard)["anomalies"].read().count()
            == expected_alert_count
        )
    expected = dict.fromkeys(outputs.tables(spark), (1, 1, 12)) | {
        "silver": (12, 1, 12)
    }
    expected |= dict.fromkeys(("alerts", "dashboard_anomalies"), (0, None, None))
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(daily.measure_outputs(spark, root))
    } == expected
    assert [
        partition_dir.name for partition_dir in Path(outputs.silver).glob("match_id=*")
    ] == ["match_id=007"]
    (json_file,) = Path(outputs.dashboard, "top_batsmen").glob("*.json")
    expected_record = {
        "player_name": "Ash",
        "match_id": "007",
        "total_runs": 12,
        "balls_faced": 12,
        "strike_rate": 100.0,
    }
    assert json.loads(json_file.read_text()) == expected_record
    medallion.build_phase_report(spark, outputs.dashboard, preview=True)
    assert team in capsys.readouterr().out


@pytest.fixture
def journal(monkeypatch) -> list:
    """Stub the refresh stages and sleep, recording stage names and retry delays in call order."""
    calls = []
    for stage in STAGES:
        monkeypatch.setattr(
            medallion, stage, lambda *_, stage=stage: calls.append(stage)
        )
    monkeypatch.setattr(daily, "sleep", calls.append)
    return calls


def inject_gold_failures(monkeypatch, calls: list, times: int) -> None:
    def flaky_refresh_gold(*_):
        calls.append("refresh_gold")
        if calls.count("refresh_gold") <= times:
            raise InjectedFailure

    monkeypatch.setattr(medallion, "refresh_gold", flaky_refresh_gold)


def test_failed_stage_is_retried_after_five_minutes(spark, monkeypatch, journal):
    inject_gold_failures(monkeypatch, journal, times=1)
    daily.run_daily(spark, "bronze", "out")
    assert journal == [*STAGES[:2], 300, *STAGES[1:]]


def test_downstream_stages_are_skipped_after_second_failure(
    spark, monkeypatch, journal
):
    inject_gold_failures(monkeypatch, journal, times=2)
    with pytest.raises(daily.StageFailed, match="gold"):
        daily.run_daily(spark, "bronze", "out", retry_delay=7)
    assert journal == [*STAGES[:2], 7, "refresh_gold"]
