"""Test that streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scorebox import schemas
from scorebox.operators import ordered
from scorebox.queries import definitions, live
from scorebox.queries.stacked import union_live_outputs
from scorebox.session import overrides
from scorebox.sources import catalog, tables
from scorebox.sources.batches import BatchLog
from scorebox.sources.scratch import create_small_df
from scorebox.sources.topics import FolderTopic, KafkaTopic, open_topic
from scorebox.streaming import boards, consumer, ingest, metrics, timeline
from scorebox.streaming.runtime import OutputFailed, StreamJob
from tests.builders import (
    START_TIME,
    as_arrow,
    timestamp_at,
    make_message,
    read_table,
    make_record,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql
from tests.faults import crash_in


class Feed:
    """A file-backed topic that tests append records to between job runs."""

    def __init__(self, base_dir: Path):
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.sent = 0

    def append(self, records: list[dict]) -> None:
        staging_path = Path(self.topic.path, "_arriving")
        staging_path.parent.mkdir(exist_ok=True)
        pq.write_table(as_arrow(records, schemas.RECORD), staging_path)
        staging_path.rename(staging_path.with_name(f"{self.sent}.parquet"))
        self.sent += len(records)

    def run(self, job: StreamJob, *payloads: dict, seconds: tuple[float, ...] = ()):
        """Publish the payloads, restart the job to process all available records, and return its result."""
        time_offsets = seconds or [0] * len(payloads)
        if payloads:
            self.append(
                [
                    make_record(self.sent + i, *record_args)
                    for i, record_args in enumerate(
                        zip(payloads, time_offsets, strict=True)
                    )
                ]
            )
        return job.catch_up(self.topic, self.checkpoint)


@pytest.fixture
def feed(spark, tmp_path):
    # Each restart reopens every state store, and two partitions are enough to distribute state across tasks.
    with overrides(spark, {"spark.sql.shuffle.partitions": 2}):
        yield Feed(tmp_path)


EXPECTED_SQL_BY_JOB = {
    ingest.Quarantine: live.DEAD_LETTERS_SQL,
    ingest.DistinctEvents: f"SELECT * EXCLUDE (event_time) FROM ({live.DISTINCT_EVENTS_SQL})",
    metrics.LiveScores: definitions.live_rows_of(definitions.DECODED_FEED),
    metrics.Momentum: live.WINDOWED_RUN_RATE_SQL,
    boards.Scoreboard: live.SCOREBOARD_SQL,
    boards.FallOfWickets: live.FALL_OF_WICKETS_SQL,
    boards.ChaseTracker: live.CHASES_SQL,
    boards.Leaderboard: live.LIVE_LEADERBOARD_SQL,
    timeline.PlaySessions: live.PLAY_SESSIONS_SQL,
    timeline.Milestones: live.MILESTONES_SQL,
    timeline.LateRecords: live.LATE_RECORDS_SQL,
}


@pytest.mark.parametrize(
    "kind", EXPECTED_SQL_BY_JOB, ids=lambda job_class: job_class.__name__
)
def test_job_recovers_from_crash_before_each_commit(
    spark, odd_data, feed, kind, monkeypatch
):
    monkeypatch.setattr(tables, "FEWEST_BATCHES_TO_COMPACT", 2)
    # Lower the threshold so the first two batches are split into blocks like large ones, but the last is not.
    monkeypatch.setattr(ordered, "MOST_UNCUT_ROWS", 200)
    records = read_table(odd_data, "feed_records")
    job = kind(spark, feed.output)
    feed.append(records[:700])
    feed.run(job)
    feed.append(records[700:-150])
    for table in job.tables:
        with crash_in(
            BatchLog,
            "mark_batch",
            lambda log, *_, target_log=table.log: log == target_log,
        ), pytest.raises(OutputFailed):
            feed.run(job)
        if all(
            other.log.last_number() == 2 for other in job.tables if other is not table
        ):
            break
    feed.run(job)
    feed.append(records[-150:])
    result_df = feed.run(kind(spark, feed.output)).drop("event_time")
    if kind is metrics.LiveScores:
        result_df = union_live_outputs(
            {name: table.read() for name, table in job.scores.items()}
        )
    assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[kind], odd_data)


@pytest.mark.parametrize("partitioned", [True, False])
def test_bronze_preserves_rows_when_stream_resumes_with_different_layout(
    spark, feed, partitioned
):
    feed.run(ingest.BronzeIngest(spark, feed.output, partitioned), make_message(1))
    job = ingest.BronzeIngest(spark, feed.output, not partitioned)
    feed.run(job, make_message(2))
    assert Path(feed.output, "_spark_metadata").exists() != partitioned
    assert collect_sorted_rows(
        spark.read.parquet(feed.output, recursiveFileLookup=True), "runs_total"
    ) == [(1,), (2,)]


def test_bronze_created_by_file_sink_ignores_uncommitted_files(spark, feed):
    Path(feed.output, "_spark_metadata").mkdir(parents=True)
    job = ingest.BronzeIngest(spark, feed.output)
    feed.run(job, make_message(1))
    (file,) = Path(feed.output).glob("match_id=*/*/*.parquet")
    file.with_name("part-of-a-failed-task.parquet").write_bytes(file.read_bytes())
    assert collect_sorted_rows(feed.run(job, make_message(2)), "runs_total") == [
        (1,),
        (2,),
    ]


def test_quarantine_routes_each_record_to_clean_or_dead_letter_table(spark, feed):
    job = ingest.Quarantine(spark, feed.output)
    dead_letters_df = feed.run(
        job,
        make_message(),
        make_message(over=None, batsman=""),
        make_message(runs_total=2),
        make_message(),
        make_message(44),
    )
    assert collect_sorted_rows(dead_letters_df, "record_offset", "reason") == [
        (1, "missing_key"),
        (2, "bad_total"),
        (4, "out_of_range"),
    ]
    assert collect_sorted_rows(job.clean.read(), "record_offset") == [(0,), (3,)]


def test_scores_include_event_eleven_hours_late(spark, feed):
    job = metrics.TeamScore(spark, feed.output)
    for runs, seconds, expected_total in ((1, 0, 1), (2, 600, 3), (4, -11 * 3600, 7)):
        assert collect_sorted_rows(
            feed.run(job, make_message(runs), seconds=(seconds,)), "total_runs"
        ) == [(expected_total,)]


def test_preview_limits_rows_without_truncating_values(spark, feed, capsys):
    job = metrics.LiveScores(spark, feed.output)
    team_name = "A team whose name is longer than twenty letters"
    feed.run(job, *(make_message(inning=f"{team_name} {i}") for i in range(7)))
    job.preview()
    assert capsys.readouterr().out.count(team_name) == 2 + 5 + 5


def test_scoreboard_applies_correction_and_ignores_stale_version(spark, feed):
    job = boards.Scoreboard(spark, feed.output)
    feed.run(job, make_message(6), make_message(1, ball=2), seconds=(0, 30))
    scoreboard_df = feed.run(
        job, make_message(4), make_message(6, ball=2), seconds=(60, 10)
    )
    assert collect_sorted_rows(
        scoreboard_df, "deliveries", "superseded", "total_runs"
    ) == [(2, 2, 5)]


def test_alert_is_retracted_when_condition_clears(spark, feed, tmp_path):
    baselines = catalog.baselines(spark, str(tmp_path / "baselines"))
    baselines.create(
        create_small_df(
            spark,
            [("Batting", 9, 100.0, 50.0), ("Bowling", 9, 7.0, 0.0)],
            schemas.BASELINE,
        )
    )
    job = boards.LiveAlerts(spark, feed.output, baselines.path)
    assert collect_sorted_rows(
        feed.run(job, *[make_message(2)] * 10), "player", "rate", "z_score"
    ) == [("Ash", 200.0, 2.0)]
    assert collect_sorted_rows(feed.run(job, make_message(0))) == []


def test_late_event_merges_two_sessions(spark, feed):
    job = timeline.PlaySessions(spark, feed.output)
    assert (
        feed.run(job, *[make_message()] * 3, seconds=(0, 1200, 1800.001)).count() == 3
    )
    sessions_df = feed.run(job, make_message(), seconds=(600,))
    assert [
        event_count
        for _, event_count in collect_sorted_rows(
            sessions_df, "session_start", "events"
        )
    ] == [3, 1]
    assert sorted(sessions_df.toArrow()["session_start"].to_pylist()) == [
        START_TIME,
        timestamp_at(1800.001),
    ]


def test_batch_rewrites_only_affected_sessions(spark, feed):
    job = timeline.PlaySessions(spark, feed.output)
    hourly_offsets = tuple(range(0, 36_000, 3_600))
    feed.run(
        job, *[make_message(match_id="1")] * len(hourly_offsets), seconds=hourly_offsets
    )
    sessions_df = feed.run(
        job,
        *[make_message(match_id="1")] * 2,
        seconds=(hourly_offsets[1] + 60, hourly_offsets[8] - 60),
    )
    assert [
        event_count
        for _, event_count in collect_sorted_rows(
            sessions_df, "session_start", "events"
        )
    ] == [1, 2, 1, 1, 1, 1, 1, 1, 2, 1]
    # The ninth session now starts earlier, so its old row is retracted with a zero-event tombstone.
    assert collect_sorted_rows(
        spark.read.parquet(job.output.log.batch_folder(2)), "events"
    ) == [(0,), (2,), (2,)]


def test_wicket_is_updated_by_late_delivery_and_retracted_by_correction(spark, feed):
    job = boards.FallOfWickets(spark, feed.output)
    columns = ("player_out", "wicket_no", "ball", "score")
    assert collect_sorted_rows(
        feed.run(job, make_message(4), make_message(1, ball=3, batsman="Eve")), *columns
    ) == [("Ash", 1, 1, 4)]
    assert collect_sorted_rows(feed.run(job, make_message(2, ball=2)), *columns) == [
        ("Ash", 1, 2, 6)
    ]
    assert collect_sorted_rows(feed.run(job, make_message(1, ball=3))) == []


def test_match_id_collision_retracts_chase_and_caps_state_at_three_innings(spark, feed):
    job = boards.ChaseTracker(spark, feed.output)
    feed.run(
        job,
        make_message(6, inning="Owls"),
        make_message(1, inning="Bats"),
        seconds=(100, 200),
    )
    chase_df = feed.run(job, make_message(2, inning="Bats"), seconds=(300,))
    assert collect_sorted_rows(
        chase_df, "first_team", "target", "runs", "balls_left"
    ) == [("Owls", 7, 3, 118)]
    assert feed.run(
        job, *(make_message(inning=f"Side {i}") for i in range(20))
    ).isEmpty()
    assert feed.run(
        job, make_message(inning="Side 0"), make_message(inning="Bats")
    ).isEmpty()
    assert collect_sorted_rows(job.output.read().selectExpr("size(sides) AS kept")) == [
        (3,)
    ]


def test_milestone_is_emitted_once_when_total_recrosses_threshold(spark, feed):
    job = timeline.Milestones(spark, feed.output)
    feed.run(job, make_message(49), make_message(1), make_message(-10))
    milestones_df = feed.run(
        job, make_message(10), make_message(None), make_message(110)
    )
    assert collect_sorted_rows(
        milestones_df, "milestone", "record_offset", "runs", "balls"
    ) == [
        (50, 1, 50, 2),
        (100, 5, 160, 6),
        (150, 5, 160, 6),
    ]


def test_running_job_consumes_records_from_initially_empty_topic(spark, feed):
    job = metrics.TeamScore(spark, feed.output)
    query = job.start(feed.topic, feed.checkpoint, interval="100 milliseconds")
    try:
        assert job.result().isEmpty()
        feed.append([make_record(0, make_message(4))])
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "total_runs") == [(4,)]
    finally:
        query.stop()


def test_consumer_stops_and_reports_failed_output(spark, feed):
    feed.append([make_record(0, make_message())])
    start_time = time.monotonic()
    with crash_in(BatchLog, "mark_batch"), pytest.raises(OutputFailed, match="scores"):
        consumer.run_consumer(spark, feed.topic, feed.output, feed.checkpoint)
    assert not spark.streams.active and time.monotonic() - start_time < 60
    outputs = consumer.run_consumer(
        spark, feed.topic, feed.output, feed.checkpoint, interval=None
    )
    assert [table.read().count() for table in outputs.values()] == [1, 1, 1, 1]


def test_kafka_topic_reads_from_earliest_offset():
    topic = open_topic("kafka://first:9092,second:9092", {"maxOffsetsPerTrigger": "10"})
    connection_options = {
        "kafka.bootstrap.servers": "first:9092,second:9092",
        "maxOffsetsPerTrigger": "10",
    }
    assert topic.read_options() == {
        "subscribe": "match_events",
        "startingOffsets": "earliest",
        **connection_options,
    }
    assert (
        open_topic("kafka://first:9092/replays").write_options()["topic"] == "replays"
    )
    assert (
        int(open_topic("kafka://first:9092").read_options()["maxOffsetsPerTrigger"]) > 0
    )


def test_kafka_rows_map_to_records_and_messages_to_kafka_rows(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    records_df = KafkaTopic.to_records(
        create_small_df(spark, [(None, b"{}", 2, 40, START_TIME)], kafka_schema)
    )
    assert records_df.columns == ["topic_partition", *schemas.RECORD.names]
    assert collect_sorted_rows(records_df.drop("broker_time")) == [(2, 40, b"{}")]
    messages_df = create_small_df(
        spark, [(5, 1, b"{}")], "file_id long, seq int, payload binary"
    )
    assert KafkaTopic.from_messages(messages_df).first().asDict() == {
        "key": "5",
        "value": b"{}",
    }
