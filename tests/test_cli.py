"""End-to-end CLI tests, from JSON files on disk to the dashboard tables."""

from pathlib import Path

import pytest

from scorebox import cli
from scorebox.queries.index import QUERIES
from scorebox.sources import catalog
from tests.builders import (
    make_delivery,
    make_event,
    make_innings,
    make_match_json,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory with one valid match file and one deliberately truncated file."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    body = make_match_json(
        7,
        make_innings(
            "Reds", [make_delivery(4), make_delivery(0, wides=1)], [make_delivery(1)]
        ),
    )
    (landing_dir / "101.json").write_text(body)
    (landing_dir / "102.json").write_text(body[:-40])
    return landing_dir


def run(*args: object) -> None:
    cli.main([str(arg) for arg in args])


def test_published_files_reach_the_consumer(spark, landing, tmp_path, capsys):
    topic = tmp_path / "topic"
    output_dir = tmp_path / "out"
    run("publish", landing, topic, tmp_path / "ledger")
    run(
        "consume",
        topic,
        output_dir,
        tmp_path / "checkpoints",
        "--catch-up",
        "--preview",
    )
    assert collect_sorted_rows(
        catalog.live_score(spark, str(output_dir), "team").read()
    ) == [("7", "Reds", 6, 2, 0.2, 18.0)]
    assert collect_sorted_rows(
        catalog.bronze(spark, f"{output_dir}/bronze").read(), "over", "ball"
    ) == [(0, 1), (0, 2), (1, 1)]
    assert "economy_rate" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ball_events=[make_event(), make_event(over=None)]
    )
    run("query", "phase_distribution", data_dir, "--output-path", tmp_path / "result")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Death Overs", 1),
        ("Powerplay", 1),
    ]


def test_option_types_and_defaults_match_job_signature():
    parse_args = cli.build_parser().parse_args
    daily_args = parse_args(
        ["daily", "bronze", "out", "--threshold", "2.5", "--no-partitioned"]
    )
    assert (
        daily_args.threshold,
        daily_args.places,
        daily_args.retry_delay,
        daily_args.partitioned,
    ) == (2.5, 5, 300, False)
    assert (
        parse_args(["consume", "topic", "out", "checkpoints"]).interval == "5 seconds"
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(command, "--help")
    assert exc_info.value.code == 0
    assert f"scorebox {command}" in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text() for name in ("README.md", "docs/queries.md")
    )
    assert [command for command in cli.COMMANDS if f"`{command}`" not in readme] == []
    assert [query for query in QUERIES if f"`{query}`" not in query_docs] == []
