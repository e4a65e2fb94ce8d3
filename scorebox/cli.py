"""CLI with one subcommand per job. Each takes its paths as arguments and prints data only on request."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from scorebox.plans import (
    daily,
    formats,
    history,
    incremental,
    lake,
    medallion,
    publish,
)
from scorebox.queries.index import QUERIES
from scorebox.session import build_session
from scorebox.sources import catalog, datasets
from scorebox.sources.batches import BatchLog
from scorebox.sources.topics import Topic, open_topic
from scorebox.streaming import boards, consumer, ingest, metrics, timeline
from scorebox.streaming.runtime import COMMIT_INTERVAL, supervise_queries

STREAM_JOBS = {
    "bronze": ingest.BronzeIngest,
    "quarantine": ingest.Quarantine,
    "distinct-events": ingest.DistinctEvents,
    "team-score": metrics.TeamScore,
    "batsman-stats": metrics.BatsmanStats,
    "bowler-stats": metrics.BowlerStats,
    "momentum": metrics.Momentum,
    "scoreboard": boards.Scoreboard,
    "wickets": boards.FallOfWickets,
    "alerts": boards.LiveAlerts,
    "chases": boards.ChaseTracker,
    "leaderboard": boards.Leaderboard,
    "sessions": timeline.PlaySessions,
    "milestones": timeline.Milestones,
    "late-records": timeline.LateRecords,
}


def run_stream(
    spark: SparkSession,
    job: str,
    topic: Topic,
    output_path: str,
    checkpoint_path: str,
    baselines_path: str | None = None,
    interval: str | None = COMMIT_INTERVAL,
    preview: bool = False,
) -> None:
    """Run one streaming job until it is stopped or fails."""
    if (job == "alerts") != (baselines_path is not None):
        raise SystemExit("The alerts job, and no other, takes --baselines-path.")
    job_kwargs = {"baselines_path": baselines_path} if baselines_path else {}
    supervise_queries(
        {
            job: STREAM_JOBS[job](spark, output_path, **job_kwargs).start(
                topic, checkpoint_path, interval, preview
            )
        }
    )


def run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    output_path: str | None = None,
    model_path: str | None = None,
    rows: int = 20,
) -> None:
    """Run a predefined query on a data directory and print the first rows or write the full result as Parquet."""
    if model_path and "model_path" not in inspect.signature(QUERIES[query]).parameters:
        raise SystemExit(f"{query} fits no model, so it takes no --model-path.")
    query_kwargs = {"model_path": model_path} if model_path else {}
    result_df = QUERIES[query](spark, data_dir, **query_kwargs)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows, truncate=False)


def list_superseded(spark: SparkSession, table_path: str) -> None:
    """Print the table directories superseded by compaction. They can be deleted once active readers finish."""
    for folder in BatchLog(spark, table_path.rstrip("/")).superseded_folders():
        print(folder)


COMMANDS: dict[str, Callable] = {
    "publish": publish.publish_files,
    "consume": consumer.run_consumer,
    "silver": medallion.refresh_silver,
    "gold": medallion.refresh_gold,
    "alerts": medallion.refresh_alerts,
    "dashboard": medallion.refresh_dashboard,
    "daily": daily.run_daily,
    "from-files": publish.run_from_files,
    "by-format": formats.run_by_format,
    "fixture-gold": history.refresh_fixture_gold,
    "apply-batch": lake.apply_batch,
    "export": lake.export_tables,
    "validate": publish.validate_files,
    "baselines": medallion.publish_baselines,
    "add-to-silver": incremental.add_to_silver,
    "merge-into-gold": incremental.merge_into_gold,
    "upsert-deliveries": incremental.upsert_deliveries,
    "merge-into-archive": incremental.merge_into_archive,
    "backfill": history.backfill_deliveries,
    "people": history.rebuild_people,
    "replay-scores": history.replay_scores,
    "compact-bronze": history.compact_bronze,
    "superseded": list_superseded,
    "stream": run_stream,
    "query": run_query,
}

# Job parameters that take a DataFrame, mapped to the reader that loads each from the given path.
_READERS = {
    "arrivals": lambda spark, path: catalog.bronze(spark, path).read(),
    "docs": lambda spark, path: incremental.document_archive(spark, path).read(),
    "files": datasets.landed_files,
}

_HELP = {
    "source": "a folder or glob of match JSON files, or a .parquet table of them",
    "files": "a folder or glob of match JSON files, or a .parquet table of them",
    "arrivals": "where the new bronze events are",
    "docs": "where the archive of match documents is",
    "silver": "where the silver table is",
    "topic": "kafka://host:port[/topic], or a folder",
    "batch": "a name for this batch; a table lands each name once",
    "data_dir": "the folder with the input tables",
    "ledger_path": "where to note the files sent to this topic, and those rejected",
    "model_path": "a new folder in which to keep the fitted model and its evaluation",
    "interval": "time between commits (default: %(default)s)",
    "partitioned": "write a folder per match and team, or else large sorted files (default: %(default)s)",
    "preview": "print the first rows of the result, untruncated",
    "threshold": "standard deviations from the mean that raise an alert (default: %(default)s)",
    "places": "how many top places each match shows (default: %(default)s)",
    "retry_delay": "seconds to wait before retrying a failed stage (default: %(default)s)",
    "middle_from": "the first of the middle overs, counted from 0 (default: %(default)s)",
    "death_from": "the first of the death overs, counted from 0 (default: %(default)s)",
    "balls_per_over": "the legal balls that make an over (default: %(default)s)",
    "match_key": "a SQL expression that names a document's match (default: %(default)s)",
    "rules": 'JSON such as {"50": [10, 40], "20x5": [5, 15, 5]}',
    "rows": "how many rows to print (default: %(default)s)",
    "job": "one of: %(choices)s",
    "query": "one of: %(choices)s",
}
_CHOICES = {"job": STREAM_JOBS, "query": QUERIES}


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter to the parser: as a positional argument if required, or as an option if it has a default."""
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    help_text = _HELP.get(name)
    if default is parameter.empty:
        parser.add_argument(
            name, choices=_CHOICES.get(name), metavar=name, help=help_text
        )
    elif isinstance(default, bool):
        parser.add_argument(
            option,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=help_text,
        )
    elif isinstance(default, Mapping):
        parser.add_argument(option, type=json.loads, default=default, help=help_text)
    else:
        parser.add_argument(
            option,
            type=str if default is None else type(default),
            default=default,
            help=help_text,
        )
    if name == "interval":
        parser.add_argument(
            "--catch-up",
            dest=name,
            action="store_const",
            help="stop once the backlog is done",
        )
    if name == "topic":
        parser.add_argument(
            "--topic-option",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scorebox", description="Ball-by-ball cricket analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_job_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job exceptions propagate, so schedulers see a non-zero exit code."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorebox").setLevel(logging.INFO)
    job = COMMANDS[arguments.pop("command")]
    spark = build_session(arguments.pop("master"), dict(arguments.pop("conf")))
    for name in _READERS.keys() & arguments.keys():
        arguments[name] = _READERS[name](spark, arguments[name])
    if "topic" in arguments:
        arguments["topic"] = open_topic(
            arguments["topic"], dict(arguments.pop("topic_option"))
        )
    if "spark" in inspect.signature(job).parameters:
        arguments["spark"] = spark
    job(**arguments)
