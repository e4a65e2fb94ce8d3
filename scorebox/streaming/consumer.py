"""Consumer that streams one topic into the bronze table and the three live score tables."""

from contextlib import ExitStack

from pyspark.sql import SparkSession

from scorebox.sources.tables import Table
from scorebox.sources.topics import Topic
from scorebox.streaming.ingest import BronzeIngest
from scorebox.streaming.metrics import LiveScores
from scorebox.streaming.runtime import COMMIT_INTERVAL, supervise_queries


def run_consumer(
    spark: SparkSession,
    topic: Topic,
    output_root: str,
    checkpoint_root: str,
    interval: str | None = COMMIT_INTERVAL,
    preview: bool = False,
    partitioned: bool = True,
) -> dict[str, Table]:
    """Stream into the bronze, team, batsman and bowler tables until stopped or until a query fails.

    Bronze and the scores run as two queries with separate checkpoints, so a slow bronze write doesn't block
    the scores and both resume exactly where they stopped. If `interval` is None, the consumer exits once it
    has caught up with the topic. Returns the four tables, keyed by name.
    """
    bronze = BronzeIngest(spark, f"{output_root}/bronze", partitioned)
    scores = LiveScores(spark, output_root)
    with ExitStack() as stack:
        queries = {}
        for name, job in {"bronze": bronze, "scores": scores}.items():
            queries[name] = job.start(
                topic, f"{checkpoint_root}/{name}", interval, preview
            )
            stack.callback(queries[name].stop)
        supervise_queries(queries)
    return {"bronze": bronze.output, **scores.scores}
