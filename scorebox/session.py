"""Helpers for creating a SparkSession and temporarily reconfiguring an existing one."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SCAN_SETTINGS = {
    # An event takes 8 bytes in Parquet, so 1 MB holds enough rows to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # A match file is a single 70 KB value, so the default reader batch size would use 300 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Events expand to about 20x their stored size in a sort or hash table. These limits keep tasks from spilling.
BOUNDED_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "12m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
}

# Sorted files compress better and expand about 30x in a sort, so this input size uses about 200 MB of memory.
SORT_INPUT_BYTES = 6 * 2**20

# Hadoop's local filesystem writes a checksum file per data file. Parquet pages already include checksums.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression triples the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **SCAN_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's settings. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("scorebox").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether the scan's partition count is at most half the default parallelism."""
    return (
        2 * scan.rdd.getNumPartitions()
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_needed(scan: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an underpartitioned scan across all cores before expensive per-row work. Otherwise skip the shuffle.

    Input splits are sized in compressed bytes, and JSON and nested documents compress about 30x.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, partition_key)
        if is_underpartitioned(scan)
        else scan
    )


@contextmanager
def overrides(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply the tuning settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sized_for(scan: DataFrame) -> Iterator[None]:
    """Temporarily scale input and shuffle partition counts with the scan size to keep task sizes bounded."""
    spark = scan.sparkSession
    with defaults(spark, BOUNDED_TASK_SETTINGS):
        num_partitions = max(
            2 * scan.select("*").rdd.getNumPartitions(),
            int(spark.conf.get(_SHUFFLE_PARTITIONS)),
        )
        with defaults(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions
            },
        ):
            yield


@contextmanager
def small_splits(spark: SparkSession, when: bool = True) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort in memory. A lower session limit is preserved."""
    needs_cap = (
        when
        and spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        > SORT_INPUT_BYTES
    )
    with overrides(
        spark,
        {"spark.sql.files.maxPartitionBytes": SORT_INPUT_BYTES} if needs_cap else {},
    ):
        yield


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create an isolated session on the same SparkContext, copying the SQL settings and applying `settings` on top."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_settings, **settings}.items():
        session.conf.set(key, str(value))
    return session


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate `rows` by writing to the noop sink."""
    with defaults(rows.sparkSession, SCAN_SETTINGS):
        rows.write.save(format="noop", mode="append")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
