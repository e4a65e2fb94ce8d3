"""Joining the steps of a job over a corpus: stored results, checked broadcasts and training samples."""

import math
from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    xxhash64,
)

from scorebox.functions.columns import alias_columns
from scorebox.functions.joins import lookup
from scorebox.session import defaults
from scorebox.sources.scratch import materialize, new_scratch_path, short_lived_scratch

# A hash table of this many numbers takes under 100 MB.
BROADCAST_VALUES = 2_000_000
_EXAMPLES_PER_FILE = 2_500
_PARTITIONS_PER_NARROW_FILE = 16
# Once a step's result is in the shared folder, nothing can need its shuffle files again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _limit_partitions(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    parts = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_NARROW_FILE
    )
    most = max(parts, spark.sparkContext.defaultParallelism)
    return rows.hint("rebalance", most).coalesce(most)


def stored(rows: DataFrame) -> DataFrame:
    """`materialize` for a table of ids and figures, in fewer files than there are partitions, or one if it is small.

    A session's partitions are sized for texts. They would scatter such a table over files that cost more to
    open than to read.
    """
    return materialize(_limit_partitions(rows))


def stores_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job on a DataFrame run at once, keep its result like `stored` and remove its intermediates."""

    @wraps(job)
    def run(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, job.__name__.strip("_"))
        with short_lived_scratch(spark), defaults(spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(_limit_partitions(job(rows, *args, **kwargs)), path=path)

    return run


def broadcast_if_small(
    table: DataFrame, values_per_row: Column | None = None, otherwise: str = ""
) -> DataFrame:
    """Have a stored table of numbers broadcast if a count shows it small; a larger one is left to a shuffle join.

    Spark's own threshold is meant for ordinary joins. Here a broadcast spares a shuffle of every text.
    `otherwise` is a join hint for the larger table.
    """
    size = lit(len(table.columns)) if values_per_row is None else values_per_row
    if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_VALUES:
        return broadcast(table)
    return table.hint(otherwise) if otherwise else table


def join_null_safe(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, Column],
    how: str,
    **carried: Column,
) -> DataFrame:
    """Join `table` on null-safe `keys`, with each of `rows` packed into a struct `row` so that no name can clash."""
    return lookup(
        rows.select(struct("*").alias("row"), *alias_columns({**keys, **carried})),
        table,
        list(keys),
        how,
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents that a one-column table of ids names."""
    return documents.join(
        broadcast_if_small(stored(ids.toDF("doc_id"))), "doc_id", "left_semi"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Of rows that share a `doc_id`, keep one with the greatest text. Rows without an id all stay.

    Only ids are shuffled to find such rows, and only their texts afterwards.
    """
    ids = documents.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    repeated = stored(ids.where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return documents
    repeated = broadcast_if_small(repeated)
    row = max_by(struct("*"), struct("text"))
    chosen = (
        documents.join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(row.alias("row"))
        .select("row.*")
    )
    return chosen.unionByName(documents.join(repeated, "doc_id", "left_anti")).to(
        documents.schema.toNullable()
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """`doc_id, text, label` for at most `max_examples` rows of `doc_id, label`, stored and the same on every run.

    Null labels and labels of absent documents are ignored. A document that is labelled twice takes its greater
    label, and one that appears twice its greater text.
    """
    known = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    present = known.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = present.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = documents.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(
        make_valid_utf8(F.max("text")).alias("text")
    )
    return materialize(
        examples.repartition(math.ceil(max_examples / _EXAMPLES_PER_FILE))
    )
