"""Iterative message passing on a matchup graph.

Nodes and edges stay distributed. Edges are partitioned by source once, so each iteration is a co-partitioned join
and one aggregation. Every iteration is checkpointed, so losing an executor costs at most part of one iteration.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
)

from scorebox.functions.joins import lookup
from scorebox.session import cached, clone_session
from scorebox.sources.scratch import checkpoint, materialize

EDGES_PER_TASK = 1_000_000

# Below this size, task startup overhead exceeds the task's run time.
_MIN_EDGES_PER_TASK = 50_000
# An edge and its reverse form a two-row window partition, in which each reads the other's source value.
_REVERSE_EDGE_VALUE = """
    if(source < target,
       max(if(source > target, source_value, NULL)) OVER (PARTITION BY least(source, target), greatest(source, target)),
       max(if(source < target, source_value, NULL)) OVER (PARTITION BY least(source, target), greatest(source, target)))
"""


@dataclass(frozen=True)
class Network:
    """Co-partitioned nodes and edges; see `laid_out`."""

    nodes: DataFrame
    edges: DataFrame
    has_hubs: bool

    def along(self, condition: Column) -> "Network":
        """Return a copy of the network with its edges filtered by `condition`."""
        return replace(self, edges=self.edges.where(condition))

    def outgoing(self, nodes: DataFrame, mutual: bool = False) -> DataFrame:
        """Left join each node to its outgoing edges on `source`. Edge columns are null if it has none.

        `value` is renamed to `source_value`. If edges are `mutual` (each has exactly one reverse edge),
        `target_value` is also added. `nodes` is read once, so iterations can be chained in a single plan.
        """
        sources = nodes.withColumnsRenamed({"node": "source", "value": "source_value"})
        if self.has_hubs:
            sources = sources.withColumn(
                "slice", explode_outer(sequence(lit(0), col("slices") - 1))
            )
        outgoing_edges = sources.hint("shuffle_hash").join(
            self.edges, _edge_key(self.has_hubs), "left"
        )
        return (
            outgoing_edges.selectExpr("*", f"{_REVERSE_EDGE_VALUE} AS target_value")
            if mutual
            else outgoing_edges
        )

    def gather(
        self, nodes: DataFrame, messages: Mapping[str, Column], mutual: bool = False
    ) -> DataFrame:
        """Add a column per message with its sum over each node's incoming edges, or null if there are none.

        Message expressions can reference edge columns and the values provided by `outgoing`.
        """
        outgoing_edges = self.outgoing(
            nodes.selectExpr("node", "value", "slices"), mutual
        )
        sums = [F.sum(message).alias(name) for name, message in messages.items()]
        message_totals = outgoing_edges.groupBy(expr("target AS node")).agg(*sums)
        return nodes.drop(*messages).join(message_totals, "node", "left")


def _edge_key(has_hubs: bool) -> list[str]:
    return ["source", "slice"] if has_hubs else ["source"]


@contextmanager
def laid_out(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Iterator[Network]:
    """Co-partition `node, value` rows and `source, target` edges for the iterations run inside the context.

    To handle skew, a hub's edges are salted into slices that each fit a task, and its value is replicated to each.
    Edges are cached sorted by their first column, so filters on that column can skip non-matching data.
    The network uses its own Spark session; return results to the caller's with `materialize(df, into=...)`.
    """
    spark = nodes.sparkSession
    degrees = edges.groupBy(col("source").alias("node")).agg(count("*").alias("degree"))
    num_slices = ceil(col("degree") / max(1, edges_per_task // 4)).cast("int")
    nodes = materialize(
        nodes.join(degrees, "node", "left").withColumn("slices", num_slices)
    )
    edge_count, max_slices = (
        stat or 1 for stat in nodes.agg(F.sum("degree"), F.max("slices")).first()
    )
    has_hubs = max_slices > 1
    if has_hubs:
        hubs = nodes.where(col("slices") > 1).select(
            col("node").alias("source"), "slices"
        )
        salt = pmod(F.hash("target"), coalesce("slices", lit(1)))
        edges = (
            lookup(edges, hubs, ["source"], "left")
            .withColumn("slice", salt)
            .drop("slices")
        )
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(edge_count / _MIN_EDGES_PER_TASK),
    )
    num_partitions = max(math.ceil(edge_count / edges_per_task), min_partitions)
    # Every iteration has the same plan and data size, so adaptive execution would only undo this partitioning.
    session_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
        # On small graphs, whole-stage code generation takes longer than it saves.
        "spark.sql.codegen.wholeStage": edge_count > _MIN_EDGES_PER_TASK,
    }
    session = clone_session(spark, session_conf)
    nodes, edges = materialize(nodes.drop("degree"), into=session), materialize(
        edges, into=session
    )
    with cached(
        edges.repartition(num_partitions, *_edge_key(has_hubs)).sortWithinPartitions(
            edges.columns[0]
        )
    ) as partitioned_edges:
        yield Network(
            checkpoint(nodes.repartition(num_partitions, "node")),
            partitioned_edges,
            has_hubs,
        )
