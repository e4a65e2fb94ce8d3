"""Connected components of similarity graphs, which mostly consist of stars around an original document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from scorebox.functions.columns import explode_variants
from scorebox.functions.joins import lookup
from scorebox.llm.steps import stored
from scorebox.operators.components import connected_components, map_to_representatives


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` using a node-to-label mapping, leaving unmapped nodes unchanged."""
    for column in columns:
        df = map_to_representatives(df, column, labels)
    return df


def components(pairs: DataFrame) -> DataFrame:
    """Return `node, component` for each node of a materialized `left, right` edge list.

    A component is identified by one of its nodes. Each node is first assigned to its highest-degree neighbour. This
    collapses a star of any size in one pass, so random contraction only has to process the few edges between stars.
    """
    if pairs.isEmpty():
        return pairs.select("left", "right").toDF("node", "component")
    edges = pairs.select(
        explode_variants(
            {"source": "left", "target": "right"}, {"source": "right", "target": "left"}
        )
    )
    degrees = edges.groupBy("target").agg(count("*").alias("degree"))
    self_candidate = struct(count("*").alias("degree"), col("source").alias("target"))
    hub = greatest(F.max(struct("degree", "target")), self_candidate)["target"]
    stars = stored(
        lookup(edges, degrees, ["target"])
        .groupBy("source")
        .agg(hub)
        .toDF("node", "component")
    )
    cross_edges = stored(
        relabel(edges, stars, "source", "target").where("source != target").distinct()
    )
    return (
        stars
        if cross_edges.isEmpty()
        else stored(relabel(stars, connected_components(cross_edges), "component"))
    )
