"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from scorebox.functions.joins import lookup
from scorebox.sources.scratch import materialize


def map_to_representatives(
    df: DataFrame, node_col: str, representatives_df: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, leaving unmatched nodes unchanged."""
    joined_df = lookup(
        df, representatives_df.toDF(node_col, "_leader"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node, component` for `source, target` edges given in both directions, with self-loops for isolated nodes.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours. This removes a
    roughly constant fraction of nodes regardless of topology, so even a long chain takes logarithmically
    many iterations, each on a smaller graph. A component is identified by one of its nodes.
    """
    mappings = []
    for iteration in count():
        min_endpoint = least(
            *(
                struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("node"))
                for endpoint in edges_df.columns
            )
        )
        representatives_df = materialize(
            edges_df.groupBy("source")
            .agg(F.min(min_endpoint)["node"])
            .toDF("node", "component")
        )
        mappings.append(representatives_df)
        contracted_df = map_to_representatives(
            map_to_representatives(edges_df, "source", representatives_df),
            "target",
            representatives_df,
        )
        edges_df = materialize(
            contracted_df.where(col("source") != col("target")).distinct()
        )
        if edges_df.isEmpty():
            break
    components_df = mappings.pop()
    while mappings:
        components_df = map_to_representatives(
            mappings.pop(), "component", components_df
        )
    return components_df
