"""Exact k-nearest-neighbour search over scoring profiles, without a cross join.

Sorting along a Z-order curve places similar profiles close together, giving each an upper bound on the distance
to its true neighbours (Yao, Li and Kumar, 2010). Each profile then runs a range query with that radius on an R-tree
packed along the same curve (Kamel and Faloutsos, 1993). The fanout is four regardless of density, which avoids
join key skew, and an outlier's wide query visits only the parts of a dense cluster within its radius.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
)

from scorebox.functions.columns import sum_columns, alias_columns
from scorebox.functions.joins import lookup
from scorebox.functions.statistics import squared_distance
from scorebox.operators.ordered import number_rows
from scorebox.operators.players import PROFILE_BUCKETS
from scorebox.sources.scratch import materialize

NUM_PEERS = 5

_FEATURE_COLUMNS = tuple(PROFILE_BUCKETS)
# The features sum to 1, so four of them determine a profile, and all distances are less than 2.
_AXES = _FEATURE_COLUMNS[:-1]
_MAX_RADIUS = 2.0
_CHILD_BITS = 2
_SEGMENT_BITS = 12
_CURVE_STEPS = 2**15 - 1
_EPSILON = 1e-12


def _distance_to(other: Column) -> Column:
    return sqrt(
        squared_distance(
            [col(name) for name in _FEATURE_COLUMNS],
            [other[name] for name in _FEATURE_COLUMNS],
        )
    )


def _z_order() -> Column:
    """Interleave the axes' bits into a Z-order key. Parsing binary digits as hexadecimal spaces them four bits apart."""
    spread_bits = [
        conv(F.bin(floor(col(axis) * _CURVE_STEPS)), 16, 10).cast("long")
        for axis in _AXES
    ]
    return sum_columns(shiftleft(bits, shift) for shift, bits in enumerate(spread_bits))


def _distinct_points(profiles: DataFrame, wanted: int) -> DataFrame:
    """Deduplicate profiles, keeping the first `wanted` batsmen by name for each. The rest always lose the tie-break."""
    name_rank = row_number().over(
        Window.partitionBy(*_FEATURE_COLUMNS).orderBy("batsman")
    )
    top_ranked = profiles.withColumn("seat", name_rank).where(col("seat") <= wanted)
    return top_ranked.groupBy(*_FEATURE_COLUMNS).agg(
        collect_list("batsman").alias("names")
    )


def _with_z_order_index(points: DataFrame, wanted: int) -> DataFrame:
    """Add `node`, the zero-based Z-order index, and a `radius` guaranteed to contain `wanted` points.

    Any set of points gives a valid upper bound, so segment boundaries do not affect correctness.
    """
    indexed = number_rows(points, [_z_order(), *_FEATURE_COLUMNS], "node").withColumn(
        "node", col("node") - 1
    )
    segment_window = Window.partitionBy(shiftright("node", _SEGMENT_BITS)).orderBy(
        "node"
    )
    nearby_points = collect_list(struct(*_FEATURE_COLUMNS)).over(
        segment_window.rowsBetween(-8 * wanted, 8 * wanted)
    )
    radius = get(sort_array(transform("nearby", _distance_to)), wanted - 1)
    with_radius = indexed.withColumn("nearby", nearby_points).withColumn(
        "radius", coalesce(radius, lit(_MAX_RADIUS)) + _EPSILON
    )
    return with_radius.drop("nearby")


def _parent_node() -> Column:
    return shiftright("node", _CHILD_BITS)


def _build_bounding_box_levels(points: DataFrame) -> list[DataFrame]:
    """Return `node, low, high` per level between root and points, top down, materialized so their sizes are known."""
    corner_aggs = {"low": F.min, "high": F.max}
    level = points.select(
        "node", *(struct(*_FEATURE_COLUMNS).alias(corner) for corner in corner_aggs)
    )
    levels = []
    box_bounds = [
        struct(
            *alias_columns(
                {name: agg_fn(f"{corner}.{name}") for name in _FEATURE_COLUMNS}
            )
        ).alias(corner)
        for corner, agg_fn in corner_aggs.items()
    ]
    last_node = max(points.count() - 1, 0)
    while last_node := last_node >> _CHILD_BITS:
        level = materialize(
            level.groupBy(_parent_node().alias("node")).agg(*box_bounds)
        )
        levels.insert(0, level)
    return levels


def find_candidate_pairs(profiles: DataFrame, wanted: int) -> DataFrame:
    """Pair each distinct profile and its `radius` with every `other` profile in the leaf boxes within that radius."""
    points = materialize(
        _with_z_order_index(_distinct_points(profiles, wanted), wanted)
    )
    nearest_box_point = [
        least(greatest(name, f"low.{name}"), f"high.{name}")
        for name in _FEATURE_COLUMNS
    ]
    within_radius = sqrt(
        squared_distance([col(name) for name in _FEATURE_COLUMNS], nearest_box_point)
    ) <= col("radius")
    root = shiftright("node", 63)
    queries = points.select(*_FEATURE_COLUMNS, "radius", root.alias("parent"))
    for boxes in _build_bounding_box_levels(points):
        intersecting = queries.join(
            boxes.withColumn("parent", _parent_node()), "parent"
        ).where(within_radius)
        queries = intersecting.select(
            *_FEATURE_COLUMNS, "radius", col("node").alias("parent")
        )
    leaf_points = points.select(
        _parent_node().alias("parent"),
        struct(*_FEATURE_COLUMNS, "names").alias("other"),
    )
    return queries.join(leaf_points, "parent")


def find_nearest_peers(profiles: DataFrame, num_peers: int = NUM_PEERS) -> DataFrame:
    """Return `batsman, place, peer, distance` for each batsman's nearest other batsmen, breaking ties by name."""
    wanted = num_peers + 1
    profiles = materialize(profiles.select("batsman", *_FEATURE_COLUMNS))
    candidates = (
        find_candidate_pairs(profiles, wanted)
        .withColumn("distance", _distance_to(col("other")))
        .where(col("distance") <= col("radius"))
        .select(*_FEATURE_COLUMNS, "distance", explode("other.names").alias("peer"))
    )

    def keep_nearest(df: DataFrame, k: int, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy("distance", "peer")
        )
        return df.withColumn("place", rank).where(col("place") <= k)

    neighbours = lookup(
        profiles, keep_nearest(candidates, wanted, *_FEATURE_COLUMNS), _FEATURE_COLUMNS
    ).where(col("peer") != col("batsman"))
    return keep_nearest(neighbours, num_peers, "batsman").select(
        "batsman", "place", "peer", "distance"
    )
