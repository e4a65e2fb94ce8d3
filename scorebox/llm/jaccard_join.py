"""An exact Jaccard self-join on word shingles by vertical partitioning (FS-Join; Rong et al., 2017).

The global shingle ordering is partitioned into fragments, and every set into corresponding segments. A candidate
pair's overlap is counted per fragment and then summed. Prefix filtering requires candidates to share a shingle in
their rarest-first prefixes, so a boilerplate line common to many documents generates no candidates.

Each document is a set of distinct shingles of `words` words, with A-Z lowercased, compared by 64-bit hash. A shorter
text is a single shingle. A null or blank text has an empty set and matches nothing. Two documents match if 100 times
their intersection size is at least `percent` times their union size. Rows are deduplicated by id, keeping the
greatest text; rows with a null id are excluded; other columns are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from scorebox.functions.columns import sum_columns, array_sum
from scorebox.functions.joins import lookup
from scorebox.llm import graph, shingle_index
from scorebox.llm.shingle_index import PARITY_WORDS, ShingleIndex
from scorebox.llm.steps import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    stores_result,
)

# Sets that share a shingle are compared in tiles of about this many sets per side, each with its own join key.
TILE_SETS = 256


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    """Check whether two sets with this overlap and summed size have a Jaccard similarity of at least `percent`%."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _to_canonical_pairs(rows: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return rows.select(
        least(col_a, col_b).alias("left"), greatest(col_a, col_b).alias("right")
    ).distinct()


def _verified(candidates: DataFrame, index: ShingleIndex, percent: int) -> DataFrame:
    """Return `left, right, sizes, overlap` for candidates whose summed partial overlaps meet the threshold."""
    pairs = lookup(
        candidates,
        index.segments.toDF("left", "left_size", "fragment", "ours"),
        ["left"],
    )
    pairs = lookup(
        pairs,
        index.segments.toDF("right", "right_size", "fragment", "theirs"),
        ["right", "fragment"],
    )
    partial_overlap = array_sum(
        map_values(map_zip_with("ours", "theirs", lambda _, a, b: when(a == b, a)))
    )
    size_sum = (col("left_size") + col("right_size")).alias("sizes")
    overlaps = pairs.groupBy("left", "right", size_sum).agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return overlaps.where(
        _meets_jaccard_threshold(col("overlap"), col("sizes"), percent)
    )


def _hub_candidates(index: ShingleIndex, percent: int) -> DataFrame:
    """Pair the sets sharing a prefix shingle with one hub: the set where it has the earliest relative position."""
    hub = F.max(
        struct(col("remaining") / col("size"), "set_id", "size", "remaining")
    ).alias("hub")
    spokes = lookup(
        index.prefixes, index.prefixes.groupBy("holders").agg(hub), ["holders"]
    )
    can_match = _meets_jaccard_threshold(
        least("remaining", "hub.remaining"), col("size") + col("hub.size"), percent
    )
    return _to_canonical_pairs(
        spokes.where(can_match & (col("set_id") != col("hub.set_id"))),
        "set_id",
        "hub.set_id",
    )


def _replicate_to_tiles(
    entries: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each entry to a position on `hash_axis` of its shingle's tile grid and replicate it along `replica_axis`."""
    salted = entries.withColumn(
        hash_axis, pmod(xxhash64("set_id"), col(f"{hash_axis}s"))
    )
    return salted.withColumn(
        replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
    )


def _cross_group_candidates(
    prefixes: DataFrame, index: ShingleIndex, percent: int
) -> DataFrame:
    """Generate all candidate pairs that span different groups. `prefixes` must have a `group` column.

    Only sets outside a shingle's largest group are compared with the rest, so a shingle confined to one group needs
    no comparisons. The join prunes on two upper bounds for the overlap: the shorter suffix starting at the shingle,
    and half the summed set sizes after subtracting one shingle for each hash range where their parities differ.
    """
    group_stats = prefixes.groupBy("holders", "group").agg(
        count("*").alias("sets"), F.min("size").alias("smallest")
    )
    grids = group_stats.groupBy("holders").agg(
        F.max(struct("sets", "group"))["group"].alias("largest_group"),
        F.min("smallest").alias("smallest"),
        ceil((F.sum("sets") - F.max("sets")) / TILE_SETS).alias("rows"),
        ceil(F.sum("sets") / TILE_SETS).alias("columns"),
    )
    shared = lookup(prefixes, grids.where("rows > 0"), ["holders"])
    shared = shared.where(
        _meets_jaccard_threshold(
            col("remaining"), col("size") + col("smallest"), percent
        )
    )
    shared = stored(shared.join(index.parities, "set_id"))
    probe_side = _replicate_to_tiles(
        shared.where("group != largest_group"), "row", "column"
    ).alias("a")
    pairs = probe_side.join(
        _replicate_to_tiles(shared, "column", "row").alias("b"),
        ["holders", "row", "column"],
    )

    size_sum = col("a.size") + col("b.size")
    parity_diffs = (
        get("a.parity", i).bitwiseXOR(get("b.parity", i)) for i in range(PARITY_WORDS)
    )
    bounds = least("a.remaining", "b.remaining"), shiftright(
        size_sum - sum_columns(map(bit_count, parity_diffs)), 1
    )
    pairs = pairs.where("b.group = b.largest_group OR a.group < b.group")
    for bound in bounds:
        pairs = pairs.where(_meets_jaccard_threshold(bound, size_sum, percent))
    return _to_canonical_pairs(pairs, "a.set_id", "b.set_id")


@stores_result
def links(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return `left_id, right_id, jaccard` for matching distinct sets and their duplicates, smaller id on the left.

    Each set is represented by its smallest id, and its other documents are paired with that id at similarity 1.
    The output is quadratic in the size of a near-duplicate cluster; use `groups` if cluster membership is enough.
    """
    index = shingle_index.build_index(documents, words, percent)
    candidates = _cross_group_candidates(
        index.prefixes.withColumn("group", col("set_id")), index, percent
    )
    matches = _verified(candidates, index, percent).selectExpr(
        "left", "right", "overlap / (sizes - overlap)"
    )
    duplicates = index.members.where("doc_id != set_id").select(
        "set_id", "doc_id", lit(1.0)
    )
    return matches.union(duplicates).toDF("left_id", "right_id", "jaccard")


@stores_result
def groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` per document, labelling each connected component by its smallest id.

    The first pass compares sets with hubs, which connects a near-duplicate cluster in time linear in its size. The
    second verifies all candidates that would merge two of those clusters. Only edges within a cluster are skipped, so
    the components are exactly those of the full similarity graph.
    """
    index = shingle_index.build_index(documents, words, percent)
    hub_labels = graph.components(
        stored(_verified(_hub_candidates(index, percent), index, percent))
    )
    grouped = graph.relabel(
        index.prefixes.withColumn("group", col("set_id")), hub_labels, "group"
    )
    cross_edges = _verified(
        _cross_group_candidates(grouped, index, percent), index, percent
    )
    merged_labels = graph.components(
        stored(
            graph.relabel(
                cross_edges.select("left", "right"), hub_labels, "left", "right"
            )
        )
    )

    members = stored(
        graph.relabel(
            graph.relabel(index.members, hub_labels, "set_id"), merged_labels, "set_id"
        )
    )
    component_ids = members.groupBy("set_id").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, ["set_id"]).drop("set_id")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `groups`, plus all rows with a null id, unchanged."""
    documents = deduplicate_by_id(documents)
    duplicates = (
        groups(documents, words, percent)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
