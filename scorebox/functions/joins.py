"""Null-safe joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words (one per row), regardless of key count. Must be a power of two.
FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `table` to `rows` on null-safe equality of `keys`, which appear once in the result.

    Prefer this to a window for attaching group aggregates to rows. Spark broadcasts `table` if it is
    small enough, and otherwise splits skewed partitions across tasks. Skew join handling applies only
    when both sides come directly from a shuffle. A plain join would reuse the partitioning of an
    aggregated `table` and lose that optimization; null-safe keys hash differently, which prevents the reuse.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _bloom_filter_position(keys: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits in that word."""
    key_hash = xxhash64(*keys)
    shifts = (
        shiftright(key_hash, start).bitwiseAND(63).cast("int") for start in (40, 46, 52)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return key_hash.bitwiseAND(FILTER_WORDS - 1), reduce(
        lambda acc, x: acc.bitwiseOR(x), bits
    )


def sift(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Run a `left_semi` or `left_anti` `lookup`, optimized for materialized `rows` of which few match `table`.

    A Bloom filter of the keys in `table` is broadcast, and only the rows that pass it are shuffled for the exact join.
    """
    word_index, bit_mask = _bloom_filter_position(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    # The Bloom filter and the exact join both reuse this shuffle, so `table` is scanned once.
    keys_df = table.select(*keys, word_index.alias("_word")).repartition("_word")
    bloom_df = keys_df.groupBy("_word").agg(bit_or(bit_mask).alias("_bits"))
    word_index, bit_mask = _bloom_filter_position([col(key) for key in keys])
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    joined_df = lookup(
        rows.join(broadcast(bloom_df), might_match, "left_semi"), keys_df, keys, how
    )
    return (
        joined_df
        if how == "left_semi"
        else joined_df.union(rows.join(broadcast(bloom_df), might_match, "left_anti"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
