"""Window calculations over ordered groups that may be far too large for one task.

A regular window sends a whole group to one task. Here rows are first range-partitioned by sort order
into evenly sized blocks, and the window runs within each block. Each block only needs a single
aggregate from the preceding blocks, called its carry.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from scorebox.functions.columns import ColumnOrName, take_last, alias_columns, or_zero
from scorebox.functions.joins import lookup
from scorebox.sources.scratch import materialize, create_small_df

BLOCK_COLUMN = "_block"
MOST_UNCUT_ROWS = 10_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned into ordered blocks. Each `with_` method adds columns; `result` returns the DataFrame."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    is_cut: bool = True

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        largest_group: float = math.inf,
    ) -> "OrderedGroups":
        """Range-partition rows into blocks, materialized so the sampled boundaries are stable across retries.

        Callers that know their groups are small, such as a micro-batch, can pass `largest_group` to skip this.
        """
        if largest_group <= MOST_UNCUT_ROWS:
            return cls(rows.withColumn(BLOCK_COLUMN, lit(0)), keys, order, is_cut=False)
        blocks = rows.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        return cls(materialize(blocks), keys, order)

    def result(self) -> DataFrame:
        return self.rows.drop(BLOCK_COLUMN)

    def with_running_sums(self, **amounts: Column) -> "OrderedGroups":
        """Add a running sum of each amount, including the current row."""
        running_window = self._block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_carry(
            summary=struct(
                *alias_columns(
                    {name: F.sum(amount) for name, amount in amounts.items()}
                )
            ),
            carry=lambda sums, window: struct(
                *alias_columns(
                    {name: F.sum(sums[name]).over(window) for name in amounts}
                )
            ),
            finish=lambda carry: {
                name: or_zero(carry[name]) + or_zero(F.sum(amount).over(running_window))
                for name, amount in amounts.items()
            },
        )

    def with_earlier_max(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the maximum `value` over the preceding rows, or null for the first row of a group."""
        preceding_window = self._block().rowsBetween(Window.unboundedPreceding, -1)
        return self._with_carry(
            summary=F.max(value),
            carry=lambda block_max, window: F.max(block_max).over(window),
            finish=lambda carry: {
                name: greatest(carry, F.max(value).over(preceding_window))
            },
        )

    def with_rank(self, name: str) -> "OrderedGroups":
        """Add each row's rank within its group, with gaps after ties. Tied rows always share a block."""
        return self._with_carry(
            summary=F.count("*"),
            carry=lambda count, window: F.sum(count).over(window),
            finish=lambda carry: {name: or_zero(carry) + rank().over(self._block())},
        )

    def with_previous(
        self, name: str, value: ColumnOrName, count: int
    ) -> "OrderedGroups":
        """Add an array of `value` from up to `count` immediately preceding rows, oldest first.

        `value` must never be null, and `order` must consist of column names, sorted ascending.
        """
        reverse_row_number = row_number().over(
            Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(*map(desc, self.order))
        )
        tail_rows = self.rows.withColumn("_from_end", reverse_row_number).where(
            col("_from_end") <= count
        )
        block_lags = array_compact(
            array(
                *(
                    lag(value, offset).over(self._block())
                    for offset in range(count, 0, -1)
                )
            )
        )
        return self._with_carry(
            summarized=tail_rows,
            summary=sort_array(
                collect_list(struct("_from_end", *alias_columns({"value": value}))),
                asc=False,
            )["value"],
            carry=lambda tail, window: take_last(
                flatten(collect_list(tail).over(window.rowsBetween(-count, -1))), count
            ),
            finish=lambda carry: {
                name: take_last(concat(coalesce(carry, array()), block_lags), count)
            },
        )

    def _block(self) -> WindowSpec:
        return Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(*self.order)

    def _with_carry(
        self,
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        finish: Callable[[Column], dict[str, Column]],
        summarized: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Aggregate by block and group, combine preceding blocks into a carry, and derive the output columns."""
        source = self.rows if summarized is None else summarized
        block_summaries = source.groupBy(BLOCK_COLUMN, *self.keys).agg(
            summary.alias("_summary")
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        accumulated = block_summaries.withColumns(
            {
                "_carry": carry(col("_summary"), preceding_window),
                "_parts": F.count("*").over(preceding_window),
            }
        )
        # A single block has no carries, and the constant false filter lets Spark optimize the join away.
        carries = accumulated.where(lit(self.is_cut) & (col("_parts") > 0)).select(
            BLOCK_COLUMN, *self.keys, "_carry"
        )
        # Only a block's first group can start in an earlier block, so this broadcasts at most one row per block.
        rows = lookup(self.rows, broadcast(carries), [BLOCK_COLUMN, *self.keys], "left")
        return replace(
            self, rows=rows.withColumns(finish(col("_carry"))).drop("_carry")
        )


def number_rows(rows: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Prepend a global 1-based row number for a total order, without moving all rows to one partition."""
    spark = rows.sparkSession
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = materialize(
        sorted_rows.withColumns(
            {BLOCK_COLUMN: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # One row per block is collected and broadcast. IDs are consecutive within a block.
    block_stats = sorted(
        blocks.groupBy(BLOCK_COLUMN).agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in block_stats), initial=1)
    offsets = [
        (block, start - first_id)
        for (block, first_id, _), start in zip(block_stats, starts, strict=False)
    ]
    with_offsets = blocks.join(
        broadcast(create_small_df(spark, offsets, f"{BLOCK_COLUMN} int, _shift long")),
        BLOCK_COLUMN,
    )
    return with_offsets.select((col("_id") + col("_shift")).alias(name), *rows.columns)
