"""Helpers for running vectorized code on size-bounded slices of text, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from scorebox.llm.ragged import run_start_mask

# Intermediate arrays are tens of times larger than the text; at this size they roughly fit in the CPU cache.
SLICE_BYTES = 1 << 18
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already configured.

    Spark's default suits small rows. With text it makes both the JVM and Python hold buffers of hundreds of megabytes.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 << 20)


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows, each with at most `slice_bytes` of text excluding its first row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // slice_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices bounded by the size of their `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _iter_slices(batch["text"], slice_bytes)
        )
    _release_memory()


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column. `func` returns a dict of output columns."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in slice_batches(batches)
        ),
        schema,
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of a text column and any additional columns.

    Invalid UTF-8 bytes in the text are first replaced with U+FFFD.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = _iter_slices(columns[0], slice_bytes)
        result = pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )
        _release_memory()
        return result

    text_udf = arrow_udf(apply, return_type)
    return lambda text, *extra_cols: text_udf(make_valid_utf8(text), *extra_cols)
