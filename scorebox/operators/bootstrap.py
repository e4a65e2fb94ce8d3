"""Bootstrap confidence intervals for career strike rates, resampling whole matches (Efron, 1979)."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from scorebox.functions.cricket import STRIKE_RATE_BALLS, rate
from scorebox.functions.joins import lookup
from scorebox.operators.players import aggregate_batting_by_match
from scorebox.session import sized_for
from scorebox.sources.scratch import materialize

MIN_MATCHES = 5
RESAMPLES = 600
CHUNK_MATCHES = 2_048

_CAREER_COLUMNS = ("batsman", "matches", "strike_rate")
_SUM_COLUMNS = ("runs", "balls")


def _make_chunk_totals_udf(resamples: int) -> Callable[..., Column]:
    """Build a UDF that sums each chunk's runs and balls per resample. As a closure, it is serialized with the tasks."""

    @arrow_udf("array<struct<runs: long, balls: long>>")
    def resample_chunks(
        seeds: pa.Array,
        sizes: pa.Array,
        positions: pa.Array,
        runs: pa.Array,
        balls: pa.Array,
    ) -> pa.Array:
        sums = np.empty((2, len(seeds), resamples), np.int64)
        for row, (seed, position) in enumerate(
            zip(seeds.to_pylist(), positions.to_pylist(), strict=True)
        ):
            chunk_sizes = sizes[row].values.to_numpy()
            counts = np.random.default_rng(seed).multinomial(
                chunk_sizes.sum(), chunk_sizes / chunk_sizes.sum(), resamples
            )
            resample_ids = np.repeat(np.arange(resamples), counts[:, position - 1])
            match_indices = np.random.default_rng([seed, position]).integers(
                chunk_sizes[position - 1], size=len(resample_ids)
            )
            sums[:, row] = [
                np.bincount(
                    resample_ids,
                    column[row].values.to_numpy()[match_indices],
                    resamples,
                )
                for column in (runs, balls)
            ]
        pairs = pa.StructArray.from_arrays(list(sums.reshape(2, -1)), _SUM_COLUMNS)
        return pa.ListArray.from_arrays(
            np.arange(len(seeds) + 1, dtype=np.int32) * resamples, pairs
        )

    return resample_chunks


def strike_rate_intervals(
    events_df: DataFrame,
    confidence_level: float = 0.9,
    resamples: int = RESAMPLES,
    chunk_matches: int = CHUNK_MATCHES,
) -> DataFrame:
    """Return each batsman's career strike rate with a percentile bootstrap interval at `confidence_level`.

    Each career is hash-partitioned into chunks that fit in a task. A multinomial draw, identical across its chunks,
    sets how many matches each chunk samples for a resample. This is exactly equivalent to uniform sampling
    from the whole career. Draws are seeded by the batsman's name, so results are deterministic.
    """
    chunk_id = pmod(xxhash64("match_id"), ceil(col("matches") / chunk_matches)).alias(
        "chunk"
    )
    with sized_for(events_df):
        matches_df = materialize(
            aggregate_batting_by_match(events_df).select(
                "batsman", "match_id", *_SUM_COLUMNS
            )
        )
        careers_df = matches_df.groupBy("batsman").agg(
            count("*").alias("matches"),
            rate(F.sum("runs"), F.sum("balls"), STRIKE_RATE_BALLS).alias("strike_rate"),
        )
        chunks_df = materialize(
            lookup(
                matches_df, careers_df.where(col("matches") >= MIN_MATCHES), ["batsman"]
            )
            .groupBy(*_CAREER_COLUMNS, chunk_id)
            .agg(
                sort_array(collect_list(struct(*_SUM_COLUMNS))).alias("own"),
                count("*").alias("size"),
            )
        )
    chunk_sizes_df = chunks_df.groupBy("batsman").agg(
        sort_array(collect_list(struct("chunk", "size"))).alias("all")
    )
    seed = shiftrightunsigned(xxhash64("batsman"), 1)
    chunk_position = array_position("all.chunk", col("chunk"))
    totals = _make_chunk_totals_udf(resamples)(
        seed, "all.size", chunk_position, "own.runs", "own.balls"
    )
    tail_size = math.ceil(resamples * (1 - confidence_level) / 2)
    # A single-chunk career has its complete resamples in one row. Only multi-chunk careers are aggregated across rows.
    is_single_chunk = col("matches") <= chunk_matches
    single_chunk_df = (
        chunks_df.where(is_single_chunk)
        .withColumn("all", array(struct("chunk", "size")))
        .withColumn("totals", totals)
    )
    rates = transform(
        "totals", lambda total: rate(total["runs"], total["balls"], STRIKE_RATE_BALLS)
    )
    multi_chunk_df = (
        lookup(chunks_df.where(~is_single_chunk), chunk_sizes_df, ["batsman"])
        .select(*_CAREER_COLUMNS, posexplode_outer(totals).alias("resample", "total"))
        .groupBy(*_CAREER_COLUMNS, "resample")
        .agg(
            rate(F.sum("total.runs"), F.sum("total.balls"), STRIKE_RATE_BALLS).alias(
                "rate"
            )
        )
        .groupBy(*_CAREER_COLUMNS)
        .agg(sort_array(collect_list("rate")).alias("rates"))
    )
    resampled_df = single_chunk_df.select(
        *_CAREER_COLUMNS, sort_array(rates).alias("rates")
    ).union(multi_chunk_df)
    low, high = (element_at("rates", index) for index in (tail_size, -tail_size))
    return resampled_df.select(*_CAREER_COLUMNS, low.alias("low"), high.alias("high"))
