"""Corpus-wide aggregation by key for documents that have hundreds of keys each.

With one row per key, Spark's per-row overhead is several times the actual work. Each document's records are therefore
packed into one binary value, and Spark groups and shuffles blocks of records:

1. Documents are hash-partitioned into shards of bounded size (the `lot` column), and each shard pre-aggregates by key.
2. The partial aggregates are shuffled into buckets by key and merged. Even a hot key is sent only once per shard.
3. The totals for each shard's keys are sent back to it.

If every shard sent a block to every bucket, the block count would be quadratic in the corpus size, so a shard sends at
most `MAX_FAN_OUT`. With more shards than that, each bucket serves a subset of them and forwards its partial aggregates
as a shard does, until every key is fully aggregated. The totals return through the same hops.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from scorebox.llm.ragged import run_start_mask, parent_indices
from scorebox.llm.text import utf8_bytes

PACKED_SCHEMA = "doc_id long, records binary"
# Sorting the keys for this much text takes tens of megabytes of memory.
SHARD_BYTES = 8 << 20
# A block with the keys for this much text is large enough to amortize the per-row overhead.
BLOCK_BYTES = 32 << 10
MAX_FAN_OUT = SHARD_BYTES // BLOCK_BYTES

_REQUEST_SCHEMA = "lot long, bucket long, records binary"
_RESPONSE_SCHEMA = "lot long, records binary"
_SHARDS_PER_PARTITION = 3


class AggregationSpec(NamedTuple):
    """Defines how input records of dtype `given` are aggregated by `key` and post-processed.

    `figures` maps ids and records to the fields of `totals`. `holders` is aggregated by saturating sum, `source_id` by
    min, `last_id` by max, and `source_position` by min among the entries with that minimum `source_id`.
    `finish` maps the ids, records and totals of the keys that pass `is_wanted` to output ids and records.
    """

    given: np.dtype
    totals: np.dtype
    figures: Callable[[np.ndarray, np.ndarray], dict]
    is_wanted: Callable[[np.ndarray], np.ndarray]
    finish: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]


def to_records(kind: np.dtype, **fields: ArrayLike) -> np.ndarray:
    """Build a structured array from columns. All fields but the first may be scalars."""
    records = np.empty(len(fields[kind.names[0]]), kind)
    for name in kind.names:
        records[name] = fields[name]
    return records


def pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each list of records, delimited by `bounds`, into one binary value."""
    offsets = pa.array(bounds * records.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(records.view(np.uint8))],
    )


def unpack_records(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column created by `pack_records` into its records and bounds."""
    data, offsets = utf8_bytes(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(kind), offsets // kind.itemsize


def pack_by_key(name: str, keys: np.ndarray, records: np.ndarray) -> dict:
    """Pack each run of records with the same key into one row, returning the columns `name` and `records`."""
    starts = np.flatnonzero(run_start_mask(keys))
    return {
        name: keys[starts].astype(np.int64),
        "records": pack_records(records, np.append(starts, len(keys))),
    }


def _unpack_by_key(
    name: str, rows: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    records, bounds = unpack_records(rows["records"], kind)
    return rows[name].to_numpy()[parent_indices(bounds)], records


def _aggregate_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the totals per key and each entry's index into those totals."""
    order = np.argsort(np.ascontiguousarray(entries["key"]))
    entries = entries.take(order)
    is_group_start = run_start_mask(entries["key"])
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    totals = entries.take(starts)
    names = entries.dtype.names
    if "holders" in names:
        counts = np.add.reduceat(entries["holders"].astype(np.int64), starts)
        totals["holders"] = np.minimum(counts, np.iinfo(entries.dtype["holders"]).max)
    for name, reducer in (("source_id", np.minimum), ("last_id", np.maximum)):
        if name in names:
            totals[name] = reducer.reduceat(np.ascontiguousarray(entries[name]), starts)
    if "source_position" in names:
        is_source = entries["source_id"] == totals["source_id"][group_ids]
        max_pos = entries["source_position"].max()
        totals["source_position"] = np.minimum.reduceat(
            np.where(is_source, entries["source_position"], max_pos), starts
        )
    inverse_indices = np.empty_like(group_ids)
    inverse_indices[order] = group_ids
    return totals, inverse_indices


def _partition_into_blocks(
    entries: np.ndarray, lot: int, fan_out: int, hop: int
) -> pa.Table:
    """Pre-aggregate a shard into blocks. The bucket id is `lot` in base `fan_out`, with digit `hop` from the key."""
    (partials, _), stride = _aggregate_by_key(entries), fan_out**hop
    digit = (partials["key"].astype(np.uint32) // stride % fan_out).astype(
        np.min_scalar_type(fan_out)
    )
    order = np.argsort(digit, kind="stable")
    blocks = pack_by_key("digit", digit[order], partials.take(order))
    bucket = lot + (blocks["digit"] - lot // stride % fan_out) * stride
    return pa.table(
        {
            "lot": np.full(len(bucket), lot),
            "bucket": bucket,
            "records": blocks["records"],
        }
    )


def _lookup_totals(
    records: np.ndarray, responses: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the records whose key appears in `responses`, and the matching total for each."""
    totals, _ = unpack_records(responses["records"], kind)
    record_keys, total_keys = (
        pa.array(np.ascontiguousarray(array["key"])) for array in (records, totals)
    )
    total_indices = pc.index_in(record_keys, total_keys).fill_null(-1).to_numpy()
    matched = np.flatnonzero(total_indices >= 0)
    return matched, totals.take(total_indices[matched])


def estimate_shard_count(documents: DataFrame) -> int:
    """Choose a shard count that bounds the text per shard and, while blocks stay large, balances all partitions."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    balanced_count = _SHARDS_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        math.ceil(total_bytes / SHARD_BYTES),
        min(balanced_count, math.isqrt(total_bytes // BLOCK_BYTES)),
        1,
    )


def with_key_totals(rows: DataFrame, spec: AggregationSpec, n_shards: int) -> DataFrame:
    """Join each document's records to their key totals and apply `spec.finish`. Input and output are `PACKED_SCHEMA`."""
    n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_shards)
    fan_out = next(n for n in count(1) if n**n_hops >= n_shards)

    def pre_aggregate(lot: pa.Table) -> pa.Table:
        ids, records = _unpack_by_key("doc_id", lot, spec.given)
        entries = to_records(
            spec.totals, key=records["key"], **spec.figures(ids, records)
        )
        return _partition_into_blocks(entries, lot["lot"][0].as_py(), fan_out, 0)

    def merge_partials(bucket: pa.Table) -> pa.Table:
        shard_ids, entries = _unpack_by_key("lot", bucket, spec.totals)
        totals, inverse_indices = _aggregate_by_key(entries)
        selected = np.flatnonzero(spec.is_wanted(totals)[inverse_indices])
        return pa.table(
            pack_by_key(
                "lot", shard_ids[selected], totals.take(inverse_indices[selected])
            )
        )

    def propagate_totals(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return bucket.select(["lot", "records"])[:0]
        shard_ids, entries = _unpack_by_key("lot", bucket, spec.totals)
        matched, totals = _lookup_totals(entries, responses, spec.totals)
        return pa.table(pack_by_key("lot", shard_ids[matched], totals))

    def resolve_requests(requests: DataFrame, hop: int) -> DataFrame:
        def forward_partials(bucket: pa.Table) -> pa.Table:
            return _partition_into_blocks(
                unpack_records(bucket["records"], spec.totals)[0],
                bucket["bucket"][0].as_py(),
                fan_out,
                hop,
            )

        if hop == n_hops:
            return requests.groupBy("bucket").applyInArrow(
                merge_partials, _RESPONSE_SCHEMA
            )
        buckets = requests.repartition("bucket").groupBy("bucket")
        responses = resolve_requests(
            buckets.applyInArrow(forward_partials, _REQUEST_SCHEMA), hop + 1
        )
        return buckets.cogroup(responses.groupBy("lot")).applyInArrow(
            propagate_totals, _RESPONSE_SCHEMA
        )

    def finalize_shard(lot: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return lot.select(["doc_id", "records"])[:0]
        ids, records = _unpack_by_key("doc_id", lot, spec.given)
        matched, totals = _lookup_totals(records, responses, spec.totals)
        return pa.table(
            pack_by_key(
                "doc_id", *spec.finish(ids[matched], records.take(matched), totals)
            )
        )

    shards = (
        rows.withColumn("lot", pmod(xxhash64("doc_id"), lit(n_shards)))
        .repartition("lot")
        .groupBy("lot")
    )
    shard_totals = resolve_requests(
        shards.applyInArrow(pre_aggregate, _REQUEST_SCHEMA), 1
    )
    return shards.cogroup(shard_totals.groupBy("lot")).applyInArrow(
        finalize_shard, PACKED_SCHEMA
    )
