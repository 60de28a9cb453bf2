"""Shuffle and store large numbers of small records as compressed packets.

Each shuffled row costs tens of bytes, several times the size of the word it would describe, so a task packs its
records for each shard into one row. A record's shard depends only on its own fields, never on its task or
packet, so a retried task sends the same records to each shard.

Shuffles several times the size of the corpus run in waves, each freed before the next begins.
Intermediate tables between shuffles are also stored as packets, to avoid materializing a row per record.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import arrays
from tallyhouse.session import get_broadcast_threshold, get_shuffle_partitions

PACKET_SCHEMA = "shard int, records int, packet binary"
TAGGED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, kind int"
RECORDS_PER_SHARD = 3_000_000
WAVES = 4

_RECORDS_AT_ONCE = 500_000
_RECORDS_PER_PACKET = 2**16
_BYTES_PER_RECORD = 8
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)

# A columnar batch of records, keyed by field name.
Records = dict[str, np.ndarray]


def shard_count(spark: SparkSession, records: int) -> int:
    """Return a shard count that divides evenly across partitions and lets each shard fit in memory."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(
        math.ceil(records / RECORDS_PER_SHARD / num_partitions), 1
    )


def wave_count(spark: SparkSession, records: int) -> int:
    """Return the number of shuffle waves for a record count. Data small enough to broadcast needs only one."""
    return WAVES if records * _BYTES_PER_RECORD > get_broadcast_threshold(spark) else 1


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each hash. The id is independent of the hash's top byte and low 32 bits."""
    return ((hashes >> 32) & 0xFFFFFF) * num_shards >> 24


def salted_shard(keys: np.ndarray, salts: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id offset by its salt, with wraparound. Salts must be less than `num_shards`."""
    return np.tile(np.arange(num_shards), 2)[shard_of(keys, num_shards) + salts]


def select(records: Records, selector: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    indices = np.flatnonzero(selector) if selector.dtype == bool else selector
    return {name: field[indices] for name, field in records.items()}


def concat_records(batches: Sequence[Records]) -> Records:
    """Concatenate one or more batches of records."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def pack(
    fields: Records | Sequence[np.ndarray],
    record_dtype: np.dtype,
    shard_ids: np.ndarray,
) -> pa.RecordBatch:
    """Serialize the columns in `fields` into `PACKET_SCHEMA` rows, preserving record order within each shard.

    Each packet has a header with the narrowest dtype that fits each column, followed by the compressed columns.
    """
    fields = (
        [fields[name] for name in record_dtype.names]
        if isinstance(fields, dict)
        else fields
    )
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    columns = [
        _downcast(field.astype(record_dtype[i], copy=False))[order]
        for i, field in enumerate(fields)
    ]
    header = "".join(column.dtype.char for column in columns).encode()
    bounds = arrays.offsets(np.bincount(shard_ids))
    starts = [
        start
        for first, end in pairwise(bounds.tolist())
        for start in range(first, end, _RECORDS_PER_PACKET)
    ]
    packets = [
        header
        + pa.compress(
            b"".join(column[start:end] for column in columns), "zstd", asbytes=True
        )
        for start, end in pairwise([*starts, len(order)])
    ]
    shard_ids = shard_ids[order[starts]].astype(np.int32)
    sizes = np.diff([*starts, len(order)]).astype(np.int32)
    return pa.record_batch(
        {"shard": shard_ids, "records": sizes, "packet": pa.array(packets, pa.binary())}
    )


def tag_packets(kind: int, packets: pa.RecordBatch) -> pa.RecordBatch:
    """Add the `kind` column of `TAGGED_PACKET_SCHEMA`, so records with different dtypes can share a shuffle."""
    return packets.append_column(
        "kind", pa.array(np.full(len(packets), kind, np.int32))
    )


def shuffle_packets(packets: DataFrame, num_shards: int, *order: str) -> DataFrame:
    """Repartition packets by shard, then sort each partition by shard and the `order` columns."""
    num_partitions = min(get_shuffle_partitions(packets.sparkSession), num_shards)
    return packets.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", *order
    )


def group_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield an iterator of packets for each shard. The input must already be sorted by shard."""
    return (
        shard
        for _, shard in groupby(_iter_packets(batches), lambda packet: packet["shard"])
    )


def group_by_kind(packets: Iterable[dict]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Group a shard's consecutive packets by kind, yielding `(kind, packets)` pairs."""
    return groupby(packets, lambda packet: packet["kind"])


def map_records(
    packets: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[Records], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Unpack a DataFrame of packets and apply `func` to each batch of records."""
    return packets.mapInArrow(
        lambda batches: map(func, unpack(_iter_packets(batches), record_dtype)), schema
    )


def unpack(packets: Iterable[dict], record_dtype: np.dtype) -> Iterator[Records]:
    """Deserialize packets into batches of about `_RECORDS_AT_ONCE` records."""
    buffer, count = [], 0
    for packet in packets:
        buffer.append(packet)
        count += packet["records"]
        if count >= _RECORDS_AT_ONCE:
            yield unpack_all(buffer, record_dtype)
            buffer, count = [], 0
    if buffer:
        yield unpack_all(buffer, record_dtype)


def unpack_all(packets: Iterable[dict], record_dtype: np.dtype) -> Records:
    """Deserialize all packets into a single batch of records."""
    packets = list(packets)
    bounds = list(accumulate((packet["records"] for packet in packets), initial=0))
    records = {
        name: np.empty(bounds[-1], record_dtype[name]) for name in record_dtype.names
    }
    for packet, (start, end) in zip(packets, pairwise(bounds)):
        size, content = end - start, memoryview(packet["packet"])
        dtypes = [np.dtype(chr(code)) for code in content[: len(record_dtype)]]
        offsets = list(
            accumulate((size * dtype.itemsize for dtype in dtypes), initial=0)
        )
        data = pa.decompress(
            content[len(record_dtype) :], offsets[-1], "zstd", asbytes=True
        )
        for field, dtype, offset in zip(records.values(), dtypes, offsets):
            field[start:end] = np.frombuffer(data, dtype, size, offset)
    return records


def sum_records(
    packets: Iterable[dict], record_dtype: np.dtype, keys: Sequence[str]
) -> Records:
    """Apply `sum_by` incrementally to the records in `packets`, so memory use scales with the result size."""
    batches, sizes = [unpack_all([], record_dtype)], [0]
    for records in unpack(packets, record_dtype):
        if sum(sizes[1:]) > max(sizes[0], RECORDS_PER_SHARD // 2):
            batches = [sum_by(concat_records(batches), keys)]
        batches.append(records)
        sizes = [len(batch[keys[0]]) for batch in batches]
    batches = concat_records(batches)
    return sum_by(batches, keys)


def sum_by(records: Records, keys: Sequence[str]) -> Records:
    """Group records by `keys` and sum the remaining fields. The first key must be a 64-bit hash."""
    hashes = records[keys[0]]
    for key in keys[1:]:
        hashes = hashes * _HASH_MULTIPLIER + records[key]
    return sum_runs(select(records, arrays.group_by_hash(hashes)[0]), keys)


def sum_runs(columns: Records, keys: Sequence[str]) -> Records:
    """Merge consecutive records with equal `keys` by summing their remaining fields."""
    is_run_start = np.ones(len(columns[keys[0]]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [columns[key][1:] != columns[key][:-1] for key in keys]
    )
    starts = np.flatnonzero(is_run_start)
    return {
        name: field[starts] if name in keys else np.add.reduceat(field, starts)
        for name, field in columns.items()
    }


def _iter_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (packet for batch in batches for packet in batch.to_pylist())


def _downcast(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind != "i":
        return column
    return column.astype(
        np.min_scalar_type(min(column.min(initial=0), ~column.max(initial=0))),
        copy=False,
    )
