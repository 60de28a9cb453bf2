"""A size-bounded Bloom filter that lets tasks discard non-matching lookups before a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.packets import (
    PACKET_SCHEMA,
    Records,
    group_by_shard,
    shuffle_packets,
    map_records,
    pack,
    unpack,
)

_BIT_DTYPE = np.dtype([("bit", "i4")])
_MOST_BITS, _BITS_PER_SHARD = 2**27, 2**23


class BloomFilter:
    """A Bloom filter over the hashes that `hash_fn` returns for the records in `packets`, sized for `rows` entries.

    There are no false negatives. False positives cost extra work but do not affect results.
    """

    def __init__(
        self,
        packets: DataFrame,
        dtype: np.dtype,
        hash_fn: Callable[[Records], np.ndarray],
        rows: int,
    ):
        n_bits = min(64 << (rows // 8).bit_length(), _MOST_BITS)
        shard_bits = min(n_bits, _BITS_PER_SHARD)

        def pack_bit_indices(records: Records) -> pa.RecordBatch:
            bit_indices = hash_fn(records) & (n_bits - 1)
            return pack(
                [bit_indices & (shard_bits - 1)], _BIT_DTYPE, bit_indices // shard_bits
            )

        def build_bitmaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in group_by_shard(batches):
                first = next(shard)
                bitmap = np.zeros(shard_bits, bool)
                for records in unpack(chain([first], shard), _BIT_DTYPE):
                    bitmap[records["bit"]] = True
                packed = np.packbits(bitmap, bitorder="little").tobytes()
                yield pa.record_batch({"shard": [first["shard"]], "bits": [packed]})

        shuffled = shuffle_packets(
            map_records(packets, dtype, pack_bit_indices, PACKET_SCHEMA),
            n_bits // shard_bits,
        )
        self._bytes = np.zeros(n_bits // 8, np.uint8)
        for row in shuffled.mapInArrow(
            build_bitmaps, "shard long, bits binary"
        ).collect():
            self._bytes.reshape(n_bits // shard_bits, -1)[row.shard] = np.frombuffer(
                row.bits, np.uint8
            )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._bytes[(hashes >> 3) & (len(self._bytes) - 1)]
            >> (hashes.astype(np.uint8) & 7)
        ) & 1 == 1
