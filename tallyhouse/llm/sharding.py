"""Shuffle documents uniformly into shards whose sizes differ by at most one row.

The algorithm follows Gustedt, "Efficient sampling of random permutations" (2008):

1. Sample how many rows each source partition sends to each target, from the hypergeometric distribution that
   these counts would follow under a uniform permutation of all rows.
2. Permute each source locally and assign its rows to targets according to those counts.
3. Exchange the rows, and permute each target locally.

A target is a block of consecutive slots in a shard, so no task holds a whole shard. The communication matrix is
sampled in three distributed stages, so it is never held in one place either. Sources are defined by a row hash
and every sample has its own seed: the result depends only on the rows, the seed and the sizes, and task retries
are deterministic. Hot keys (large groups of rows with the same id and text) are first salted with a row number
to spread them across the sources.

Every row gets a slot, even if its id or text is null or duplicated. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tallyhouse.llm.frames import stored, pack_row_struct
from tallyhouse.llm.hypergeometric import sample_contingency_table
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.running import with_running_totals
from tallyhouse.session import get_shuffle_partitions

BLOCK_BYTES = 16 * 2**20

_BYTES_PER_ROW = 100
# Duplicate rows form a hot key if their total size exceeds this fraction of a block.
_HOT_KEY_FRACTION = 1 / 8


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Shuffle the documents, adding a zero-based `shard` and a zero-based `slot` within that shard.

    Existing columns with these names are replaced. `block_bytes` is roughly how much data a task holds at a time.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    rows, sizes = hash_rows(docs, _HOT_KEY_FRACTION * block_bytes)
    total_rows, total_bytes = sizes.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    blocks_per_shard = max(math.ceil(total_bytes / shards / block_bytes), 1)
    n_blocks = shards * blocks_per_shard
    n_slots = math.ceil(total_rows / shards / blocks_per_shard)

    source = pmod("hash", lit(n_blocks)).alias("source")
    shard = f"block div {blocks_per_shard}"
    first_slot = f"block % {blocks_per_shard} * {n_slots}L"
    shard_size = f"{total_rows // shards} + int({shard} < {total_rows % shards})"
    targets = docs.sparkSession.range(n_blocks).toDF("block")
    targets = targets.selectExpr(
        "block",
        f"{shard} AS shard",
        f"least({shard_size} - {first_slot}, {n_slots}) AS count",
    )
    matrix = _communication_matrix(
        sizes.groupBy(source).count(),
        targets.filter("count > 0"),
        math.isqrt(n_blocks),
        seed,
    )

    assigned = _assign_blocks(
        rows.select(source, _content_sort_key(), "row"), matrix, seed
    )
    slot = (
        expr(first_slot)
        + row_number().over(Window.partitionBy("block").orderBy("ticket"))
        - 1
    )
    output_row = (
        col("row")
        .withField("shard", expr(f"int({shard})"))
        .withField("slot", col("slot"))
    )
    repartitioned = assigned.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "block"
    )
    return (
        repartitioned.withColumn("slot", slot)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the shuffled documents to a new directory as Parquet, partitioned by shard."""
    sorted_docs = shuffle_into_shards(docs, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def hash_rows(docs: DataFrame, crowd_bytes: float) -> tuple[DataFrame, DataFrame]:
    """Return each document's `hash`, `bytes` and `row`, plus a table of `hash` and `bytes` that is cheap to reread.

    Rows with the same id and text share a hash, unless their total size exceeds `crowd_bytes`, in which case
    their hashes are salted.
    """
    row_bytes = expr(f"coalesce(octet_length(text), 0) + {_BYTES_PER_ROW}L AS bytes")
    rows = docs.select(
        xxhash64("doc_id", "text").alias("hash"), row_bytes, pack_row_struct()
    )
    sizes = stored(rows.drop("row"), "row-sizes")
    flagged_keys = aggregate(
        sizes, ["hash"], crowded=f"count(*) > 1 AND sum(bytes) > {crowd_bytes}"
    )
    hot_keys = stored(flagged_keys.filter("crowded").select("hash"), "crowds")
    if hot_keys.isEmpty():
        return rows, sizes

    hot_keys = broadcast_if_small(hot_keys)
    hot_rows = rows.join(hot_keys, "hash", "semi").select(
        "*", _content_sort_key(), monotonically_increasing_id().alias("copy")
    )
    numbered = with_running_totals(
        stored(hot_rows, "crowd-members"), ["content", "copy"], {"number": "1"}
    )
    salted = numbered.select(xxhash64("hash", "number").alias("hash"), "bytes", "row")
    return rows.join(hot_keys, "hash", "anti").union(salted), sizes.join(
        hot_keys, "hash", "anti"
    ).union(salted.drop("row"))


def _content_sort_key() -> Column:
    """Return a sort key that uses the other columns to break ties between rows with the same id and text."""
    return xxhash64("hash", col("row").dropFields("text").cast("string")).alias(
        "content"
    )


def _communication_matrix(
    sources: DataFrame, targets: DataFrame, n_groups: int, seed: int
) -> DataFrame:
    """Sample the row `count` from each `source` to each `block`, by refining a matrix of source groups and shards."""
    grouped = stored(
        sources.selectExpr(f"source % {n_groups} AS group", "source", "count"),
        "sources",
    )
    group_sums = grouped.groupBy("group").sum("count").select(lit(0), "*")
    shard_sums = targets.groupBy("shard").sum("count").select(lit(0), "*")
    coarse = _refine_matrix(group_sums, shard_sums, [seed, 1]).toDF(
        "group", "shard", "count"
    )
    by_block = _refine_matrix(
        coarse.select("shard", "group", "count"),
        targets.select("shard", "block", "count"),
        [seed, 2],
    )
    return _refine_matrix(grouped, by_block, [seed, 3]).toDF("source", "block", "count")


def _refine_matrix(
    senders: DataFrame, receivers: DataFrame, seed: list[int]
) -> DataFrame:
    """Sample a contingency table per part from (part, id, count) margins. Return (sender, receiver, count) rows."""

    def sample_cells(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        margins = pa.Table.from_batches(batches).sort_by("id")
        row_margins, col_margins = (
            margins.filter(pc.field("sends") == is_sender)
            for is_sender in (True, False)
        )
        rng = np.random.default_rng([*seed, key[0].as_py()])
        ids = col_margins["id"].to_numpy()
        sampled = sample_contingency_table(
            row_margins["count"].to_numpy(), col_margins["count"].to_numpy(), rng
        )
        for sender, (columns, counts) in zip(
            row_margins["id"].to_numpy(), sampled, strict=True
        ):
            yield pa.record_batch(
                {
                    "sender": np.full(len(counts), sender),
                    "receiver": ids[columns],
                    "count": counts,
                }
            )

    def tag_margins(margins: DataFrame, is_sender: bool) -> DataFrame:
        return margins.toDF("part", "id", "count").withColumn("sends", lit(is_sender))

    tagged = tag_margins(senders, True).union(tag_margins(receivers, False))
    return tagged.groupBy("part").applyInArrow(
        sample_cells, "sender long, receiver long, count long"
    )


def _assign_blocks(rows: DataFrame, matrix: DataFrame, seed: int) -> DataFrame:
    """Assign each `row` a `block` according to its source's counts, and a random sort key (`ticket`) within it."""

    def assign_rows(key, table, counts):
        rng = np.random.default_rng([seed, 4, key[0].as_py()])
        counts = counts.sort_by("block")
        blocks = rng.permutation(
            np.repeat(counts["block"].to_numpy(), counts["count"].to_numpy())
        )
        if len(blocks) != len(table):
            raise ValueError("The documents changed while they were shuffled")
        rank = np.argsort(np.argsort(table["content"].to_numpy()))
        sort_keys = rng.integers(2**63, size=len(table))
        return pa.table(
            {
                "row": table["row"],
                "block": blocks[rank].astype(np.int32),
                "ticket": sort_keys[rank],
            }
        )

    schema = rows.select("row").schema.add("block", "integer").add("ticket", "long")
    return (
        rows.groupBy("source")
        .cogroup(matrix.groupBy("source"))
        .applyInArrow(assign_rows, schema)
    )
