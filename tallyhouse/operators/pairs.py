"""Exact co-occurrence counts of frequent item pairs, for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_BITS_PER_MASK = 63


def frequent_pairs(
    lines: DataFrame, min_support: int, block_size: int = 64
) -> DataFrame:
    """Return the pairs `a` < `b` found in at least `min_support` `baskets`, with `baskets_a`, `baskets_b` and `lift`.

    `lines` has `basket` and `item` columns and may contain duplicates. Baskets of up to `block_size` lines are
    expanded directly into pairs, a bounded number per line. Larger baskets are pruned of infrequent items and split
    into blocks, which are paired across tasks. The `min_support - 1` largest baskets (`giants`) are never expanded:
    a frequent pair must also occur in another basket, so its count is then increased by the number of
    giant baskets that contain both items.
    """
    # Basket sizes are counted by hash. A collision only overestimates the sizes.
    lines = lines.withColumn("hash", xxhash64("basket"))
    large_sizes = materialize(
        aggregate(lines, ["hash"], size="count(*)").filter(col("size") > block_size)
    )
    if large_sizes.isEmpty():
        num_small, occurrences, pairs = _expand_small_baskets(lines)
        items = _frequent_items(occurrences, min_support).withColumn("giants", lit(0))
        return _count_pairs(pairs, items, num_small, min_support, giants=0)

    with_size = lookup_join(lines, large_sizes, ["hash"], "left")
    giants = min(min_support - 1, _BITS_PER_MASK)
    num_small, occurrences, pairs = _expand_small_baskets(
        with_size.filter("size IS NULL")
    )
    large_lines = materialize(
        with_size.filter("size IS NOT NULL").select("basket", "item").distinct()
    )
    items = _frequent_items(occurrences.union(large_lines.select("item")), min_support)
    giant_masks, large_pairs = _expand_large_baskets(
        lookup_join(large_lines, items.select("item"), ["item"]), giants, block_size
    )
    items = materialize(items.join(giant_masks, "item", "left").fillna({"giants": 0}))
    return _count_pairs(
        pairs.union(large_pairs),
        items,
        num_small + large_lines.select("basket").distinct().count(),
        min_support,
        giants,
    )


def _frequent_items(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Return the items in at least `min_support` baskets, since a pair cannot be more frequent than its items."""
    return materialize(
        aggregate(occurrences, ["item"], baskets="count(*)").filter(
            col("baskets") >= min_support
        )
    )


def _expand_small_baskets(lines: DataFrame) -> tuple[int, DataFrame, DataFrame]:
    """Return the basket count, one row per item in each basket, and one row per pair in each basket."""
    baskets = materialize(
        aggregate(lines, ["hash", "basket"], items="collect_set(item)").select("items")
    )
    exploded = baskets.filter("size(items) > 1").selectExpr(
        "items", "explode(items) AS a"
    )
    pairs = exploded.selectExpr("a", "explode(items) AS b").filter("a < b")
    return baskets.count(), baskets.selectExpr("explode(items) AS item"), pairs


def _expand_large_baskets(
    lines: DataFrame, giants: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `item`'s membership bitmask for the `giants` largest baskets, and the pairs of all other baskets.

    Baskets are split into blocks, so no row has to hold an entire basket.
    """
    lines = materialize(lines)
    baskets = materialize(
        aggregate(lines, ["basket"], blocks=f"ceil(count(*) / {block_size})")
    )
    largest = [
        row.basket for row in baskets.orderBy(desc("blocks"), "basket").take(giants)
    ]
    giant_mask = lit(0).cast("long")
    for bit, basket in enumerate(largest):
        giant_mask = when(col("basket") == basket, 1 << bit).otherwise(giant_mask)
    flagged = lines.withColumn("giant", giant_mask)

    with_blocks = lookup_join(flagged.filter("giant = 0"), baskets, ["basket"])
    with_blocks = with_blocks.selectExpr("*", "pmod(xxhash64(item), blocks) AS block")
    blocks = aggregate(
        with_blocks, ["basket", "blocks", "block"], items="collect_list(item)"
    )
    pairs = _join_block_pairs(
        blocks.repartition(
            get_shuffle_partitions(lines.sparkSession), "basket", "block"
        )
    )
    return (
        aggregate(flagged.filter("giant > 0"), ["item"], giants="bit_or(giant)"),
        pairs,
    )


def _join_block_pairs(blocks: DataFrame) -> DataFrame:
    """Self-join a basket's blocks into item pairs. Each block pair has its own join key, to distribute the work."""
    join_keys = ["basket", "block", "other"]
    left = blocks.selectExpr(
        "basket", "block", "explode(sequence(block, blocks - 1)) AS other", "items"
    )
    right = blocks.selectExpr(
        "basket",
        "explode(sequence(0, block)) AS block",
        "block AS other",
        "items AS partners",
    )
    return (
        left.repartition(get_shuffle_partitions(blocks.sparkSession), *join_keys)
        .join(right.hint("merge"), join_keys)
        .selectExpr("explode(items) AS item", "partners", "block < other AS apart")
        .selectExpr("item", "explode(partners) AS partner", "apart")
        .filter("apart OR item < partner")
        .selectExpr("least(item, partner) AS a", "greatest(item, partner) AS b")
    )


def _count_pairs(
    pairs: DataFrame,
    items: DataFrame,
    total_baskets: int,
    min_support: int,
    giants: int,
) -> DataFrame:
    candidates = aggregate(pairs, ["a", "b"], listed="count(*)").filter(
        col("listed") >= min_support - giants
    )
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates, items.toDF(side, f"baskets_{side}", f"giants_{side}"), [side]
        )
    counts = candidates.selectExpr(
        "a",
        "b",
        "listed + bit_count(giants_a & giants_b) AS baskets",
        "baskets_a",
        "baskets_b",
    )
    lift = f"double(baskets) * {total_baskets} / (double(baskets_a) * baskets_b)"
    return counts.filter(col("baskets") >= min_support).selectExpr(
        "*", f"{lift} AS lift"
    )
