"""Approximate distinct counts over many date ranges, using Spark's HyperLogLog sketches.

Days are grouped into blocks whose sizes are powers of two. At the level where a range's endpoints fall into
sibling blocks, the range splits into a suffix of one block and a prefix of the next. These half-ranges are shared
between ranges and computed with a cumulative union outward from each block boundary. Each range then costs
one union of two sketches, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, xxhash64

from tallyhouse.operators.grouping import aggregate, cube_groupings
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# 8,192 registers give a standard error of 1.15%.
REGISTER_BITS = 13

_BLOCK_KEY = ("slice", "level", "block")


def approx_distinct_in_ranges(
    events: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return an `estimate` of the distinct item count for each distinct range that contains events.

    Events have an `item`, an integer `day` and non-null strings in the `by` columns. A range spans
    `first_day` to `last_day` and specifies a slice: a value, or null as a wildcard, for each `by` column.
    Ranges are matched to their half-ranges with a join, so a frequently queried slice is spread across tasks.
    """
    daily_sketches = materialize(
        aggregate(events, [*by, "day"], sketch=f"hll_sketch_agg(item, {REGISTER_BITS})")
    )
    start, end = daily_sketches.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    range_key = [*by, "first_day", "last_day"]
    bound_exprs = (
        f"greatest(first_day, {start}) - {start} AS first",
        f"least(last_day, {end}) - {start} AS last",
    )
    clipped_ranges = (
        ranges.select(*range_key)
        .distinct()
        .select("*", _slice_hash(by, by), *map(expr, bound_exprs))
    )
    endpoints = clipped_ranges.filter("first <= last").selectExpr(
        "*",
        "length(bin(first ^ last)) - 1 AS level",
        "explode(array(first, last)) AS day",
    )
    half_ranges = materialize(
        _assign_blocks(endpoints).select(*range_key, *_BLOCK_KEY, "reach")
    )

    slice_col = explode(
        array(*(_slice_hash(by, grouping) for grouping in cube_groupings(by)))
    ).alias("slice")
    slice_sketches = daily_sketches.select(
        slice_col, (col("day") - start).alias("day"), "sketch"
    )
    sketches = materialize(
        _half_range_sketches(
            slice_sketches, half_ranges, levels=max((end - start).bit_length(), 1)
        )
    )
    joined = lookup_join(half_ranges, sketches, [*_BLOCK_KEY, "reach"])
    return aggregate(
        joined, range_key, estimate="hll_sketch_estimate(hll_union_agg(sketch))"
    )


def _slice_hash(by: Sequence[str], grouping: Sequence[str]) -> Column:
    """Hash the `by` columns into a slice key, treating columns outside `grouping` as null."""
    values = [
        col(name) if name in grouping else lit(None).cast("string") for name in by
    ]
    return xxhash64(
        *(part for value in values for part in (value.isNull(), value))
    ).alias("slice")


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Add the `block` of each `day` at its `level`, and `reach`, its offset from the sibling block boundary."""
    mask = "(shiftleft(1L, level) - 1)"
    offset_expr = (
        f"if(getbit(day, level) = 1, day & {mask}, {mask} - (day & {mask})) AS reach"
    )
    return df.selectExpr("*", "shiftright(bigint(day), level) AS block", offset_expr)


def _half_range_sketches(
    slice_sketches: DataFrame, half_ranges: DataFrame, levels: int
) -> DataFrame:
    """Compute a `sketch` per non-empty half-range. The date span bounds each block's array and window size."""
    blocks = materialize(
        aggregate(half_ranges, _BLOCK_KEY, reaches="sort_array(collect_set(reach))")
    )
    requested_sketches = lookup_join(
        slice_sketches, materialize(blocks.select("slice").distinct()), ["slice"]
    )
    daily_sketches = aggregate(
        requested_sketches, ["slice", "day"], sketch="hll_union_agg(sketch)"
    )
    per_level = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {levels - 1})) AS level"
    )
    with_blocks = lookup_join(_assign_blocks(per_level), blocks, _BLOCK_KEY)
    # Assign each day to the shortest half-range containing it. The cumulative union propagates it to longer ones.
    in_range = with_blocks.filter("reach <= element_at(reaches, -1)")
    assigned = in_range.selectExpr(
        *_BLOCK_KEY, "filter(reaches, other -> other >= reach)[0] AS reach", "sketch"
    )
    placeholders = blocks.selectExpr(
        *_BLOCK_KEY, "explode(reaches) AS reach", "binary(NULL) AS sketch"
    )
    segments = aggregate(
        assigned.union(placeholders), [*_BLOCK_KEY, "reach"], sketch=_union_sketches()
    )
    over_clause = f"OVER (PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY reach)"
    return segments.withColumn("sketch", expr(_union_sketches(over_clause))).filter(
        "sketch IS NOT NULL"
    )


def _union_sketches(over_clause: str = "") -> str:
    """Build SQL to union sketches. With no input it yields null instead of Spark's empty, default-size sketch."""
    return f"if(count(sketch) {over_clause} > 0, hll_union_agg(sketch) {over_clause}, NULL)"
