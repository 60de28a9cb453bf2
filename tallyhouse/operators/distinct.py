"""Exact distinct counts over multiple grouping sets, with shuffles that do not grow with the number of sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.grouping import (
    Grouping,
    aggregate,
    grouping_columns,
    make_group_indexer,
    map_groups_in_batches,
    expand_groupings,
)

# Up to this many groupings, replicating rows per grouping is cheaper than a round trip through Arrow.
_FEW_GROUPINGS = 8
_BITS_PER_MASK = 63


def distinct_counts(
    df: DataFrame, item: str, groupings: Sequence[Grouping]
) -> DataFrame:
    """Return the `count` of distinct non-null `item`s per group of each grouping, in the `expand_groupings` layout.

    Rows are deduplicated on the item and all grouping columns, then partitioned by item. This bounds
    skew: however many rows an item has, its task receives at most one per group of the finest grouping.
    """
    group_cols = grouping_columns(groupings)
    deduped = df.select(item, *group_cols).distinct()
    if len(groupings) == 1:
        return aggregate(
            expand_groupings(deduped, groupings),
            ["grouping", *group_cols],
            count="count(*)",
        )
    if not _FEW_GROUPINGS < len(groupings) <= _BITS_PER_MASK:
        group_items = expand_groupings(deduped.repartition(item), groupings).distinct()
        return aggregate(group_items, ["grouping", *group_cols], count="count(*)")

    schema = StructType(
        [
            *deduped.select(*group_cols).schema.toNullable(),
            StructField("firsts", LongType()),
        ]
    )
    marked = map_groups_in_batches(
        deduped,
        item,
        partial(_mark_first_occurrences, item=item, groupings=groupings),
        schema,
    )
    count_exprs = ", ".join(
        f"sum(getbit(firsts, {bit}))" for bit in range(len(groupings))
    )
    partial_counts = aggregate(marked, group_cols, counts=f"array({count_exprs})")
    return aggregate(
        expand_groupings(partial_counts, groupings),
        ["grouping", *group_cols],
        count="sum(counts[grouping])",
    )


def _mark_first_occurrences(
    visits: pa.Table, item: str, groupings: Sequence[Grouping]
) -> pa.Table:
    """Set bit `n` of `firsts` on the first occurrence of each item in each group of grouping `n`.

    The flags are additive, so rolling them up from the finest grouping gives each group's distinct count.
    """
    group_ids = make_group_indexer(visits)
    first_flags = np.zeros(len(visits), np.int64)
    for bit, grouping in enumerate(groupings):
        first_flags |= (
            np.diff(np.maximum.accumulate(group_ids((item, *grouping))), prepend=-1)
            << bit
        )
    return visits.drop_columns(item).append_column("firsts", pa.array(first_flags))
