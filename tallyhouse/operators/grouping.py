"""Helpers for grouping and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

Grouping = tuple[str, ...]


def aggregate(rows: DataFrame, by: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by `by` and compute each named SQL aggregate."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in columns.items())
    )


def hash_prefixed_key(key: str) -> list[Column]:
    """Prefix `key` with its hash. Groups are unchanged but sort faster, as ids often share a prefix and hashes do not."""
    return [xxhash64(key), col(key)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cube_groupings(columns: Sequence[str]) -> list[Grouping]:
    """Return all grouping sets of a cube over `columns`, from the empty set to the full set."""
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def grouping_columns(groupings: Sequence[Grouping]) -> list[str]:
    """Return the distinct columns used by any of the groupings."""
    return list(dict.fromkeys(name for grouping in groupings for name in grouping))


def expand_groupings(rows: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Replicate each row per grouping, adding its index as `grouping` and nulling columns only other groupings use."""

    def null_unless_grouped(name: str) -> Column:
        indexes = ", ".join(
            str(index) for index, grouping in enumerate(groupings) if name in grouping
        )
        return F.expr(f"if(grouping IN ({indexes}), {name}, NULL)")

    expanded = rows.selectExpr(
        "*", f"explode(sequence(0, {len(groupings) - 1})) AS grouping"
    )
    return expanded.withColumns(
        {name: null_unless_grouped(name) for name in grouping_columns(groupings)}
    )


def map_groups_in_batches(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    *order_by: str,
) -> DataFrame:
    """Apply `func` to Arrow tables that each hold many complete, contiguous groups of a non-null `key`.

    Unlike `applyInArrow`, this avoids the overhead of one call per group. A group must fit in memory,
    so callers first aggregate each one down to a bounded number of rows.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = batch[key].index(batch[key][-1]).as_py()
            if last_group_start:
                yield from func(
                    pa.Table.from_batches([*pending, batch[:last_group_start]])
                ).to_batches()
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.Table.from_batches(pending)).to_batches()

    return (
        rows.repartition(key)
        .sortWithinPartitions(*hash_prefixed_key(key), *order_by)
        .mapInArrow(map_partition, schema)
    )


def make_group_indexer(table: pa.Table) -> Callable[[Grouping], np.ndarray]:
    """Return a function that gives each row's zero-based group id for a grouping, in order of first appearance."""

    @cache
    def group_ids(columns: Grouping) -> np.ndarray:
        if not columns:
            return np.zeros(len(table), np.int64)
        if len(columns) == 1:
            values = table[columns[0]].combine_chunks()
        else:
            values = pa.array(
                group_ids(columns[:-1]) * len(table) + group_ids(columns[-1:])
            )
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    return group_ids
