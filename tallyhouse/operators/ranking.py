"""Top-N row selection, globally or per key, without sorting an entire group in one task.

A sort order is a list of column names; a leading minus means descending. Ascending puts nulls first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.grouping import hash_prefixed_key
from tallyhouse.operators.sizes import frequent_keys
from tallyhouse.session import get_max_window_rows


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert a sort order to Spark sort expressions."""
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in order]


def top_n(
    df: DataFrame, order: Sequence[str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows, globally or per `by` group, with a 1-based `rank`.

    Each task keeps only its local top rows before the shuffle. Per key, Spark applies this for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    sort_cols = sort_keys(order)
    candidates = df if by else df.orderBy(*sort_cols).limit(limit)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
    return candidates.withColumn("rank", rank).filter(col("rank") <= limit)


def min_row_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the minimum row per key, comparing the other columns from left to right, nulls first."""
    return _select_row_per_key(df, key, F.min, aggregates)


def max_row_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the maximum row per key, comparing the other columns from left to right."""
    return _select_row_per_key(df, key, F.max, aggregates)


def flag_min_row_per_key(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Return all rows, with `flag` true only on the one row per key that `min_row_per_key` selects.

    Every row is retained, so aggregation cannot reduce skew. Instead, the rows of a hot key are first ranked
    within their input partition, and only the per-partition minimums are compared in a single task.
    """
    value_cols = [col(name) for name in df.columns if name != key]

    def is_first(*extra_keys: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*hash_prefixed_key(key), *extra_keys).orderBy(
                    *value_cols
                )
            )
            == 1
        )

    hot_hashes = [
        row.hash
        for row in frequent_keys(df, [key])
        .filter(f"count > {get_max_window_rows(df.sparkSession)}")
        .collect()
    ]
    if not hot_hashes:
        return df.withColumn(flag, is_first())
    is_hot = xxhash64(key).isin(hot_hashes)
    hot_rows = df.filter(is_hot).withColumn("_partition", spark_partition_id())
    regrouped = hot_rows.withColumn(
        "_partition", when(~is_first("_partition"), col("_partition"))
    )
    flagged = regrouped.withColumn(
        flag, col("_partition").isNull() & is_first("_partition")
    ).drop("_partition")
    return df.filter(~is_hot).withColumn(flag, is_first()).unionByName(flagged)


def _select_row_per_key(
    df: DataFrame, key: str, agg_fn: Callable, aggregates: Sequence[Column]
) -> DataFrame:
    # Unlike a window, an aggregation reduces each key to one row per task before the shuffle.
    fields = ", ".join(name for name in df.columns if name != key)
    selected = df.groupBy(*hash_prefixed_key(key)).agg(
        agg_fn(expr(f"struct({fields})")).alias("_row"), *aggregates
    )
    return selected.select(key, "_row.*", *selected.columns[3:])
