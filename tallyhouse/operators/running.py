"""Running totals and lead values over groups of any size, up to an entire table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.ranking import sort_keys
from tallyhouse.session import get_shuffle_partitions, get_max_window_rows
from tallyhouse.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    leads: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals (`sums`) and next-row values (`leads`) per `by` group. `order` must have no ties.

    Both map output column names to SQL expressions; a running sum of 1 gives row numbers. The `by` columns
    must be non-null, and `df` must be stored or checkpointed because it is read more than once.

    A plain window sorts each group in one task, so it is used only if a count confirms that all groups are small.
    """
    leads = leads or {}
    if (
        by
        and aggregate(df, by, size="count(*)")
        .filter(f"size > {get_max_window_rows(df.sparkSession)}")
        .isEmpty()
    ):
        return df.withColumns(
            _window_columns(
                Window.partitionBy(*by).orderBy(*sort_keys(order)), sums, leads
            )
        )
    return _range_partitioned_window(df, order, sums, by, leads)


def _window_columns(
    window: WindowSpec, sums: Mapping[str, str], leads: Mapping[str, str]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{
            name: F.sum(F.expr(expr)).over(cumulative_window)
            for name, expr in sums.items()
        },
        **{name: lead(F.expr(expr)).over(window) for name, expr in leads.items()},
    }


def _range_partitioned_window(
    df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, str],
    by: Sequence[str],
    leads: Mapping[str, str],
) -> DataFrame:
    """Evaluate the window within evenly sized range partitions, then adjust groups that span partitions."""
    sort_cols = sort_keys(order)
    segment_key = ["_range", *by]
    window = Window.partitionBy(*segment_key).orderBy(*sort_cols)
    with_range_id = df.repartitionByRange(*by, *sort_cols).withColumn(
        "_range", spark_partition_id()
    )
    # Hash partitioning by range ID, as a window would, gives some tasks several ranges and leaves others empty.
    partitioned = with_range_id.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    boundary_flags = {
        "_opens": row_number().over(window) == 1,
        "_closes": lead("_range").over(window).isNull(),
    }
    # Range boundaries are sampled, so materialize to give both downstream reads the same partitioning.
    local_results = materialize(
        partitioned.withColumns(boundary_flags | _window_columns(window, sums, leads))
    )

    segment_summaries = (
        local_results.filter("_opens OR _closes")
        .groupBy(*segment_key)
        .agg(
            *(F.expr(f"max({name}) FILTER (WHERE _closes) AS {name}") for name in sums),
            *(
                F.expr(f"max({expr}) FILTER (WHERE _opens) AS {name}")
                for name, expr in leads.items()
            ),
        )
    )
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    adjustments = segment_summaries.select(
        *segment_key,
        coalesce(
            lag("_range").over(group_window), lead("_range").over(group_window)
        ).alias("_neighbour"),
        *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in sums),
        *(lead(name).over(group_window).alias(f"_{name}") for name in leads),
    )
    # Only a range's first and last groups can span ranges, so this broadcasts at most two rows per range.
    split_groups = broadcast(adjustments.filter("_neighbour IS NOT NULL"))
    return local_results.join(split_groups, segment_key, "left").selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in sums),
        *(f"if(_closes, _{name}, {name}) AS {name}" for name in leads),
    )
