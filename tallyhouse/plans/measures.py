"""Shared measure definitions for any grouping of cleaned sales.

Results include every measure; callers select what they need and Spark prunes the rest.
Returned and cancelled line items are included in all measures.

Orders are distinct transaction IDs. Cleaning sets `id_may_repeat` for the few IDs that can appear on
multiple line items. All other rows are counted directly, so IDs rarely need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.ratios import percent, ratio, rounded_percent, rounded_ratio
from tallyhouse.operators.distinct import distinct_counts
from tallyhouse.operators.grouping import (
    Grouping,
    aggregate,
    grouping_columns,
    expand_groupings,
    union_by_name,
)

# Ratio measures, as SQL expressions over a row of totals.
MARGIN = percent("profit", "revenue")
ROUNDED_MARGIN = rounded_percent("profit", "revenue")
MEAN_LINE_MARGIN = rounded_ratio("line_margins", "transactions")
REVENUE_PER_ORDER = rounded_ratio("revenue", "orders")
REVENUE_PER_LINE = ratio("revenue", "transactions")
RETURN_RATE = percent("returned", "transactions")

_COUNT_AGGREGATES = {
    "transactions": "count(*)",
    "single_line_orders": "count_if(NOT id_may_repeat)",
    "returned": "count_if(order_status = 'Returned')",
    "units_sold": "coalesce(sum(quantity), 0)",
}
# Maps each summed measure to its source column.
_AMOUNT_COLUMNS = {
    "revenue": "revenue",
    "cost": "cost",
    "profit": "profit",
    "line_margins": "profit_margin",
}
_LINE_AGGREGATES = _COUNT_AGGREGATES | {
    name: f"coalesce({total(column)}, 0D)" for name, column in _AMOUNT_COLUMNS.items()
}
_SUBTOTAL_AGGREGATES = {
    **{name: f"coalesce(sum({name}), 0)" for name in (*_COUNT_AGGREGATES, "customers")},
    **{name: f"coalesce({total(name)}, 0D)" for name in _AMOUNT_COLUMNS},
}
_POSSIBLE_DUPLICATE_ID = "if(id_may_repeat, transaction_id, NULL)"

# Cleaned sales columns required to compute the measures.
MEASURE_INPUT_COLUMNS = (
    "transaction_id",
    "id_may_repeat",
    "order_status",
    "quantity",
    *_AMOUNT_COLUMNS.values(),
)


def totals(sales: DataFrame, *by: str, **further: str) -> DataFrame:
    """Compute the measures and any `further` SQL aggregates per `by` group, or as one row if `by` is empty."""
    return aggregate(
        sales, by, **_LINE_AGGREGATES, orders=count_orders_where("true"), **further
    )


def count_orders_where(condition: str) -> str:
    """Build a SQL aggregate that counts distinct orders among the rows matching `condition`."""
    single_line_count = f"count_if(({condition}) AND NOT id_may_repeat)"
    return f"{single_line_count} + count(DISTINCT if({condition}, {_POSSIBLE_DUPLICATE_ID}, NULL))"


def subtotals(sales: DataFrame, *by: str) -> DataFrame:
    """Compute partial aggregates per `by` group, which `combine_subtotals` can roll up to any coarser grouping."""
    line_items = sales.selectExpr("*", f"{_POSSIBLE_DUPLICATE_ID} AS repeatable_id")
    return aggregate(line_items, [*by, "repeatable_id"], **_LINE_AGGREGATES)


def combine_subtotals(partials: DataFrame, *by: str) -> DataFrame:
    """Merge partial aggregates into measures per `by` group. A row with null sums contributes only its group key."""
    return _sum_subtotals(
        partials, by, repeatable_orders="count(DISTINCT repeatable_id)"
    )


def totals_with_customers(sales: DataFrame, *by: str) -> DataFrame:
    """Compute the measures and the number of distinct `customers` per `by` group.

    Spark would triple every row for two distinct counts. Instead, rows are pre-aggregated per customer, and only
    those whose transaction ID may repeat are emitted again, keyed by that ID. Both sets of groups are then counted.
    """
    exploded = sales.selectExpr(
        "*",
        "explode(if(id_may_repeat, array(NULL, transaction_id), array(NULL))) AS repeatable_id",
    )

    def nullify_on_order_rows(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(f"if(repeatable_id IS NULL, {name}, NULL)")
                for name in columns
            }
        )

    keys = [*by, "customer_id", "repeatable_id"]
    partials = aggregate(
        nullify_on_order_rows(exploded, "customer_id"),
        keys,
        **_LINE_AGGREGATES,
        customers="1",
    )
    return _sum_subtotals(
        nullify_on_order_rows(partials, *_SUBTOTAL_AGGREGATES),
        by,
        repeatable_orders="count(repeatable_id)",
    )


def totals_by_groupings(
    sales: DataFrame,
    with_customers: Sequence[Grouping] = (),
    without_customers: Sequence[Grouping] = (),
) -> DataFrame:
    """Compute the measures for multiple grouping sets. `grouping` is each set's index in the concatenated lists.

    Columns outside a row's grouping set are null. Sales are pre-aggregated at the finest grain before being
    expanded. The empty grouping set (grand total) produces a row even when there are no sales.
    """
    groupings = [*with_customers, *without_customers]
    group_cols = grouping_columns(groupings)
    partials = [expand_groupings(subtotals(sales, *group_cols), groupings)]
    if () in groupings:
        partials.append(
            sales.sparkSession.sql(f"SELECT {groupings.index(())} AS grouping")
        )
    if with_customers:
        partials.append(
            distinct_counts(sales, "customer_id", with_customers).withColumnRenamed(
                "count", "customers"
            )
        )
    return combine_subtotals(union_by_name(partials), "grouping", *group_cols)


def _sum_subtotals(
    partials: DataFrame, by: Sequence[str], repeatable_orders: str
) -> DataFrame:
    available_cols = partials.columns
    sums = {
        name: expr
        for name, expr in _SUBTOTAL_AGGREGATES.items()
        if name in available_cols
    }
    return aggregate(
        partials,
        by,
        **sums,
        orders=f"{sums['single_line_orders']} + {repeatable_orders}",
    )
