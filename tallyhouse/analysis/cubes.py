"""Multi-level aggregations: cubes, rollups and grouping sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from tallyhouse.curation.cleaning import clean_text
from tallyhouse.functions.dates import year_month
from tallyhouse.functions.money import total
from tallyhouse.functions.ratios import percent
from tallyhouse.operators.grouping import aggregate, cube_groupings
from tallyhouse.plans.measures import (
    MEASURE_INPUT_COLUMNS,
    RETURN_RATE,
    totals_by_groupings,
)
from tallyhouse.schemas import DIMENSIONS

_GEO_LEVELS = ("region", "state", "city")
# (dimension, measure) for each contribution chart. Only the first needs a distinct customer count.
_CHARTS = {
    "segment_customers": ("customer_segment", "customers"),
    "category_revenue": ("category", "revenue"),
    "region_revenue": ("region", "revenue"),
    "status_transactions": ("order_status", "transactions"),
}

# Columns required from the cleaned sales. The reports scan them twice: for sums and for distinct customer counts.
CUBE_INPUT_COLUMNS = ("year_month", *DIMENSIONS, "customer_id", *MEASURE_INPUT_COLUMNS)
GEOGRAPHY_INPUT_COLUMNS = (*_GEO_LEVELS, "customer_id", *MEASURE_INPUT_COLUMNS)


def build_filter_cube(sales_df: DataFrame) -> DataFrame:
    """Compute exact KPIs for every combination of month and the four filter dimensions. Null means all values."""
    dimensions = ("year_month", *DIMENSIONS)
    cube_df = totals_by_groupings(sales_df, cube_groupings(dimensions)).filter(
        "transactions > 0"
    )
    kpi_exprs = (
        "revenue",
        "profit",
        "units_sold",
        "orders",
        "customers",
        f"{RETURN_RATE} AS return_rate",
    )
    return cube_df.selectExpr(*dimensions, *kpi_exprs)


def build_geography_rollup(sales_df: DataFrame) -> DataFrame:
    """Roll up sales to city, state, region and grand total, with each row's share of its parent's revenue."""
    grouping_sets = [_GEO_LEVELS[:depth] for depth in range(len(_GEO_LEVELS) + 1)]
    rollup_df = totals_by_groupings(sales_df, grouping_sets).filter("transactions > 0")
    rollup_df = rollup_df.selectExpr(
        "*",
        "if(grouping > 1, region, NULL) AS parent_region",
        "if(grouping > 2, state, NULL) AS parent_state",
    )
    parent_window = "OVER (PARTITION BY grouping, parent_region, parent_state)"
    parent_revenue = f"if(grouping > 0, {total('revenue', parent_window)}, NULL)"
    return rollup_df.select(
        lit(["total", *_GEO_LEVELS])[col("grouping")].alias("level"),
        *_GEO_LEVELS,
        "revenue",
        "profit",
        "orders",
        "customers",
        expr(percent("revenue", parent_revenue)).alias("share_of_parent"),
    )


def compute_contributions(sales_df: DataFrame) -> DataFrame:
    """Compute amounts and shares for the four contribution charts. Customers are counted in each of their segments."""
    dimensions, measures = zip(*_CHARTS.values(), strict=True)
    grouping_sets = [(name,) for name in dimensions]
    contributions_df = totals_by_groupings(
        sales_df, grouping_sets[:1], grouping_sets[1:]
    ).select(
        lit(list(_CHARTS))[col("grouping")].alias("chart"),
        coalesce(*dimensions).alias("name"),
        array(*measures)[col("grouping")].alias("amount"),
    )
    return contributions_df.withColumn(
        "share", expr(percent("amount", total("amount", "OVER (PARTITION BY chart)")))
    )


def compare_sales_and_ledger(sales_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Aggregate cleaned sales and the priced ledger, separately and combined, by month, region and category."""
    ledger_entries_df = ledger_df.select(
        year_month(col("order_date")).alias("year_month"),
        *(clean_text(name, col(name)).alias(name) for name in ("region", "category")),
        "revenue",
        "profit",
    )
    line_items_df = sales_df.select(
        *ledger_entries_df.columns, lit(True).alias("is_sale")
    )
    return aggregate(
        line_items_df.union(ledger_entries_df.withColumn("is_sale", lit(False))),
        ["year_month", "region", "category"],
        sales_rows="count_if(is_sale)",
        ledger_rows="count_if(NOT is_sale)",
        sales_revenue=total("revenue", "FILTER (WHERE is_sale)"),
        ledger_revenue=total("revenue", "FILTER (WHERE NOT is_sale)"),
        total_revenue=total("revenue"),
        total_profit=total("profit"),
    ).fillna(0)
