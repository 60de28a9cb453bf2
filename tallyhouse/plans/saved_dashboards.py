"""Build the dashboards of all saved views in one batch, as nested rows ready for JSON export.

Totals for all views come from a single aggregation of sales by day and slice. The same aggregation gives each view
a cutoff date for its recent transactions, so only rows on or after that date need to be ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallyhouse.operators.grouping import aggregate, grouping_columns, expand_groupings
from tallyhouse.operators.ranking import sort_keys, top_n
from tallyhouse.plans import pages, views
from tallyhouse.plans.measures import combine_subtotals, subtotals, totals
from tallyhouse.plans.saved_views import first_choices, join_matching_views
from tallyhouse.schemas import DIMENSION_LISTS, DIMENSIONS
from tallyhouse.sources.published import format_export_value
from tallyhouse.sources.scratch import materialize

_BREAKDOWNS = {
    "kpis": views.kpis,
    "revenue_trend": views.revenue_trend,
    "category_performance": views.chart("category"),
    "regional_performance": views.chart("region"),
}


def build_dashboards(sales: DataFrame, view_configs: DataFrame) -> DataFrame:
    """Return one row per `view_id` with the `kpis` and `filters` structs and the arrays in `pages.DASHBOARD_LISTS`.

    `sales` is scanned several times, so it should be materialized. Views with no matches get zeros and empty arrays.
    """
    view_configs = first_choices(view_configs)
    daily_subtotals = materialize(
        subtotals(sales, *DIMENSIONS, "order_date", "year_month")
    )
    groupings = [*(view.by for view in _BREAKDOWNS.values()), ("order_date",)]
    expanded = expand_groupings(
        join_matching_views(daily_subtotals, view_configs), groupings
    )
    expanded = expanded.unionByName(
        view_configs.selectExpr("view_id", "0 AS grouping"), allowMissingColumns=True
    )
    view_totals = materialize(
        combine_subtotals(expanded, "view_id", "grouping", *grouping_columns(groupings))
    )

    sections = [
        _collect_ordered_list(
            view_totals.filter(f"grouping = {index}").selectExpr(
                "view_id", *view.columns
            ),
            name,
            view.order,
        )
        for index, (name, view) in enumerate(_BREAKDOWNS.items())
    ]
    daily_view_totals = view_totals.filter(f"grouping = {len(_BREAKDOWNS)}")
    sections += [
        _top_products(sales, view_configs, daily_subtotals),
        _transactions(
            sales,
            _narrow_to_recent_days(view_configs, daily_view_totals),
            daily_subtotals,
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "view_id", "left"), sections
    ).select(
        "view_id",
        col("kpis")[0].alias("kpis"),
        *(coalesce(name, array()).alias(name) for name in pages.DASHBOARD_LISTS),
        _filter_options(daily_subtotals).scalar().alias("filters"),
    )


def flatten_documents(documents: DataFrame, key: str) -> DataFrame:
    """Flatten nested documents to one row per `key` and leaf, with its dotted `path`, `kind` and text or numeric value."""

    def make_leaf(
        path: Column,
        kind: Column,
        text: Column | None = None,
        number: Column | None = None,
    ) -> Column:
        values = lit(text).cast("string").alias("text_value"), lit(number).cast(
            "double"
        ).alias("number_value")
        return array(struct(path.alias("path"), kind.alias("kind"), *values))

    def flatten_value(path: Column, value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return concat(
                *(
                    flatten_value(
                        concat_ws(".", path, lit(f.name)), value[f.name], f.dataType
                    )
                    for f in dtype
                )
            )
        if isinstance(dtype, ArrayType):
            leaves = transform(
                value,
                lambda item, i: flatten_value(
                    concat_ws(".", path, i + 1), item, dtype.elementType
                ),
            )
            return when(size(value) > 0, flatten(leaves)).otherwise(
                make_leaf(path, lit("empty_list"))
            )
        kind = "text" if isinstance(dtype, StringType) else "number"
        return make_leaf(
            path, when(value.isNull(), "null").otherwise(kind), **{kind: value}
        )

    fields = [field for field in documents.schema if field.name != key]
    return documents.select(
        key,
        inline(
            concat(
                *(flatten_value(lit(f.name), col(f.name), f.dataType) for f in fields)
            )
        ),
    )


def _top_products(
    sales: DataFrame, view_configs: DataFrame, slices: DataFrame
) -> DataFrame:
    products = totals(
        join_matching_views(sales, view_configs, slices=slices),
        "view_id",
        *views.PRODUCT_COLUMNS,
    )
    ranked = top_n(
        products,
        ["-revenue", *views.PRODUCT_COLUMNS],
        pages.DASHBOARD_PRODUCT_LIMIT,
        by=["view_id"],
    )
    chart_rows = ranked.selectExpr(
        "view_id", "rank", "product_name AS name", *views.CHART_MEASURES
    )
    return _collect_ordered_list(chart_rows, "top_products", ["rank"])


def _transactions(
    sales: DataFrame, view_configs: DataFrame, slices: DataFrame
) -> DataFrame:
    matched = join_matching_views(sales, view_configs, slices=slices).select(
        "view_id", *views.RECENT_COLUMNS
    )
    latest = top_n(
        matched, views.RECENT_SORT_ORDER, views.RECENT_LINES_LIMIT, by=["view_id"]
    )
    return _collect_ordered_list(
        latest.withColumnsRenamed(pages.TRANSACTION_LABELS), "transactions", ["rank"]
    )


def _narrow_to_recent_days(
    view_configs: DataFrame, daily_view_totals: DataFrame
) -> DataFrame:
    """Advance each view's `start_date` to the cutoff for its recent transactions. Views with no matches are dropped."""
    newer_count = expr(
        "sum(transactions) OVER (PARTITION BY view_id ORDER BY order_date DESC) - transactions"
    )
    recent_days = daily_view_totals.withColumn("later", newer_count).filter(
        col("later") < views.RECENT_LINES_LIMIT
    )
    return view_configs.drop("start_date").join(
        aggregate(recent_days, ["view_id"], start_date="min(order_date)"), "view_id"
    )


def _filter_options(daily_subtotals: DataFrame) -> DataFrame:
    date_bounds = (
        expr(f"string({agg_func}(order_date)) AS {agg_func}_date")
        for agg_func in ("min", "max")
    )
    value_lists = (
        sort_array(collect_set(dimension)).alias(name)
        for dimension, name in DIMENSION_LISTS.items()
    )
    return daily_subtotals.agg(struct(*date_bounds, *value_lists))


def _collect_ordered_list(
    records: DataFrame, output_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Collect each view's records into an array sorted by `order_by`, omitting `rank`."""
    output_fields = [
        (field, dtype)
        for field, dtype in records.dtypes
        if field not in ("view_id", "rank")
    ]
    record = struct(
        *(
            format_export_value(col(field), dtype).alias(field)
            for field, dtype in output_fields
        )
    )
    position = row_number().over(
        Window.partitionBy("view_id").orderBy(*sort_keys(order_by or ["view_id"]))
    )
    numbered = records.select(
        "view_id",
        struct(position.alias("place"), record.alias("record")).alias("entry"),
    )
    return aggregate(
        numbered,
        ["view_id"],
        **{output_column: "sort_array(collect_list(entry)).record"},
    )
