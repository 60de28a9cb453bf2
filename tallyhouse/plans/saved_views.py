"""Refresh all saved dashboard views in a single pass over the sales.

A saved view has a date range and a list of selected values for each dimension. Views are first
matched against the distinct combinations of dimension values in the data, so sales rows can be
joined to their views with a single equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    lower,
    size,
    transform,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.text import search_term
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans import views
from tallyhouse.plans.filters import ANY_VALUE
from tallyhouse.plans.measures import combine_subtotals, subtotals
from tallyhouse.schemas import DIMENSION_LISTS, DIMENSIONS
from tallyhouse.sources.scratch import materialize

RANKING_INPUT_COLUMNS = (
    "order_date",
    *DIMENSIONS,
    "product_id",
    "product_name",
    "revenue",
    "profit",
    "quantity",
)


def first_choices(view_configs: DataFrame) -> DataFrame:
    """Truncate each filter list to its first value, matching how the dashboard applies saved views."""
    return view_configs.withColumns(
        {name: F.slice(name, 1, 1) for name in DIMENSION_LISTS.values()}
    )


def view_totals(sales: DataFrame, view_configs: DataFrame) -> DataFrame:
    """Compute the standard measures per `view_id` over rows that match a value in each of the view's filter lists.

    Null and empty values are ignored, and a list with no other values matches every row. Views with
    no matching sales still appear in the result.
    """
    matched = join_matching_views(
        materialize(subtotals(sales, *DIMENSIONS, "order_date")), view_configs
    )
    return combine_subtotals(
        matched.unionByName(view_configs.select("view_id"), allowMissingColumns=True),
        "view_id",
    )


def view_top_products(sales: DataFrame, view_configs: DataFrame) -> DataFrame:
    """Rank products per view using its `sort_by` and `row_limit`. Views with an out-of-range limit are skipped."""
    valid_views = view_configs.fillna(
        {"row_limit": views.DEFAULT_RANKING_LIMIT}
    ).filter(col("row_limit").between(1, views.MAX_RANKING_LIMIT))
    products = aggregate(
        join_matching_views(
            sales.select(*RANKING_INPUT_COLUMNS), valid_views, "sort_by", "row_limit"
        ),
        ["view_id", "sort_by", "row_limit", *views.PRODUCT_COLUMNS],
        revenue=total("revenue"),
        profit=total("profit"),
        units_sold="sum(quantity)",
    )
    score = expr(
        "CASE sort_by WHEN 'profit' THEN profit WHEN 'units_sold' THEN units_sold ELSE revenue END"
    )
    order_by = ["-score", *views.PRODUCT_COLUMNS]
    return (
        top_n(
            products.withColumn("score", score),
            order_by,
            views.MAX_RANKING_LIMIT,
            by=["view_id"],
        )
        .filter("rank <= row_limit")
        .select(
            "view_id",
            "rank",
            "product_id",
            "product_name",
            "category",
            *views.PRODUCT_MEASURES,
        )
    )


def join_matching_views(
    df: DataFrame,
    view_configs: DataFrame,
    *view_columns: str,
    slices: DataFrame | None = None,
) -> DataFrame:
    """Join each row of `df` to every view it matches, adding `view_id` and `view_columns`.

    `slices` is an optional smaller DataFrame with the same combinations of dimension values as `df`.
    """
    view_filters = view_configs.withColumns(
        {name: _filter_terms(name) for name in DIMENSION_LISTS.values()}
    )
    view_filters = view_filters.withColumn("region_term", explode("regions"))
    slices = (df if slices is None else slices).select(*DIMENSIONS).distinct()
    slices = slices.withColumn(
        "region_term", explode(array(lower("region"), lit(ANY_VALUE)))
    )
    match_condition = " AND ".join(
        f"arrays_overlap({list_column}, array(lower({dimension}), '{ANY_VALUE}'))"
        for dimension, list_column in DIMENSION_LISTS.items()
    )
    view_lookup = slices.join(view_filters, "region_term").filter(match_condition)
    view_lookup = materialize(
        view_lookup.select(
            *DIMENSIONS, "view_id", "start_date", "end_date", *view_columns
        )
    )
    matched = lookup_join(df, view_lookup, DIMENSIONS)
    return matched.filter(
        "order_date BETWEEN coalesce(start_date, order_date) AND coalesce(end_date, order_date)"
    )


def _filter_terms(list_column: str) -> Column:
    terms = array_distinct(
        transform(expr(f"filter({list_column}, entry -> entry <> '')"), search_term)
    )
    return when(size(terms) > 0, terms).otherwise(array(lit(ANY_VALUE)))
