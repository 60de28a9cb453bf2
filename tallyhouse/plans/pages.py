"""Dashboard page builders. Like views, pages take cleaned sales, optionally filtered.

A page is a single long-format table with one row per section, record and field, so sections with different
schemas can share a DataFrame. Numbers are rounded to two decimal places. Output size depends on what the
page displays, not on the number of sales.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from tallyhouse.operators.grouping import aggregate, union_by_name
from tallyhouse.operators.ranking import sort_keys
from tallyhouse.plans import views
from tallyhouse.plans.measures import MEASURE_INPUT_COLUMNS, totals_by_groupings
from tallyhouse.plans.views import Breakdown
from tallyhouse.schemas import DIMENSION_LISTS, DIMENSIONS
from tallyhouse.sources.scratch import materialize

# Cleaned sales columns required to build pages.
PAGE_INPUT_COLUMNS = (
    *MEASURE_INPUT_COLUMNS,
    *DIMENSIONS,
    *("order_date", "year", "month", "year_month"),
    *("customer_id", "customer_name", "product_id", "product_name"),
)

DASHBOARD_LISTS = (
    "revenue_trend",
    "category_performance",
    "regional_performance",
    "top_products",
    "transactions",
)
DASHBOARD_PRODUCT_LIMIT = 6
TRANSACTION_LABELS = {
    "transaction_id": "order_id",
    "product_name": "product",
    "customer_name": "customer",
}


class Section(NamedTuple):
    """A page section's records and their display order."""

    records: DataFrame
    order: tuple[str, ...] = ()


def dashboard(sales: DataFrame, all_sales: DataFrame) -> DataFrame:
    """Build KPIs, trend, categories, regions, top six products and recent transactions.

    Filter options come from `all_sales`.
    """
    sections = _breakdown_sections(
        sales,
        kpis=views.kpis,
        revenue_trend=views.revenue_trend,
        category_performance=views.chart("category"),
        regional_performance=views.chart("region"),
    )
    chart_exprs = ("rank AS _rank", "product_name AS name", *views.CHART_MEASURES)
    top_products = views.top_products(sales, limit=DASHBOARD_PRODUCT_LIMIT)
    sections["top_products"] = Section(
        top_products.selectExpr(*chart_exprs), ("_rank",)
    )
    sections["transactions"] = Section(
        views.recent_transactions(sales).withColumnsRenamed(TRANSACTION_LABELS),
        tuple(TRANSACTION_LABELS.get(name, name) for name in views.RECENT_SORT_ORDER),
    )
    sections["filters"] = Section(
        views.filter_options(all_sales), ("dimension", "value")
    )
    return _flatten(sections)


def overview_page(sales: DataFrame) -> DataFrame:
    """Build KPIs, trends, four dimension breakdowns, top eight products, order statuses and the reporting period."""
    sections = _breakdown_sections(
        sales,
        overview_kpis=views.overview,
        monthly_sales=views.monthly_sales,
        monthly_profit=views.monthly_profit,
        category_performance=views.performance("category"),
        region_performance=views.performance("region"),
        segment_performance=views.performance("customer_segment"),
        channel_performance=views.performance("sales_channel"),
        order_status_distribution=views.order_statuses,
    )
    monthly_sales = sections["monthly_sales"].records
    period = aggregate(
        monthly_sales, [], first_month="min(year_month)", last_month="max(year_month)"
    )
    sections["reporting_period"] = Section(period.filter("first_month IS NOT NULL"))
    sections["top_products"] = _ranking_section(views.top_products(sales, limit=8))
    return _flatten(sections)


def products_page(sales: DataFrame, sort_by: str = "units_sold") -> DataFrame:
    """Build the product summary, revenue and profit rankings, category breakdown and top 50 products by `sort_by`."""
    products = materialize(views.product_margins(sales))
    return _flatten(
        {
            "product_summary": _product_summary_section(products),
            "top_revenue": _ranking_section(views.rank_products(products, "revenue")),
            "top_profit": _ranking_section(views.rank_products(products, "profit")),
            "product_table": _ranking_section(
                views.rank_products(products, sort_by, views.MAX_RANKING_LIMIT)
            ),
            "category_performance": _breakdown_section(
                sales, views.performance("category")
            ),
        }
    )


def customers_page(sales: DataFrame) -> DataFrame:
    """Build the customer summary, top 20 customers and segment breakdown."""
    return _flatten(
        {
            "customer_summary": Section(views.customer_summary(sales)),
            "top_customers": _ranking_section(views.top_customers(sales, 20)),
            "segment_performance": _breakdown_section(
                sales, views.performance("customer_segment")
            ),
        }
    )


def regions_page(sales: DataFrame) -> DataFrame:
    """Build the overall KPIs and regional breakdown."""
    return _flatten(
        {
            "overview_kpis": _breakdown_section(sales, views.overview),
            "region_performance": _breakdown_section(
                sales, views.performance("region")
            ),
        }
    )


def all_views(sales: DataFrame, all_sales: DataFrame) -> DataFrame:
    """Build a page with one section per dashboard view. Load status and filter options come from `all_sales`."""
    performance_views = {
        name: views.performance(dimension)
        for name, dimension in views.PERFORMANCE_VIEWS.items()
    }
    sections = _breakdown_sections(
        sales,
        overview_kpis=views.overview,
        monthly_sales=views.monthly_sales,
        monthly_profit=views.monthly_profit,
        order_status_distribution=views.order_statuses,
        **performance_views,
    )
    products = materialize(views.product_margins(sales))
    rankings = union_by_name(
        views.rank_products(products, measure) for measure in views.PRODUCT_MEASURES
    )
    sections |= {
        "load_status": Section(views.load_status(all_sales)),
        "filter_options": Section(
            views.filter_options(all_sales), ("dimension", "value")
        ),
        "top_products": Section(rankings, ("sort_by", "rank")),
        "product_summary": _product_summary_section(products),
        "top_customers": _ranking_section(views.top_customers(sales)),
        "customer_summary": Section(views.customer_summary(sales)),
        "discount_bands": Section(
            views.discount_bands(sales), ("-discount_amount", "discount_band")
        ),
        "margin_analysis": Section(
            views.category_margins(sales), ("-average_profit_margin", "category")
        ),
        "recent_transactions": Section(
            views.recent_transactions(sales), views.RECENT_SORT_ORDER
        ),
    }
    return _flatten(sections)


def page_json(page: DataFrame) -> str:
    """Serialize a page as a JSON object that maps each section to its list of records."""
    return json.dumps(_collect_records(page), ensure_ascii=False, allow_nan=False)


def dashboard_json(page: DataFrame) -> str:
    """Serialize the dashboard for clients: `kpis` and `filters` are objects, and all five lists are always present."""
    records = _collect_records(page)

    def get_options(dimension: str) -> list[str]:
        return [
            option["value"]
            for option in records["filters"]
            if option["dimension"] == dimension
        ]

    filters = {name: get_options(name)[0] for name in ("min_date", "max_date")}
    filters |= {
        list_name: get_options(dimension)
        for dimension, list_name in DIMENSION_LISTS.items()
    }
    lists = {name: records.get(name, []) for name in DASHBOARD_LISTS}
    return json.dumps(
        {"kpis": records["kpis"][0], **lists, "filters": filters},
        ensure_ascii=False,
        allow_nan=False,
    )


def _collect_records(page: DataFrame) -> dict[str, list[dict]]:
    records_by_section: dict[str, list[dict]] = {}
    for row in sorted(
        page.collect(), key=lambda row: (row.section, row.position, row.field)
    ):
        records = records_by_section.setdefault(row.section, [])
        if len(records) < row.position:
            records.append({})
        number = row.number_value
        records[-1][row.field] = (
            row.text_value
            if number is None
            else int(number) if number.is_integer() else number
        )
    return records_by_section


def _product_summary_section(products: DataFrame) -> Section:
    return Section(
        views.product_summary(products.withColumnRenamed("units_sold", "quantity"))
    )


def _ranking_section(records: DataFrame) -> Section:
    return Section(records, ("rank",))


def _breakdown_section(sales: DataFrame, view: Breakdown) -> Section:
    return Section(view.unordered(sales), view.order)


def _breakdown_sections(sales: DataFrame, **wanted: Breakdown) -> dict[str, Section]:
    """Build multiple views from one shared aggregation to avoid scanning the sales once per view."""
    with_customers = list(
        dict.fromkeys(view.by for view in wanted.values() if view.counts_customers)
    )
    groupings = list(
        dict.fromkeys([*with_customers, *(view.by for view in wanted.values())])
    )
    totals = materialize(
        totals_by_groupings(sales, with_customers, groupings[len(with_customers) :])
    )
    return {
        name: Section(
            totals.filter(f"grouping = {groupings.index(view.by)}").selectExpr(
                *view.columns
            ),
            view.order,
        )
        for name, view in wanted.items()
    }


def _flatten(sections: Mapping[str, Section]) -> DataFrame:
    """Number each section's records and unpivot them to long format. Columns prefixed with `_` are sort keys only."""
    section_dfs, order = [], []
    for name, section in sections.items():
        keys = [
            f"{key.lstrip('-')} AS {key.lstrip('-')}_of_{name}" for key in section.order
        ]
        section_dfs.append(
            section.records.selectExpr(
                f"'{name}' AS section", *_field_array_exprs(section.records), *keys
            )
        )
        order += [f"{key}_of_{name}" for key in section.order]
    # Sort keys from other sections are null, so a single window can number all sections.
    records = union_by_name(section_dfs)
    position = row_number().over(
        Window.partitionBy("section").orderBy(*sort_keys(order))
    )
    numbered = records.withColumn("position", position)
    long_df = numbered.selectExpr(
        "section", "position", "inline(arrays_zip(field, text, number))"
    )
    return long_df.selectExpr(
        "section",
        "position",
        "field",
        "text AS text_value",
        "round(number, 2) AS number_value",
    )


def _field_array_exprs(records: DataFrame) -> list[str]:
    """Build SQL for three parallel arrays: a record's `field` names and their values as `text` or `number`."""
    is_text = {
        field: dtype in ("string", "date")
        for field, dtype in records.dtypes
        if not field.startswith("_")
    }
    arrays = {
        "field": [f"'{field}'" for field in is_text],
        "text": [f"string({field if is_text[field] else 'NULL'})" for field in is_text],
        "number": [
            f"double({'NULL' if is_text[field] else field})" for field in is_text
        ],
    }
    return [f"array({', '.join(values)}) AS {name}" for name, values in arrays.items()]
