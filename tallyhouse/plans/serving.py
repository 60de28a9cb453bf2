"""Serve views and pages from cleaned sales, read from a published dataset or a table store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.curation.sales import read_published_sales
from tallyhouse.maintenance.merging import read_current_sales
from tallyhouse.plans import pages, views
from tallyhouse.plans.filters import NO_FILTER, SalesFilter
from tallyhouse.sources.store import Store

VIEWS: dict[str, Callable[..., DataFrame]] = {
    "load_status": views.load_status,
    "filter_options": views.filter_options,
    "reporting_period": views.reporting_period,
    "overview_kpis": views.overview,
    "dashboard_kpis": views.kpis,
    "monthly_sales": views.monthly_sales,
    "monthly_profit": views.monthly_profit,
    "revenue_trend": views.revenue_trend,
    **{
        name: views.performance(dimension)
        for name, dimension in views.PERFORMANCE_VIEWS.items()
    },
    "top_products": views.product_rankings,
    "product_margins": views.product_margins,
    "product_summary": views.product_summary,
    "top_customers": views.top_customers,
    "customer_summary": views.customer_summary,
    "order_status_distribution": views.order_statuses,
    "discount_bands": views.discount_bands,
    "margin_analysis": views.category_margins,
    "recent_transactions": views.recent_transactions,
}
PAGES: dict[str, Callable[..., DataFrame]] = {
    "dashboard": pages.dashboard,
    "overview": pages.overview_page,
    "products": pages.products_page,
    "customers": pages.customers_page,
    "regions": pages.regions_page,
    "all": pages.all_views,
}


@dataclass(frozen=True)
class ServedSales:
    """A source of cleaned sales for serving requests. `select` returns the rows that match a filter."""

    select: Callable[[SalesFilter], DataFrame]

    @classmethod
    def published(cls, spark: SparkSession, path: str) -> ServedSales:
        """Serve published sales, pruning reads by region and category. Raises if the directory does not exist."""
        read_published_sales(spark, path)
        return cls(lambda filters: filters.read_published(spark, path))

    @classmethod
    def stored(cls, store: Store) -> ServedSales:
        """Serve the store's current sales snapshot, unaffected by later commits. Raises if the store has no sales."""
        sales = read_current_sales(store)
        return cls(lambda filters: filters.apply(sales))

    def view(
        self, name: str, filters: SalesFilter = NO_FILTER, **parameters
    ) -> DataFrame:
        """Build the named view from `VIEWS`. `load_status` and `filter_options` ignore `filters`."""
        sales = self.select(
            NO_FILTER if name in ("load_status", "filter_options") else filters
        )
        return VIEWS[name](sales, **parameters)

    def page(
        self, name: str, filters: SalesFilter = NO_FILTER, **parameters
    ) -> DataFrame:
        """Build the named page from `PAGES`. The dashboard applies only the first value of each filter list."""
        if name in ("dashboard", "all"):
            parameters["all_sales"] = self.select(NO_FILTER)
        return PAGES[name](
            self.select(filters.first_choices() if name == "dashboard" else filters),
            **parameters,
        )
