"""Query entry points for the dashboard's views and pages, reading from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.curation.sales import (
    checkpoint_unless_materialized,
    get_cleaned_sales,
    to_client_records,
    get_materialized_subset,
)
from tallyhouse.plans import pages, request_log, saved_dashboards, saved_views, views
from tallyhouse.plans.filters import NO_FILTER, SalesFilter
from tallyhouse.sources import files, published
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import read_table, resolve_output_path

# Default filters for `filter_sales` and the page queries.
SELECTION_PRESET = SalesFilter(
    "2024-01-01", "2025-06-30", " south ", "ELECTRONICS", "consumer", "Online"
)
DASHBOARD_PRESET = SalesFilter.from_lists(
    "2025-01-01", "2025-12-31", regions=["south", "West"]
)
OVERVIEW_PRESET = SalesFilter(start_date="2024-04-01", sales_channel="online")
PRODUCTS_PRESET = SalesFilter(customer_segment="Corporate")
CUSTOMERS_PRESET = SalesFilter(category="Furniture")
REGIONS_PRESET = SalesFilter(end_date="2024-12-31", category="clothing")


def filter_sales(
    spark: SparkSession, data_dir: str, filters: SalesFilter = SELECTION_PRESET
) -> DataFrame:
    """Return the cleaned sales rows that match `filters`."""
    return to_client_records(_load_filtered_sales(spark, data_dir, filters))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension values and date range available for filtering."""
    return views.filter_options(get_cleaned_sales(spark, data_dir))


def overview_kpis(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return overall revenue, profit, orders, customers, units sold, average order value, margin and return rate."""
    return views.overview(_load_filtered_sales(spark, data_dir, filters))


def monthly_sales(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return revenue, orders and units sold by month."""
    return views.monthly_sales(_load_filtered_sales(spark, data_dir, filters))


def monthly_profit(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return profit and the unweighted average line-item margin by month."""
    return views.monthly_profit(_load_filtered_sales(spark, data_dir, filters))


def category_performance(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return sales totals, orders, customers and margins by product category."""
    return views.performance("category")(_load_filtered_sales(spark, data_dir, filters))


def subcategory_performance(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return performance measures by sub-category. Rows without a sub-category form their own group."""
    return views.performance("sub_category")(
        _load_filtered_sales(spark, data_dir, filters)
    )


def region_performance(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return sales totals, orders, customers and margins by region."""
    return views.performance("region")(_load_filtered_sales(spark, data_dir, filters))


def segment_performance(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return performance measures by customer segment. Customers are counted in every segment they purchased under."""
    return views.performance("customer_segment")(
        _load_filtered_sales(spark, data_dir, filters)
    )


def channel_performance(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return performance measures by sales channel. Customers are counted in every channel they used."""
    return views.performance("sales_channel")(
        _load_filtered_sales(spark, data_dir, filters)
    )


def payment_performance(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return performance measures by payment method. Missing payment methods are reported as Unknown."""
    return views.performance("payment_method")(
        _load_filtered_sales(spark, data_dir, filters)
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    filters: SalesFilter = NO_FILTER,
    sort_by: str | None = None,
    limit: int = views.DEFAULT_RANKING_LIMIT,
) -> DataFrame:
    """Return the top products by `sort_by`, or one ranking per product measure if it is None."""
    return views.product_rankings(
        _load_filtered_sales(spark, data_dir, filters), sort_by, limit
    )


def product_summary(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return product totals, the distinct product count and the top category by revenue."""
    return views.product_summary(_load_filtered_sales(spark, data_dir, filters))


def top_customers(
    spark: SparkSession,
    data_dir: str,
    filters: SalesFilter = NO_FILTER,
    limit: int = views.DEFAULT_RANKING_LIMIT,
) -> DataFrame:
    """Return the top customers by revenue."""
    return views.top_customers(_load_filtered_sales(spark, data_dir, filters), limit)


def customer_summary(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return the customer count, average revenue and order value per customer, and returning customer rate."""
    return views.customer_summary(_load_filtered_sales(spark, data_dir, filters))


def order_status_distribution(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return transactions, revenue and profit by order status (completed, returned or cancelled)."""
    return views.order_statuses(_load_filtered_sales(spark, data_dir, filters))


def discount_bands(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return discount amount, revenue and profit by discount band."""
    return views.discount_bands(_load_filtered_sales(spark, data_dir, filters))


def margin_analysis(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return profit and the average, minimum and maximum line-item margin by category."""
    return views.category_margins(_load_filtered_sales(spark, data_dir, filters))


def recent_transactions(
    spark: SparkSession,
    data_dir: str,
    filters: SalesFilter = NO_FILTER,
    limit: int = views.RECENT_LINES_LIMIT,
) -> DataFrame:
    """Return the most recent sales rows, ordered by descending revenue within each day."""
    return views.recent_transactions(
        _load_filtered_sales(spark, data_dir, filters), limit
    )


def product_margins(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return totals and profit margin for every product, with no ranking or limit."""
    return views.product_margins(_load_filtered_sales(spark, data_dir, filters))


def reporting_period(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return the first and last date and month of the filtered sales."""
    return views.reporting_period(_load_filtered_sales(spark, data_dir, filters))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return the six dashboard KPIs. Unlike `overview_kpis`, this needs no distinct customer count."""
    return views.kpis(_load_filtered_sales(spark, data_dir, filters))


def revenue_trend(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Return monthly revenue, profit and orders for the dashboard's trend chart."""
    return views.revenue_trend(_load_filtered_sales(spark, data_dir, filters))


def dashboard_document(
    spark: SparkSession,
    data_dir: str,
    filters: SalesFilter = DASHBOARD_PRESET,
    output: str | None = None,
) -> DataFrame:
    """Build the full dashboard, write it to a new JSON file at `output`, and return it as a page.

    Only the first value of each list in `filters` is applied.
    """
    sales = get_cleaned_sales(spark, data_dir)
    filtered = checkpoint_unless_materialized(
        filters.first_choices().apply(sales).selectExpr(*pages.PAGE_INPUT_COLUMNS),
        data_dir,
    )
    page = materialize(pages.dashboard(filtered, sales))
    files.create_text(
        spark,
        output or f"{new_scratch_path(spark, 'dashboard')}.json",
        pages.dashboard_json(page),
    )
    return page


def overview_page(
    spark: SparkSession, data_dir: str, filters: SalesFilter = OVERVIEW_PRESET
) -> DataFrame:
    """Build the overview page: nine views and the reporting period."""
    return pages.overview_page(_load_page_sales(spark, data_dir, filters))


def products_page(
    spark: SparkSession,
    data_dir: str,
    filters: SalesFilter = PRODUCTS_PRESET,
    sort_by: str = "units_sold",
) -> DataFrame:
    """Build the products page: summary, top products, categories and the sortable product table."""
    return pages.products_page(_load_page_sales(spark, data_dir, filters), sort_by)


def customers_page(
    spark: SparkSession, data_dir: str, filters: SalesFilter = CUSTOMERS_PRESET
) -> DataFrame:
    """Build the customers page: summary, top 20 customers and segments."""
    return pages.customers_page(_load_page_sales(spark, data_dir, filters))


def regions_page(
    spark: SparkSession, data_dir: str, filters: SalesFilter = REGIONS_PRESET
) -> DataFrame:
    """Build the regions page: overall and per-region measures."""
    return pages.regions_page(_load_page_sales(spark, data_dir, filters))


def multi_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals for each saved view, matching any of its selected values in each dimension."""
    totals = saved_views.view_totals(
        get_cleaned_sales(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )
    return totals.select("view_id", "transactions", "revenue", "profit", "units_sold")


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six dashboard KPIs for each saved view."""
    view_configs = saved_views.first_choices(read_table(spark, data_dir, "saved_views"))
    totals = saved_views.view_totals(get_cleaned_sales(spark, data_dir), view_configs)
    return totals.selectExpr("view_id", *views.kpis.columns)


def saved_view_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products for each saved view, using its filters, sort measure and row limit."""
    view_configs = saved_views.first_choices(read_table(spark, data_dir, "saved_views"))
    return saved_views.view_top_products(
        get_materialized_subset(spark, data_dir, saved_views.RANKING_INPUT_COLUMNS),
        view_configs,
    )


def export_saved_dashboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each saved view's dashboard as JSON, then read the documents back and return their flattened values."""
    output = resolve_output_path(spark, data_dir, output)
    sales = _load_page_sales(spark, data_dir, NO_FILTER)
    view_configs = read_table(spark, data_dir, "saved_views")
    documents = published.write_documents(
        saved_dashboards.build_dashboards(sales, view_configs), output, "view_id"
    )
    return saved_dashboards.flatten_documents(documents, "view_id")


def request_log_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact KPIs for each logged filter request."""
    requests = read_table(spark, data_dir, "filter_requests")
    return request_log.request_totals(get_cleaned_sales(spark, data_dir), requests)


def approx_request_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct customer count for each logged filter request."""
    return request_log.request_customers(
        get_cleaned_sales(spark, data_dir),
        read_table(spark, data_dir, "filter_requests"),
    )


def _load_filtered_sales(
    spark: SparkSession, data_dir: str, filters: SalesFilter
) -> DataFrame:
    return filters.apply(get_cleaned_sales(spark, data_dir))


def _load_page_sales(
    spark: SparkSession, data_dir: str, filters: SalesFilter
) -> DataFrame:
    """Load a page's sales rows, materialized so that cleaning runs once for all sections."""
    return get_materialized_subset(
        spark, data_dir, pages.PAGE_INPUT_COLUMNS, filters.condition()
    )
