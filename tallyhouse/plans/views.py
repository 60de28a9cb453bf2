"""Dashboard views. Each takes cleaned, optionally filtered sales and returns a lazy DataFrame.

Every sort defines a total order, so results are deterministic regardless of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyhouse.functions.dates import year_month
from tallyhouse.functions.money import to_ten_thousandths, total
from tallyhouse.functions.ratios import mean_ratio, percent, ratio, rounded_percent
from tallyhouse.operators.grouping import aggregate, union_by_name
from tallyhouse.operators.ranking import sort_keys, top_n
from tallyhouse.plans import measures
from tallyhouse.plans.measures import totals, totals_with_customers
from tallyhouse.schemas import DIMENSIONS

DEFAULT_RANKING_LIMIT = 10
MAX_RANKING_LIMIT = 50
CHART_MEASURES = ("revenue", "profit", "orders")
PRODUCT_MEASURES = ("revenue", "profit", "units_sold")
# Grouping keys for rankings, in tie-break order.
PRODUCT_COLUMNS = ("product_name", "product_id", "category")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_segment")

# Maps each performance view to the dimension it groups by.
PERFORMANCE_VIEWS = {
    "category_performance": "category",
    "subcategory_performance": "sub_category",
    "region_performance": "region",
    "segment_performance": "customer_segment",
    "channel_performance": "sales_channel",
    "payment_performance": "payment_method",
}

# Maps each discount band's label to its inclusive upper bound.
DISCOUNT_BANDS = {
    "No discount": "0",
    "1-5%": "0.05",
    "6-10%": "0.10",
    "11-15%": "0.15",
    "16%+": "1",
}

RECENT_LINES_LIMIT = 12
RECENT_COLUMNS = (
    "transaction_id",
    "order_date",
    "region",
    "category",
    "product_name",
    "customer_name",
    "quantity",
    "revenue",
    "profit",
)
RECENT_SORT_ORDER = (
    "-order_date",
    "-revenue",
    *(name for name in RECENT_COLUMNS if name not in ("order_date", "revenue")),
)

_MONTH_COLUMNS = ("year", "month", "year_month")
_AVERAGE_MARGIN = f"{measures.MEAN_LINE_MARGIN} AS average_profit_margin"
_AVERAGE_ORDER_VALUE = f"{measures.REVENUE_PER_ORDER} AS average_order_value"
# Headline KPIs are unrounded, default to 0 when there are no sales, and compute order value per line item.
_KPI_MARGIN = f"coalesce({measures.MARGIN}, 0) AS profit_margin"
_KPI_ORDER_VALUE = f"coalesce({measures.REVENUE_PER_LINE}, 0) AS average_order_value"


@dataclass(frozen=True)
class Breakdown:
    """A view that selects and sorts the standard measures for a single grouping.

    Breakdowns are declarative, so pages can compute several of them from one shared aggregation.
    """

    by: tuple[str, ...]
    columns: tuple[str, ...]
    order: tuple[str, ...] = ()

    def __call__(self, sales: DataFrame) -> DataFrame:
        """Compute the view over `sales`."""
        records = self.unordered(sales)
        return records.orderBy(*sort_keys(self.order)) if self.order else records

    def unordered(self, sales: DataFrame) -> DataFrame:
        """Compute the view without sorting, for callers that apply their own ordering."""
        compute_totals = totals_with_customers if self.counts_customers else totals
        return compute_totals(sales, *self.by).selectExpr(*self.columns)

    @property
    def counts_customers(self) -> bool:
        """Whether the view includes the distinct customer count, the only measure that needs a separate scan."""
        return any(column.split()[0] == "customers" for column in self.columns)


def performance(dimension: str) -> Breakdown:
    """Build a breakdown of sales totals, orders, customers and margins by `dimension`, highest revenue first."""
    total_columns = ("revenue", "cost", "profit", "orders", "customers", "units_sold")
    ratio_exprs = (
        _AVERAGE_MARGIN,
        _AVERAGE_ORDER_VALUE,
        f"{measures.ROUNDED_MARGIN} AS profit_margin",
    )
    return Breakdown(
        (dimension,), (dimension, *total_columns, *ratio_exprs), ("-revenue", dimension)
    )


def chart(dimension: str) -> Breakdown:
    """Build a bar chart breakdown of revenue, profit and orders by `dimension`, which is aliased to `name`."""
    return Breakdown(
        (dimension,), (f"{dimension} AS name", *CHART_MEASURES), ("-revenue", "name")
    )


overview = Breakdown(
    by=(),
    columns=(
        "revenue AS total_revenue",
        "profit AS total_profit",
        "orders AS total_orders",
        _KPI_ORDER_VALUE,
        "customers AS total_customers",
        "units_sold",
        _KPI_MARGIN,
        f"coalesce({measures.RETURN_RATE}, 0) AS return_rate",
    ),
)
kpis = Breakdown(
    by=(),
    columns=(
        "revenue",
        "profit",
        "orders",
        "units_sold",
        _KPI_MARGIN,
        _KPI_ORDER_VALUE,
    ),
)
monthly_sales = Breakdown(
    _MONTH_COLUMNS,
    (*_MONTH_COLUMNS, "revenue", "orders", "units_sold"),
    ("year_month",),
)
monthly_profit = Breakdown(
    _MONTH_COLUMNS, (*_MONTH_COLUMNS, "profit", _AVERAGE_MARGIN), ("year_month",)
)
revenue_trend = Breakdown(
    ("year_month",),
    ("year_month AS period", "revenue", "profit", "orders"),
    ("period",),
)
order_statuses = Breakdown(
    by=("order_status",),
    columns=(
        "order_status",
        "transactions",
        "revenue",
        "profit",
        # The unpartitioned window is safe because it holds only one row per allowed status.
        f"{rounded_percent('transactions', 'sum(transactions) OVER ()')} AS percentage",
    ),
    order=("-transactions", "order_status"),
)


def load_status(sales: DataFrame) -> DataFrame:
    """Return a health check status and the sales row count."""
    return sales.selectExpr("'healthy' AS status", "count(*) AS records_processed")


def filter_options(sales: DataFrame) -> DataFrame:
    """Return the available filter options: each dimension's distinct values and the first and last order date."""
    date_ranges = aggregate(
        sales,
        DIMENSIONS,
        min_date="string(min(order_date))",
        max_date="string(max(order_date))",
    )
    # Ensure the min_date and max_date rows exist even when there are no sales.
    date_placeholders = sales.sparkSession.sql(
        "VALUES ('min_date', NULL), ('max_date', NULL)"
    )
    unpivoted = date_ranges.unpivot(
        [], date_ranges.columns, "dimension", "value"
    ).union(date_placeholders)
    options = aggregate(
        unpivoted.selectExpr(
            "*", "if(dimension IN ('min_date', 'max_date'), NULL, value) AS option"
        ),
        ["dimension", "option"],
        value="if(dimension = 'max_date', max(value), min(value))",
    )
    return options.drop("option").orderBy("dimension", "value")


def reporting_period(sales: DataFrame) -> DataFrame:
    """Return the first and last date and month with sales. All values are null for empty input."""
    dates = aggregate(sales, [], min_date="min(order_date)", max_date="max(order_date)")
    return dates.withColumns(
        {
            "first_month": year_month(dates.min_date),
            "last_month": year_month(dates.max_date),
        }
    )


def product_margins(sales: DataFrame) -> DataFrame:
    """Return totals and profit margin per product. The margin is null for products with no revenue."""
    return totals(sales, *PRODUCT_COLUMNS).selectExpr(
        "product_id",
        "product_name",
        "category",
        "revenue",
        "profit",
        "orders",
        "units_sold",
        f"{measures.MARGIN} AS profit_margin",
    )


def top_products(
    sales: DataFrame, sort_by: str = "revenue", limit: int = DEFAULT_RANKING_LIMIT
) -> DataFrame:
    """Return the top products by revenue, profit or units sold. An unknown `sort_by` falls back to revenue."""
    return rank_products(product_margins(sales), sort_by, limit)


def product_rankings(
    sales: DataFrame, sort_by: str | None = None, limit: int = DEFAULT_RANKING_LIMIT
) -> DataFrame:
    """Return the top products by `sort_by`, or one ranking per product measure if it is None."""
    sort_measures = PRODUCT_MEASURES if sort_by is None else [sort_by]
    return union_by_name(
        top_products(sales, measure, limit) for measure in sort_measures
    ).orderBy("sort_by", "rank")


def rank_products(
    products: DataFrame, sort_by: str, limit: int = DEFAULT_RANKING_LIMIT
) -> DataFrame:
    """Compute the `top_products` ranking from the output of `product_margins`."""
    measure = sort_by if sort_by in PRODUCT_MEASURES else "revenue"
    ranked = top_n(
        products, [f"-{measure}", *PRODUCT_COLUMNS], validate_ranking_limit(limit)
    )
    return ranked.selectExpr(f"'{measure}' AS sort_by", "rank", *products.columns)


def product_summary(sales: DataFrame) -> DataFrame:
    """Return product totals, the distinct product count and the top category by revenue (an em dash if none)."""
    sum_exprs = {
        "revenue": total("revenue"),
        "profit": total("profit"),
        "quantity": "sum(quantity)",
    }
    products = aggregate(sales, ["category", "product_id"], **sum_exprs)
    # Category is never null in cleaned sales, so a null category identifies the grand total row.
    category_rollup = aggregate(
        products.withColumn("category", expr("explode(array(category, NULL))")),
        ["category"],
        **sum_exprs,
        products="count(DISTINCT if(category IS NULL, product_id, NULL))",
    )
    grand_total_expr = "coalesce(max({}) FILTER (WHERE category IS NULL), 0)".format
    top_category_expr = "min_by(category, struct(-revenue, category)) FILTER (WHERE category IS NOT NULL)"
    return aggregate(
        category_rollup,
        [],
        total_product_revenue=grand_total_expr("revenue"),
        total_product_profit=grand_total_expr("profit"),
        units_sold=grand_total_expr("quantity"),
        number_products=grand_total_expr("products"),
        best_performing_category=f"coalesce({top_category_expr}, '\N{EM DASH}')",
    )


def top_customers(sales: DataFrame, limit: int = DEFAULT_RANKING_LIMIT) -> DataFrame:
    """Return the top customers by revenue. A customer with multiple names or segments gets one row per combination."""
    ranked = top_n(
        totals(sales, *CUSTOMER_COLUMNS),
        ["-revenue", *CUSTOMER_COLUMNS],
        validate_ranking_limit(limit),
    )
    return ranked.selectExpr(
        "rank", *CUSTOMER_COLUMNS, "revenue", "profit", "orders", _AVERAGE_ORDER_VALUE
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Return the customer count, unweighted per-customer averages and the returning customer rate."""
    return aggregate(
        totals(sales, "customer_id"),
        [],
        total_customers="count(*)",
        average_revenue_per_customer=f"coalesce({ratio(total('revenue'), 'count(*)')}, 0)",
        average_order_value=f"coalesce({mean_ratio('revenue', 'orders')}, 0)",
        returning_customer_rate=f"coalesce({percent('count_if(orders > 1)', 'count(*)')}, 0)",
    )


def discount_bands(sales: DataFrame) -> DataFrame:
    """Return discount amount, revenue and profit by discount band, highest discount amount first."""
    when_clauses = " ".join(
        f"WHEN discount <= {upper_bound} THEN '{label}'"
        for label, upper_bound in DISCOUNT_BANDS.items()
    )
    banded = sales.selectExpr("*", f"CASE {when_clauses} END AS discount_band")
    band_totals = totals(
        banded,
        "discount_band",
        average_discount=f"sum({to_ten_thousandths('discount')}) / (1e4 * count(*))",
        discount_amount=total("discount_amount"),
    )
    records = band_totals.select(
        "discount_band",
        "transactions",
        "average_discount",
        "discount_amount",
        "revenue",
        "profit",
    )
    return records.orderBy(desc("discount_amount"), "discount_band")


def category_margins(sales: DataFrame) -> DataFrame:
    """Return the average, minimum and maximum line-item margin by category, highest average first."""
    min_max_exprs = {
        "minimum_profit_margin": "min(profit_margin)",
        "maximum_profit_margin": "max(profit_margin)",
    }
    records = totals(sales, "category", **min_max_exprs).selectExpr(
        "category", _AVERAGE_MARGIN, *min_max_exprs, "profit"
    )
    return records.orderBy(desc("average_profit_margin"), "category")


def recent_transactions(sales: DataFrame, limit: int = RECENT_LINES_LIMIT) -> DataFrame:
    """Return the most recent sales rows, ordered by descending revenue within each day."""
    return (
        sales.select(*RECENT_COLUMNS)
        .orderBy(*sort_keys(RECENT_SORT_ORDER))
        .limit(limit)
    )


def validate_ranking_limit(limit: int) -> int:
    """Return `limit` if it is an integer from 1 to `MAX_RANKING_LIMIT`; otherwise raise `ValueError`."""
    if type(limit) is not int or not 1 <= limit <= MAX_RANKING_LIMIT:
        raise ValueError(
            f"A ranking has 1 to {MAX_RANKING_LIMIT} entries, not {limit!r}"
        )
    return limit
