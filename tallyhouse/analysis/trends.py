"""Time series metrics. Windows run over daily or monthly aggregates, so the date range bounds their partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, least

from tallyhouse.functions.money import subtract_amounts, total
from tallyhouse.functions.ratios import percent
from tallyhouse.operators.grouping import aggregate, hash_prefixed_key

_ACTIVE_WINDOW_DAYS = 28


def compute_category_growth(sales_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth, and year-to-date revenue, per category.

    Growth is null if the comparison month has no revenue; an older month is never used as a fallback.
    """
    month_window = Window.partitionBy("category").orderBy(expr("12 * year + month"))
    monthly_df = aggregate(
        sales_df, ["category", "year", "month", "year_month"], revenue=total("revenue")
    ).withColumns(
        {
            "month_before": F.max("revenue").over(month_window.rangeBetween(-1, -1)),
            "year_before": F.max("revenue").over(month_window.rangeBetween(-12, -12)),
            "year_to_date": expr(
                total("revenue", "OVER (PARTITION BY category, year ORDER BY month)")
            ),
        }
    )
    return monthly_df.selectExpr(
        "category",
        "year_month",
        "revenue",
        f"{percent(subtract_amounts('revenue', 'month_before'), 'month_before')} AS month_growth",
        f"{percent(subtract_amounts('revenue', 'year_before'), 'year_before')} AS year_growth",
        "year_to_date",
    )


def compute_rolling_metrics(sales_df: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day revenue and exact 28-day distinct customers per region and day with sales.

    A customer is active from a purchase until their next purchase or for 28 days, whichever is shorter.
    These intervals never overlap, so a running sum of starts (+1) and ends (-1) gives the distinct count.
    """
    line_items_df = sales_df.selectExpr(
        "region", "customer_id", "unix_date(order_date) AS day", "revenue"
    )
    purchases_df = aggregate(
        line_items_df, ["region", "customer_id", "day"], revenue=total("revenue")
    )
    next_purchase = lead("day").over(
        Window.partitionBy(*hash_prefixed_key("customer_id"), "region").orderBy("day")
    )
    intervals_df = purchases_df.withColumn(
        "lapse", least(next_purchase, col("day") + _ACTIVE_WINDOW_DAYS)
    )
    deltas_df = intervals_df.selectExpr(
        "region", "stack(2, day, 1, revenue, lapse, -1, NULL) AS (day, change, revenue)"
    )
    daily_df = aggregate(
        deltas_df, ["region", "day"], revenue=total("revenue"), change="sum(change)"
    )

    def trailing_revenue(days: int) -> str:
        return total(
            "revenue",
            f"OVER (PARTITION BY region ORDER BY day RANGE {days - 1} PRECEDING)",
        )

    return daily_df.selectExpr(
        "region",
        "date_from_unix_date(day) AS order_date",
        "revenue",
        f"{trailing_revenue(7)} AS revenue_7d",
        f"{trailing_revenue(28)} AS revenue_28d",
        "sum(change) OVER (PARTITION BY region ORDER BY day) AS customers_28d",
    ).filter("revenue IS NOT NULL")
