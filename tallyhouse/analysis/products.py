"""Product reports. Products are identified by `product_id`, regardless of name or category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.money import decimal_total, to_ten_thousandths, total
from tallyhouse.functions.ratios import percent
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.running import with_running_totals
from tallyhouse.plans.measures import RETURN_RATE, totals
from tallyhouse.sources.scratch import materialize

# The account under which sales to anonymous buyers are booked.
WALK_IN_ACCOUNT = "C-00000000"
BASKET_INPUT_COLUMNS = ("customer_id", "order_date", "product_id")


def rank_products_by_market(sales_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by revenue per region and month, with their share of that market's revenue."""
    market_keys = ["region", "year_month"]
    # Duplicate each row with a null product ID to produce a market subtotal, which ranks ahead of the products.
    exploded_df = sales_df.withColumn(
        "product_id", expr("explode(array(product_id, NULL))")
    )
    totals_df = totals(exploded_df, *market_keys, "product_id").selectExpr(
        "*", "product_id IS NOT NULL AS is_product"
    )
    ranked_df = top_n(
        totals_df, ["is_product", "-revenue", "product_id"], limit + 1, by=market_keys
    )
    share_sql = percent(
        "revenue", f"max(revenue) OVER (PARTITION BY {', '.join(market_keys)})"
    )
    shares_df = ranked_df.selectExpr(
        *market_keys,
        "rank - 1 AS rank",
        "product_id",
        "revenue",
        "units_sold",
        f"{share_sql} AS share",
    )
    return shares_df.filter("product_id IS NOT NULL")


def assign_abc_classes(
    sales_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    products_df = materialize(
        aggregate(
            sales_df,
            ["product_id"],
            revenue=total("revenue"),
            exact=decimal_total("revenue"),
        )
    )
    (total_revenue,) = products_df.selectExpr("coalesce(sum(exact), 0)").first()
    ranked_df = with_running_totals(
        products_df, ["-revenue", "product_id"], {"rank": "1", "so_far": "exact"}
    )
    return ranked_df.selectExpr(
        "product_id",
        "rank",
        "revenue",
        f"{percent('so_far', f'{total_revenue:f}')} AS cumulative_share",
        f"""CASE WHEN 100 * (so_far - exact) < {a_percent} * {total_revenue:f} THEN 'A'
            WHEN 100 * (so_far - exact) < {b_percent} * {total_revenue:f} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def compute_return_losses(sales_df: DataFrame) -> DataFrame:
    """Compare each product's gross revenue with its net revenue after returns and cancellations."""
    products_df = totals(
        sales_df,
        "product_id",
        cancelled="count_if(order_status = 'Cancelled')",
        net_revenue=total("if(order_status = 'Completed', revenue, 0D)"),
        net_profit=total("if(order_status = 'Completed', profit, 0D)"),
    )
    metric_exprs = (
        "transactions",
        "returned",
        "cancelled",
        f"{RETURN_RATE} AS return_rate",
    )
    return products_df.selectExpr(
        "product_id",
        *metric_exprs,
        "revenue AS gross_revenue",
        "net_revenue",
        "net_profit",
    )


def find_frequent_product_pairs(
    sales_df: DataFrame,
    min_baskets: int = 3,
    shared_accounts: Sequence[str] = (WALK_IN_ACCOUNT,),
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift.

    A basket is one customer's purchases on one day. Accounts shared by many buyers are excluded.
    """
    filtered_df = sales_df.filter(~col("customer_id").isin(*shared_accounts))
    basket_items_df = filtered_df.selectExpr(
        "concat_ws(' ', unix_date(order_date), customer_id) AS basket",
        "product_id AS item",
    )
    return frequent_pairs(basket_items_df, min_baskets).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )


def compute_price_bands(sales_df: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each product's typical price range, removing outliers with iterative sigma clipping."""
    prices_df = sales_df.selectExpr(
        "product_id AS key", f"{to_ten_thousandths('unit_price')} AS value"
    )
    return sigma_clip(prices_df, sigmas).selectExpr(
        "key AS product_id",
        "kept AS kept_rows",
        "removed AS outlier_rows",
        "rounds",
        "mean / 1e4 AS mean_price",
        "low / 1e4 AS min_price",
        "high / 1e4 AS max_price",
    )
