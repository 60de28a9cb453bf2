"""Customer reports. Customers are identified by `customer_id`, regardless of name or segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag

from tallyhouse.curation.rules import UNKNOWN, UNKNOWN_CUSTOMER
from tallyhouse.functions.dates import year_month
from tallyhouse.functions.money import total
from tallyhouse.functions.ratios import percent
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import aggregate, hash_prefixed_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals
from tallyhouse.plans.measures import totals
from tallyhouse.sources.scratch import materialize

_RFM_BUCKETS = 5
# Metric expression for each score; higher is better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "monetary_score": "revenue",
}


def summarize_customer_activity(sales_df: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue and recency in days, relative to the table's latest order date."""
    customers_df = totals(
        sales_df, "customer_id", last_day="max(unix_date(order_date))"
    )
    customers_df = materialize(
        customers_df.select("customer_id", "last_day", "orders", "revenue")
    )
    (reference_day,) = customers_df.selectExpr("coalesce(max(last_day), 0)").first()
    return customers_df.selectExpr(
        "customer_id",
        f"{reference_day} - last_day AS recency_days",
        "orders",
        "revenue",
    )


def compute_rfm_scores(sales_df: DataFrame) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the fraction of customers with a strictly worse value.

    Exact quintile boundaries come from cumulative counts over distinct values, which avoids sorting
    the customers. Only these twelve thresholds are collected to the driver.
    """
    customers_df = summarize_customer_activity(sales_df)
    metrics_df = customers_df.selectExpr(
        *(f"{metric} AS {score}" for score, metric in _RFM_METRICS.items())
    )
    value_counts_df = (
        metrics_df.unpivot([], list(_RFM_METRICS), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative_df = with_running_totals(
        materialize(value_counts_df), ["merit"], {"at_or_below": "count"}, by=["score"]
    )
    customer_count = customers_df.count()
    thresholds_sql = ", ".join(
        f"min(merit) FILTER (WHERE {_RFM_BUCKETS} * at_or_below >= {quintile * customer_count})"
        for quintile in range(1, _RFM_BUCKETS)
    )
    thresholds = dict(
        aggregate(cumulative_df, ["score"], limits=f"array({thresholds_sql})").collect()
    )
    return customers_df.withColumns(
        {
            score: expr(
                " + ".join(
                    [
                        "1",
                        *(
                            f"int({metric} > {threshold}D)"
                            for threshold in thresholds.get(score, [])
                        ),
                    ]
                )
            )
            for score, metric in _RFM_METRICS.items()
        }
    )


def compute_cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first purchase."""
    line_items_df = sales_df.selectExpr(
        "customer_id", "12 * year + month - 1 AS month", "revenue"
    )
    monthly_df = aggregate(
        line_items_df, ["customer_id", "month"], revenue=total("revenue")
    )
    with_cohort_df = monthly_df.withColumn(
        "cohort",
        F.min("month").over(Window.partitionBy(*hash_prefixed_key("customer_id"))),
    )
    cohort_totals_df = aggregate(
        with_cohort_df,
        ["cohort", "month"],
        active_customers="count(*)",
        revenue=total("revenue"),
    )
    retention_df = cohort_totals_df.withColumns(
        {
            "cohort_month": year_month(
                expr("make_date(cohort DIV 12, cohort % 12 + 1, 1)")
            ),
            "months_since": col("month") - col("cohort"),
            "cohort_size": F.max("active_customers").over(Window.partitionBy("cohort")),
        }
    )
    return retention_df.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        f"{percent('active_customers', 'cohort_size')} AS retention_rate",
        "revenue",
    )


def compute_purchase_intervals(sales_df: DataFrame) -> DataFrame:
    """Summarize days between purchases per repeat customer, after deduplicating to one row per customer and day."""
    purchase_days_df = sales_df.select("customer_id", "order_date").distinct()
    previous_date = lag("order_date").over(
        Window.partitionBy(*hash_prefixed_key("customer_id")).orderBy("order_date")
    )
    return aggregate(
        purchase_days_df.withColumn(
            "gap", datediff("order_date", previous_date)
        ).filter("gap IS NOT NULL"),
        ["customer_id"],
        purchase_days="count(*) + 1",
        last_order_date="max(order_date)",
        mean_gap_days="avg(gap)",
        median_gap_days="median(gap)",
        longest_gap_days="max(gap)",
    )


def group_linked_accounts(sales_df: DataFrame) -> DataFrame:
    """Group accounts into connected components, linking those that used the same name in the same city.

    Each account is linked only to the lowest account ID for a name and city, so the edge count for a
    common name is linear rather than quadratic in the number of accounts.
    """
    is_linkable = f"customer_name <> '{UNKNOWN_CUSTOMER}' AND city <> '{UNKNOWN}'"
    line_items_df = sales_df.selectExpr(
        "customer_id",
        f"if({is_linkable}, lower(customer_name), NULL) AS name",
        "city",
        "revenue",
    )
    alias_revenue_df = materialize(
        aggregate(
            line_items_df, ["customer_id", "name", "city"], revenue=total("revenue")
        )
    )
    aliases_df = alias_revenue_df.filter("name IS NOT NULL").selectExpr(
        "name", "city", "customer_id AS a"
    )
    shared_aliases_df = aggregate(
        aliases_df, ["name", "city"], b="min(a)", accounts="count(*)"
    ).filter("accounts > 1")
    components_df = connected_components(
        lookup_join(aliases_df, materialize(shared_aliases_df), ["name", "city"])
    )

    accounts_df = aggregate(alias_revenue_df, ["customer_id"], revenue=total("revenue"))
    members_df = accounts_df.join(
        components_df, col("customer_id") == col("node"), "left"
    )
    members_df = materialize(
        members_df.selectExpr(
            "customer_id", "coalesce(component, customer_id) AS group_id", "revenue"
        )
    )
    group_totals_df = aggregate(
        members_df, ["group_id"], accounts="count(*)", group_revenue=total("revenue")
    ).filter("accounts > 1")
    return lookup_join(
        members_df, materialize(group_totals_df), ["group_id"], "left"
    ).selectExpr(
        "customer_id",
        "group_id",
        "coalesce(accounts, 1) AS accounts",
        "coalesce(group_revenue, revenue) AS group_revenue",
    )
