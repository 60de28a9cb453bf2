"""Approximate aggregations using mergeable, bounded-size sketches and sampling."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.sampling import stratified_sample

SKETCH_DIMENSIONS = ("year_month", "region", "category")
# 16,384 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
STRATA = ("region", "category")


def build_customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs and count rows per month, region and category."""
    return aggregate(
        sales_df,
        SKETCH_DIMENSIONS,
        transactions="count(*)",
        sketch=f"hll_sketch_agg(customer_id, {SKETCH_BITS})",
    )


def estimate_customer_cube(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers over a month, region and category cube. Null means all values."""
    return sketches_df.cube(*SKETCH_DIMENSIONS).agg(
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def estimate_line_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate percentiles of line item revenue and margin per category to show their distributions."""
    measures = ["revenue", "profit_margin"]
    probabilities_sql = (
        f"array({', '.join(str(percentile / 100) for percentile in PERCENTILES)})"
    )
    quantiles_df = aggregate(
        sales_df,
        ["category"],
        row_count="count(*)",
        **{
            name: f"approx_percentile({name}, {probabilities_sql}, {QUANTILE_ACCURACY})"
            for name in measures
        },
    )
    unpivoted_df = quantiles_df.unpivot(
        ["category", "row_count"], measures, "measure", "estimates"
    )
    return unpivoted_df.select(
        "*", posexplode("estimates").alias("index", "estimate")
    ).select(
        "category",
        "measure",
        lit(list(PERCENTILES))[col("index")].alias("percentile"),
        "row_count",
        "estimate",
    )


def find_frequent_products(
    sales_df: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return all products with support of at least `min_support`, and none below `min_support - 2 * max_error`.

    Counts are accurate to within `max_error` times the total row count. They come from a frequent-items
    sketch whose size depends on `max_error`, not on the number of products.
    """
    threshold = min_support - max_error
    # The sketch's error is at most 3.5 / `max_items_tracked` of the total row count.
    max_items_tracked = ceil(4 / max_error)
    top_k_sql = f"approx_top_k(product_id, {ceil(1 / (threshold - max_error))}, {max_items_tracked})"
    return (
        aggregate(sales_df, [], leaders=top_k_sql, total_rows="count(*)")
        .selectExpr("inline(leaders) AS (product_id, estimated_rows)", "total_rows")
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )


def draw_stratified_sample(
    sales_df: DataFrame,
    fraction: Decimal = Decimal("0.01"),
    min_rows: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Draw a weighted, stratified sample of line items that covers every region and category."""
    return stratified_sample(
        sales_df,
        "(transaction_id, order_date, revenue)",
        STRATA,
        fraction,
        min_rows,
        seed,
    )


def estimate_totals_from_sample(sample_df: DataFrame) -> DataFrame:
    """Return the row count and estimated revenue per region and category, using only a weighted sample."""
    return aggregate(
        sample_df,
        STRATA,
        row_count="bigint(round(max(weight) * count(*)))",
        sampled_rows="count(*)",
        estimated_revenue=f"max(weight) * ({total('revenue')})",
    )
