"""Report jobs that run on a data directory. Jobs that write a table use scratch space unless `output` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import cubes, customers, estimates, products, trends
from tallyhouse.curation.ledger import price_ledger
from tallyhouse.curation.sales import get_cleaned_sales, get_materialized_subset
from tallyhouse.plans.filters import NO_FILTER, SalesFilter
from tallyhouse.sources.published import write_table
from tallyhouse.sources.tables import ledger_entries, resolve_output_path


def sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of KPIs for every combination of month and filter dimensions."""
    cube_df = cubes.build_filter_cube(
        get_materialized_subset(spark, data_dir, cubes.CUBE_INPUT_COLUMNS)
    )
    return write_table(cube_df, resolve_output_path(spark, data_dir, output))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to city, state, region and grand total."""
    return cubes.build_geography_rollup(
        get_materialized_subset(spark, data_dir, cubes.GEOGRAPHY_INPUT_COLUMNS)
    )


def contribution_shares(
    spark: SparkSession, data_dir: str, filters: SalesFilter = NO_FILTER
) -> DataFrame:
    """Compute revenue share by category and region, customer share by segment, and transaction share by status."""
    return cubes.compute_contributions(
        get_materialized_subset(
            spark, data_dir, cubes.CUBE_INPUT_COLUMNS, filters.condition()
        )
    )


def combine_sales_and_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and ledger entries, separately and combined, by month, region and category."""
    ledger_df = price_ledger(ledger_entries(spark, data_dir))
    return cubes.compare_sales_and_ledger(get_cleaned_sales(spark, data_dir), ledger_df)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return trends.compute_category_growth(get_cleaned_sales(spark, data_dir))


def rolling_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 28-day revenue and active customers per region and day, smoothing weekly seasonality."""
    return trends.compute_rolling_metrics(get_cleaned_sales(spark, data_dir))


def top_products_per_market(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue per region and month, with their market share."""
    return products.rank_products_by_market(get_cleaned_sales(spark, data_dir), limit)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify products by revenue: class A covers the first 80%, B the next 15% and C the rest."""
    return products.assign_abc_classes(get_cleaned_sales(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and net revenue after returns and cancellations."""
    return products.compute_return_losses(get_cleaned_sales(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that customers buy on the same day, for cross-selling."""
    return products.find_frequent_product_pairs(
        get_materialized_subset(spark, data_dir, products.BASKET_INPUT_COLUMNS)
    )


def price_outlier_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's typical price range, excluding outliers such as mistyped prices that pass validation."""
    return products.compute_price_bands(get_cleaned_sales(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, for campaign targeting."""
    return customers.compute_rfm_scores(get_cleaned_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(get_cleaned_sales(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between purchases for each repeat customer."""
    return customers.compute_purchase_intervals(get_cleaned_sales(spark, data_dir))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that used the same name in the same city, so that each buyer is counted once."""
    return customers.group_linked_accounts(get_cleaned_sales(spark, data_dir))


def approx_customer_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write customer sketches to a table and use it to estimate distinct customers at every cube level."""
    sketches_df = estimates.build_customer_sketches(get_cleaned_sales(spark, data_dir))
    return estimates.estimate_customer_cube(
        write_table(sketches_df, resolve_output_path(spark, data_dir, output))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line item revenue and margin per category to show their distributions."""
    return estimates.estimate_line_quantiles(get_cleaned_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of line items, with estimated counts."""
    return estimates.find_frequent_products(get_cleaned_sales(spark, data_dir))


def sample_sales_preview(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Write a weighted sample to a table and use it to estimate revenue per stratum."""
    sample_df = estimates.draw_stratified_sample(
        get_materialized_subset(spark, data_dir, ["*"]), seed=seed
    )
    return estimates.estimate_totals_from_sample(
        write_table(sample_df, resolve_output_path(spark, data_dir, output))
    )
