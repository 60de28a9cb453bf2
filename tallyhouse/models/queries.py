"""Train, save, apply and evaluate each model on a data directory. Evaluation metrics are logged.

Models are saved to `output`, which must be a new path, or to a scratch path if it is omitted.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.customers import summarize_customer_activity
from tallyhouse.curation.sales import get_cleaned_sales, get_materialized_subset
from tallyhouse.functions.dates import parse_date_argument
from tallyhouse.models import (
    classifier,
    clusters,
    discounts,
    forecast,
    recommendations,
    repeat_purchase,
    returns,
)
from tallyhouse.sources.published import write_table
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import resolve_output_path

log = logging.getLogger(__name__)


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2025-07-01",
    output: str | None = None,
) -> DataFrame:
    """Train a return-risk model on the sales lines before `cutoff` and score the remaining lines."""
    before_cutoff = f"order_date < DATE'{parse_date_argument(cutoff)}'"
    sales = get_materialized_subset(spark, data_dir, returns.SALES_INPUT)
    model = returns.train(sales.filter(before_cutoff))
    model.save(output or new_scratch_path(spark, "return-model"))
    scored = materialize(returns.score(model, sales.filter(f"NOT {before_cutoff}")))
    log.info(
        "Return risk: %s", classifier.evaluate(scored, "return_probability", "returned")
    )
    return scored


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2025-10-01",
    output: str | None = None,
) -> DataFrame:
    """Predict which customers order again in the quarter from `cutoff`, using only earlier data."""
    cutoff = parse_date_argument(cutoff)
    sales = get_materialized_subset(spark, data_dir, repeat_purchase.INPUT_COLUMNS)
    model = repeat_purchase.train(sales, cutoff)
    model.save(output or new_scratch_path(spark, "repeat-model"))
    scored = materialize(repeat_purchase.score(model, sales, cutoff))
    log.info(
        "Repeat purchases: %s",
        classifier.evaluate(scored, "repeat_probability", "ordered_again"),
    )
    return scored


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date | str = "2025-12-04"
) -> DataFrame:
    """Forecast each category's daily revenue for the four weeks from `cutoff`, alongside the actuals."""
    result = materialize(
        forecast.forecast_revenue(
            get_cleaned_sales(spark, data_dir), parse_date_argument(cutoff)
        )
    )
    log.info(
        "Absolute error of the revenue forecast: %.2f, of the baseline: %.2f",
        *forecast.sum_absolute_errors(result),
    )
    return result


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on quantity purchased for each category and customer segment."""
    return discounts.fit_discount_response(get_cleaned_sales(spark, data_dir))


def customer_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Assign each customer to one of four clusters by purchasing behaviour."""
    customers = summarize_customer_activity(get_cleaned_sales(spark, data_dir))
    model = clusters.train(customers, seed=seed)
    model.save(spark, output or f"{new_scratch_path(spark, 'clusters')}.json")
    return model.assign(customers)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2025-10-01",
    output: str | None = None,
) -> DataFrame:
    """Write a table recommending ten unpurchased products to each customer seen before `cutoff`."""
    output = resolve_output_path(spark, data_dir, output)
    history, holdout = recommendations.split_purchases(
        get_cleaned_sales(spark, data_dir), parse_date_argument(cutoff)
    )
    recommended = materialize(recommendations.recommend_products(history))
    log.info("Hit rates: %s", recommendations.hit_rates(recommended, holdout).asDict())
    return write_table(recommendations.explode_recommendations(recommended), output)
