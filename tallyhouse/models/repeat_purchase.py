"""Predict which customers will order again in the next quarter."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tallyhouse.models import classifier
from tallyhouse.operators.grouping import aggregate
from tallyhouse.plans.measures import count_orders_where

QUARTER_DAYS = 92
INPUT_COLUMNS = ("customer_id", "order_date", "transaction_id", "id_may_repeat")

# Aggregates of a customer's purchase history. A line's `age` is in days before the cutoff.
_BEHAVIOUR_AGGREGATES = {
    "days_since_last": "min(age) FILTER (WHERE age > 0)",
    "days_since_first": "max(age)",
    "lines_ever": "count_if(age > 0)",
    "lines_last_quarter": f"count_if(age BETWEEN 1 AND {QUARTER_DAYS})",
    "lines_last_year": "count_if(age BETWEEN 1 AND 365)",
}
_FEATURES = {
    **{name: f"rint(2 * log1p({name})) / 2" for name in _BEHAVIOUR_AGGREGATES},
    "days_active": "rint(log1p(days_since_first - days_since_last))",
    "quarters_away": f"double(least(days_since_last DIV {QUARTER_DAYS}, 8))",
}


def train(sales: DataFrame, cutoff: date) -> PipelineModel:
    """Train on the last full quarter before `cutoff`, labelling existing customers by whether they ordered in it."""
    examples = _build_examples(sales, cutoff - timedelta(days=QUARTER_DAYS))
    return classifier.fit(examples, list(_FEATURES), "ordered_again")


def score(model: PipelineModel, sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the next-quarter order probability and actual label for each customer seen before `cutoff`."""
    return classifier.predict(
        model, _build_examples(sales, cutoff), "repeat_probability"
    ).drop(*_FEATURES)


def _build_examples(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build features only from lines before `cutoff`, and the label from the quarter starting at `cutoff`."""
    lines = sales.filter(f"order_date < DATE'{cutoff + timedelta(days=QUARTER_DAYS)}'")
    with_age = lines.selectExpr("*", f"datediff(DATE'{cutoff}', order_date) AS age")
    customers = aggregate(
        with_age,
        ["customer_id"],
        past_orders=count_orders_where("age > 0"),
        ordered_again="min(age) <= 0",
        **_BEHAVIOUR_AGGREGATES,
    )
    return customers.filter("lines_ever > 0").selectExpr(
        "customer_id",
        "past_orders",
        "ordered_again",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
