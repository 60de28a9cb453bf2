"""Predict which sales lines will be returned."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tallyhouse.models import classifier

_CATEGORICAL_FEATURES = (
    "category",
    "sales_channel",
    "payment_method",
    "customer_segment",
)
SALES_INPUT = (
    "transaction_id",
    "order_date",
    "order_status",
    "discount",
    *_CATEGORICAL_FEATURES,
)


def train(sales: DataFrame) -> PipelineModel:
    """Train a return classifier on the categorical features and discount. Cancelled lines count as not returned."""
    return classifier.fit(
        _build_examples(sales), [*_CATEGORICAL_FEATURES, "discount"], "returned"
    )


def score(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Compute each line's `return_probability` alongside the `returned` label, which is not a model input."""
    return classifier.predict(model, _build_examples(sales), "return_probability").drop(
        *_CATEGORICAL_FEATURES, "discount"
    )


def _build_examples(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "transaction_id",
        "order_date",
        "order_status = 'Returned' AS returned",
        *_CATEGORICAL_FEATURES,
        "rint(100 * discount) / 100 AS discount",
    )
