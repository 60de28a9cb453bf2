"""Training, scoring and evaluation of logistic regression on weighted feature combinations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint

from tallyhouse.models.cells import deduplicate_with_weights
from tallyhouse.operators.grouping import aggregate

_PROBABILITY_BINS = 10_000


class ClassificationMetrics(NamedTuple):
    """Evaluation metrics for a binary classifier. A metric is None if there are no rows to compute it from."""

    rows: int
    area_under_roc: float | None
    mean_probability: float | None
    positive_share: float | None


def fit(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a classifier for the boolean `label_col` on string features and coarsely rounded numeric features.

    One example of weight 0.5 per class is added as a prior, so fitting succeeds on single-class or empty data.
    """
    weighted = deduplicate_with_weights(
        examples.selectExpr(*feature_cols, f"double({label_col}) AS label")
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2**12
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(
        weighted.unionByName(prior, allowMissingColumns=True)
    )


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as `output_col`. Feature values unseen in training do not contribute."""
    probability = _bin_probability(vector_to_array(col("probability"))[1])
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def evaluate(
    scored: DataFrame, probability_col: str, label_col: str
) -> ClassificationMetrics:
    """Compute metrics from a histogram of the probabilities, which has at most 10,001 bins regardless of row count."""
    histogram = aggregate(
        scored.withColumn("bar", _bin_probability(col(probability_col))),
        ["bar"],
        positives=f"count_if({label_col})",
        negatives=f"count_if(NOT {label_col})",
    )
    positives = negatives = 0
    concordant_pairs = probability_sum = 0.0
    for bucket in sorted(histogram.collect()):
        concordant_pairs += bucket.positives * (negatives + bucket.negatives / 2)
        probability_sum += bucket.bar * (bucket.positives + bucket.negatives)
        positives = positives + bucket.positives
        negatives = negatives + bucket.negatives
    num_rows = positives + negatives
    if not num_rows:
        return ClassificationMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ClassificationMetrics(
        num_rows, auc, probability_sum / num_rows, positives / num_rows
    )


def _bin_probability(probability: Column) -> Column:
    return rint(probability * _PROBABILITY_BINS) / _PROBABILITY_BINS
