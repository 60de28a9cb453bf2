"""Deduplicated, weighted training sets, so that the cost of a training iteration does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.grouping import aggregate
from tallyhouse.sources.scratch import materialize

_EXAMPLES_PER_TASK = 100_000


def deduplicate_with_weights(examples: DataFrame) -> DataFrame:
    """Return the distinct examples, each with its frequency as `weight`.

    Partitioning and row order are deterministic, because random initialization and floating-point sums depend on both.
    """
    weighted = materialize(
        aggregate(examples, examples.columns, weight="double(count(*))")
    )
    num_partitions = 1 + weighted.count() // _EXAMPLES_PER_TASK
    return materialize(
        weighted.repartition(num_partitions, *examples.columns).sortWithinPartitions(
            *examples.columns
        )
    )
