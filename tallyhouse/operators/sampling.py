"""Stratified random sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals
from tallyhouse.sources.scratch import materialize


def stratified_sample(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    fraction: Decimal,
    min_rows: int,
    seed: int,
) -> DataFrame:
    """Sample `fraction` of each stratum, rounded up and at least `min_rows` if available, and add a `weight`.

    Rows with the lowest seeded hashes of `key` are selected, so the sample does not depend on partitioning or
    retries. Following Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013), rows above a
    hash threshold are rejected before sorting; the probability that too few remain is below 1e-20.
    `df` is read twice, so it should be stored or checkpointed.
    """
    sample_size_expr = (
        f"least(count(*), greatest(bigint(ceil(count(*) * {fraction:f})), {min_rows}))"
    )
    strata = materialize(aggregate(df, by, _size="count(*)", _quota=sample_size_expr))
    hashed = df.withColumn("_lot", xxhash64(lit(seed), expr(key)))
    candidates = lookup_join(hashed, strata, by).filter(
        "_lot / pow(2, 64) + 0.5 <= (_quota + 10 * sqrt(_quota) + 100) / _size"
    )
    candidates = materialize(candidates.withColumn("_content", xxhash64(*df.columns)))
    ranked = with_running_totals(
        candidates, ["_lot", "_content"], {"_place": "1"}, by=by
    )
    return ranked.filter("_place <= _quota").selectExpr(
        *df.columns, "_size / _quota AS weight"
    )
