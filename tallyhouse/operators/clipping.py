"""Exact iterative sigma clipping for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.grouping import aggregate, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Squares are split at this base into high and low parts, which keeps every sum within 38 digits of precision.
_BASE = f"{10**16}BD"


def sigma_clip(df: DataFrame, sigmas: int = 3) -> DataFrame:
    """Per `key`, drop `value`s more than `sigmas` standard deviations from the mean, repeating until convergence.

    Values must be integers from 0 to 1e16. The result has the `removed` count, the number of `rounds` that
    removed values, and the count (`kept`), `mean`, `low` and `high` of the remaining values.

    Duplicates are collapsed into counts up front. Each iteration is then one aggregation over the unconverged keys.
    """
    value_counts = materialize(aggregate(df, ["key", "value"], copies="count(*)"))
    results = []
    value_counts = value_counts.withColumn("seen", lit(None).cast("long"))
    while True:
        stats = materialize(_with_clip_bounds(_moments(value_counts), sigmas))
        output_exprs = (
            "seen - kept AS removed",
            f"{len(results)} AS rounds",
            "kept",
            "mean",
            "low",
            "high",
        )
        results.append(stats.filter("settled").selectExpr("key", *output_exprs))
        bounds = stats.filter("NOT settled").select(
            "key", "seen", "lower_limit", "upper_limit"
        )
        if bounds.isEmpty():
            return union_by_name(results)
        inliers = lookup_join(value_counts.drop("seen"), bounds, ["key"]).filter(
            "value BETWEEN lower_limit AND upper_limit"
        )
        value_counts = materialize(inliers.select("key", "value", "copies", "seen"))


def _moments(value_counts: DataFrame) -> DataFrame:
    """Compute each key's exact mean as `centre + excess / n` and mean square as `square + square_excess / n`."""
    decimal_value = "CAST(value AS decimal(17))"
    sums = aggregate(
        value_counts,
        ["key"],
        kept="sum(copies)",
        seen="coalesce(max(seen), sum(copies))",
        low="min(value)",
        high="max(value)",
        total=f"sum({decimal_value} * copies)",
        upper=f"sum(CAST({decimal_value} * {decimal_value} DIV {_BASE} AS decimal(17)) * copies)",
        lower=f"sum({decimal_value} * {decimal_value} % {_BASE} * copies)",
    )
    lower_with_carry = f"(upper % kept * {_BASE} + lower)"
    return sums.selectExpr(
        *("key", "kept", "seen", "low", "high"),
        "total DIV kept AS centre",
        "total % kept AS excess",
        f"upper DIV kept * {_BASE} + {lower_with_carry} DIV kept AS square",
        f"{lower_with_carry} % kept AS square_excess",
    )


def _with_clip_bounds(moments: DataFrame, sigmas: int) -> DataFrame:
    """Add inclusive integer clipping bounds, estimated in floating point and then refined with exact arithmetic."""
    k = sigmas**2
    quotient = "(square - CAST(centre AS decimal(17)) * centre)"
    remainder = "(square_excess - 2 * excess * centre)"
    radius = f"bigint(round({sigmas} * sqrt(greatest({quotient} + double({remainder}) / kept - pow(excess / kept, 2), 0))))"
    # For the value `centre + d`, test (value - mean)^2 <= k * variance, multiplied by n and split into integer
    # and fractional terms. The fractional terms stay far below the clamp, which only prevents the product overflowing.
    clamped = f"least(greatest(CAST(d AS decimal(18)) * d - {k} * {quotient}, -{10**20}BD), {10**20}BD)"
    is_inlier = f"{clamped} * kept <= {k} * {remainder} + 2 * excess * d - ({k + 1} * excess * excess + kept - 1) DIV kept"
    margin = f"if(high < 1e12, 2, {8 * sigmas})"

    def bound_expr(array_func: str, estimate: str) -> str:
        return f"centre + {array_func}(filter(sequence({estimate} - {margin}, {estimate} + {margin}), d -> {is_inlier}))"

    with_bounds = moments.withColumn("reach", expr(radius)).selectExpr(
        *("key", "kept", "seen", "low", "high"),
        "centre + double(excess) / kept AS mean",
        f"{bound_expr('array_min', '-reach')} AS lower_limit",
        f"{bound_expr('array_max', 'reach')} AS upper_limit",
    )
    return with_bounds.withColumn(
        "settled", expr("lower_limit <= low AND high <= upper_limit")
    )
