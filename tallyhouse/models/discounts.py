"""Regression model of the effect of discounts on quantity purchased."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.grouping import aggregate


def fit_discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount for each category and segment.

    The fit is null if discount is constant, and has zero slope if quantity is. Both cases are detected
    from the exact values rather than the variance, which rounding error may leave above zero.
    """

    def regression_expr(statistic: str, if_constant: str) -> str:
        return f"""CASE WHEN min(discount) = max(discount) THEN NULL WHEN min(quantity) = max(quantity) THEN {if_constant}
            ELSE {statistic}(ln(quantity), discount) END"""

    return aggregate(
        sales,
        ["category", "customer_segment"],
        transactions="count(*)",
        slope=regression_expr("regr_slope", if_constant="0"),
        intercept=regression_expr("regr_intercept", if_constant="ln(min(quantity))"),
        r_squared=regression_expr("regr_r2", if_constant="NULL"),
    )
