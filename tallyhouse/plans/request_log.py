"""Batch evaluation of logged filter requests.

Both the request log and the sales can be very large, so they are never joined directly. Sales are
pre-aggregated to one row per day and slice, where a slice has a value or wildcard for each dimension.
Each request is then computed from two running totals of its slice, or the union of its daily sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions import money
from tallyhouse.functions.text import empty_to_null, search_term
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.range_sketches import approx_distinct_in_ranges
from tallyhouse.plans.filters import ANY_VALUE
from tallyhouse.plans.measures import MARGIN, RETURN_RATE, totals
from tallyhouse.schemas import DIMENSIONS
from tallyhouse.sources.scratch import materialize

_COUNT_COLUMNS = ("transactions", "units_sold", "returned")
# Accumulate amounts in coarse and fine parts so that later ranges keep cent precision after a very large value.
_AMOUNT_PARTS = {
    name: (f"coarse_{name}", f"fine_{name}") for name in ("revenue", "profit")
}
_RUNNING_SUMS = {name: name for name in _COUNT_COLUMNS} | {
    part: expr
    for name, parts in _AMOUNT_PARTS.items()
    for part, expr in zip(parts, money.split(name), strict=True)
}
_REQUEST_KEY = (*DIMENSIONS, "first_day", "last_day")
# Sentinel for open-ended ranges: more days from the epoch than any valid date.
_UNBOUNDED_DAY = 2**31


def request_totals(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return exact KPIs for each `request_id`. All values are 0 if the request matches no sales."""
    # Range total = running total at last_day minus running total at first_day - 1. Inverted ranges cancel to 0.
    endpoints = _normalize_requests(requests).selectExpr(
        "request_id",
        *DIMENSIONS,
        "stack(2, last_day, 1, least(first_day - 1, last_day), -1) AS (day, sign)",
    )
    range_sum_expr = "coalesce(sum(sign * {}), 0)".format
    range_totals = aggregate(
        lookup_join(
            endpoints,
            materialize(_running_totals(sales, endpoints)),
            [*DIMENSIONS, "day"],
        ),
        ["request_id"],
        **{name: range_sum_expr(name) for name in _COUNT_COLUMNS},
        **{
            name: money.combine_parts(*map(range_sum_expr, parts))
            for name, parts in _AMOUNT_PARTS.items()
        },
    )
    return range_totals.selectExpr(
        "request_id",
        "transactions",
        "revenue",
        "profit",
        "units_sold",
        f"coalesce({MARGIN}, 0) AS profit_margin",
        f"coalesce({RETURN_RATE}, 0) AS return_rate",
    )


def request_customers(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate the distinct customer count for each `request_id`. The count is exactly 0 if no sales match.

    Duplicate requests are evaluated only once.
    """
    normalized = _normalize_requests(requests)
    purchases = sales.selectExpr(
        *_lowercase_dimensions(), "unix_date(order_date) AS day", "customer_id AS item"
    )
    estimates = approx_distinct_in_ranges(
        purchases, normalized.replace(ANY_VALUE, None, DIMENSIONS), DIMENSIONS
    )
    joined = lookup_join(
        normalized,
        materialize(estimates.fillna(ANY_VALUE, DIMENSIONS)),
        _REQUEST_KEY,
        "left",
    )
    return joined.selectExpr("request_id", "coalesce(estimate, 0) AS customers")


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize each request to a slice and a range of epoch days."""
    return requests.select(
        "request_id",
        *(
            coalesce(search_term(empty_to_null(col(name))), lit(ANY_VALUE)).alias(name)
            for name in DIMENSIONS
        ),
        F.expr(f"coalesce(unix_date(start_date), -{_UNBOUNDED_DAY}L) AS first_day"),
        F.expr(f"coalesce(unix_date(end_date), {_UNBOUNDED_DAY}L) AS last_day"),
    )


def _running_totals(sales: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return running sales totals at each slice and `day` in `endpoints`. Each window has at most one row per day."""
    daily_totals = totals(sales, *DIMENSIONS, "order_date").selectExpr(
        *_lowercase_dimensions(),
        "bigint(unix_date(order_date)) AS day",
        *(f"{expr} AS {name}" for name, expr in _RUNNING_SUMS.items()),
        "false AS wanted",
    )
    endpoint_markers = (
        endpoints.select(*DIMENSIONS, "day").distinct().withColumn("wanted", lit(True))
    )
    # Repartition by day before exploding each total into its 16 slices, so the exploded rows are not shuffled.
    combined = daily_totals.unionByName(
        endpoint_markers, allowMissingColumns=True
    ).repartition("day")
    for name in DIMENSIONS:
        combined = combined.withColumn(
            name,
            F.expr(f"explode(if(wanted, array({name}), array({name}, '{ANY_VALUE}')))"),
        )
    sum_exprs = {name: f"sum({name})" for name in _RUNNING_SUMS}
    slice_totals = aggregate(
        combined, [*DIMENSIONS, "day"], wanted="bool_or(wanted)", **sum_exprs
    )
    window = (
        Window.partitionBy(*DIMENSIONS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = slice_totals.withColumns(
        {name: F.sum(name).over(window) for name in _RUNNING_SUMS}
    )
    return running_totals.filter("wanted").drop("wanted")


def _lowercase_dimensions() -> list[str]:
    return [f"lower({name}) AS {name}" for name in DIMENSIONS]
