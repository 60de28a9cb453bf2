"""Four-week forecast of daily revenue per category.

Daily revenue for one category is too noisy to model alone, so the forecast is the product of four
factors, each estimated from as many sales lines as possible: the recent overall revenue level,
last year's seasonal change, a day-of-week factor, and the category's recent revenue share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row

from tallyhouse.functions.money import total
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.grouping import aggregate
from tallyhouse.sources.scratch import materialize

HORIZON_DAYS = 28
SHARE_HALF_LIFE_DAYS = 120

# 52 weeks, so that weekdays line up.
_SEASONAL_PERIOD_DAYS = 364
# Pseudocounts added to both sides of a ratio, which shrink a factor towards 1 when data is sparse.
_PRIOR_LINES = 20
_SEASON_PRIOR_LINES = 2000


def forecast_revenue(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast, baseline (prior 28-day mean) and actual revenue for the 28 days from `cutoff`."""
    lines = sales.filter(f"order_date < DATE'{cutoff + timedelta(days=HORIZON_DAYS)}'")
    daily = aggregate(
        lines, ["category", "order_date"], revenue=total("revenue"), lines="count(*)"
    )
    daily = materialize(
        daily.selectExpr("*", f"datediff(order_date, DATE'{cutoff}') AS day")
    )

    def sum_if(column: str, condition: str) -> str:
        return f"sum(if({condition}, {column}, 0))"

    category_stats = aggregate(
        daily.filter("day < 0"),
        ["category"],
        recent=total(f"if(day >= -{HORIZON_DAYS}, revenue, 0D)"),
        weight=f"sum(revenue * pow(2, day / {SHARE_HALF_LIFE_DAYS}))",
        year_ago_before=sum_if(
            "lines", f"day + {_SEASONAL_PERIOD_DAYS} BETWEEN -{HORIZON_DAYS} AND -1"
        ),
        year_ago_ahead=sum_if(
            "lines", f"day + {_SEASONAL_PERIOD_DAYS} BETWEEN 0 AND {HORIZON_DAYS - 1}"
        ),
        first_day="min(day)",
        lines="sum(lines)",
        weekdays=f"array({', '.join(sum_if('lines', f'pmod(day, 7) = {weekday}') for weekday in range(7))})",
    )
    category_days = category_stats.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day"
    )
    actuals = daily.filter("day >= 0").select("category", "day", "revenue")

    window = "OVER (PARTITION BY day)"
    level = f"sum(recent) {window} / least({HORIZON_DAYS}, -min(first_day) {window})"
    seasonal_factor = f"""if(min(first_day) {window} > -{_SEASONAL_PERIOD_DAYS + HORIZON_DAYS}, 1,
        (sum(year_ago_ahead) {window} + {_SEASON_PRIOR_LINES})
        / (sum(year_ago_before) {window} + {_SEASON_PRIOR_LINES}))"""
    weekday_factor = f"(sum(weekdays[day % 7]) {window} + {_PRIOR_LINES}) / (sum(lines) {window} / 7 + {_PRIOR_LINES})"
    category_share = f"coalesce(try_divide(weight, sum(weight) {window}), 0)"
    return category_days.join(actuals, ["category", "day"], "left").selectExpr(
        "category",
        f"date_add(DATE'{cutoff}', day) AS order_date",
        "coalesce(revenue, 0) AS actual_revenue",
        f"{ratio('recent', str(HORIZON_DAYS))} AS baseline_revenue",
        f"round({level} * {seasonal_factor} * {weekday_factor} * {category_share}, 2) AS forecast_revenue",
    )


def sum_absolute_errors(forecast: DataFrame) -> Row:
    """Sum the absolute errors of the `forecast` and the `baseline` over all categories and days."""
    return aggregate(
        forecast,
        [],
        forecast="coalesce(sum(abs(forecast_revenue - actual_revenue)), 0)",
        baseline="coalesce(sum(abs(baseline_revenue - actual_revenue)), 0)",
    ).first()
