"""Deduplicate, normalize, validate and enrich raw sales lines.

Amounts are computed exactly and rounded half away from zero. Malformed values never fail a job:
they are parsed as null, and a validation rule then rejects the line.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    month,
    substring,
    when,
    year,
)

from tallyhouse.curation.duplicates import deduplicate
from tallyhouse.curation.rules import (
    STANDARD_RULES,
    UNKNOWN,
    UNKNOWN_CUSTOMER,
    ValidationRules,
)
from tallyhouse.functions import money
from tallyhouse.functions.dates import strict_date
from tallyhouse.functions.text import to_title_case, trim_to_null
from tallyhouse.schemas import (
    CLEANED_SALES_SCHEMA,
    RAW_SALES_SCHEMA,
    STRING,
    enforce_schema,
)

REVENUE_TOLERANCE = 0.02
# SQL over cleaned lines: reported revenue rounded to four decimal places, and reported minus computed revenue.
REPORTED_REVENUE = money.round_to_four_places("reported_revenue")
REVENUE_ERROR = (
    f"(rint(1e4 * {REPORTED_REVENUE}) - 100D * {money.to_cents('revenue')}) / 1e4"
)

# Columns whose case is normalized, in schema order.
CASE_NORMALIZED_COLUMNS = (
    "customer_segment",
    "category",
    "region",
    "state",
    "city",
    "sales_channel",
    "payment_method",
    "order_status",
)
_DEFAULTS = {
    "customer_name": UNKNOWN_CUSTOMER,
    "city": UNKNOWN,
    "payment_method": UNKNOWN,
}
_ACRONYMS = {"payment_method": "UPI"}
# Nearly all input values are already canonical, and a membership check is much cheaper than case conversion.
_CANONICAL_VALUES = {
    "customer_segment": STANDARD_RULES.segments,
    "sales_channel": STANDARD_RULES.channels,
    "order_status": STANDARD_RULES.statuses,
}


def curate(
    raw_df: DataFrame,
    rules: ValidationRules = STANDARD_RULES,
    *,
    single_scan: bool = False,
) -> DataFrame:
    """Build the cleaned sales table. Set `single_scan` for input that is expensive to read twice, such as CSV.

    The result contains `SALES_COLUMNS` plus `reported_revenue` (the source's revenue value) and `id_may_repeat`.
    """
    lines = deduplicate(
        enforce_schema(raw_df, RAW_SALES_SCHEMA), single_scan=single_scan
    )
    return clean_and_filter_lines(lines, rules).selectExpr(*CLEANED_SALES_SCHEMA.names)


def clean_and_filter_lines(
    lines: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Apply row-level cleaning and enrichment and drop invalid lines. Extra input columns are passed through."""
    return enrich(
        normalize_and_validate(lines, rules).filter("reason IS NULL").drop("reason")
    )


def normalize_and_validate(
    lines: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Return all lines with normalized text, typed values, computed revenue and a rejection `reason`, if any."""
    return reduce(
        _with_columns,
        _build_validation_steps(lines.sparkSession.sparkContext, rules),
        lines,
    )


def with_rejection_reason(
    lines: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Add a rejection `reason` column (null for valid lines), leaving the raw values unchanged."""
    columns = lines.columns
    copied_df = lines.selectExpr(
        "*", *(f"{name} AS delivered_{name}" for name in columns)
    )
    return normalize_and_validate(copied_df, rules).selectExpr(
        *(f"delivered_{name} AS {name}" for name in columns), "reason"
    )


def enrich(validated_df: DataFrame) -> DataFrame:
    """Add profit, margin, discount amount, the revenue validity flag and date parts."""
    return reduce(
        _with_columns,
        _build_enrichment_steps(validated_df.sparkSession.sparkContext),
        validated_df,
    )


def clean_text(column_name: str, value: Column) -> Column:
    """Normalize `value` using the trimming, casing and default value for `column_name`."""
    text = trim_to_null(value)
    if column_name in _ACRONYMS:
        text = when(
            lower(text) == _ACRONYMS[column_name].lower(), _ACRONYMS[column_name]
        ).otherwise(to_title_case(text))
    elif column_name in _CANONICAL_VALUES:
        text = when(value.isin(*_CANONICAL_VALUES[column_name]), value).otherwise(
            to_title_case(text)
        )
    elif column_name in CASE_NORMALIZED_COLUMNS:
        text = to_title_case(text)
    return (
        coalesce(text, lit(_DEFAULTS[column_name]))
        if column_name in _DEFAULTS
        else text
    )


def _with_columns(lines: DataFrame, step: dict[str, Column]) -> DataFrame:
    return lines.withColumns(step)


# Building these expressions takes thousands of Py4J calls, so they are cached per SparkContext.
@lru_cache(maxsize=8)
def _build_validation_steps(
    context: SparkContext, rules: ValidationRules
) -> list[dict[str, Column]]:
    """Build the validation projections. Columns the rules do not need come last, so Spark can prune them if unused."""
    text_exprs = {
        field.name: clean_text(field.name, col(field.name))
        for field in RAW_SALES_SCHEMA
        if field.dataType == STRING
    }
    typed_exprs = {
        **{name: text_exprs[name] for name in _CANONICAL_VALUES},
        "order_date": strict_date(col("order_date")),
        "year_month": substring("order_date", 1, len("yyyy-MM")),
        "unit_price": F.expr(money.round_to_four_places("unit_price")),
        "discount": F.expr(money.round_to_four_places("coalesce(discount, 0D)")),
        "cost": F.expr(money.round_to_four_places("cost")),
        "reported_revenue": col("revenue"),
    }
    return [
        typed_exprs,
        {
            "revenue": F.expr(
                money.line_amount("quantity", "unit_price", "1 - discount")
            )
        },
        {"reason": rules.reason()},
        # The explode blocks predicate pushdown, which would otherwise re-parse each value for every rule.
        {"reason": F.expr("explode(array(reason))")},
        {name: expr for name, expr in text_exprs.items() if name not in typed_exprs},
    ]


@lru_cache(maxsize=1)
def _build_enrichment_steps(context: SparkContext) -> list[dict[str, Column]]:
    """Build the enrichment projections. Profit and margin come second because they depend on the rounded cost."""
    within_tolerance_sql = f"(abs({REVENUE_ERROR}) <= {REVENUE_TOLERANCE}D) IS TRUE"
    return [
        {
            "cost": F.expr(
                f"(({money.to_ten_thousandths('cost')} + 50) DIV 100) / 100D"
            ),
            "revenue_is_valid": F.expr(
                f"if(reported_revenue IS NULL, NULL, {within_tolerance_sql})"
            ),
            "cost_is_valid": lit(True),
            "discount_amount": F.expr(
                money.line_amount("quantity", "unit_price", "discount")
            ),
            "year": year("order_date"),
            "month": month("order_date"),
        },
        {
            "profit": F.expr(money.subtract_amounts("revenue", "cost")),
            "profit_margin": F.expr(money.line_margin("revenue", "cost")),
        },
    ]
